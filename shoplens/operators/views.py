"""Page-view lines to typed view rows.

The visit jobs accept three or more fields and need a full local date-time;
the page-view counter accepts exactly three fields and needs only the date.
Both keep every delivered row: a line sent twice is two views, which is how
a session is meant to qualify as a non-bounce visit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.fields import TAB, field, parse_day, parse_local_time, split_fields

NULL_LINE = "null_line"
TOO_FEW_FIELDS = "too_few_fields"
BAD_TIME = "bad_time"

VIEW_FIELDS = 3


def view_fields(log: DataFrame, sep: str = TAB) -> DataFrame:
    """Split and type every line: n_fields, url, session_id, time_text, ts, day."""
    parts = split_fields("line", sep)
    return (log
            .withColumn("_parts", parts)
            .select("*",
                    F.when(F.col("line").isNotNull(), F.size("_parts")).alias("n_fields"),
                    field(F.col("_parts"), 1).alias("url"),
                    field(F.col("_parts"), 2).alias("session_id"),
                    field(F.col("_parts"), 3).alias("time_text"))
            .withColumn("ts", parse_local_time(F.col("time_text")))
            .drop("_parts"))


def parse_views(log: DataFrame, sep: str = TAB, keep: Sequence[str] = ()) -> DataFrame:
    """View rows for the visit jobs: msg_id, url, session_id, ts, day and the log's columns in ``keep``.

    Keeps non-null lines with three or more fields whose third field begins
    with a real local date-time; session ids are exact text and may be empty.
    """
    return (view_fields(log, sep)
            .where(F.col("ts").isNotNull())  # a time in the third field: there are three or more
            .select("msg_id", "url", "session_id", "ts", F.to_date("ts").alias("day"), *keep))


def parse_views_exact(log: DataFrame, sep: str = TAB) -> DataFrame:
    """View rows for the page-view counter: exactly three fields, a real date."""
    parts = split_fields("line", sep)
    return (log.where(F.col("line").isNotNull())
            .withColumn("_parts", parts)
            .where(F.size("_parts") == VIEW_FIELDS)
            .select("msg_id",
                    field(F.col("_parts"), 1).alias("url"),
                    field(F.col("_parts"), 2).alias("session_id"),
                    parse_day(field(F.col("_parts"), 3)).alias("day"))
            .where(F.col("day").isNotNull()))


def view_rejects(log: DataFrame, sep: str = TAB) -> DataFrame:
    """Rows the visit jobs cannot use, first failing reason first, raw record kept."""
    rows = view_fields(log, sep)
    reason = (F.when(F.col("line").isNull(), F.lit(NULL_LINE))
              .when(F.col("n_fields") < VIEW_FIELDS, F.lit(TOO_FEW_FIELDS))
              .when(F.col("ts").isNull(), F.lit(BAD_TIME)))
    return (rows.withColumn("reject_reason", reason)
            .where(F.col("reject_reason").isNotNull())
            .select("msg_id", "topic_partition", "msg_offset", "line", "reject_reason"))
