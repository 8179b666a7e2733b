"""Order lines to typed order rows.

Two readings of the same line exist, because the two sales jobs treat a bad
amount differently: the area job counts it as 0.00, the province job rejects
the row. Both keep every delivered row, copies included; nothing is
deduplicated, since the order topic carries no reliable identity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.fields import (TAB, field, parse_amount, parse_day,
                                       parse_local_time, split_fields, lenient_day)

NULL_LINE = "null_line"
TOO_FEW_FIELDS = "too_few_fields"
BAD_TIME = "bad_time"
BAD_AMOUNT = "bad_amount"

ORDER_FIELDS = 4


def order_fields(log: DataFrame, sep: str = TAB) -> DataFrame:
    """Split and type every line once; later steps only filter and project.

    Adds ``n_fields``, ``order_id``, ``amount`` (null when not a number),
    ``time_text``, ``day``, ``ts`` (null unless a full date-time) and ``code``
    (the fourth field: area or province code, kept as exact text).
    """
    parts = split_fields("line", sep)
    return (log
            .withColumn("_parts", parts)
            .select("*",
                    F.when(F.col("line").isNotNull(), F.size("_parts")).alias("n_fields"),
                    field(F.col("_parts"), 1).alias("order_id"),
                    parse_amount(field(F.col("_parts"), 2)).alias("amount"),
                    field(F.col("_parts"), 3).alias("time_text"),
                    field(F.col("_parts"), 4).alias("code"))
            .withColumn("day", parse_day(F.col("time_text")))
            .withColumn("ts", parse_local_time(F.col("time_text")))
            .drop("_parts"))


def reject_reason() -> Column:
    """First failing check of strict order parsing, or null for a good row."""
    return (F.when(F.col("line").isNull(), F.lit(NULL_LINE))
            .when(F.col("n_fields") < ORDER_FIELDS, F.lit(TOO_FEW_FIELDS))
            .when(F.col("day").isNull(), F.lit(BAD_TIME))
            .when(F.col("amount").isNull(), F.lit(BAD_AMOUNT)))


def parse_area_orders(log: DataFrame, sep: str = TAB) -> DataFrame:
    """Order rows as the area sales job reads them.

    Keeps non-null lines with four or more fields whose time text begins with
    a real date; a bad amount counts as 0.00. Columns: msg_id, order_id,
    amount, day, area_id, plus ts (null when the time has no valid clock part).
    """
    rows = order_fields(log, sep)
    return (rows
            .where(F.col("line").isNotNull() & (F.col("n_fields") >= ORDER_FIELDS)
                   & F.col("day").isNotNull())
            .select("msg_id", "order_id",
                    F.coalesce(F.col("amount"), F.lit(0).cast("decimal(18,2)")).alias("amount"),
                    "day", F.col("code").alias("area_id"), "ts"))


def parse_orders(log: DataFrame, sep: str = TAB, on_error: str = "reject") -> DataFrame:
    """Strict order parsing: one row per input row with a ``reject_reason``.

    Accepted rows carry order_id, amount, day and province_id; rejected rows
    carry nulls there and the first failing reason (null_line,
    too_few_fields, bad_time, bad_amount). With ``on_error='fail'`` the first
    rejected row raises instead.
    """
    rows = order_fields(log, sep).withColumn("reject_reason", reject_reason())
    if on_error == "fail":
        rows = rows.withColumn(
            "reject_reason",
            F.when(F.col("reject_reason").isNotNull(),
                   F.raise_error(F.concat(F.lit("bad order line: "), F.col("reject_reason"))))
            .otherwise(F.col("reject_reason")).cast("string"))
    elif on_error != "reject":
        raise ValueError(f"on_error must be 'reject' or 'fail', not {on_error!r}")
    ok = F.col("reject_reason").isNull()
    return rows.select(
        "msg_id",
        F.when(ok, F.col("order_id")).alias("order_id"),
        F.when(ok, F.col("amount")).alias("amount"),
        F.when(ok, F.col("day")).alias("day"),
        F.when(ok, F.col("code")).alias("province_id"),
        "reject_reason",
        F.when(ok, F.col("ts")).alias("ts"))


def province_orders(log: DataFrame, sep: str = TAB) -> DataFrame:
    """Accepted rows of strict parsing: msg_id, order_id, amount, day, province_id, ts."""
    return (parse_orders(log, sep).where(F.col("reject_reason").isNull())
            .drop("reject_reason"))


def received_orders(log: DataFrame, sep: str = TAB) -> DataFrame:
    """Accepted rows of strict parsing with their arrival: day, province_id, amount, received_at."""
    return order_fields(log, sep).where(reject_reason().isNull()).select(
        "day", F.col("code").alias("province_id"), "amount", "received_at")


def order_rejects(log: DataFrame, sep: str = TAB) -> DataFrame:
    """Rows that strict parsing rejects, with the raw record for a quarantine table."""
    rows = order_fields(log, sep).withColumn("reject_reason", reject_reason())
    return (rows.where(F.col("reject_reason").isNotNull())
            .select("msg_id", "topic_partition", "msg_offset", "line", "reject_reason"))


def timed_area_orders(log: DataFrame, sep: str = TAB) -> DataFrame:
    """Area order rows whose time text begins with a full local date-time."""
    return parse_area_orders(log, sep).where(F.col("ts").isNotNull())


def normalize_order_dates(log: DataFrame, sep: str = TAB) -> DataFrame:
    """Strict and lenient day of every order line with three or more fields.

    ``strict_day`` is the real date at the start of the time text;
    ``lenient_day`` rolls impossible dates over the calendar (2026-02-30 is
    2026-03-02), which shows which rows a lenient reader would repair.
    """
    parts = split_fields("line", sep)
    rows = (log.where(F.col("line").isNotNull())
            .withColumn("_parts", parts)
            .where(F.size("_parts") >= 3)
            .select("msg_id", field(F.col("_parts"), 3).alias("time_text")))
    return rows.select("msg_id", "time_text",
                       parse_day(F.col("time_text")).alias("strict_day"),
                       lenient_day(F.col("time_text")).alias("lenient_day"))
