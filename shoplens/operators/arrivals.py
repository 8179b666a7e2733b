"""When messages arrive, against the day they belong to."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.fields import field, parse_day, split_fields
from shoplens.functions.timefmt import day_close


def lateness_profile(log: DataFrame, offset_hours: int = 8) -> DataFrame:
    """How many messages of each day came how many whole hours after its local end.

    The day is that of the line's third field. Columns: day, hours_late, late_rows,
    lost_rows (this late or later: what a shorter allowed lateness would drop) and
    day_rows (all of the day). Days without late messages give no rows. Messages are
    counted by day and hour first; only those counts are ordered.
    """
    rows = log.select(parse_day(field(split_fields("line"), 3)).alias("day"), "received_at").where(F.col("day").isNotNull())
    late_by = F.unix_micros("received_at") - F.unix_micros(day_close(F.col("day"), offset_hours))
    hours = F.when(late_by >= 0, F.floor(late_by / F.lit(3_600_000_000)).cast("int"))
    counts = rows.groupBy("day", hours.alias("hours_late")).agg(F.count(F.lit(1)).alias("late_rows"))
    day = Window.partitionBy("day")
    from_tail = day.orderBy(F.desc_nulls_last("hours_late")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (counts.withColumn("lost_rows", F.sum("late_rows").over(from_tail))
            .withColumn("day_rows", F.sum("late_rows").over(day)).where(F.col("hours_late").isNotNull()))
