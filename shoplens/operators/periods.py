"""Values beside their values an earlier day, in one pass.

A self-join of a table with itself moved by a day reads the source twice.
Here every row is emitted twice with ``explode`` -- once on its own day as
the current value and once on the later day as the previous value -- and a
single ``groupBy`` puts the two side by side. Keys present on either day get
a row, as with a full outer join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def beside_earlier(df: DataFrame, keys: Sequence[str], values: Sequence[str],
                   offset_days: int = 1, day: str = "day", prefix: str = "previous_") -> DataFrame:
    """Adds ``previous_<value>`` for each value: its value ``offset_days`` earlier.

    ``(day, *keys)`` must be unique in ``df``. Returns day, keys, values and
    the previous values; a side that is absent is null.
    """
    keys, values = list(keys), list(values)
    payload = [F.col(v) for v in values]
    now = F.struct(F.col(day).alias("_day"), F.lit(True).alias("_now"), *payload)
    later = F.struct(F.date_add(F.col(day), offset_days).alias("_day"), F.lit(False).alias("_now"), *payload)
    both = (df.select(*keys, F.explode(F.array(now, later)).alias("_e"))
            .select(*keys, "_e.*"))
    current = [F.max(F.when(F.col("_now"), F.col(v))).alias(v) for v in values]
    earlier = [F.max(F.when(~F.col("_now"), F.col(v))).alias(f"{prefix}{v}") for v in values]
    return (both.groupBy(F.col("_day").alias(day), *keys).agg(*current, *earlier))
