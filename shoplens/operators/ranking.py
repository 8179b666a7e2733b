"""Global positions without a single-partition window.

``dense_rank()`` over a window with no partition key runs in one task. Here
the distinct keys are range-partitioned and sorted across the cluster, each
sorted partition is numbered locally, and a table with one row per
partition supplies the offsets. The sorted keys are written once to the
checkpoint folder so that both passes see the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import cut_lineage


def dense_positions(df: DataFrame, key: str, position: str = "pos") -> DataFrame:
    """Adds the 1-based dense rank of ``key`` in ascending (byte) order."""
    tagged = cut_lineage(df.select(key).distinct().orderBy(key)
                         .select(key, F.spark_partition_id().alias("_pid"),
                                 F.monotonically_increasing_id().alias("_mid")), "sorted_keys")
    per_partition = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"),
                                                F.min("_mid").alias("_first"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_partition.select(
        "_pid", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    positions = tagged.join(F.broadcast(offsets), "_pid").select(
        key, (F.col("_before") + F.col("_mid") - F.col("_first") + 1).cast("int").alias(position))
    return df.join(positions, key)
