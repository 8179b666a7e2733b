"""Applying per-batch deltas to stored totals under three delivery contracts.

A batch (transaction id ``txid``) may be delivered more than once, and a
replay may carry different deltas. Per key, deliveries are taken in
``delivery_id`` order and form *runs* of consecutive deliveries with the
same txid:

* transactional: a delivery whose txid equals the key's last applied txid is
  skipped, so each run counts with its first delta;
* opaque: a replay replaces the earlier attempt, so each run counts with its
  last delta;
* additive: every delivery counts.

Finding runs needs each delivery's neighbours within its key. A plain window
over the key would send a hot key to one task, so the key's deliveries are
first cut into ranges of ``delivery_id`` (``bucket_width`` ids each): the
window runs per (key, range), and the neighbours across a range border come
from a small table of each range's first and last delivery.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.fields import MONEY

BUCKET_WIDTH = 1 << 16


def with_neighbours(df: DataFrame, keys: Sequence[str], order: str, value: str,
                    bucket_width: int = BUCKET_WIDTH) -> DataFrame:
    """Adds ``_prev`` and ``_next``: ``value`` of the previous and next row of the key.

    Rows are ordered by the integer column ``order`` (unique within a key).
    """
    keys = list(keys)
    rows = df.withColumn("_bucket", F.floor(F.col(order) / F.lit(bucket_width)))
    ends = rows.groupBy(*keys, "_bucket").agg(
        F.min_by(value, order).alias("_first_value"),
        F.max_by(value, order).alias("_last_value"))
    across = Window.partitionBy(*keys).orderBy("_bucket")
    borders = ends.select(*keys, "_bucket",
                          F.lag("_last_value").over(across).alias("_before_bucket"),
                          F.lead("_first_value").over(across).alias("_after_bucket"))
    within = Window.partitionBy(*keys, "_bucket").orderBy(order)
    joined = rows.join(borders, [*keys, "_bucket"])
    first = F.row_number().over(within) == 1
    last = F.row_number().over(within.orderBy(F.col(order).desc())) == 1
    return (joined
            .withColumn("_prev", F.when(first, F.col("_before_bucket"))
                        .otherwise(F.lag(value).over(within)))
            .withColumn("_next", F.when(last, F.col("_after_bucket"))
                        .otherwise(F.lead(value).over(within)))
            .drop("_bucket", "_before_bucket", "_after_bucket"))


def _runs(deltas: DataFrame, keys: Sequence[str], bucket_width: int) -> DataFrame:
    marked = with_neighbours(deltas, keys, "delivery_id", "txid", bucket_width)
    return marked.select(
        *keys, "delivery_id", "txid", "delta",
        (F.col("_prev").isNull() | (F.col("_prev") != F.col("txid"))).alias("_starts_run"),
        (F.col("_next").isNull() | (F.col("_next") != F.col("txid"))).alias("_ends_run"))


def merge_transactional(deltas: DataFrame, keys: Sequence[str] = ("day", "cell"),
                        bucket_width: int = BUCKET_WIDTH) -> DataFrame:
    """Final value per key when each batch counts once, first delivery winning."""
    runs = _runs(deltas, keys, bucket_width)
    return runs.groupBy(*keys).agg(
        F.sum(F.when(F.col("_starts_run"), F.col("delta")).otherwise(F.lit(0)))
        .cast(MONEY).alias("value"))


def merge_opaque(deltas: DataFrame, keys: Sequence[str] = ("day", "cell"),
                 bucket_width: int = BUCKET_WIDTH) -> DataFrame:
    """Final value per key when a replayed batch replaces its earlier attempt."""
    runs = _runs(deltas, keys, bucket_width)
    return runs.groupBy(*keys).agg(
        F.sum(F.when(F.col("_ends_run"), F.col("delta")).otherwise(F.lit(0)))
        .cast(MONEY).alias("value"))


def merge_additive(deltas: DataFrame, keys: Sequence[str] = ("day", "cell")) -> DataFrame:
    """Final value per key when every delivery counts, replays included."""
    return deltas.groupBy(*keys).agg(F.sum("delta").cast(MONEY).alias("value"))


def summarize_deliveries(deltas: DataFrame, keys: Sequence[str] = ("day", "cell"),
                         bucket_width: int = BUCKET_WIDTH) -> DataFrame:
    """What a batch of deliveries does to each key's stored row, whatever that row is.

    ``first_txid`` and ``first_delta`` are those of the first delivery, ``txid`` and
    ``last_delta`` those of the last; ``first_deltas`` and ``last_deltas`` are the
    sums over the runs of the runs' first and last deltas.
    """
    by = "delivery_id"
    return _runs(deltas, keys, bucket_width).groupBy(*keys).agg(
        F.min_by("txid", by).alias("first_txid"), F.min_by("delta", by).alias("first_delta"),
        F.max_by("txid", by).alias("txid"), F.max_by("delta", by).alias("last_delta"),
        F.sum(F.when(F.col("_starts_run"), F.col("delta"))).alias("first_deltas"),
        F.sum(F.when(F.col("_ends_run"), F.col("delta"))).alias("last_deltas"))


def apply_deliveries(stored: DataFrame, batch: DataFrame, keys: Sequence[str] = ("day", "cell")) -> DataFrame:
    """The new stored rows of the keys in a summarized batch.

    A stored row holds the key's last ``txid``, its ``transactional_value`` and
    ``opaque_value``, and ``opaque_previous``, the opaque value before that txid.
    If the batch begins with the stored txid, it goes on with that run: the run's
    first delta was counted before, and its last one replaces what it had added.
    """
    old = stored.select(*keys, F.col("txid").alias("_txid"), "transactional_value", "opaque_value", "opaque_previous")
    joined = batch.join(old, list(keys), "left")
    value = lambda name: F.coalesce(F.col(name), F.lit(0).cast(MONEY))
    goes_on = F.col("_txid").isNotNull() & (F.col("_txid") == F.col("first_txid"))
    counted = F.when(goes_on, F.col("first_delta")).otherwise(F.lit(0).cast(MONEY))
    opaque = F.when(goes_on, value("opaque_previous")).otherwise(value("opaque_value")) + F.col("last_deltas")
    return joined.select(
        *keys, "txid",
        (value("transactional_value") + F.col("first_deltas") - counted).cast(MONEY).alias("transactional_value"),
        opaque.cast(MONEY).alias("opaque_value"),
        (opaque - F.col("last_delta")).cast(MONEY).alias("opaque_previous"))
