"""Sales aggregates, running totals, rankings and comparisons.

Inputs are typed order rows (see :mod:`shoplens.operators.orders`). Every
aggregate groups on typed keys with a partial (map-side) aggregation first,
so a hot area or province is combined inside each task before the shuffle.
Rankings and comparisons work on the daily totals, whose size is bounded by
days x codes rather than by the number of orders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.fields import MONEY
from shoplens.functions.timefmt import minute_of
from shoplens.operators.periods import beside_earlier

WHOLE = "decimal(18,0)"


def money_sum(column: str = "amount") -> Column:
    """Exact decimal sum, returned as ``decimal(18,2)``."""
    return F.sum(column).cast(MONEY)


def area_daily_sales(orders: DataFrame) -> DataFrame:
    """Sum of amount by event day and area code: day, area_id, amount."""
    return orders.groupBy("day", "area_id").agg(money_sum().alias("amount"))


def province_daily_totals(orders: DataFrame) -> DataFrame:
    """Sales and order rows by day and province code, in one pass.

    Columns: day, province_id, amount, order_count. Copies of a line count
    each time they were delivered.
    """
    return (orders.groupBy("day", "province_id")
            .agg(money_sum().alias("amount"), F.count(F.lit(1)).alias("order_count")))


def running_area_sales(orders: DataFrame, chunk: str = "minute") -> DataFrame:
    """Each order with its area's total so far that day (by ts, then msg_id).

    A plain window over (day, area) would send a hot area's whole day to one
    task. Instead the day is cut into time chunks (minutes by default): the
    totals of earlier chunks come from a small aggregated table, and the
    window only runs inside a chunk. Both levels order by (ts, msg_id), so the
    result equals the plain running sum.
    """
    if chunk not in ("minute", "hour"):
        raise ValueError("chunk must be 'minute' or 'hour'")
    chunk_of = minute_of(F.col("ts")) if chunk == "minute" else F.hour("ts")
    rows = orders.withColumn("_chunk", chunk_of)
    chunk_totals = rows.groupBy("day", "area_id", "_chunk").agg(F.sum("amount").alias("_chunk_amount"))
    earlier = (Window.partitionBy("day", "area_id").orderBy("_chunk")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = chunk_totals.select(
        "day", "area_id", "_chunk",
        F.coalesce(F.sum("_chunk_amount").over(earlier), F.lit(0)).alias("_before"))
    within = (Window.partitionBy("day", "area_id", "_chunk").orderBy("ts", "msg_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.join(offsets, ["day", "area_id", "_chunk"])
            .select("msg_id", "day", "area_id", "ts", "amount",
                    (F.col("_before") + F.sum("amount").over(within)).cast(MONEY)
                    .alias("running_amount")))


def _top(totals: DataFrame, metric: str, k: int, per: Sequence[str], key: str) -> DataFrame:
    order = Window.partitionBy(*per).orderBy(F.col(metric).desc(), F.col(key).asc())
    return (totals.withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= k))


def top_by_sales(totals: DataFrame, k: int = 5, per: Sequence[str] = ("day",),
                 key: str = "province_id") -> DataFrame:
    """The k largest sums per day (ties by code ascending): day, rank, code, amount."""
    return _top(totals, "amount", k, per, key).select(*per, "rank", key, "amount")


def top_by_orders(totals: DataFrame, k: int = 5, per: Sequence[str] = ("day",),
                  key: str = "province_id") -> DataFrame:
    """The k largest order counts per day: day, rank, code, order_count."""
    return _top(totals, "order_count", k, per, key).select(*per, "rank", key, "order_count")


def top_sales_with_counts(totals: DataFrame, k: int = 5, count_scope: str = "top_k",
                          key: str = "province_id") -> DataFrame:
    """Top k sellers by sales with their order counts.

    ``count_scope='top_k'`` shows a count only when the province is also in
    the day's separate top k by count (the dashboard's behaviour: other
    counts are null); ``'all'`` always shows the count. Both rankings come
    from one pass over the totals.
    """
    by_sales = Window.partitionBy("day").orderBy(F.col("amount").desc(), F.col(key).asc())
    by_count = Window.partitionBy("day").orderBy(F.col("order_count").desc(), F.col(key).asc())
    ranked = (totals.withColumn("rank", F.row_number().over(by_sales).cast("int"))
              .withColumn("_count_rank", F.row_number().over(by_count)))
    if count_scope == "top_k":
        count = F.when(F.col("_count_rank") <= k, F.col("order_count"))
    elif count_scope == "all":
        count = F.col("order_count")
    else:
        raise ValueError("count_scope must be 'top_k' or 'all'")
    return (ranked.where(F.col("rank") <= k)
            .select("day", "rank", key, "amount", count.cast("bigint").alias("order_count")))


def compare_sales(totals: DataFrame, offset_days: int = 1, key: str = "area_id",
                  value: str = "amount") -> DataFrame:
    """Each code's total beside its total ``offset_days`` earlier.

    A day missing on either side still gives a row (full outer semantics).
    Not a ``lag``: days can be missing. Built in one pass over the totals
    (:func:`shoplens.operators.periods.beside_earlier`), not a self-join.
    """
    return beside_earlier(totals.select("day", key, value), [key], [value], offset_days).select(
        "day", key, value, f"previous_{value}")


def shift_period(totals: DataFrame, days: int = -1, months: int = -1) -> DataFrame:
    """Adds the comparison days: ``prev_day`` and ``prev_month_day``.

    Month steps clamp to the month's last day (2026-03-31 minus a month is
    2026-02-28).
    """
    return totals.select("*", F.date_add("day", days).alias("prev_day"),
                         F.add_months("day", months).alias("prev_month_day"))


def attach_names(totals: DataFrame, dimension: DataFrame, key: str, name: str) -> DataFrame:
    """Adds a dimension's name by exact key; unknown codes keep a null name.

    The dimension is a small table; Spark's size estimate decides whether it
    is broadcast, so a larger one falls back to a shuffle join.
    """
    return totals.join(dimension.select(key, name), key, "left")


def whole_units(amount: Column) -> Column:
    """Amount rounded half to even to whole units (2.50 gives 2, 3.50 gives 4)."""
    return F.bround(amount, 0).cast(WHOLE)


def grouped_count(count: Column) -> Column:
    """A count with a comma every three digits (12345 gives 12,345)."""
    return F.format_number(count, 0)


def format_metrics(totals: DataFrame) -> DataFrame:
    """Display form of province totals: amount_whole and order_count_text."""
    return totals.select("day", "province_id",
                         whole_units(F.col("amount")).alias("amount_whole"),
                         grouped_count(F.col("order_count")).alias("order_count_text"))


def pivot_by_code(totals: DataFrame, codes: Sequence[str], key: str = "area_id",
                  value: str = "amount", prefix: str = "area_") -> DataFrame:
    """One row per day with one column per listed code; null when it has none.

    Days with totals only for other codes still get a row. Built as one
    conditional aggregation over the daily totals.
    """
    columns = [F.sum(F.when(F.col(key) == F.lit(code), F.col(value))).cast(MONEY)
               .alias(f"{prefix}{code}") for code in codes]
    return totals.groupBy("day").agg(*columns)


def both_readings(totals: DataFrame, province_dim: DataFrame) -> DataFrame:
    """Area totals from codes read as provinces and as areas, with their difference.

    ``totals`` has one row per day and code, its amount null where no order had
    a valid one: such a code adds 0 as an area and nothing as a province.
    """
    home = province_dim.select(F.col("province_id").alias("code"), F.col("area_id").alias("home"))
    nothing = F.lit(None).cast(MONEY)
    as_area = F.struct(F.col("code").alias("area_id"), nothing.alias("province"),
                       F.coalesce(F.col("amount"), F.lit(0)).cast(MONEY).alias("area"))
    as_province = F.struct(F.col("home").alias("area_id"), F.col("amount").cast(MONEY).alias("province"),
                           nothing.alias("area"))
    belongs = F.col("home").isNotNull() & F.col("amount").isNotNull()
    read = F.explode(F.when(belongs, F.array(as_area, as_province)).otherwise(F.array(as_area))).alias("r")
    summed = (totals.join(home, "code", "left").select("day", read).groupBy("day", "r.area_id")
              .agg(F.sum("r.province").cast(MONEY).alias("province_amount"), F.sum("r.area").cast(MONEY).alias("area_amount")))
    zero = lambda name: F.coalesce(F.col(name), F.lit(0))
    return summed.withColumn("difference", (zero("province_amount") - zero("area_amount")).cast(MONEY))
