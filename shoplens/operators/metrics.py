"""Metric cells: the (day, cell, value) form in which the province and
page-view jobs store their counters (``amt_<p>``, ``orderNum_<p>``,
``pv_count``), and the wide per-day map of those cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.fields import MONEY, parse_amount
from shoplens.functions.timefmt import day_text

PV_CELL = "pv_count"


def cell_name(metric: str, member=None) -> F.Column:
    """``<metric>_<member>``, or just the metric when there is no member."""
    if member is None:
        return F.lit(metric)
    return F.concat(F.lit(f"{metric}_"), member)


def tag_order_cells(orders: DataFrame) -> DataFrame:
    """Two contributions per accepted order: its amount to ``amt_<p>``, 1 to ``orderNum_<p>``."""
    cells = F.array(
        F.struct(cell_name("amt", F.col("province_id")).alias("cell"),
                 F.col("amount").cast(MONEY).alias("value")),
        F.struct(cell_name("orderNum", F.col("province_id")).alias("cell"),
                 F.lit(1).cast(MONEY).alias("value")))
    return orders.select("day", F.inline(cells))


def tag_view_cells(exact_views: DataFrame) -> DataFrame:
    """One ``pv_count`` contribution of 1 per page view."""
    return exact_views.select("day", cell_name(PV_CELL).alias("cell"),
                              F.lit(1).cast(MONEY).alias("value"))


def union_metrics(province_totals: DataFrame, page_views: DataFrame) -> DataFrame:
    """Daily sales, order counts and page views as one long (day, metric, value) table."""
    sales = province_totals.select("day", F.inline(F.array(
        F.struct(cell_name("amt", F.col("province_id")).alias("metric"),
                 F.col("amount").cast(MONEY).alias("value")),
        F.struct(cell_name("orderNum", F.col("province_id")).alias("metric"),
                 F.col("order_count").cast(MONEY).alias("value")))))
    views = page_views.select("day", cell_name(PV_CELL).alias("metric"),
                              F.col("pv").cast(MONEY).alias("value"))
    return sales.unionByName(views)


def audit_metrics(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Stored metric cells beside recomputed ones, with what is wrong with each.

    ``stored`` has row_key, qualifier and value (text) of cells, ``recomputed`` day,
    metric and value. A stored text that is not a number counts as no cell. status:
    ``match``, ``differs``, ``not_stored`` or ``not_in_topics``. One full outer
    join of two tables with a row for each cell.
    """
    left = (stored.select("row_key", F.col("qualifier").alias("metric"), parse_amount(F.col("value")).alias("stored_value"))
            .where(F.col("stored_value").isNotNull()))
    right = recomputed.select(day_text(F.col("day")).alias("row_key"), "metric", F.col("value").alias("recomputed_value"))
    status = (F.when(F.col("stored_value").isNull(), "not_stored").when(F.col("recomputed_value").isNull(), "not_in_topics")
              .when(F.col("stored_value") == F.col("recomputed_value"), "match").otherwise("differs"))
    return left.join(right, ["row_key", "metric"], "full").select(
        "row_key", "metric", "stored_value", "recomputed_value", status.alias("status"))


def repeat_impact(orders: DataFrame, exact_views: DataFrame, views: DataFrame) -> DataFrame:
    """Each day's sales, orders, page_views and uv, with and without repeated lines.

    The inputs are parsed rows, one for each distinct line, with ``copies``: how often
    the line arrived. Columns: day, metric, reported (every copy counts) and
    without_repeats (each line counts once).
    """
    copies, money = F.col("copies"), lambda c: F.coalesce(c, F.lit(0)).cast(MONEY)

    def rows(totals: DataFrame, **metrics: tuple[Column, Column]) -> DataFrame:
        return totals.select("day", F.inline(F.array(*[
            F.struct(F.lit(name).alias("metric"), money(every).alias("reported"), money(once).alias("without_repeats"))
            for name, (every, once) in metrics.items()])))

    counts = F.sum(copies).alias("every"), F.count(F.lit(1)).alias("once")
    count = F.col("every"), F.col("once")
    sales = orders.groupBy("day").agg(*counts, F.sum(F.col("amount") * copies).alias("amount"), F.sum("amount").alias("amount_once"))
    visits = views.groupBy("day", "session_id").agg(*counts).groupBy("day").agg(
        F.count_if(F.col("every") >= 2).alias("every"), F.count_if(F.col("once") >= 2).alias("once"))
    return (rows(sales, sales=(F.col("amount"), F.col("amount_once")), orders=count)
            .unionByName(rows(exact_views.groupBy("day").agg(*counts), page_views=count))
            .unionByName(rows(visits, uv=count)))
