"""Dashboard reports for every day at once.

The three dashboards of the shop (area sales, province leaderboard and
visits) become DataFrames covering every day; a caller picks one day with a
filter on ``day``, which Catalyst pushes down. All inputs are daily
aggregates, so the joins here move days x members rows, not orders or views.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.fields import MONEY, parse_day
from shoplens.operators import arrivals, dims, metrics
from shoplens.operators.periods import beside_earlier
from shoplens.operators import orders as order_ops
from shoplens.operators import sales as sales_ops
from shoplens.operators import traffic as traffic_ops
from shoplens.operators import views as view_ops
from shoplens.plans.common_sql import ORDER_TYPED_CTE, VIEW_TYPED_CTE, with_ctes
from shoplens.sources import tables


def area_report(spark: SparkSession, data_dir: str, offset_days: int = 1) -> DataFrame:
    """Whole-unit sales of every area of the dimension, today and ``offset_days`` before.

    One row per day with any kept order and per area of the dimension, in
    display order; a missing total stays null (no zero fill).
    """
    totals = sales_ops.area_daily_sales(order_ops.parse_area_orders(tables.order_log(spark, data_dir)))
    return area_rows(totals, tables.area_dim(spark, data_dir), offset_days)


def area_rows(totals: DataFrame, area_dim: DataFrame, offset_days: int = 1) -> DataFrame:
    """Dashboard rows of every area of ``area_dim`` for every day of ``totals``."""
    both = beside_earlier(totals.select("day", "area_id", "amount", F.lit(True).alias("sold")),
                          ["area_id"], ["amount", "sold"], offset_days)
    # One row per day with a map of the dimension's areas: orders are read once for days and totals.
    known = area_dim.select(F.col("area_id").alias("_known")).distinct()
    amounts = F.struct("area_id", F.struct("amount", "previous_amount"))
    days = (both.join(known, F.col("area_id") == F.col("_known"), "left").groupBy("day")
            .agg(F.map_from_entries(F.collect_list(F.when(F.col("_known").isNotNull(), amounts))).alias("areas"),
                 F.max("sold").alias("sold")).where("sold"))
    area = F.try_element_at("areas", "area_id")
    return (dims.with_every_member(days, area_dim, ["area_id", "area_name", "display_order"])
            .select("day", "display_order", "area_id", "area_name",
                    sales_ops.whole_units(area["amount"]).alias("amount"),
                    sales_ops.whole_units(area["previous_amount"]).alias("previous_amount")))


AREA_REPORT_SQL = with_ctes(ORDER_TYPED_CTE) + """
SELECT d.day, a.display_order, a.area_id, a.area_name,
       CAST(round_even(c.amount, 0) AS DECIMAL(18,0)) AS amount,
       CAST(round_even(p.amount, 0) AS DECIMAL(18,0)) AS previous_amount
FROM (SELECT DISTINCT day FROM area_totals) d
CROSS JOIN area_dim a
LEFT JOIN area_totals c ON c.day = d.day AND c.area_id = a.area_id
LEFT JOIN area_totals p ON p.day + 1 = d.day AND p.area_id = a.area_id"""


def leaderboard_report(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k best-selling provinces of the dimension per day, with name and order count."""
    totals = sales_ops.province_daily_totals(order_ops.province_orders(tables.order_log(spark, data_dir)))
    named = totals.join(tables.province_dim(spark, data_dir).select("province_id", "province_name"),
                        "province_id", "inner")
    order = Window.partitionBy("day").orderBy(F.col("amount").desc(), F.col("province_id").asc())
    return (named.withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= k)
            .select("day", "rank", "province_id", "province_name",
                    sales_ops.whole_units(F.col("amount")).alias("amount"), "order_count"))


LEADERBOARD_REPORT_SQL = with_ctes(ORDER_TYPED_CTE) + """
SELECT day, rank, province_id, province_name, CAST(round_even(amount, 0) AS DECIMAL(18,0)) AS amount,
       order_count
FROM (SELECT t.*, d.province_name,
             CAST(row_number() OVER (PARTITION BY t.day ORDER BY t.amount DESC, t.province_id) AS INTEGER) AS rank
      FROM province_totals t JOIN province_dim d ON t.province_id = d.province_id)
WHERE rank <= 5"""


def traffic_report(spark: SparkSession, data_dir: str, offset_days: int = 1) -> DataFrame:
    """The visits dashboard for every day with a non-bounce visit.

    Columns: day; uv (the day's non-bounce sessions); series and
    previous_series (the day's and the earlier day's cumulative curves as
    JSON arrays of ``{name, x, y}``; null when that day has none); hourly (24
    counts in hour order); latest_time_title, latest_x and latest_uv (the
    newest curve point).
    """
    views = view_ops.parse_views(tables.view_log(spark, data_dir))
    points = traffic_ops.curve_points(traffic_ops.qualified_sessions(views))
    per_day = beside_earlier(traffic_ops.day_summary(points), [], ["series", "latest", "hourly"],
                             offset_days)
    return (per_day.where(F.col("series").isNotNull())
            .select("day", F.col("latest.uv").alias("uv"), "series", "previous_series", "hourly",
                    F.col("latest.time_title").alias("latest_time_title"),
                    F.col("latest.x").alias("latest_x"), F.col("latest.uv").alias("latest_uv")))


def daily_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: sales, order rows, page views, sessions and non-bounce visits.

    Sales and order rows use strict order parsing (the province jobs' rows);
    page views count exact three-field lines; sessions and uv come from the
    visit jobs' rows. Days missing from one side show nulls there.
    """
    orders = order_ops.province_orders(tables.order_log(spark, data_dir))
    sales = orders.groupBy("day").agg(F.sum("amount").cast(MONEY).alias("sales"),
                                      F.count(F.lit(1)).alias("order_rows"))
    return (sales.join(view_metrics(tables.view_log(spark, data_dir)), "day", "full")
            .select("day", "sales", "order_rows", "page_views", "sessions", "uv"))


def view_metrics(log: DataFrame, min_views: int = 2) -> DataFrame:
    """Page views, sessions and non-bounce sessions per day from one parse of the topic.

    Page views count exact three-field lines with a real date; sessions and
    uv use the visit jobs' rows (three or more fields, a real date-time). A
    row can count for one or both, always on the same day.
    """
    rows = view_ops.view_fields(log)
    exact_day = F.when(F.col("n_fields") == 3, parse_day(F.col("time_text")))
    visit = (F.col("n_fields") >= 3) & F.col("ts").isNotNull()
    tagged = (rows.select("session_id", exact_day.alias("_exact_day"), visit.alias("_visit"),
                          F.to_date("ts").alias("_visit_day"))
              .where(F.col("_exact_day").isNotNull() | F.col("_visit")))
    per_session = tagged.groupBy(F.coalesce("_visit_day", "_exact_day").alias("day"), "session_id").agg(
        F.count_if(F.col("_exact_day").isNotNull()).alias("_pv"), F.count_if("_visit").alias("_views"))
    return per_session.groupBy("day").agg(
        F.sum("_pv").cast("bigint").alias("page_views"),
        F.count_if(F.col("_views") > 0).alias("sessions"),
        F.count_if(F.col("_views") >= min_views).alias("uv"))


def approx_order_amount_median(spark: SparkSession, data_dir: str,
                               accuracy: int = 10_000) -> DataFrame:
    """Estimated median order amount per day and province code.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so it
    aggregates map-side like a sum; with ``accuracy`` 10,000 the returned
    amount's rank is within n/10,000 of the true median's.
    """
    orders = order_ops.province_orders(tables.order_log(spark, data_dir))
    return orders.groupBy("day", "province_id").agg(
        F.percentile_approx("amount", 0.5, accuracy).cast(MONEY).alias("median_estimate"))


# Every amount of each group with its ascending rank; the estimate must be one
# of the group's amounts with rank within 1% of n (at least 1) of ceil(n/2).
ORDER_AMOUNT_RANKS_SQL = with_ctes(ORDER_TYPED_CTE) + """
SELECT day, province_id, amount,
       row_number() OVER (PARTITION BY day, province_id ORDER BY amount) AS rank,
       COUNT(*) OVER (PARTITION BY day, province_id) AS n
FROM province_orders"""


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """For both topics, how long after each day's end its messages still arrived."""
    return reduce(DataFrame.unionByName, [
        arrivals.lateness_profile(tables.read_table(spark, data_dir, topic)).withColumn("topic", F.lit(topic))
        for topic in ("order_log", "view_log")]).select(
            "topic", "day", "hours_late", "late_rows", "lost_rows", "day_rows")


# Local days end at 16:00 UTC.
LATE_ARRIVAL_PROFILE_SQL = """
WITH lines AS (
  SELECT 'order_log' AS topic, line, received_at FROM order_log
  UNION ALL SELECT 'view_log', line, received_at FROM view_log
),
days AS (
  SELECT topic, received_at, CASE WHEN regexp_matches(t, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(t, 1, 10) AS DATE) END AS day
  FROM (SELECT *, string_split(regexp_replace(line, '\\t+$', ''), chr(9))[3] AS t FROM lines)
),
late AS (
  SELECT topic, day, floor((epoch_us(received_at) - epoch_us(day + INTERVAL 16 HOUR)) / 3600000000) AS hours FROM days WHERE day IS NOT NULL
)
SELECT topic, day, CAST(hours AS INTEGER) AS hours_late, count(*) AS late_rows,
       CAST(sum(count(*)) OVER (PARTITION BY topic, day ORDER BY hours DESC) AS BIGINT) AS lost_rows,
       (SELECT count(*) FROM late a WHERE a.topic = late.topic AND a.day = late.day) AS day_rows
FROM late WHERE hours >= 0 GROUP BY topic, day, hours"""



def repeated_message_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every day, the reported metrics beside those without repeated lines.

    Lines are counted before they are parsed, so each is parsed once however often it came.
    """
    counted = lambda topic: (tables.read_table(spark, data_dir, topic).groupBy("line")
                             .agg(F.count(F.lit(1)).alias("copies")))
    views = view_ops.view_fields(counted("view_log")).withColumn("exact_day", parse_day(F.col("time_text")))
    return metrics.repeat_impact(
        order_ops.order_fields(counted("order_log")).where(order_ops.reject_reason().isNull()),
        views.where((F.col("n_fields") == view_ops.VIEW_FIELDS) & F.col("exact_day").isNotNull())
        .withColumnRenamed("exact_day", "day"),
        views.where((F.col("n_fields") >= view_ops.VIEW_FIELDS) & F.col("ts").isNotNull())
        .withColumn("day", F.to_date("ts")))


REPEATED_MESSAGE_IMPACT_SQL = with_ctes(ORDER_TYPED_CTE, VIEW_TYPED_CTE) + """,
order_lines AS (
  SELECT day, amount, row_number() OVER (PARTITION BY line) AS n FROM order_typed
  WHERE n_fields >= 4 AND day IS NOT NULL AND amount IS NOT NULL
),
view_lines AS (SELECT *, row_number() OVER (PARTITION BY line) AS n FROM view_typed WHERE n_fields >= 3),
sessions AS (
  SELECT CAST(ts AS DATE) AS day, count(*) AS every, count(*) FILTER (n = 1) AS once
  FROM view_lines WHERE ts IS NOT NULL GROUP BY 1, session_id
),
metrics AS (
  SELECT day, 'sales' AS metric, sum(amount) AS reported, sum(amount) FILTER (n = 1) AS without_repeats FROM order_lines GROUP BY day
  UNION ALL SELECT day, 'orders', count(*), count(*) FILTER (n = 1) FROM order_lines GROUP BY day
  UNION ALL SELECT exact_day, 'page_views', count(*), count(*) FILTER (n = 1) FROM view_lines
            WHERE n_fields = 3 AND exact_day IS NOT NULL GROUP BY exact_day
  UNION ALL SELECT day, 'uv', count(*) FILTER (every >= 2), count(*) FILTER (once >= 2) FROM sessions GROUP BY day
)
SELECT day, metric, CAST(reported AS DECIMAL(18,2)) AS reported, CAST(without_repeats AS DECIMAL(18,2)) AS without_repeats
FROM metrics"""
