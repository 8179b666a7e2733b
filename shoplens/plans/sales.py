"""Sales jobs over the stored order topic.

Each job takes a session and the folder holding the stored tables and
returns a DataFrame; nothing is collected. Beside each job is a DuckDB
statement of the same result, used by the tests as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import orders as order_ops
from shoplens.operators import sales as sales_ops
from shoplens.plans.common_sql import ORDER_TYPED_CTE, with_ctes
from shoplens.session import run_folder
from shoplens.sources import tables

DASHBOARD_AREAS = ("1", "2", "3", "4", "5")


def area_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rows as the area jobs read them (bad amounts count as 0.00)."""
    return order_ops.parse_area_orders(tables.order_log(spark, data_dir))


def province_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted order rows of strict parsing, as the province jobs read them."""
    return order_ops.province_orders(tables.order_log(spark, data_dir))


def area_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales per area code."""
    return sales_ops.area_daily_sales(area_orders(spark, data_dir))


def province_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales and order rows per province code."""
    return sales_ops.province_daily_totals(province_orders(spark, data_dir))


# --- parsing -----------------------------------------------------------------

def parse_area_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines as the area job reads them; a bad amount is 0.00."""
    return area_orders(spark, data_dir).drop("ts")


PARSE_AREA_ORDERS_SQL = with_ctes(ORDER_TYPED_CTE) + """
SELECT msg_id, order_id, amount, day, area_id FROM area_orders"""


def parse_province_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line as an accepted province row or a rejected one with a reason."""
    return order_ops.parse_orders(tables.order_log(spark, data_dir)).drop("ts")


PARSE_PROVINCE_ORDERS_SQL = with_ctes(ORDER_TYPED_CTE) + """
SELECT msg_id,
       CASE WHEN reason IS NULL THEN order_id END AS order_id,
       CASE WHEN reason IS NULL THEN amount END AS amount,
       CASE WHEN reason IS NULL THEN day END AS day,
       CASE WHEN reason IS NULL THEN code END AS province_id,
       reason AS reject_reason
FROM (SELECT *, CASE WHEN line IS NULL THEN 'null_line'
                     WHEN n_fields < 4 THEN 'too_few_fields'
                     WHEN day IS NULL THEN 'bad_time'
                     WHEN amount IS NULL THEN 'bad_amount' END AS reason
      FROM order_typed)"""


def order_line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected order rows, written to a quarantine table and read back."""
    rejects = order_ops.order_rejects(tables.order_log(spark, data_dir))
    target = run_folder(spark, "order_quarantine")
    rejects.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


ORDER_LINE_VALIDATION_SQL = with_ctes(ORDER_TYPED_CTE) + """
SELECT msg_id, topic_partition, msg_offset, line, reason AS reject_reason
FROM (SELECT *, CASE WHEN line IS NULL THEN 'null_line'
                     WHEN n_fields < 4 THEN 'too_few_fields'
                     WHEN day IS NULL THEN 'bad_time'
                     WHEN amount IS NULL THEN 'bad_amount' END AS reason
      FROM order_typed)
WHERE reason IS NOT NULL"""


def normalize_order_dates_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict and calendar-rolled day of every order's time text."""
    return order_ops.normalize_order_dates(tables.order_log(spark, data_dir))


NORMALIZE_ORDER_DATES_LENIENT_SQL = with_ctes(ORDER_TYPED_CTE) + r"""
SELECT msg_id, time_text,
       CASE WHEN regexp_matches(time_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(substr(time_text, 1, 10) AS DATE) END AS strict_day,
       CASE WHEN regexp_matches(time_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(make_date(CAST(substr(time_text, 1, 4) AS INTEGER), 1, 1)
                      + to_months(CAST(substr(time_text, 6, 2) AS INTEGER) - 1)
                      + to_days(CAST(substr(time_text, 9, 2) AS INTEGER) - 1) AS DATE) END AS lenient_day
FROM order_typed
WHERE line IS NOT NULL AND n_fields >= 3"""


# --- aggregates ----------------------------------------------------------------

def area_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact sales by event day and area code."""
    return area_totals(spark, data_dir)


AREA_DAILY_SALES_SQL = with_ctes(ORDER_TYPED_CTE) + """
SELECT day, area_id, amount FROM area_totals"""


def province_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and order rows by event day and province code, one pass."""
    return province_totals(spark, data_dir)


PROVINCE_DAILY_SALES_SQL = with_ctes(ORDER_TYPED_CTE) + """
SELECT day, province_id, amount, order_count FROM province_totals"""


def running_area_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order with its area's sales so far that day."""
    rows = order_ops.timed_area_orders(tables.order_log(spark, data_dir))
    return sales_ops.running_area_sales(rows)


RUNNING_AREA_SALES_SQL = with_ctes(ORDER_TYPED_CTE) + """
SELECT msg_id, day, area_id, ts, amount,
       CAST(SUM(amount) OVER (PARTITION BY day, area_id ORDER BY ts, msg_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2))
         AS running_amount
FROM area_orders WHERE ts IS NOT NULL"""


def top_provinces_by_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five province codes with the largest sales, per day."""
    return sales_ops.top_by_sales(province_totals(spark, data_dir), k=5)


TOP_PROVINCES_BY_SALES_SQL = with_ctes(ORDER_TYPED_CTE) + """
SELECT day, rank, province_id, amount FROM (
  SELECT day, province_id, amount,
         CAST(row_number() OVER (PARTITION BY day ORDER BY amount DESC, province_id) AS INTEGER) AS rank
  FROM province_totals) WHERE rank <= 5"""


def top_provinces_by_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five province codes with the most order rows, per day."""
    return sales_ops.top_by_orders(province_totals(spark, data_dir), k=5)


TOP_PROVINCES_BY_ORDERS_SQL = with_ctes(ORDER_TYPED_CTE) + """
SELECT day, rank, province_id, order_count FROM (
  SELECT day, province_id, order_count,
         CAST(row_number() OVER (PARTITION BY day ORDER BY order_count DESC, province_id) AS INTEGER) AS rank
  FROM province_totals) WHERE rank <= 5"""


def top_sales_with_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five sellers per day, counts shown only inside the day's top five by count."""
    return sales_ops.top_sales_with_counts(province_totals(spark, data_dir), k=5,
                                           count_scope="top_k")


TOP_SALES_WITH_COUNTS_SQL = with_ctes(ORDER_TYPED_CTE) + """
SELECT day, rank, province_id, amount,
       CASE WHEN count_rank <= 5 THEN order_count END AS order_count
FROM (
  SELECT day, province_id, amount, order_count,
         CAST(row_number() OVER (PARTITION BY day ORDER BY amount DESC, province_id) AS INTEGER) AS rank,
         row_number() OVER (PARTITION BY day ORDER BY order_count DESC, province_id) AS count_rank
  FROM province_totals) WHERE rank <= 5"""


def compare_area_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area's daily sales beside the previous day's."""
    return sales_ops.compare_sales(area_totals(spark, data_dir), offset_days=1)


COMPARE_AREA_SALES_SQL = with_ctes(ORDER_TYPED_CTE) + """
SELECT COALESCE(c.day, p.day + 1) AS day, COALESCE(c.area_id, p.area_id) AS area_id,
       c.amount, p.amount AS previous_amount
FROM area_totals c FULL OUTER JOIN area_totals p
  ON c.day = p.day + 1 AND c.area_id = p.area_id"""


def pivot_area_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per day with the five dashboard areas' sales as columns."""
    totals = area_totals(spark, data_dir)
    members = tables.area_dim(spark, data_dir).select("area_id", F.lit(True).alias("_member"))
    flagged = totals.join(members, "area_id", "left").withColumn(
        "area_id", F.when(F.col("_member"), F.col("area_id")))
    return sales_ops.pivot_by_code(flagged, DASHBOARD_AREAS)


PIVOT_AREA_SALES_SQL = with_ctes(ORDER_TYPED_CTE) + """
SELECT day,
  CAST(SUM(CASE WHEN area_id = '1' AND known THEN amount END) AS DECIMAL(18,2)) AS area_1,
  CAST(SUM(CASE WHEN area_id = '2' AND known THEN amount END) AS DECIMAL(18,2)) AS area_2,
  CAST(SUM(CASE WHEN area_id = '3' AND known THEN amount END) AS DECIMAL(18,2)) AS area_3,
  CAST(SUM(CASE WHEN area_id = '4' AND known THEN amount END) AS DECIMAL(18,2)) AS area_4,
  CAST(SUM(CASE WHEN area_id = '5' AND known THEN amount END) AS DECIMAL(18,2)) AS area_5
FROM (SELECT t.*, t.area_id IN (SELECT area_id FROM area_dim) AS known FROM area_totals t)
GROUP BY day"""


def shift_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily area totals with the comparison days a day and a month earlier."""
    return sales_ops.shift_period(area_totals(spark, data_dir), days=-1, months=-1)


SHIFT_PERIOD_SQL = with_ctes(ORDER_TYPED_CTE) + """
SELECT day, area_id, amount, CAST(day - INTERVAL 1 DAY AS DATE) AS prev_day,
       CAST(day - INTERVAL 1 MONTH AS DATE) AS prev_month_day
FROM area_totals"""


def province_sales_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily province totals with province names; unknown codes keep a null name."""
    named = sales_ops.attach_names(province_totals(spark, data_dir),
                                   tables.province_dim(spark, data_dir),
                                   "province_id", "province_name")
    return named.select("day", "province_id", "province_name", "amount", "order_count")


PROVINCE_SALES_NAMED_SQL = with_ctes(ORDER_TYPED_CTE) + """
SELECT t.day, t.province_id, d.province_name, t.amount, t.order_count
FROM province_totals t LEFT JOIN province_dim d ON t.province_id = d.province_id"""


def format_province_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province totals for display: whole-unit sales (half to even), grouped counts."""
    return sales_ops.format_metrics(province_totals(spark, data_dir))


FORMAT_PROVINCE_METRICS_SQL = with_ctes(ORDER_TYPED_CTE) + """
SELECT day, province_id, CAST(round_even(amount, 0) AS DECIMAL(18,0)) AS amount_whole,
       format('{:,}', order_count) AS order_count_text
FROM province_totals"""


def area_sales_from_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales by area with order codes read as provinces, beside the same codes read as areas."""
    fields = order_ops.order_fields(tables.order_log(spark, data_dir))
    kept = F.col("line").isNotNull() & (F.col("n_fields") >= 4) & F.col("day").isNotNull()
    totals = fields.where(kept).groupBy("day", "code").agg(F.sum("amount").alias("amount"))
    return sales_ops.both_readings(totals, tables.province_dim(spark, data_dir))


AREA_SALES_FROM_PROVINCES_SQL = with_ctes(ORDER_TYPED_CTE) + """
SELECT COALESCE(p.day, a.day) AS day, COALESCE(p.area_id, a.area_id) AS area_id,
       p.amount AS province_amount, a.amount AS area_amount,
       CAST(COALESCE(p.amount, 0) - COALESCE(a.amount, 0) AS DECIMAL(18,2)) AS difference
FROM (SELECT o.day, d.area_id, CAST(SUM(o.amount) AS DECIMAL(18,2)) AS amount
      FROM province_orders o JOIN province_dim d ON o.province_id = d.province_id
      GROUP BY o.day, d.area_id) p
FULL JOIN area_totals a ON p.day = a.day AND p.area_id = a.area_id"""
