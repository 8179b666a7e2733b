"""Jobs on the keyed result store, rebuilt from its write log.

Jobs that change the store write it as a Parquet table partitioned by
``table_name`` (or by ``day`` for the visit curve) under the session's
checkpoint folder, change only the partitions concerned, and return what the
table then holds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.timefmt import day_text, minute_key
from shoplens.operators import cellstore
from shoplens.operators import deltas as delta_ops
from shoplens.operators import metrics as metric_ops
from shoplens.operators import orders as order_ops
from shoplens.operators import sales as sales_ops
from shoplens.operators import traffic as traffic_ops
from shoplens.operators import views as view_ops
from shoplens.plans import lookups
from shoplens.plans.common_sql import CELL_STORE_CTE, ORDER_TYPED_CTE, VIEW_TYPED_CTE, with_ctes
from shoplens.session import cut_lineage, run_folder
from shoplens.sources import keyed_table, tables

STORE_SCHEMA = ("row_key string, family string, qualifier string, value string, "
                "written_at timestamp, put_id bigint, table_name string")
RESULT_SCHEMA = "row_key string, qualifier string, value string, table_name string"
CURVE_SCHEMA = "row_key string, time_title string, x double, uv bigint, day date"

VISITS_TABLE = "uv_table"
AREA_TABLE = "area_order"
STATE_TABLE = "state"


def store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store's current cells, rebuilt from the write log."""
    return cellstore.materialize(tables.cell_puts(spark, data_dir))


def _stored(spark: SparkSession, data_dir: str, job: str, table: str) -> tuple[str, str]:
    """Write the current content of one store table to a new folder; returns (path, staging root)."""
    folder = run_folder(spark, job)
    path = f"{folder}/store"
    current = cellstore.materialize(cellstore.table_cells(tables.cell_puts(spark, data_dir), table)).select(*[c.split()[0] for c in STORE_SCHEMA.split(", ")])
    keyed_table.write_table(current, path, ["table_name"])
    return path, f"{folder}/staging"


def materialize_cell_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current content of the store: the latest non-null write of each cell."""
    return store(spark, data_dir)


MATERIALIZE_CELL_STORE_SQL = with_ctes(CELL_STORE_CTE) + """
SELECT table_name, row_key, family, qualifier, value, w[1] AS written_at, w[2] AS put_id FROM store"""


def get_cell_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest visit point of 2026-03-14, fetched by exact key."""
    return cellstore.get_row(store(spark, data_dir), VISITS_TABLE, "2026-03-14_lastest")


GET_CELL_ROW_SQL = with_ctes(CELL_STORE_CTE) + """
SELECT row_key, qualifier, value FROM store
WHERE table_name = 'uv_table' AND row_key = '2026-03-14_lastest'"""


def scan_cell_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly visit rows of 2026-03-14, in byte order of their keys."""
    return cellstore.scan_prefix(store(spark, data_dir), VISITS_TABLE, "2026-03-14_hour")


SCAN_CELL_PREFIX_SQL = with_ctes(CELL_STORE_CTE) + """
SELECT row_key, qualifier, value, CAST(dense_rank() OVER (ORDER BY row_key) AS INTEGER) AS row_pos
FROM store WHERE table_name = 'uv_table' AND starts_with(row_key, '2026-03-14_hour')"""


def scan_cell_prefix_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of 2026-03-14 that hold a time_title, limited to that column."""
    return cellstore.scan_prefix(store(spark, data_dir), VISITS_TABLE, "2026-03-14",
                                 columns=["time_title"])


SCAN_CELL_PREFIX_COLUMNS_SQL = with_ctes(CELL_STORE_CTE) + """
SELECT row_key, qualifier, value, CAST(dense_rank() OVER (ORDER BY row_key) AS INTEGER) AS row_pos
FROM store WHERE table_name = 'uv_table' AND starts_with(row_key, '2026-03-14')
  AND qualifier IN ('time_title')"""


def scan_cell_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-minute visit rows of 2026-03-14: keys in [202603140000, 202603150000)."""
    return cellstore.scan_range(store(spark, data_dir), VISITS_TABLE, "202603140000", "202603150000")


SCAN_CELL_RANGE_SQL = with_ctes(CELL_STORE_CTE) + """
SELECT row_key, qualifier, value FROM store
WHERE table_name = 'uv_table' AND row_key >= '202603140000' AND row_key < '202603150000'"""


def delete_cell_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the state rows of 2026-03-01..09 from the stored table; return what is left."""
    path, staging = _stored(spark, data_dir, "delete_cell_prefix", STATE_TABLE)
    in_table = F.col("table_name") == STATE_TABLE
    keyed_table.delete_rows(spark, path, in_table & F.col("row_key").startswith("2026-03-0"),
                            ["table_name"], staging, STORE_SCHEMA)
    remaining = keyed_table.read_table(spark, path, STORE_SCHEMA).where(in_table)
    return remaining.select("row_key", "qualifier", "value")


DELETE_CELL_PREFIX_SQL = with_ctes(CELL_STORE_CTE) + """
SELECT row_key, qualifier, value FROM store
WHERE table_name = 'state' AND NOT starts_with(row_key, '2026-03-0')"""


def audit_stored_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every daily metric of the store's state table beside its value recomputed from the topics."""
    cells = cellstore.table_cells(store(spark, data_dir), STATE_TABLE).where(F.col("family") == cellstore.FAMILY)
    return metric_ops.audit_metrics(cells, lookups.union_daily_metrics(spark, data_dir))


AUDIT_STORED_METRICS_SQL = with_ctes(ORDER_TYPED_CTE, VIEW_TYPED_CTE, CELL_STORE_CTE) + r""",
stored AS (
  SELECT row_key, qualifier AS metric,
         CASE WHEN regexp_full_match(value, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
              THEN TRY_CAST(round(TRY_CAST(trim(value) AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)) END AS stored_value
  FROM store WHERE table_name = 'state' AND family = 'cf'
),
recomputed AS (
  SELECT CAST(day AS VARCHAR) AS row_key, 'amt_' || province_id AS metric, amount AS recomputed_value FROM province_totals
  UNION ALL SELECT CAST(day AS VARCHAR), 'orderNum_' || province_id, CAST(order_count AS DECIMAL(18,2)) FROM province_totals
  UNION ALL SELECT CAST(day AS VARCHAR), 'pv_count', CAST(count(*) AS DECIMAL(18,2)) FROM exact_views GROUP BY day
)
SELECT row_key, metric, stored_value, recomputed_value,
       CASE WHEN stored_value IS NULL THEN 'not_stored' WHEN recomputed_value IS NULL THEN 'not_in_topics'
            WHEN stored_value = recomputed_value THEN 'match' ELSE 'differs' END AS status
FROM (SELECT * FROM stored WHERE stored_value IS NOT NULL) FULL JOIN recomputed USING (row_key, metric)"""


def daily_metric_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored day's metric cells of the state table as one map."""
    return cellstore.row_map(cellstore.table_cells(store(spark, data_dir), STATE_TABLE))


DAILY_METRIC_MAP_SQL = with_ctes(CELL_STORE_CTE) + """
SELECT row_key, map_from_entries(list({'k': qualifier, 'v': value})) AS cells
FROM store WHERE table_name = 'state' GROUP BY row_key"""


def append_uv_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's stored per-minute series with its stored latest point appended."""
    return cellstore.uv_points(cellstore.table_cells(store(spark, data_dir), VISITS_TABLE))


UV_POINTS_CTE = r"""
uv_points AS (
  SELECT CASE WHEN regexp_full_match(row_key, '[0-9]{12}')
              THEN TRY_CAST(strptime(substr(row_key, 1, 8), '%Y%m%d') AS DATE)
              ELSE TRY_CAST(substr(row_key, 1, 10) AS DATE) END AS day,
         CASE WHEN regexp_full_match(row_key, '[0-9]{12}') THEN 'curve' ELSE 'latest' END AS source,
         row_key,
         max(CASE WHEN qualifier = 'time_title' THEN value END) AS time_title,
         TRY_CAST(trim(max(CASE WHEN qualifier = 'xValue' THEN value END)) AS DOUBLE) AS x,
         TRY_CAST(trim(max(CASE WHEN qualifier = 'uv' THEN value END)) AS BIGINT) AS uv
  FROM store
  WHERE table_name = 'uv_table'
    AND (regexp_full_match(row_key, '[0-9]{12}')
         OR regexp_full_match(row_key, '[0-9]{4}-[0-9]{2}-[0-9]{2}_lastest'))
  GROUP BY row_key
)"""

APPEND_UV_POINTS_SQL = with_ctes(CELL_STORE_CTE, UV_POINTS_CTE) + """
SELECT day, source, row_key, time_title, x, uv FROM uv_points"""


def upsert_area_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge fresh daily area totals into the stored area_order table."""
    path, staging = _stored(spark, data_dir, "upsert_area_totals", AREA_TABLE)
    totals = sales_ops.area_daily_sales(order_ops.parse_area_orders(tables.order_log(spark, data_dir)))
    updates = cellstore.total_cells(totals).select(
        "row_key", "family", "qualifier", "value",
        F.current_timestamp().alias("written_at"), F.lit(None).cast("bigint").alias("put_id"),
        F.lit(AREA_TABLE).alias("table_name"))
    keyed_table.upsert_rows(spark, path, updates, ["table_name", "row_key", "family", "qualifier"],
                            ["table_name"], staging, STORE_SCHEMA)
    result = keyed_table.read_table(spark, path, STORE_SCHEMA).where(F.col("table_name") == AREA_TABLE)
    return result.select("row_key", "family", "qualifier", "value")


UPSERT_AREA_TOTALS_SQL = with_ctes(CELL_STORE_CTE, ORDER_TYPED_CTE) + """,
fresh AS (
  SELECT strftime(day, '%Y-%m-%d') || '_' || area_id AS row_key, 'cf' AS family,
         'order_amt' AS qualifier, CAST(amount AS VARCHAR) AS value
  FROM area_totals
)
SELECT COALESCE(f.row_key, s.row_key) AS row_key, COALESCE(f.family, s.family) AS family,
       COALESCE(f.qualifier, s.qualifier) AS qualifier, COALESCE(f.value, s.value) AS value
FROM (SELECT * FROM store WHERE table_name = 'area_order') s
FULL OUTER JOIN fresh f
  ON s.row_key = f.row_key AND s.family = f.family AND s.qualifier = f.qualifier"""


def seed_area_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """A zero total for every day of March 1-28, 2026 and every area of the dimension."""
    return seed_totals(tables.area_dim(spark, data_dir), dt.date(2026, 3, 1), dt.date(2026, 3, 28))


def seed_totals(dimension: DataFrame, first: dt.date, last: dt.date,
                key: str = "area_id") -> DataFrame:
    """Zero totals for each day of [first, last] and each member of ``dimension``."""
    days = F.sequence(F.lit(first), F.lit(last))
    rows = dimension.select(key, F.explode(days).alias("day"))
    return rows.select("day", key,
                       F.concat(day_text(F.col("day")), F.lit("_"), F.col(key)).alias("row_key"),
                       F.lit(0).cast("decimal(18,2)").alias("amount"))


SEED_AREA_TOTALS_SQL = """
SELECT CAST(d AS DATE) AS day, area_id, strftime(d, '%Y-%m-%d') || '_' || area_id AS row_key,
       CAST(0 AS DECIMAL(18,2)) AS amount
FROM area_dim, range(DATE '2026-03-01', DATE '2026-03-29', INTERVAL 1 DAY) t(d)"""


def uv_day_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored curve of 2026-03-14 with one recomputed from the view topic."""
    return backfill_curve_day(spark, data_dir, dt.date(2026, 3, 14))


def backfill_curve_day(spark: SparkSession, data_dir: str, day: dt.date) -> DataFrame:
    """Rewrite one day of the stored per-minute curve from the view topic; other days stay."""
    folder = run_folder(spark, "uv_day_backfill")
    path, staging = f"{folder}/curve", f"{folder}/staging"
    stored = cellstore.uv_points(cellstore.table_cells(store(spark, data_dir), VISITS_TABLE))
    stored = (stored.where(F.col("source") == "curve")
              .select("row_key", "time_title", "x", "uv",
                      F.try_to_date(F.substring("row_key", 1, 8), "yyyyMMdd").alias("day")))
    keyed_table.write_table(stored, path, ["day"])
    # A view of that day has a time field starting "<day> HH:mm:ss" right after a tab;
    # the cheap text test (pushed to the scan) only skips lines that cannot qualify.
    candidates = tables.view_log(spark, data_dir).where(F.col("line").contains(f"\t{day.isoformat()} "))
    views = view_ops.parse_views(candidates).where(F.col("day") == F.lit(day))
    fresh = traffic_ops.uv_curve(traffic_ops.qualified_sessions(views)).select(
        minute_key(F.col("minute")).alias("row_key"), "time_title", "x", "uv", "day")
    touched = spark.range(1).select(F.lit(day).alias("day"))
    keyed_table.replace_partitions(spark, path, fresh, touched, ["day"], staging, CURVE_SCHEMA)
    return keyed_table.read_table(spark, path, CURVE_SCHEMA).select("row_key", "time_title", "x", "uv")


UV_DAY_BACKFILL_SQL = with_ctes(CELL_STORE_CTE, UV_POINTS_CTE, VIEW_TYPED_CTE) + """
SELECT row_key, time_title, x, uv FROM uv_points
WHERE source = 'curve' AND NOT starts_with(row_key, '20260314')
UNION ALL
SELECT strftime(minute, '%Y%m%d%H%M') AS row_key, time_title, x, uv FROM curve
WHERE day = DATE '2026-03-14'"""


# --- per-batch deltas ----------------------------------------------------------

def merge_transactional_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored totals when each batch counts once per key, first delivery winning."""
    return delta_ops.merge_transactional(tables.state_deltas(spark, data_dir))


DELTA_RUNS_CTE = """
runs AS (
  SELECT day, cell, delta,
         COALESCE(lag(txid) OVER w <> txid, TRUE) AS starts_run,
         COALESCE(lead(txid) OVER w <> txid, TRUE) AS ends_run
  FROM state_deltas WINDOW w AS (PARTITION BY day, cell ORDER BY delivery_id)
)"""

MERGE_TRANSACTIONAL_DELTAS_SQL = with_ctes(DELTA_RUNS_CTE) + """
SELECT day, cell, CAST(SUM(CASE WHEN starts_run THEN delta ELSE 0 END) AS DECIMAL(18,2)) AS value
FROM runs GROUP BY day, cell"""


def merge_opaque_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored totals when a replayed batch replaces its earlier attempt."""
    return delta_ops.merge_opaque(tables.state_deltas(spark, data_dir))


MERGE_OPAQUE_DELTAS_SQL = with_ctes(DELTA_RUNS_CTE) + """
SELECT day, cell, CAST(SUM(CASE WHEN ends_run THEN delta ELSE 0 END) AS DECIMAL(18,2)) AS value
FROM runs GROUP BY day, cell"""


def merge_additive_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored totals when every delivery counts, replays included."""
    return delta_ops.merge_additive(tables.state_deltas(spark, data_dir))


MERGE_ADDITIVE_DELTAS_SQL = """
SELECT day, cell, CAST(SUM(delta) AS DECIMAL(18,2)) AS value FROM state_deltas GROUP BY day, cell"""



# --- the whole store from the topics --------------------------------------------

def rebuild_result_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all tables of the result store anew from the topics and return their cells."""
    path = f"{run_folder(spark, 'rebuild_result_store')}/store"
    rebuild_store(spark, data_dir, path)
    return keyed_table.read_table(spark, path, RESULT_SCHEMA).select("table_name", "row_key", "qualifier", "value")


def rebuild_store(spark: SparkSession, data_dir: str, path: str) -> None:
    """Replace the store at ``path`` by one computed from the topics; no old cell stays.

    A run that broke off is repeated as a whole and gives the same tables.
    """
    orders, views = tables.order_log(spark, data_dir), tables.view_log(spark, data_dir)
    points = cut_lineage(traffic_ops.curve_points(traffic_ops.qualified_sessions(view_ops.parse_views(views))), "curve_points")
    cells = cellstore.result_cells(
        sales_ops.area_daily_sales(order_ops.parse_area_orders(orders)),
        sales_ops.province_daily_totals(order_ops.province_orders(orders)),
        traffic_ops.daily_page_views(view_ops.parse_views_exact(views)), points)
    keyed_table.write_table(cells, path, ["table_name"])


REBUILD_RESULT_STORE_SQL = with_ctes(ORDER_TYPED_CTE, VIEW_TYPED_CTE) + """,
points AS (
  SELECT strftime(minute, '%Y%m%d%H%M') AS row_key, time_title, x, uv FROM curve
  UNION ALL
  SELECT strftime(day, '%Y-%m-%d') || '_lastest', arg_max(time_title, minute), arg_max(x, minute), max(uv) FROM curve GROUP BY day
)
SELECT 'area_order' AS table_name, strftime(day, '%Y-%m-%d') || '_' || area_id AS row_key, 'order_amt' AS qualifier,
       CAST(amount AS VARCHAR) AS value FROM area_totals
UNION ALL SELECT 'state', strftime(day, '%Y-%m-%d'), 'amt_' || province_id, CAST(amount AS VARCHAR) FROM province_totals
UNION ALL SELECT 'state', strftime(day, '%Y-%m-%d'), 'orderNum_' || province_id, CAST(order_count AS VARCHAR) FROM province_totals
UNION ALL SELECT 'state', strftime(day, '%Y-%m-%d'), 'pv_count', CAST(count(*) AS VARCHAR) FROM exact_views GROUP BY day
UNION ALL SELECT 'uv_table', row_key, 'uv', CAST(uv AS VARCHAR) FROM points
UNION ALL SELECT 'uv_table', row_key, 'time_title', time_title FROM points
UNION ALL SELECT 'uv_table', row_key, 'xValue', CAST(CAST(x AS DECIMAL(10,6)) AS VARCHAR) FROM points
UNION ALL SELECT 'uv_table', strftime(day, '%Y-%m-%d') || '_hour_' || hour(qualified_at), 'uv', CAST(count(*) AS VARCHAR)
          FROM qualified GROUP BY day, hour(qualified_at)"""
