"""Page-view and visit jobs over the stored page-view topic.

Each job takes a session and the folder holding the stored tables and
returns a DataFrame. Beside each job is a DuckDB statement of the same
result for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import traffic as traffic_ops
from shoplens.operators import views as view_ops
from shoplens.plans.common_sql import VIEW_TYPED_CTE, with_ctes
from shoplens.session import run_folder
from shoplens.sources import tables


def views(spark: SparkSession, data_dir: str) -> DataFrame:
    """View rows as the visit jobs read them."""
    return view_ops.parse_views(tables.view_log(spark, data_dir))


def qualified(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per session and day at its second view."""
    return traffic_ops.qualified_sessions(views(spark, data_dir))


def curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cumulative non-bounce curve per day and minute."""
    return traffic_ops.uv_curve(qualified(spark, data_dir))


# --- parsing -----------------------------------------------------------------

def parse_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """View lines with three or more fields and a real local date-time."""
    return views(spark, data_dir)


PARSE_VIEWS_SQL = with_ctes(VIEW_TYPED_CTE) + """
SELECT msg_id, url, session_id, ts, day FROM views"""


def parse_views_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """View lines with exactly three fields and a real date, as the page-view job reads them."""
    return view_ops.parse_views_exact(tables.view_log(spark, data_dir))


PARSE_VIEWS_EXACT_SQL = with_ctes(VIEW_TYPED_CTE) + """
SELECT msg_id, url, session_id, day FROM exact_views"""


def view_line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected view rows, written to a quarantine table and read back."""
    rejects = view_ops.view_rejects(tables.view_log(spark, data_dir))
    target = run_folder(spark, "view_quarantine")
    rejects.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


VIEW_LINE_VALIDATION_SQL = with_ctes(VIEW_TYPED_CTE) + """
SELECT msg_id, topic_partition, msg_offset, line, reason AS reject_reason
FROM (SELECT *, CASE WHEN line IS NULL THEN 'null_line'
                     WHEN n_fields < 3 THEN 'too_few_fields'
                     WHEN ts IS NULL THEN 'bad_time' END AS reason
      FROM view_typed)
WHERE reason IS NOT NULL"""


def time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second, minute, day and compact-day keys of every view."""
    return traffic_ops.time_buckets(views(spark, data_dir))


TIME_BUCKETS_SQL = with_ctes(VIEW_TYPED_CTE) + """
SELECT msg_id, date_trunc('second', ts) AS ts, date_trunc('minute', ts) AS minute, day,
       strftime(day, '%Y%m%d') AS day_key
FROM views"""


def time_of_day_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpadded H:m label and time of day in hours of every view."""
    return traffic_ops.time_of_day(views(spark, data_dir))


TIME_OF_DAY_LABELS_SQL = with_ctes(VIEW_TYPED_CTE) + """
SELECT msg_id, ts, CAST(hour(ts) AS VARCHAR) || ':' || CAST(minute(ts) AS VARCHAR) AS time_title,
       round((hour(ts) * 3600 + minute(ts) * 60 + second(ts)) / 3600.0, 6) AS x
FROM views"""


# --- counts ------------------------------------------------------------------

def daily_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per event day over exact three-field lines."""
    return traffic_ops.daily_page_views(
        view_ops.parse_views_exact(tables.view_log(spark, data_dir)))


DAILY_PAGE_VIEWS_SQL = with_ctes(VIEW_TYPED_CTE) + """
SELECT day, COUNT(*) AS pv FROM exact_views GROUP BY day"""


def session_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session's views per event day, uncapped."""
    return traffic_ops.session_page_views(views(spark, data_dir))


SESSION_PAGE_VIEWS_SQL = with_ctes(VIEW_TYPED_CTE) + """
SELECT day, session_id, COUNT(*) AS views FROM views GROUP BY day, session_id"""


def daily_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct and non-bounce sessions per day."""
    return traffic_ops.daily_uv(views(spark, data_dir))


DAILY_UV_SQL = with_ctes(VIEW_TYPED_CTE) + """
SELECT day, COUNT(*) AS sessions, CAST(COUNT(*) FILTER (WHERE n >= 2) AS BIGINT) AS uv
FROM (SELECT day, session_id, COUNT(*) AS n FROM views GROUP BY day, session_id)
GROUP BY day"""


def qualified_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per session and day at its second view."""
    return qualified(spark, data_dir)


QUALIFIED_SESSIONS_SQL = with_ctes(VIEW_TYPED_CTE) + """
SELECT day, session_id, qualified_at FROM qualified"""


def hourly_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions that became non-bounce in each hour of each day."""
    return traffic_ops.hourly_uv(qualified(spark, data_dir))


HOURLY_UV_SQL = with_ctes(VIEW_TYPED_CTE) + """
SELECT day, CAST(hour(qualified_at) AS INTEGER) AS hour, COUNT(*) AS uv
FROM qualified GROUP BY 1, 2"""


def hourly_uv_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's qualifications as a 24-slot hourly vector."""
    return traffic_ops.hourly_profile(qualified(spark, data_dir))


HOURLY_UV_PROFILE_SQL = with_ctes(VIEW_TYPED_CTE) + """
SELECT day,
       list_transform(range(24), lambda h: CAST(len(list_filter(hours, lambda x: x = h)) AS BIGINT)) AS hourly
FROM (SELECT day, list(hour(qualified_at)) AS hours FROM qualified GROUP BY day)"""


def uv_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative non-bounce count at every minute with a qualification."""
    return curve(spark, data_dir)


UV_CURVE_SQL = with_ctes(VIEW_TYPED_CTE) + """
SELECT day, minute, time_title, x, uv FROM curve"""


def latest_uv_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's newest point of the cumulative curve."""
    return traffic_ops.latest_uv_point(curve(spark, data_dir))


LATEST_UV_POINT_SQL = with_ctes(VIEW_TYPED_CTE) + """
SELECT day, arg_max(time_title, minute) AS time_title, arg_max(x, minute) AS x,
       arg_max(uv, minute) AS uv
FROM curve GROUP BY day"""


def compare_uv_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's curve beside the previous day's, matched by time of day."""
    return traffic_ops.compare_uv_curves(curve(spark, data_dir), offset_days=1)


COMPARE_UV_CURVES_SQL = with_ctes(VIEW_TYPED_CTE) + """
SELECT COALESCE(c.day, p.day + 1) AS day, COALESCE(c.time_title, p.time_title) AS time_title,
       c.uv, p.uv AS previous_uv
FROM curve c FULL OUTER JOIN curve p
  ON c.day = p.day + 1 AND c.time_title = p.time_title"""


def uv_series_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's cumulative curve as one ordered JSON array of chart points."""
    return traffic_ops.series_json(curve(spark, data_dir))


UV_SERIES_JSON_SQL = with_ctes(VIEW_TYPED_CTE) + """
SELECT day, CAST(to_json(list({'name': time_title, 'x': x, 'y': uv} ORDER BY minute)) AS VARCHAR) AS series
FROM curve GROUP BY day"""


def compose_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session, minute, hour and latest store keys of every qualification."""
    return traffic_ops.compose_row_keys(qualified(spark, data_dir))


COMPOSE_ROW_KEYS_SQL = with_ctes(VIEW_TYPED_CTE) + """
SELECT day, session_id, strftime(day, '%Y-%m-%d') || '_' || session_id AS session_key,
       strftime(qualified_at, '%Y%m%d%H%M') AS minute_key,
       strftime(day, '%Y-%m-%d') || '_hour_' || CAST(hour(qualified_at) AS VARCHAR) AS hour_key,
       strftime(day, '%Y-%m-%d') || '_lastest' AS latest_key
FROM qualified"""


def approx_daily_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct sessions per day (HyperLogLog++, about 1% error).

    The sketch is merged map-side, so the crawler session or a huge day costs
    no more than any other group.
    """
    return (views(spark, data_dir).groupBy("day")
            .agg(F.approx_count_distinct("session_id", rsd=0.01).cast("bigint")
                 .alias("sessions_estimate")))


# Exact distinct count; the estimate must be within 5% of it.
APPROX_DAILY_SESSIONS_SQL = with_ctes(VIEW_TYPED_CTE) + """
SELECT day, COUNT(DISTINCT session_id) AS sessions_estimate FROM views GROUP BY day"""


def landing_page_bounces(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every day and page, the sessions that began there and those that saw nothing else."""
    return traffic_ops.landing_pages(views(spark, data_dir))


LANDING_PAGE_BOUNCES_SQL = with_ctes(VIEW_TYPED_CTE) + """
SELECT day, page, count(*) AS sessions, count(*) FILTER (views = 1) AS bounces
FROM (SELECT day, session_id, min((ts, lower(trim(split_part(url, '?', 1)))))[2] AS page, count(*) AS views
      FROM views GROUP BY day, session_id)
GROUP BY day, page"""



def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every day, how often sessions went from each page to each next one, or left on it."""
    return traffic_ops.page_transitions(views(spark, data_dir))


PAGE_TRANSITIONS_SQL = with_ctes(VIEW_TYPED_CTE) + """
SELECT day, page, next_page, count(*) AS moves
FROM (SELECT day, page, lead(page) OVER (PARTITION BY day, session_id ORDER BY ts, page) AS next_page
      FROM (SELECT *, lower(trim(split_part(url, '?', 1))) AS page FROM views))
WHERE next_page IS NULL OR next_page <> page
GROUP BY day, page, next_page"""
