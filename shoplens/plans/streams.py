"""Streaming jobs, run over the stored topics.

Each job streams its topic in place (or, with ``rows_per_batch``, a copy cut
into batches of at most so many rows), drains the stream with an ``availableNow`` trigger, and
returns the table the stream maintains. On a live topic the same library
functions run with :func:`shoplens.streaming.sources.read_topic` and a
processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.fields import MONEY
from shoplens.operators import cellstore
from shoplens.operators import lookups as lookup_ops
from shoplens.operators import orders as order_ops
from shoplens.plans.common_sql import ORDER_TYPED_CTE, VIEW_TYPED_CTE, with_ctes
from shoplens.plans.lookups import TOKENS_CTE
from shoplens.session import run_folder
from shoplens.sources import keyed_table, tables
from shoplens.streaming import replay, sinks
from shoplens.streaming import deltas as delta_streams
from shoplens.streaming import lookups as lookup_streams
from shoplens.streaming import orders as order_streams
from shoplens.streaming import views as view_streams
from shoplens.streaming.sources import stored_stream

#: Rows of a micro-batch of the replay job.
ROWS_PER_BATCH = 100_000


def _topic_stream(spark: SparkSession, data_dir: str, name: str, schema: str, folder: str,
                  rows_per_batch: int | None) -> DataFrame:
    """The stored topic as a stream: in place, or as a copy cut into batches of so many rows."""
    if rows_per_batch is None:
        return stored_stream(spark, tables.table_path(data_dir, name), schema)
    return replay.replay(spark, tables.read_table(spark, data_dir, name), folder, schema, rows_per_batch)


def _order_stream(spark: SparkSession, data_dir: str, folder: str, rows_per_batch: int | None) -> DataFrame:
    return _topic_stream(spark, data_dir, "order_log", tables.ORDER_LOG_SCHEMA, folder, rows_per_batch)


def _view_stream(spark: SparkSession, data_dir: str, folder: str, rows_per_batch: int | None) -> DataFrame:
    return _topic_stream(spark, data_dir, "view_log", tables.VIEW_LOG_SCHEMA, folder, rows_per_batch)


def _arriving_views(spark: SparkSession, data_dir: str, folder: str, rows_per_batch: int | None) -> DataFrame:
    """The view topic in the order of arrival: that of its stored files, or of a sorted copy cut into batches."""
    if rows_per_batch is None:
        return _view_stream(spark, data_dir, folder, None)
    return replay.replay_in_order(tables.view_log(spark, data_dir), f"{folder}/source", tables.VIEW_LOG_SCHEMA,
                                  rows_per_batch)


def area_sales_stream(spark: SparkSession, data_dir: str,
                      rows_per_batch: int | None = None) -> DataFrame:
    """Daily area sales kept by a stream over the order topic; rejects quarantined."""
    folder = run_folder(spark, "area_sales_stream")
    stream = _order_stream(spark, data_dir, folder, rows_per_batch)
    target = f"{folder}/area_sales"
    sinks.drain(*order_streams.stream_area_sales(stream, target, f"{folder}/checkpoint",
                                                 f"{folder}/quarantine"))
    return keyed_table.read_table(spark, target, order_streams.AREA_SALES_SCHEMA).select(
        "day", "area_id", "amount")


def province_sales_stream(spark: SparkSession, data_dir: str,
                          rows_per_batch: int | None = None) -> DataFrame:
    """Daily province sales and order rows kept by a stream; rejects quarantined."""
    folder = run_folder(spark, "province_sales_stream")
    stream = _order_stream(spark, data_dir, folder, rows_per_batch)
    target = f"{folder}/province_sales"
    sinks.drain(*order_streams.stream_province_metrics(stream, target, f"{folder}/checkpoint",
                                                       f"{folder}/quarantine"))
    return keyed_table.read_table(spark, target, order_streams.PROVINCE_SALES_SCHEMA).select(
        "day", "province_id", "amount", "order_count")


def pv_stream(spark: SparkSession, data_dir: str, rows_per_batch: int | None = None) -> DataFrame:
    """Daily page views kept by a stream over the view topic."""
    folder = run_folder(spark, "pv_stream")
    stream = _view_stream(spark, data_dir, folder, rows_per_batch)
    target = f"{folder}/daily_pv"
    sinks.drain(view_streams.stream_page_views(stream, target, f"{folder}/checkpoint"))
    return keyed_table.read_table(spark, target, view_streams.PAGE_VIEWS_SCHEMA).select("day", "pv")


def uv_stream(spark: SparkSession, data_dir: str, rows_per_batch: int | None = None) -> DataFrame:
    """The per-minute non-bounce curve kept by a stream, with its side tables."""
    folder = run_folder(spark, "uv_stream")
    stream = _view_stream(spark, data_dir, folder, rows_per_batch)
    sinks.drain(view_streams.stream_uv(stream, f"{folder}/tables", f"{folder}/checkpoint"))
    curve = view_streams.uv_tables(f"{folder}/tables")["uv_curve"]
    return keyed_table.read_or_empty(spark, curve, view_streams.CURVE_SCHEMA).select(
        "day", "minute", "time_title", "x", "uv")


def uv_curve_changes(spark: SparkSession, data_dir: str, rows_per_batch: int | None = None) -> DataFrame:
    """For every hour of arrivals, the changes to the per-minute non-bounce counts, kept by a stream."""
    folder = run_folder(spark, "uv_curve_changes")
    stream = _arriving_views(spark, data_dir, folder, rows_per_batch)
    sinks.drain(view_streams.stream_uv(stream, f"{folder}/tables", f"{folder}/checkpoint"))
    return view_streams.read_changes(spark, f"{folder}/tables")


UV_CURVE_CHANGES_SQL = with_ctes(VIEW_TYPED_CTE) + """,
arrivals AS (SELECT day, session_id, ts, date_trunc('hour', received_at) AS arrival_hour FROM views),
seconds AS (
  SELECT h.arrival_hour, day, session_id, list_sort(list(a.ts))[2] AS after,
         list_sort(list(a.ts) FILTER (a.arrival_hour < h.arrival_hour))[2] AS before
  FROM (SELECT DISTINCT day, session_id, arrival_hour FROM arrivals) h JOIN arrivals a USING (day, session_id)
  WHERE a.arrival_hour <= h.arrival_hour GROUP BY h.arrival_hour, day, session_id
)
SELECT arrival_hour, day, minute, CAST(sum(change) AS BIGINT) AS change FROM (
  SELECT arrival_hour, day, date_trunc('minute', after) AS minute, 1 AS change FROM seconds WHERE after IS NOT NULL
  UNION ALL
  SELECT arrival_hour, day, date_trunc('minute', before), -1 FROM seconds WHERE before IS NOT NULL)
GROUP BY arrival_hour, day, minute HAVING sum(change) <> 0"""


def uv_state_retention(spark: SparkSession, data_dir: str, retention: str = "48 hours",
                       rows_per_batch: int | None = None) -> DataFrame:
    """Each day's non-bounce visits, sessions still held in the state, and views that came too late.

    A day's sessions are dropped from the state once the stream is ``retention``
    past the day's local end; its rollups stay.
    """
    folder = run_folder(spark, "uv_state_retention")
    stream = _arriving_views(spark, data_dir, folder, rows_per_batch)
    sinks.drain(view_streams.stream_uv(stream, f"{folder}/tables", f"{folder}/checkpoint", retention=retention))
    return view_streams.retained_days(spark, f"{folder}/tables")


# Days end at 16:00 UTC; 48 hours later their sessions are dropped.
UV_STATE_RETENTION_SQL = with_ctes(VIEW_TYPED_CTE) + """,
closing AS (SELECT day, session_id, received_at, day + INTERVAL 64 HOUR AS closed_at FROM views),
sessions AS (
  SELECT day, session_id, closed_at, count(*) FILTER (received_at <= closed_at) AS seen,
         count(*) FILTER (received_at > closed_at) AS late
  FROM closing GROUP BY day, session_id, closed_at
)
SELECT day, count(*) FILTER (seen >= 2) AS uv,
       CASE WHEN (SELECT max(received_at) FROM view_log) > closed_at THEN 0
            ELSE count(*) FILTER (seen > 0) END AS held_sessions,
       CAST(sum(late) AS BIGINT) AS late_views
FROM sessions GROUP BY day, closed_at"""


def stream_global_order_total(spark: SparkSession, data_dir: str,
                              rows_per_batch: int | None = None) -> DataFrame:
    """One running total of valid amounts and order rows over the order stream."""
    folder = run_folder(spark, "global_order_total")
    stream = _order_stream(spark, data_dir, folder, rows_per_batch)
    name = f"global_order_total_{folder.rsplit('-', 1)[-1]}"
    sinks.drain(order_streams.stream_global_total(stream, name, f"{folder}/checkpoint"))
    return spark.table(name).select("amount", "order_count")


STREAM_GLOBAL_ORDER_TOTAL_SQL = with_ctes(ORDER_TYPED_CTE) + """
SELECT CAST(SUM(amount) AS DECIMAL(18,2)) AS amount, COUNT(*) AS order_count FROM province_orders"""


def write_opening(balance: DataFrame, target: str) -> None:
    """Create the table of resumed area totals with its opening balance."""
    opening = balance.groupBy("day", "area_id").agg(F.sum("amount").cast(MONEY).alias("amount"))
    keyed_table.write_table(opening.withColumn("folder_of_day", keyed_table.text_partition("day")), target, ["folder_of_day"])


def resume_area_totals(spark: SparkSession, data_dir: str,
                       rows_per_batch: int | None = None) -> DataFrame:
    """Area totals resumed from the stored area_order cells plus the streamed orders."""
    folder = run_folder(spark, "resume_area_totals")
    cells = cellstore.table_cells(cellstore.materialize(tables.cell_puts(spark, data_dir)), "area_order")
    balance_path = f"{folder}/opening_balance"
    cellstore.opening_balance(cells).write.mode("errorifexists").parquet(balance_path)
    balance = spark.read.parquet(balance_path)
    target = f"{folder}/area_sales"
    write_opening(balance, target)
    stream = _order_stream(spark, data_dir, folder, rows_per_batch)
    sinks.drain(order_streams.stream_resumed_area_totals(stream, balance, target,
                                                         f"{folder}/checkpoint"))
    return keyed_table.read_table(spark, target, order_streams.RESUMED_SCHEMA).select(
        "day", "area_id", "amount")


RESUME_AREA_TOTALS_SQL = with_ctes(ORDER_TYPED_CTE) + r""",
store AS (
  SELECT row_key, arg_max(value, (written_at, put_id)) AS value
  FROM cell_puts WHERE value IS NOT NULL AND table_name = 'area_order' AND qualifier = 'order_amt'
  GROUP BY table_name, row_key, family, qualifier
),
opening AS (
  SELECT substr(row_key, 1, strpos(row_key, '_') - 1) AS day,
         substr(row_key, strpos(row_key, '_') + 1) AS area_id,
         CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(round(TRY_CAST(trim(value) AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)) END AS amount
  FROM store WHERE strpos(row_key, '_') > 0
),
both_sides AS (
  SELECT day, area_id, amount FROM opening WHERE amount IS NOT NULL
  UNION ALL
  SELECT strftime(day, '%Y-%m-%d'), area_id, amount FROM area_orders
)
SELECT day, area_id, CAST(SUM(amount) AS DECIMAL(18,2)) AS amount FROM both_sides GROUP BY day, area_id"""


def replay_view_log(spark: SparkSession, data_dir: str,
                    rows_per_batch: int = ROWS_PER_BATCH) -> DataFrame:
    """The view topic replayed in micro-batches of at most ``rows_per_batch`` rows."""
    folder = run_folder(spark, "replay_view_log")
    stream = replay.replay(spark, tables.view_log(spark, data_dir), folder,
                           tables.VIEW_LOG_SCHEMA, rows_per_batch)
    target = f"{folder}/replayed"
    sinks.drain(replay.replay_batches(stream, target, f"{folder}/checkpoint"))
    return replay.read_replayed(spark, target)


def tap_order_stream(spark: SparkSession, data_dir: str,
                     rows_per_batch: int | None = None) -> DataFrame:
    """The order stream's raw records, delivered unchanged to an inspection table."""
    folder = run_folder(spark, "tap_order_stream")
    stream = _order_stream(spark, data_dir, folder, rows_per_batch).select("msg_id", "line")
    target = f"{folder}/inspection"
    sinks.drain(sinks.quarantine(stream, target, f"{folder}/checkpoint"))
    return spark.read.parquet(target).select("msg_id", "line")


TAP_ORDER_STREAM_SQL = "SELECT msg_id, line FROM order_log"


def publish_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid orders encoded as keyed tab-separated messages and written to a sink."""
    fields = order_ops.order_fields(tables.order_log(spark, data_dir))
    valid = (fields
             .where(F.col("line").isNotNull() & (F.col("n_fields") >= 4) & F.col("ts").isNotNull()
                    & F.col("amount").isNotNull())
             .select("order_id", F.col("amount").cast("string").alias("amount_text"),
                     F.substring(F.col("ts").cast("string"), 1, 19).alias("ts_text"), "code"))
    messages = sinks.encode_records(valid, ["order_id", "amount_text", "ts_text", "code"], key="order_id")
    target = f"{run_folder(spark, 'publish_order_lines')}/messages"
    sinks.publish(messages, target)
    return spark.read.parquet(target).select("key", "value")


PUBLISH_ORDER_LINES_SQL = with_ctes(ORDER_TYPED_CTE) + """
SELECT order_id AS key,
       concat_ws(chr(9), order_id, CAST(amount AS VARCHAR), strftime(ts, '%Y-%m-%d %H:%M:%S'), code) AS value
FROM order_typed
WHERE line IS NOT NULL AND n_fields >= 4 AND ts IS NOT NULL AND amount IS NOT NULL"""


def late_data_expiry(spark: SparkSession, data_dir: str, lateness: str = "6 hours",
                     rows_per_batch: int | None = None) -> DataFrame:
    """Daily area sales and page views without late rows, replayed in arrival order.

    Rows that arrived more than ``lateness`` after the end of their local day
    are dropped, and closed days' state is freed. Columns: day, metric (``area_sales`` or ``page_views``), code (the
    area code, null for page views) and value.
    """
    folder = run_folder(spark, "late_data_expiry")
    streams_by_topic = {}
    for name, table, schema in (("orders", tables.order_log(spark, data_dir), tables.ORDER_LOG_SCHEMA),
                                ("views", tables.view_log(spark, data_dir), tables.VIEW_LOG_SCHEMA)):
        streams_by_topic[name] = replay.replay_in_order(table, f"{folder}/{name}_source", schema, rows_per_batch)
    area_target, pv_target = f"{folder}/area_sales", f"{folder}/page_views"
    queries = order_streams.stream_area_sales(streams_by_topic["orders"], area_target,
                                              f"{folder}/area_checkpoint", f"{folder}/quarantine",
                                              lateness=lateness)
    queries.append(view_streams.stream_page_views(streams_by_topic["views"], pv_target,
                                                  f"{folder}/pv_checkpoint", lateness=lateness))
    sinks.drain(*queries)
    area = keyed_table.read_table(spark, area_target, order_streams.AREA_SALES_SCHEMA).select(
        "day", F.lit("area_sales").alias("metric"), F.col("area_id").alias("code"), "amount")
    pv = keyed_table.read_table(spark, pv_target, view_streams.PAGE_VIEWS_SCHEMA).select(
        "day", F.lit("page_views").alias("metric"), F.lit(None).cast("string").alias("code"),
        F.col("pv").cast(MONEY).alias("amount"))
    return area.unionByName(pv).withColumnRenamed("amount", "value")


def stored_sales_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five requested province keys of each request, from the totals that the order stream stores.

    The same answers as ``lookups.sales_lookup_service``, but the orders are
    aggregated once, by the stream; a lookup reads only the requested days.
    """
    totals = province_sales_stream(spark, data_dir)
    requests = tables.lookup_requests(spark, data_dir)
    days = lookup_ops.cell_keys(lookup_ops.explode_keys(requests)).select("day").distinct()
    return lookup_ops.ranked_lookup(requests, totals.join(keyed_table.pruning(days, ["day"]), "day", "left_semi"))


def store_lookup_stream(spark: SparkSession, data_dir: str, rows_per_batch: int | None = None) -> DataFrame:
    """Streamed lookup requests with the stored metrics they found when they were made, and the answers' age."""
    folder = run_folder(spark, "store_lookup_stream")
    stream = _topic_stream(spark, data_dir, "lookup_requests", tables.LOOKUP_REQUESTS_SCHEMA, folder, rows_per_batch)
    target = f"{folder}/answers"
    writes = lambda: cellstore.table_cells(tables.cell_puts(spark, data_dir), "state")
    sinks.drain(lookup_streams.stream_answers(stream, writes, target, f"{folder}/checkpoint"))
    return keyed_table.read_or_empty(spark, target, lookup_streams.ANSWER_SCHEMA).select(
        *keyed_table.columns_of(lookup_streams.ANSWER_SCHEMA))


STORE_LOOKUP_STREAM_SQL = with_ctes(TOKENS_CTE) + """,
asked AS (
  SELECT request_id, token_pos, p[1] AS row_key, p[2] AS family, p[3] AS qualifier, requested_at
  FROM token_parts JOIN lookup_requests USING (request_id) WHERE len(p) = 3
)
SELECT request_id, token_pos, row_key, qualifier, w.value, w.written_at,
       CAST(floor((epoch_us(requested_at) - epoch_us(w.written_at)) / 1000000) AS BIGINT) AS age_seconds
FROM (
  SELECT a.*, arg_max(struct_pack(value := c.value, written_at := c.written_at), (c.written_at, c.put_id)) AS w
  FROM asked a JOIN cell_puts c USING (row_key, family, qualifier)
  WHERE c.table_name = 'state' AND c.value IS NOT NULL AND c.written_at <= requested_at
  GROUP BY ALL)"""


def delta_state_stream(spark: SparkSession, data_dir: str, rows_per_batch: int | None = None) -> DataFrame:
    """Stored metric totals kept current delivery by delivery, under both ways of treating redelivered batches."""
    folder = run_folder(spark, "delta_state_stream")
    if rows_per_batch is None:
        stream = _topic_stream(spark, data_dir, "state_deltas", tables.STATE_DELTAS_SCHEMA, folder, None)
    else:
        stream = replay.replay_in_order(tables.state_deltas(spark, data_dir), f"{folder}/source",
                                        tables.STATE_DELTAS_SCHEMA, rows_per_batch, ["delivery_id"])
    target = f"{folder}/totals"
    sinks.drain(delta_streams.stream_deltas(stream, target, f"{folder}/checkpoint"))
    return keyed_table.read_or_empty(spark, target, delta_streams.STATE_SCHEMA).drop("folder_of_day")


DELTA_STATE_STREAM_SQL = """
WITH marked AS (
  SELECT *, txid IS DISTINCT FROM lag(txid) OVER w AS starts, txid IS DISTINCT FROM lead(txid) OVER w AS ends
  FROM state_deltas WINDOW w AS (PARTITION BY day, cell ORDER BY delivery_id)
)
SELECT day, cell, arg_max(txid, delivery_id) AS txid,
       CAST(sum(delta) FILTER (starts) AS DECIMAL(18,2)) AS transactional_value,
       CAST(sum(delta) FILTER (ends) AS DECIMAL(18,2)) AS opaque_value,
       CAST(sum(delta) FILTER (ends) - arg_max(delta, delivery_id) AS DECIMAL(18,2)) AS opaque_previous
FROM marked GROUP BY day, cell"""
