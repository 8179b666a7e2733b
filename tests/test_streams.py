"""Streams end equal to the batch results, across batch splits, order and restarts."""

import datetime as dt
import glob
import os
import tempfile

from pyspark.sql import functions as F

from shoplens.plans import sales, streams, traffic
from shoplens.sources import tables
from tests.conftest import data_root
from tests.helpers import assert_same_rows, duckdb_for


def odd():
    return os.path.join(data_root(), "odd")


def test_area_sales_stream_equals_batch(spark):
    result = streams.area_sales_stream(spark, odd(), rows_per_batch=1500)
    assert result.schema.simpleString() == "struct<day:date,area_id:string,amount:decimal(18,2)>"
    assert_same_rows(result, duckdb_for(odd()), sales.AREA_DAILY_SALES_SQL)


def test_province_sales_stream_equals_batch(spark):
    result = streams.province_sales_stream(spark, odd(), rows_per_batch=1500)
    assert_same_rows(result, duckdb_for(odd()), sales.PROVINCE_DAILY_SALES_SQL)


def test_pv_stream_equals_batch(spark):
    result = streams.pv_stream(spark, odd(), rows_per_batch=6000)
    assert_same_rows(result, duckdb_for(odd()), traffic.DAILY_PAGE_VIEWS_SQL)


def test_uv_stream_equals_batch(spark):
    result = streams.uv_stream(spark, odd(), rows_per_batch=6000)
    assert result.schema.simpleString() == (
        "struct<day:date,minute:timestamp_ntz,time_title:string,x:double,uv:bigint>")
    assert_same_rows(result, duckdb_for(odd()), traffic.UV_CURVE_SQL)


def test_global_total_equals_batch(spark):
    result = streams.stream_global_order_total(spark, odd(), rows_per_batch=1500)
    assert_same_rows(result, duckdb_for(odd()), streams.STREAM_GLOBAL_ORDER_TOTAL_SQL)


def test_resume_area_totals(spark):
    result = streams.resume_area_totals(spark, odd(), rows_per_batch=1500)
    assert_same_rows(result, duckdb_for(odd()), streams.RESUME_AREA_TOTALS_SQL)


def test_tap_and_publish(spark):
    assert_same_rows(streams.tap_order_stream(spark, odd(), rows_per_batch=2000), duckdb_for(odd()),
                     streams.TAP_ORDER_STREAM_SQL)
    published = streams.publish_order_lines(spark, odd())
    assert_same_rows(published, duckdb_for(odd()), streams.PUBLISH_ORDER_LINES_SQL)


def test_published_lines_parse_back_to_the_same_rows(spark):
    from shoplens.operators import orders as order_ops
    published = streams.publish_order_lines(spark, odd()).withColumnRenamed("value", "line")
    again = order_ops.parse_orders(published.withColumn("msg_id", F.lit(0).cast("bigint")))
    assert again.where(F.col("reject_reason").isNotNull()).count() == 0
    original = order_ops.order_fields(tables.order_log(spark, odd())).where(
        F.col("ts").isNotNull() & F.col("amount").isNotNull() & (F.col("n_fields") >= 4))
    left = again.select("order_id", "amount", "ts", "province_id")
    right = original.select("order_id", "amount", "ts", F.col("code").alias("province_id"))
    assert left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0


def test_late_data_expiry_with_unbounded_lateness_equals_batch(spark):
    result = streams.late_data_expiry(spark, odd(), lateness="3650 days", rows_per_batch=3000)
    area = result.where(F.col("metric") == "area_sales").select(
        "day", F.col("code").alias("area_id"), F.col("value").alias("amount"))
    assert_same_rows(area, duckdb_for(odd()), sales.AREA_DAILY_SALES_SQL)
    pv = result.where(F.col("metric") == "page_views").select("day", F.col("value").cast("bigint").alias("pv"))
    assert_same_rows(pv, duckdb_for(odd()), traffic.DAILY_PAGE_VIEWS_SQL)


def test_expiry_takes_many_rows_in_one_batch(spark):
    folder = tempfile.mkdtemp(prefix="many-views-")
    # Made-up view lines of one day, and one order line.
    received = "timestamp_micros(unix_micros(timestamp'2026-03-01 02:00:00Z') + id) AS received_at"
    place = ["id AS msg_id", "0 AS topic_partition", "id AS msg_offset"]
    (spark.range(250_000).selectExpr(*place, "string(null) AS msg_key", "concat('/a\ts', id, '\t2026-03-01 10:00:00') AS line", received)
     .write.parquet(f"{folder}/view_log.parquet"))
    (spark.range(1).selectExpr(*place, "'1\t10.00\t2026-03-01 10:00:00\t1' AS line", received)
     .write.parquet(f"{folder}/order_log.parquet"))
    batches = f"{spark.conf.get('spark.checkpoint.dir')}/shoplens/late_data_expiry-*/pv_checkpoint/commits/[0-9]*"
    before = set(glob.glob(batches))
    got = {r["metric"]: r["value"] for r in streams.late_data_expiry(spark, folder).collect()}
    assert got == {"area_sales": 10, "page_views": 250_000}
    assert len(set(glob.glob(batches)) - before) <= 2  # the rows, and the end of their day
