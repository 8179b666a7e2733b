"""Small hand-written cases; all lines in them are made up."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplens.functions import fields, timefmt
from shoplens.operators import orders as order_ops
from shoplens.plans import reports, sales, streams
from shoplens.sources import tables

from .helpers import assert_same_rows, duckdb_for
from .test_streams import odd


def test_amount_texts(spark):
    texts = {"1.0049999999999999999": "1.00", "\r2.5": "2.50", "\n3.005 ": "3.01", "-1e1": "-10.00", "NaN": None,
             "1,000": None, "": None, "1 2": None}
    table = spark.createDataFrame([(t,) for t in texts], "t string")
    found = {r.t: r.a for r in table.select("t", fields.parse_amount(F.col("t")).alias("a")).collect()}
    assert found == {t: a and Decimal(a) for t, a in texts.items()}


def test_time_labels_do_not_move_with_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:  # 02:30 does not exist there on this day
        ts = F.lit("2026-03-08 02:30:09").cast("timestamp_ntz")
        row = spark.range(1).select(timefmt.time_title(ts), timefmt.minute_key(ts), timefmt.day_text(ts.cast("date")),
                                    timefmt.compact_day(ts.cast("date"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(row) == ("2:30", "202603080230", "2026-03-08", "20260308")


def test_area_report_with_a_large_dimension(spark):
    day = dt.date(2026, 3, 2)
    totals = spark.createDataFrame([(day, "7", Decimal("12.50")), (day - dt.timedelta(1), "8", Decimal("3.50")),
                                    (day, "unknown", Decimal(1))], "day date, area_id string, amount decimal(18,2)")
    dim = spark.range(10_001).selectExpr("string(id) area_id", "'n' area_name", "int(id) display_order")
    rows = reports.area_rows(totals, dim).where("day = '2026-03-02'").collect()
    assert len(rows) == 10_001
    assert {r.area_id: (r.amount, r.previous_amount) for r in rows if r.amount is not None or r.previous_amount is not None} \
        == {"7": (12, None), "8": (None, 4)}


@pytest.mark.parametrize("rows_per_batch", [100_000, 3_000])
def test_late_rows_are_dropped_whatever_the_batches(spark, sf001, rows_per_batch):
    """The default lateness: exactly the rows that arrived over 6 hours after their local day's end are missing."""
    parsed = order_ops.parse_area_orders(tables.order_log(spark, sf001)).join(
        tables.order_log(spark, sf001).select("msg_id", "received_at").distinct(), "msg_id")
    end = F.unix_date(F.col("day")) * 86400 + 86400 - 8 * 3600 + 6 * 3600
    late = F.unix_micros("received_at") > end.cast("long") * 1_000_000
    assert parsed.where(late).count() > 0
    expected = {(r.day, r.area_id): r.amount for r in parsed.where(~late).groupBy("day", "area_id").agg(
        F.sum("amount").alias("amount")).collect()}
    found = streams.late_data_expiry(spark, sf001, rows_per_batch=rows_per_batch).where("metric = 'area_sales'")
    assert {(r.day, r.code): r["value"] for r in found.collect()} == expected


def test_area_sales_from_provinces(spark):
    assert_same_rows(sales.area_sales_from_provinces(spark, odd()), duckdb_for(odd()), sales.AREA_SALES_FROM_PROVINCES_SQL)
