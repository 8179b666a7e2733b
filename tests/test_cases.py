"""Hand-written cases: ties, gaps, midnight, copies and malformed lines.

All lines below are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplens.operators import deltas, orders, sales, traffic, views
from shoplens.plans.reports import area_rows
from shoplens.sources.tables import ORDER_LOG_SCHEMA, VIEW_LOG_SCHEMA

ORDER_LINES = [
    "1\t10.10\t2014-01-07 08:00:00\t1",
    "2\t20.10\t2014-01-07 09:00:00\t2",
    "3\t80.1\t2014-01-08 08:00:00\t1",
    "4\t80.1\t2014-01-08 08:01:00\t1",
    "5\t60.0\t2014-01-08 08:02:00\t2",
    "6\t50.2\t2014-01-08 08:03:00\t2",
    "7\t80.1\t2014-01-08 08:04:00\t3",
    "8\t60.0\t2014-01-08 08:05:00\t4",
    "9\t60.0\t2014-01-08 08:06:00\t6",
    "10\t10.10\t2014-01-08 08:07:00\t7",
    "11\t10.10\t2014-01-08 08:08:00\t7",
    "12\t10.10\t2014-01-08 08:09:00\t7",
    "13\t20.10\t2014-01-08 08:10:00\t8",
    "13\t20.10\t2014-01-08 08:10:00\t8",
]

VIEW_LINES = [
    "shop.example\tA\t2014-01-07 02:05:10",
    "shop.example\tB\t2014-01-07 02:05:20",
    "shop.example\tA\t2014-01-07 02:05:30",
    "shop.example\tC\t2014-01-07 09:59:59",
    "shop.example\tA\t2014-01-07 10:00:00",
    "shop.example\tC\t2014-01-07 10:30:00",
    "shop.example\tB\t2014-01-07 10:30:36",
    "shop.example\tD\t2014-01-07 23:59:59",
    "shop.example\tD\t2014-01-08 00:00:01",
    "shop.example\tA\t2014-01-08 08:00:00",
    "shop.example\tA\t2014-01-08 08:00:00",
]

DAY7, DAY8 = dt.date(2014, 1, 7), dt.date(2014, 1, 8)


def order_log(spark, lines):
    received = dt.datetime(2014, 1, 8, 12, 0, 0)
    return spark.createDataFrame([(i + 1, 0, i, line, received) for i, line in enumerate(lines)],
                                 ORDER_LOG_SCHEMA)


def view_log(spark, lines):
    received = dt.datetime(2014, 1, 8, 12, 0, 0)
    return spark.createDataFrame([(i + 1, 0, i, None, line, received) for i, line in enumerate(lines)],
                                 VIEW_LOG_SCHEMA)


@pytest.fixture
def province_totals(spark):
    return sales.province_daily_totals(orders.province_orders(order_log(spark, ORDER_LINES)))


def test_province_totals_count_copies(province_totals):
    got = {r["province_id"]: (r["amount"], r["order_count"])
           for r in province_totals.where(F.col("day") == DAY8).collect()}
    assert got == {"1": (Decimal("160.20"), 2), "2": (Decimal("110.20"), 2), "3": (Decimal("80.10"), 1),
                   "4": (Decimal("60.00"), 1), "6": (Decimal("60.00"), 1), "7": (Decimal("30.30"), 3),
                   "8": (Decimal("40.20"), 2)}


def test_rankings_break_ties_by_code(province_totals):
    by_sales = sales.top_by_sales(province_totals).where(F.col("day") == DAY8).orderBy("rank")
    assert [r["province_id"] for r in by_sales.collect()] == ["1", "2", "3", "4", "6"]
    by_orders = sales.top_by_orders(province_totals).where(F.col("day") == DAY8).orderBy("rank")
    assert [r["province_id"] for r in by_orders.collect()] == ["7", "1", "2", "8", "3"]


def test_counts_beside_top_sellers(province_totals):
    def counts(scope):
        rows = sales.top_sales_with_counts(province_totals, count_scope=scope)
        return [r["order_count"] for r in rows.where(F.col("day") == DAY8).orderBy("rank").collect()]
    assert counts("all") == [2, 2, 1, 1, 1]
    assert counts("top_k") == [2, 2, 1, None, None]


def test_running_area_total(spark):
    rows = orders.timed_area_orders(order_log(spark, ORDER_LINES))
    running = sales.running_area_sales(rows).where((F.col("area_id") == "7") & (F.col("day") == DAY8))
    assert [r["running_amount"] for r in running.orderBy("ts", "msg_id").collect()] == [
        Decimal("10.10"), Decimal("20.20"), Decimal("30.30")]


def test_area_report_rounds_and_keeps_gaps(spark):
    totals = sales.area_daily_sales(orders.parse_area_orders(order_log(spark, ORDER_LINES)))
    dim = spark.createDataFrame([(str(i), f"Area {i}", i) for i in range(1, 6)],
                                "area_id string, area_name string, display_order int")
    rows = area_rows(totals, dim).where(F.col("day") == DAY8).orderBy("display_order").collect()
    assert [r["amount"] for r in rows] == [160, 110, 80, 60, None]
    assert [r["previous_amount"] for r in rows] == [10, 20, None, None, None]


def test_visits_across_batches_hours_and_midnight(spark):
    parsed = views.parse_views(view_log(spark, VIEW_LINES))
    qualified = traffic.qualified_sessions(parsed)
    got = {(r["day"], r["session_id"]): r["qualified_at"] for r in qualified.collect()}
    assert got == {(DAY7, "A"): dt.datetime(2014, 1, 7, 2, 5, 30), (DAY7, "C"): dt.datetime(2014, 1, 7, 10, 30),
                   (DAY7, "B"): dt.datetime(2014, 1, 7, 10, 30, 36), (DAY8, "A"): dt.datetime(2014, 1, 8, 8)}
    uv = {r["day"]: (r["sessions"], r["uv"]) for r in traffic.daily_uv(parsed).collect()}
    assert uv == {DAY7: (4, 3), DAY8: (2, 1)}
    hourly = {(r["day"], r["hour"]): r["uv"] for r in traffic.hourly_uv(qualified).collect()}
    assert hourly == {(DAY7, 2): 1, (DAY7, 10): 2, (DAY8, 8): 1}
    curve = [(r["day"], r["time_title"], r["x"], r["uv"])
             for r in traffic.uv_curve(qualified).orderBy("day", "minute").collect()]
    assert curve == [(DAY7, "2:5", 2.091667, 1), (DAY7, "10:30", 10.51, 3), (DAY8, "8:0", 8.0, 1)]
    latest = {r["day"]: (r["time_title"], r["uv"]) for r in
              traffic.latest_uv_point(traffic.uv_curve(qualified)).collect()}
    assert latest == {DAY7: ("10:30", 3), DAY8: ("8:0", 1)}
    pv = {r["day"]: r["pv"] for r in
          traffic.daily_page_views(views.parse_views_exact(view_log(spark, VIEW_LINES))).collect()}
    assert pv == {DAY7: 8, DAY8: 3}


def test_malformed_order_lines(spark):
    lines = ["1\tabc\t2014-01-07 08:00:00\t1", "2\t10.10\t2014-01-07 08:00:00",
             "3\t10.10\t2014-01-07 08:00:00\t", "4\t10.10\t2014-01-07 08:00:00\t1\textra",
             "5\t10.10\tnever\t1", None, "6\t 7.2530E+01 \t2014-01-07\t2", "7\t1,000.00\t2014-01-07\t2",
             "8\tNaN\t2014-01-07\t2", "9\t10.10\t2014-02-30 08:00:00\t2", "10\t-0.125\t2014-01-07\t2\r"]
    log = order_log(spark, lines)
    area = {r["order_id"]: r["amount"] for r in orders.parse_area_orders(log).collect()}
    assert area == {"1": Decimal("0.00"), "4": Decimal("10.10"), "6": Decimal("72.53"),
                    "7": Decimal("0.00"), "8": Decimal("0.00"), "10": Decimal("-0.13")}
    reasons = [r["reject_reason"] for r in orders.parse_orders(log).orderBy("msg_id").collect()]
    assert reasons == ["bad_amount", "too_few_fields", "too_few_fields", None, "bad_time", "null_line",
                       None, "bad_amount", "bad_amount", "bad_time", None]
    codes = {r["order_id"]: r["province_id"] for r in orders.province_orders(log).collect()}
    assert codes["10"] == "2\r"


def test_malformed_view_lines(spark):
    lines = ["h\tA", "h\tA\t2014-01-07 08:00:00\textra", "h\tA\t2014-01-07 08:00:00\t\t",
             "h\t\t2014-01-07 08:00:00", "h\tA\t2014-01-07 25:00:00", "h\tA\t2014-01-07 08:00:00.123"]
    log = view_log(spark, lines)
    visit = sorted(r["msg_id"] for r in views.parse_views(log).collect())
    exact = sorted(r["msg_id"] for r in views.parse_views_exact(log).collect())
    assert visit == [2, 3, 4, 6]
    assert exact == [3, 4, 5, 6]
    assert views.parse_views(log).where(F.col("msg_id") == 4).first()["session_id"] == ""
    reasons = {r["msg_id"]: r["reject_reason"] for r in views.view_rejects(log).collect()}
    assert reasons == {1: "too_few_fields", 5: "bad_time"}


def test_redelivered_batches(spark):
    rows = [(1, 1, "d", "c", Decimal("10")), (2, 2, "d", "c", Decimal("5")),
            (3, 2, "d", "c", Decimal("7")), (4, 3, "d", "c", Decimal("1"))]
    df = spark.createDataFrame(rows, "delivery_id bigint, txid bigint, day string, cell string, delta decimal(18,2)")
    assert deltas.merge_transactional(df).first()["value"] == 16
    assert deltas.merge_opaque(df).first()["value"] == 18
    assert deltas.merge_additive(df).first()["value"] == 23


def test_scalar_rules(spark):
    df = spark.createDataFrame([(Decimal("2.50"),), (Decimal("3.50"),)], "a decimal(18,2)")
    assert [r[0] for r in df.select(sales.whole_units(F.col("a"))).collect()] == [2, 4]
    days = spark.createDataFrame([(dt.date(2024, 3, 1),), (dt.date(2024, 3, 31),)], "day date")
    shifted = sales.shift_period(days).orderBy("day").collect()
    assert shifted[0]["prev_day"] == dt.date(2024, 2, 29)
    assert shifted[1]["prev_month_day"] == dt.date(2024, 2, 29)
    lenient = order_log(spark, ["1\t1\t2014-02-30 08:00:00\t1", "2\t1\t2014-13-01\t1"])
    got = {r["msg_id"]: (r["strict_day"], r["lenient_day"]) for r in orders.normalize_order_dates(lenient).collect()}
    assert got == {1: (None, dt.date(2014, 3, 2)), 2: (None, dt.date(2015, 1, 1))}
    counts = spark.createDataFrame([(12345,), (7,)], "n bigint")
    assert [r[0] for r in counts.select(sales.grouped_count(F.col("n"))).collect()] == ["12,345", "7"]


def test_command_line_runs_a_job(spark, sf001, tmp_path):
    from shoplens.__main__ import main, resolve
    assert resolve("sales.area_daily_sales").__name__ == "area_daily_sales"
    with pytest.raises(SystemExit):
        resolve("os.system")
    out = str(tmp_path / "result")
    main(["traffic.daily_uv", sf001, out])
    from shoplens.plans import traffic as traffic_jobs
    assert spark.read.parquet(out).count() == traffic_jobs.daily_uv(spark, sf001).count() > 0
