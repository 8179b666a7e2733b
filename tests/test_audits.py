"""Audits and profiles on hand-made rows: every status, ties and borders. All rows are made up."""

import datetime as dt
from decimal import Decimal

from shoplens.operators import metrics, traffic, views
from shoplens.plans import reports, store
from shoplens.sources import keyed_table
from shoplens.sources.tables import VIEW_LOG_SCHEMA

DAY = dt.date(2026, 3, 1)
CLOSE = dt.datetime(2026, 3, 1, 16, tzinfo=dt.timezone.utc)  # the day's local end


def log(spark, *lines):
    return spark.createDataFrame([(k, 0, k, None, line, CLOSE + dt.timedelta(minutes=m)) for k, (line, m) in enumerate(lines)],
                                 VIEW_LOG_SCHEMA)


def test_every_status_of_the_audit(spark):
    stored = spark.createDataFrame(
        [("2026-03-01", "amt_1", " 1.005e1 "), ("2026-03-01", "amt_2", "7"), ("2026-03-01", "amt_3", "3.00"),
         ("2026-03-01", "amt_4", "NaN"), ("2026-03-01", "amt_5", "lost"), ("", "amt_1", "0")], "row_key string, qualifier string, value string")
    again = spark.createDataFrame(
        [(DAY, "amt_1", Decimal("10.05")), (DAY, "amt_2", Decimal("7.01")), (DAY, "amt_4", Decimal("4.00")), (DAY, "pv_count", Decimal(0))],
        "day date, metric string, value decimal(18,2)")
    got = {(r["row_key"], r["metric"]): r["status"] for r in metrics.audit_metrics(stored, again).collect()}
    day = "2026-03-01"
    assert got == {(day, "amt_1"): "match", (day, "amt_2"): "differs", (day, "amt_3"): "not_in_topics",
                   (day, "amt_4"): "not_stored", (day, "pv_count"): "not_stored", ("", "amt_1"): "not_in_topics"}


def test_sessions_land_on_their_first_page(spark):
    lines = [" /B?x=1 \ta\t2026-03-01 10:00:00", "/a\ta\t2026-03-01 10:00:00", "/c\ta\t2026-03-01 09:59:59.9",
             "/b\tb\t2026-03-01 10:00:00", "/A?\tb\t2026-03-01 10:00:00", "/b\tc\t2026-03-01 12:00:00",
             "?q\td\t2026-03-01 12:00:00", "/b\t\t2026-03-01 12:00:00", "/b\te\t2026-03-01 12:00:00", "/b\te\t2026-03-01 12:00:00"]
    parsed = views.parse_views(log(spark, *[(line, 0) for line in lines]))
    got = {r["page"]: (r["sessions"], r["bounces"]) for r in traffic.landing_pages(parsed).collect()}
    assert got == {"/c": (1, 0), "/a": (1, 0), "/b": (3, 2), "": (1, 1)}
    assert sum(s - b for s, b in got.values()) == traffic.daily_uv(parsed).first()["uv"]


def test_moves_within_and_across_minutes(spark):
    seen = [("/a", "10:00:01"), ("/A?x", "10:00:02"), ("/b", "10:00:02"), ("/b", "10:03:00"), ("/a", "10:03:00"), ("/c", "23:59:59")]
    lines = [(f"{page}\ts\t2026-03-01 {time}", 0) for page, time in seen] + [("/c\ts\t2026-03-02 00:00:00", 0)]
    for repeats in (1, 2):
        moves = traffic.page_transitions(views.parse_views(log(spark, *lines * repeats))).collect()
        assert sorted((r["day"].day, r["page"], r["next_page"] or "", r["moves"]) for r in moves) == [
            (1, "/a", "/b", 2), (1, "/b", "/a", 1), (1, "/b", "/c", 1), (1, "/c", "", 1), (2, "/c", "", 1)]


def test_copies_of_a_view_make_no_moves(spark):
    at = dt.datetime(2026, 3, 1, 10)
    rows = [("s", "/a", at), ("s", "/b", at), ("s", None, at + dt.timedelta(minutes=5)), (None, "/a", at)]
    for repeats in (1, 3):
        seen = spark.createDataFrame([(at.date(), *row) for row in rows * repeats],
                                     "day date, session_id string, url string, ts timestamp_ntz")
        moves = traffic.page_transitions(seen).collect()
        assert sorted((r["page"] or "", r["next_page"] or "", r["moves"]) for r in moves) == [
            ("", "", 1), ("/a", "", 1), ("/a", "/b", 1), ("/b", "", 1)]


def test_repeated_lines_change_only_what_is_reported(spark, tmp_path):
    orders = ["1\t10.005\t2026-03-01 x\t1", "2\t-1\t2026-03-01\t1\t", "3\tabc\t2026-03-01\t1", None]
    seen = ["/a\ts\t2026-03-01 10:00:00", "/b\ts\t2026-03-01 10:00:00\tx", "/a\tt\t2026-03-01 10:00:00", "/a\tu\t2026-03-02"]
    found = []
    for repeats in (1, 3):
        folder = f"{tmp_path}/{repeats}"
        for name, lines in (("order_log", orders), ("view_log", seen)):
            log(spark, *[(line, 0) for line in lines * repeats]).write.parquet(f"{folder}/{name}.parquet")
        found.append({(r["day"].day, r["metric"]): (float(r["reported"]), float(r["without_repeats"]))
                      for r in reports.repeated_message_impact(spark, folder).collect()})
    once = {(1, "sales"): 9.01, (1, "orders"): 2, (1, "page_views"): 2, (1, "uv"): 1, (2, "page_views"): 1}
    assert found[0] == {key: (value, value) for key, value in once.items()}
    assert found[1] == {key: (2 if key[1] == "uv" else round(3 * value, 2), value) for key, value in once.items()}


def test_a_rebuilt_store_keeps_nothing_old(spark, tmp_path):
    orders = ["1\t10.5\t2026-03-01 x\t1", "2\tabc\t2026-03-01\t1"]
    seen = ["/a\ts\t2026-03-01 09:05:30", "/a\ts\t2026-03-01 09:05:30"]
    for name, lines in (("order_log", orders), ("view_log", seen)):
        log(spark, *[(line, 0) for line in lines]).write.parquet(f"{tmp_path}/{name}.parquet")
    path = f"{tmp_path}/store"
    old = spark.createDataFrame([("k", "q", "v", "state"), ("k", "q", "v", "another")], store.RESULT_SCHEMA)
    keyed_table.write_table(old, path, ["table_name"])
    point = {("uv", "1"), ("time_title", "9:5"), ("xValue", "9.091667")}
    expected = {("area_order", "2026-03-01_1", "order_amt", "10.50"), ("state", "2026-03-01", "amt_1", "10.50"),
                ("state", "2026-03-01", "orderNum_1", "1"), ("state", "2026-03-01", "pv_count", "2"),
                ("uv_table", "2026-03-01_hour_9", "uv", "1"),
                *(("uv_table", key, *cell) for key in ("202603010905", "2026-03-01_lastest") for cell in point)}
    for _ in range(2):
        store.rebuild_store(spark, str(tmp_path), path)
        cells = keyed_table.read_table(spark, path, store.RESULT_SCHEMA).select("table_name", "row_key", "qualifier", "value")
        assert sorted(map(tuple, cells.collect())) == sorted(expected)
