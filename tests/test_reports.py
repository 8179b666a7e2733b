"""Dashboard reports, the KPI summary and the approximate median."""

import math
import os

import pytest

from shoplens.plans import reports, sales, traffic
from tests.conftest import data_root
from tests.helpers import assert_same_rows, ddl_to_simple, duckdb_for

CASES = {
    "area_report": (reports.area_report, reports.AREA_REPORT_SQL,
                    "day date, display_order int, area_id string, area_name string, "
                    "amount decimal(18,0), previous_amount decimal(18,0)"),
    "leaderboard_report": (reports.leaderboard_report, reports.LEADERBOARD_REPORT_SQL,
                           "day date, rank int, province_id string, province_name string, "
                           "amount decimal(18,0), order_count bigint"),
    "late_arrival_profile": (reports.late_arrival_profile, reports.LATE_ARRIVAL_PROFILE_SQL,
                             "topic string, day date, hours_late int, late_rows bigint, lost_rows bigint, "
                             "day_rows bigint"),
    "repeated_message_impact": (reports.repeated_message_impact, reports.REPEATED_MESSAGE_IMPACT_SQL,
                                "day date, metric string, reported decimal(18,2), without_repeats decimal(18,2)"),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_duckdb_statement(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    job, sql, ddl = CASES[name]
    result = job(spark, data_dir)
    assert result.schema.simpleString() == f"struct<{ddl_to_simple(ddl)}>"
    assert_same_rows(result, duckdb_for(data_dir), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_median_estimate_rank_is_close(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    got = {(r[0], r[1]): r[2] for r in reports.approx_order_amount_median(spark, data_dir).collect()}
    ranks = {}
    for day, province, amount, rank, n in duckdb_for(data_dir).execute(
            reports.ORDER_AMOUNT_RANKS_SQL).fetchall():
        ranks.setdefault((day, province), {"n": n, "ranks": {}})["ranks"].setdefault(amount, []).append(rank)
    assert got.keys() == ranks.keys()
    for key, estimate in got.items():
        n = ranks[key]["n"]
        target = math.ceil(n / 2)
        slack = max(1, 0.01 * n)
        assert estimate in ranks[key]["ranks"], key
        assert any(abs(r - target) <= slack for r in ranks[key]["ranks"][estimate]), key


def test_traffic_report_agrees_with_parts(spark, sf001):
    report = {r["day"]: r for r in reports.traffic_report(spark, sf001).collect()}
    daily = {r["day"]: r["uv"] for r in traffic.daily_uv(spark, sf001).collect() if r["uv"] > 0}
    assert report.keys() == daily.keys()
    for day, row in report.items():
        assert row["uv"] == daily[day] == sum(row["hourly"])
        assert len(row["hourly"]) == 24


def test_kpi_summary_agrees_with_parts(spark, sf001):
    kpi = {r["day"]: r for r in reports.daily_kpi_summary(spark, sf001).collect()}
    uv = {r["day"]: (r["sessions"], r["uv"]) for r in traffic.daily_uv(spark, sf001).collect()}
    pv = {r["day"]: r["pv"] for r in traffic.daily_page_views(spark, sf001).collect()}
    sold = {}
    for r in sales.province_daily_sales(spark, sf001).collect():
        s, n = sold.get(r["day"], (0, 0))
        sold[r["day"]] = (s + r["amount"], n + r["order_count"])
    assert set(kpi) == set(uv) | set(pv) | set(sold)
    for day, row in kpi.items():
        assert (row["sessions"], row["uv"]) == uv.get(day, (None, None))
        assert row["page_views"] == pv.get(day)
        assert (row["sales"], row["order_rows"]) == sold.get(day, (None, None))
