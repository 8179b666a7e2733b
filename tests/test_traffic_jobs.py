"""Visit jobs against their DuckDB statements, on sf0.01 and on the odd tables."""

import json
import os

import pytest

from shoplens.plans import traffic
from tests.conftest import data_root
from tests.helpers import assert_same_rows, duckdb_for, ddl_to_simple

CASES = {
    "parse_views": (traffic.parse_views, traffic.PARSE_VIEWS_SQL,
                    "msg_id bigint, url string, session_id string, ts timestamp_ntz, day date"),
    "parse_views_exact": (traffic.parse_views_exact, traffic.PARSE_VIEWS_EXACT_SQL,
                          "msg_id bigint, url string, session_id string, day date"),
    "view_line_validation": (traffic.view_line_validation, traffic.VIEW_LINE_VALIDATION_SQL,
                             "msg_id bigint, topic_partition int, msg_offset bigint, line string, "
                             "reject_reason string"),
    "time_buckets": (traffic.time_buckets, traffic.TIME_BUCKETS_SQL,
                     "msg_id bigint, ts timestamp_ntz, minute timestamp_ntz, day date, day_key string"),
    "time_of_day_labels": (traffic.time_of_day_labels, traffic.TIME_OF_DAY_LABELS_SQL,
                           "msg_id bigint, ts timestamp_ntz, time_title string, x double"),
    "daily_page_views": (traffic.daily_page_views, traffic.DAILY_PAGE_VIEWS_SQL, "day date, pv bigint"),
    "session_page_views": (traffic.session_page_views, traffic.SESSION_PAGE_VIEWS_SQL,
                           "day date, session_id string, views bigint"),
    "daily_uv": (traffic.daily_uv, traffic.DAILY_UV_SQL, "day date, sessions bigint, uv bigint"),
    "landing_page_bounces": (traffic.landing_page_bounces, traffic.LANDING_PAGE_BOUNCES_SQL,
                             "day date, page string, sessions bigint, bounces bigint"),
    "page_transitions": (traffic.page_transitions, traffic.PAGE_TRANSITIONS_SQL,
                         "day date, page string, next_page string, moves bigint"),
    "qualified_sessions": (traffic.qualified_sessions, traffic.QUALIFIED_SESSIONS_SQL,
                           "day date, session_id string, qualified_at timestamp_ntz"),
    "hourly_uv": (traffic.hourly_uv, traffic.HOURLY_UV_SQL, "day date, hour int, uv bigint"),
    "hourly_uv_profile": (traffic.hourly_uv_profile, traffic.HOURLY_UV_PROFILE_SQL,
                          "day date, hourly array<bigint>"),
    "uv_curve": (traffic.uv_curve, traffic.UV_CURVE_SQL,
                 "day date, minute timestamp_ntz, time_title string, x double, uv bigint"),
    "latest_uv_point": (traffic.latest_uv_point, traffic.LATEST_UV_POINT_SQL,
                        "day date, time_title string, x double, uv bigint"),
    "compare_uv_curves": (traffic.compare_uv_curves, traffic.COMPARE_UV_CURVES_SQL,
                          "day date, time_title string, uv bigint, previous_uv bigint"),
    "compose_row_keys": (traffic.compose_row_keys, traffic.COMPOSE_ROW_KEYS_SQL,
                         "day date, session_id string, session_key string, minute_key string, "
                         "hour_key string, latest_key string"),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_duckdb_statement(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    job, sql, ddl = CASES[name]
    result = job(spark, data_dir)
    assert result.schema.simpleString() == f"struct<{ddl_to_simple(ddl)}>"
    assert_same_rows(result, duckdb_for(data_dir), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_series_json_matches_parsed(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    got = {r["day"]: json.loads(r["series"]) for r in traffic.uv_series_json(spark, data_dir).collect()}
    want = {d: json.loads(s) for d, s in duckdb_for(data_dir).execute(traffic.UV_SERIES_JSON_SQL).fetchall()}
    assert got.keys() == want.keys()
    for day, points in want.items():
        assert len(got[day]) == len(points)
        for g, w in zip(got[day], points):
            assert g["name"] == w["name"] and g["y"] == w["y"] and abs(g["x"] - w["x"]) < 1e-9


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_sessions_within_five_percent(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    got = dict((r[0], r[1]) for r in traffic.approx_daily_sessions(spark, data_dir).collect())
    exact = dict(duckdb_for(data_dir).execute(traffic.APPROX_DAILY_SESSIONS_SQL).fetchall())
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n, (day, got[day], n)


def test_visit_invariants(spark, sf001):
    """Hours add up to the day, the curve ends at the day, twice uv is at most pv."""
    daily = {r["day"]: r for r in traffic.daily_uv(spark, sf001).collect()}
    hourly = {}
    for r in traffic.hourly_uv(spark, sf001).collect():
        hourly[r["day"]] = hourly.get(r["day"], 0) + r["uv"]
    latest = {r["day"]: r["uv"] for r in traffic.latest_uv_point(spark, sf001).collect()}
    views_per_day = {}
    for r in traffic.session_page_views(spark, sf001).collect():
        views_per_day[r["day"]] = views_per_day.get(r["day"], 0) + r["views"]
    for day, row in daily.items():
        assert hourly.get(day, 0) == row["uv"] == latest.get(day, 0)
        assert 2 * row["uv"] <= views_per_day[day]
        assert row["uv"] <= row["sessions"]
