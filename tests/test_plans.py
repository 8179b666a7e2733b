"""Physical plans keep the properties the jobs are designed around."""

import contextlib
import io

import pytest

from shoplens.plans import sales, store, traffic


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_topic_scans_read_only_the_line(spark, sf001):
    plan = plan_text(sales.area_daily_sales(spark, sf001))
    assert "ReadSchema: struct<line:string>" in plan
    plan = plan_text(traffic.qualified_sessions(spark, sf001))
    assert "ReadSchema: struct<msg_id:bigint,line:string>" in plan


def test_second_view_is_limited_before_the_shuffle(spark, sf001):
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        traffic.qualified_sessions(spark, sf001).explain()
    lines = buffer.getvalue().splitlines()
    partial = [i for i, line in enumerate(lines) if "row_number(), 2, Partial" in line]
    exchange = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(day" in line]
    assert partial and exchange and exchange[0] < partial[0]


def test_totals_aggregate_before_the_shuffle(spark, sf001):
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        sales.province_daily_sales(spark, sf001).explain()
    lines = [line.strip() for line in buffer.getvalue().splitlines()]
    aggregate_lines = [i for i, line in enumerate(lines) if "HashAggregate" in line]
    exchange_lines = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    assert len(aggregate_lines) >= 2 and exchange_lines
    assert aggregate_lines[0] < exchange_lines[0] < aggregate_lines[-1]


def test_store_key_filters_reach_the_scan(spark, sf001):
    plan = plan_text(store.get_cell_row(spark, sf001))
    assert "PushedFilters: [IsNotNull(table_name), IsNotNull(row_key), IsNotNull(value), " \
           "EqualTo(table_name,uv_table), EqualTo(row_key,2026-03-14_lastest)]" in plan


def test_transitions_move_each_view_once(spark, sf001):
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        traffic.page_transitions(spark, sf001).explain()
    # The views by minute, for moves within minutes and for those across; the latter by session; the counts.
    assert buffer.getvalue().count("Exchange hashpartitioning") == 4
