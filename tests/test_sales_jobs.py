"""Sales jobs against their DuckDB statements, on sf0.01 and on the odd tables."""

import pytest

from shoplens.plans import sales
from tests.helpers import assert_same_rows, duckdb_for, ddl_to_simple

CASES = {
    "parse_area_orders": (sales.parse_area_orders, sales.PARSE_AREA_ORDERS_SQL,
                          "msg_id bigint, order_id string, amount decimal(18,2), day date, area_id string"),
    "parse_province_orders": (sales.parse_province_orders, sales.PARSE_PROVINCE_ORDERS_SQL,
                              "msg_id bigint, order_id string, amount decimal(18,2), day date, "
                              "province_id string, reject_reason string"),
    "order_line_validation": (sales.order_line_validation, sales.ORDER_LINE_VALIDATION_SQL,
                              "msg_id bigint, topic_partition int, msg_offset bigint, line string, "
                              "reject_reason string"),
    "normalize_order_dates_lenient": (sales.normalize_order_dates_lenient,
                                      sales.NORMALIZE_ORDER_DATES_LENIENT_SQL,
                                      "msg_id bigint, time_text string, strict_day date, lenient_day date"),
    "area_daily_sales": (sales.area_daily_sales, sales.AREA_DAILY_SALES_SQL,
                         "day date, area_id string, amount decimal(18,2)"),
    "province_daily_sales": (sales.province_daily_sales, sales.PROVINCE_DAILY_SALES_SQL,
                             "day date, province_id string, amount decimal(18,2), order_count bigint"),
    "running_area_sales": (sales.running_area_sales, sales.RUNNING_AREA_SALES_SQL,
                           "msg_id bigint, day date, area_id string, ts timestamp_ntz, "
                           "amount decimal(18,2), running_amount decimal(18,2)"),
    "top_provinces_by_sales": (sales.top_provinces_by_sales, sales.TOP_PROVINCES_BY_SALES_SQL,
                               "day date, rank int, province_id string, amount decimal(18,2)"),
    "top_provinces_by_orders": (sales.top_provinces_by_orders, sales.TOP_PROVINCES_BY_ORDERS_SQL,
                                "day date, rank int, province_id string, order_count bigint"),
    "top_sales_with_counts": (sales.top_sales_with_counts, sales.TOP_SALES_WITH_COUNTS_SQL,
                              "day date, rank int, province_id string, amount decimal(18,2), "
                              "order_count bigint"),
    "compare_area_sales": (sales.compare_area_sales, sales.COMPARE_AREA_SALES_SQL,
                           "day date, area_id string, amount decimal(18,2), previous_amount decimal(18,2)"),
    "pivot_area_sales": (sales.pivot_area_sales, sales.PIVOT_AREA_SALES_SQL,
                         "day date, area_1 decimal(18,2), area_2 decimal(18,2), area_3 decimal(18,2), "
                         "area_4 decimal(18,2), area_5 decimal(18,2)"),
    "shift_period": (sales.shift_period, sales.SHIFT_PERIOD_SQL,
                     "day date, area_id string, amount decimal(18,2), prev_day date, prev_month_day date"),
    "province_sales_named": (sales.province_sales_named, sales.PROVINCE_SALES_NAMED_SQL,
                             "day date, province_id string, province_name string, amount decimal(18,2), "
                             "order_count bigint"),
    "format_province_metrics": (sales.format_province_metrics, sales.FORMAT_PROVINCE_METRICS_SQL,
                                "day date, province_id string, amount_whole decimal(18,0), "
                                "order_count_text string"),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_duckdb_statement(spark, name, folder):
    import os
    from tests.conftest import data_root
    data_dir = os.path.join(data_root(), folder)
    job, sql, ddl = CASES[name]
    result = job(spark, data_dir)
    assert result.schema.simpleString() == f"struct<{ddl_to_simple(ddl)}>"
    assert_same_rows(result, duckdb_for(data_dir), sql)

