"""The visit stream: what moves a session, what is kept, dropped, repeated and left alone.

All view lines are made up for the tests.
"""

import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shoplens.functions import fields, timefmt
from shoplens.plans import streams, traffic
from shoplens.sources.tables import VIEW_LOG_SCHEMA
from tests.conftest import data_root
from tests.helpers import assert_same_rows, duckdb_for

DAY1, DAY2 = dt.date(2026, 3, 1), dt.date(2026, 3, 2)


@pytest.mark.parametrize("rows_per_batch", [None, 12000])
def test_streams_equal_their_statements(spark, rows_per_batch):
    odd = os.path.join(data_root(), "odd")
    con = duckdb_for(odd)
    assert_same_rows(streams.uv_state_retention(spark, odd, rows_per_batch=rows_per_batch), con, streams.UV_STATE_RETENTION_SQL)
    changes = streams.uv_curve_changes(spark, odd, rows_per_batch=rows_per_batch)
    assert_same_rows(changes, con, streams.UV_CURVE_CHANGES_SQL)
    total = changes.groupBy("day").agg(F.sum("change").alias("uv"))
    assert {tuple(r) for r in total.collect()} == {(r["day"], r["uv"]) for r in traffic.daily_uv(spark, odd).collect() if r["uv"]}


def test_days_and_times_are_read_once(spark):
    """Spark splits the raw line again for each time that a filter reads its day."""
    the = F.col("the_value")
    for column in (timefmt.day_close(the), fields.parse_day(the), fields.parse_local_time(the)):
        assert str(column).count("the_value") == 1
