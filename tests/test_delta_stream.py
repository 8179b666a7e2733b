"""Stored totals that survive redelivered batches, against a plain loop over the deliveries."""

import os
import tempfile
from decimal import Decimal

import pytest

from shoplens.plans import store, streams
from shoplens.sources import tables
from shoplens.sources.tables import STATE_DELTAS_SCHEMA
from tests.conftest import data_root


def by_loop(deliveries):
    rows = {}
    for _, txid, day, cell, delta in sorted(deliveries):
        last, once, opaque, previous = rows.get((day, cell), (None, 0, 0, 0))
        if txid == last:
            rows[day, cell] = txid, once, previous + delta, previous
        else:
            rows[day, cell] = txid, once + delta, opaque + delta, opaque
    return rows


def stored(rows):
    return {(r["day"], r["cell"]): (r["txid"], r["transactional_value"], r["opaque_value"], r["opaque_previous"])
            for r in rows.collect()}


# Made-up deliveries: batches sent again with other deltas, across days, one day without text.
DELIVERIES = [(k, txid, day, cell, Decimal(delta)) for k, (txid, day, cell, delta) in enumerate([
    (1, "2026-03-01", "amt_1", 10), (2, "2026-03-01", "amt_1", 5), (2, "2026-03-01", "amt_1", 7), (1, "", "amt_1", 4),
    (2, "2026-03-01", "amt_1", 8), (3, "2026-03-01", "amt_1", 1), (2, "2026-03-02", "pv_count", 3), (2, "", "amt_1", 5),
    (3, "2026-03-02", "pv_count", 2), (3, "2026-03-02", "pv_count", 2), (2, "", "amt_1", 6), (2, "2026-03-01", "amt_1", 9)])]


@pytest.mark.parametrize("rows_per_batch", [None, 300])
def test_stream_equals_the_jobs_over_the_whole_log(spark, rows_per_batch):
    odd = os.path.join(data_root(), "odd")
    got = stored(streams.delta_state_stream(spark, odd, rows_per_batch=rows_per_batch))
    assert got == by_loop(tuple(r) for r in tables.state_deltas(spark, odd).select(
        "delivery_id", "txid", "day", "cell", "delta").collect())
    for job, place in ((store.merge_transactional_deltas, 1), (store.merge_opaque_deltas, 2)):
        assert {(r["day"], r["cell"]): r["value"] for r in job(spark, odd).collect()} == {k: v[place] for k, v in got.items()}
