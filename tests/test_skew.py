"""Operators that split hot keys, checked against brute force on skewed made-up data."""

import datetime as dt
import random
from decimal import Decimal

from shoplens.operators import deltas, ranking, sales, traffic


def test_second_view_with_a_hot_session(spark):
    rng = random.Random(7)
    base = dt.datetime(2026, 3, 1, 0, 0, 0)
    rows = []
    for i in range(9000):
        session = "HOT" if i % 3 == 0 else f"S{rng.randrange(800)}"
        ts = base + dt.timedelta(seconds=rng.randrange(2 * 86400) // 7 * 7)
        rows.append((i, session, ts, ts.date()))
    rows += [rows[5], rows[5]]
    df = spark.createDataFrame(rows, "msg_id bigint, session_id string, ts timestamp_ntz, day date")
    df = df.repartition(16)
    got = {(r["day"], r["session_id"]): r["qualified_at"] for r in traffic.qualified_sessions(df).collect()}
    groups = {}
    for _, session, ts, day in rows:
        groups.setdefault((day, session), []).append(ts)
    want = {k: sorted(v)[1] for k, v in groups.items() if len(v) >= 2}
    assert got == want


def test_running_total_with_a_hot_area(spark):
    rng = random.Random(11)
    base = dt.datetime(2026, 3, 1, 10, 0, 0)
    rows = []
    for i in range(6000):
        area = "1" if i % 3 == 0 else str(rng.randrange(2, 6))
        ts = base + dt.timedelta(seconds=rng.randrange(3 * 3600) // 30 * 30)
        rows.append((i, area, ts, ts.date(), Decimal(rng.randrange(-500, 50000)) / 100))
    df = spark.createDataFrame(rows, "msg_id bigint, area_id string, ts timestamp_ntz, day date, "
                                     "amount decimal(18,2)").repartition(8)
    got = {r["msg_id"]: r["running_amount"] for r in sales.running_area_sales(df).collect()}
    want, totals = {}, {}
    for msg_id, area, ts, day, amount in sorted(rows, key=lambda r: (r[2], r[0])):
        totals[(day, area)] = totals.get((day, area), Decimal(0)) + amount
        want[msg_id] = totals[(day, area)]
    assert got == want


def _sequential(rows, mode):
    state = {}
    for _, txid, day, cell, delta in sorted(rows):
        value, previous, last = state.get((day, cell), (Decimal(0), Decimal(0), None))
        if mode == "transactional":
            if txid != last:
                value, last = value + delta, txid
        else:
            if txid == last:
                value = previous + delta
            else:
                previous, value, last = value, value + delta, txid
        state[(day, cell)] = (value, previous, last)
    return {k: v[0] for k, v in state.items()}


def test_delta_merges_match_sequential_application(spark):
    rng = random.Random(3)
    rows, delivery = [], 0
    for txid in range(1, 400):
        for _ in range(rng.choice([1, 1, 1, 2, 3])):
            for cell in rng.sample(["amt_1", "amt_2", "pv_count"], 2) + ["HOT"]:
                delivery += rng.randrange(1, 3)
                rows.append((delivery, txid if rng.random() > 0.05 else txid - 1, "2026-03-01", cell,
                             Decimal(rng.randrange(0, 1000))))
    df = spark.createDataFrame(rows, "delivery_id bigint, txid bigint, day string, cell string, "
                                     "delta decimal(18,2)")
    for mode, merge in (("transactional", deltas.merge_transactional), ("opaque", deltas.merge_opaque)):
        got = {(r["day"], r["cell"]): r["value"] for r in merge(df, bucket_width=16).collect()}
        assert got == _sequential(rows, mode), mode


def test_dense_positions_follow_byte_order(spark):
    keys = ["b", "a", "a", "é", "Z", "10", "2", "b", "zz", ""]
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "row_key string, n int").repartition(4)
    got = {r["row_key"]: r["pos"] for r in ranking.dense_positions(df, "row_key").collect()}
    ordered = sorted(set(keys), key=lambda k: k.encode("utf-8"))
    assert got == {k: i + 1 for i, k in enumerate(ordered)}
