"""Lookups as of a moment, against plain loops over made-up rows."""

import datetime as dt
import random
import tempfile

import pytest
from shoplens.operators.asof import as_of
from shoplens.sources.tables import LOOKUP_REQUESTS_SCHEMA

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def after(seconds):
    return START + dt.timedelta(seconds=seconds)


@pytest.mark.parametrize("chunk", [1, 7, 10_000])
def test_as_of_equals_plain_loops(spark, chunk):
    draw = random.Random(chunk)
    keys = ["hot"] * 6 + ["cold", "unasked"]  # most facts are of one key
    facts = [(draw.choice(keys), draw.randrange(60), draw.randrange(-5, 9), k) for k in range(400)]
    asked = [(draw.choice(["hot", "cold", "unknown"]), draw.randrange(-5, 70), k) for k in range(80)] + [("hot", 30, 80)] * 2
    told = spark.createDataFrame([(k, after(t), v, (t, n)) for k, t, v, n in facts],
                                 "key string, at timestamp, amount int, seen struct<t:int,n:int>")
    questions = spark.createDataFrame([(k, after(t), n) for k, t, n in asked], "key string, at timestamp, number int")
    got = as_of(told, questions, ["key"], sums=["amount"], latest=["seen"], chunk=chunk)
    want = []
    for key, t, number in asked:
        own = [f for f in facts if f[0] == key and f[1] <= t]
        want.append((number, sum(f[2] for f in own) if own else None, max((f[1], f[3]) for f in own) if own else None))
    assert sorted(((r["number"], r["amount"], r["seen"] and tuple(r["seen"])) for r in got.collect()), key=str) == \
        sorted(want, key=str)
