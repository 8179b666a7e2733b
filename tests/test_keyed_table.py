"""Partition-scoped rewrites of keyed Parquet tables."""

import datetime as dt

from pyspark.sql import functions as F

from shoplens.sources import keyed_table

SCHEMA = "key string, value bigint, day date"
D1, D2 = dt.date(2026, 3, 1), dt.date(2026, 3, 2)


def rows(table):
    return sorted((r["key"], r["value"], r["day"]) for r in table.collect())


def test_upsert_creates_then_merges_only_touched_partitions(spark, tmp_path):
    path, staging = str(tmp_path / "t"), str(tmp_path / "staging")
    first = spark.createDataFrame([("a", 1, D1), ("b", 2, D1), ("c", 3, D2)], SCHEMA)
    keyed_table.upsert_rows(spark, path, first, ["day", "key"], ["day"], staging, SCHEMA)
    update = spark.createDataFrame([("a", 10, D1), ("d", 4, D1)], SCHEMA)
    keyed_table.upsert_rows(spark, path, update, ["day", "key"], ["day"], staging, SCHEMA)
    assert rows(keyed_table.read_table(spark, path, SCHEMA)) == [
        ("a", 10, D1), ("b", 2, D1), ("c", 3, D2), ("d", 4, D1)]


def test_delete_that_empties_a_partition_removes_its_rows(spark, tmp_path):
    path, staging = str(tmp_path / "t"), str(tmp_path / "staging")
    keyed_table.write_table(spark.createDataFrame([("a", 1, D1), ("b", 2, D2)], SCHEMA), path, ["day"])
    keyed_table.delete_rows(spark, path, F.col("key") == "a", ["day"], staging, SCHEMA)
    assert rows(keyed_table.read_table(spark, path, SCHEMA)) == [("b", 2, D2)]


def test_retry_reuses_a_complete_staged_copy(spark, tmp_path):
    path, staging = str(tmp_path / "t"), str(tmp_path / "staging")
    keyed_table.write_table(spark.createDataFrame([("a", 1, D1)], SCHEMA), path, ["day"])
    stage = str(tmp_path / "staging" / "batch-7")
    touched = spark.createDataFrame([(D1,)], "day date")
    keyed_table.replace_partitions(spark, path, spark.createDataFrame([("a", 2, D1)], SCHEMA), touched,
                                   ["day"], staging, SCHEMA, stage_path=stage, may_empty=False)
    # A retry of the same batch computing different content still finishes from the staged copy.
    keyed_table.replace_partitions(spark, path, spark.createDataFrame([("a", 99, D1)], SCHEMA), touched,
                                   ["day"], staging, SCHEMA, stage_path=stage, may_empty=False)
    assert rows(keyed_table.read_table(spark, path, SCHEMA)) == [("a", 2, D1)]
