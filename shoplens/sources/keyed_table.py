"""Keyed Parquet tables that are rewritten one partition at a time.

Plain Parquet has no MERGE or DELETE, so an update rewrites only the
partitions it touches, with Spark's dynamic partition overwrite. The new
content of those partitions is first written to a staging folder and read
back from there; the overwrite therefore never reads the files it replaces,
and a retry after a failure repeats the copy from a complete staged result.
Dynamic overwrite cannot empty a partition, so a change that leaves a touched
partition empty rewrites the whole table from its staged copy instead.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.files import path_exists


def columns_of(schema: str) -> list[str]:
    """The column names of a schema text."""
    return [field.split()[0] for field in schema.split(", ")]


def text_partition(text: str) -> Column:
    """A text column as partition value: with a letter before it, as an empty one would be read back as null."""
    return F.concat(F.lit("t"), F.col(text))


def for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Groups rows by partition before a partitioned write.

    The ``rebalance`` hint lets adaptive execution merge small partitions and
    split a skewed one, so each table partition gets a few right-sized files
    instead of one small file per task, and a huge partition is still written
    by many tasks.
    """
    return df.hint("rebalance", *partition_by)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Create (or replace) a keyed table partitioned by ``partition_by``."""
    (for_write(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(*partition_by).parquet(path))


def read_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a keyed table; an explicit schema avoids partition-type guessing."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a keyed table; one that nothing was written to yet is empty."""
    return read_table(spark, path, schema) if path_exists(spark, path) else spark.createDataFrame([], schema)


def _stage(df: DataFrame, staging_root: str, partition_by: Sequence[str],
           stage_path: str | None = None) -> DataFrame:
    """Write ``df`` to a staging folder and read it back from there.

    With a fixed ``stage_path`` a complete earlier staging (one with its
    ``_SUCCESS`` marker) is reused, so a retried batch finishes from the same
    content instead of recomputing it from a half-rewritten table.
    """
    spark = df.sparkSession
    staged = stage_path or os.path.join(staging_root, f"stage-{uuid.uuid4().hex[:12]}")
    if not (stage_path and path_exists(spark, f"{staged}/_SUCCESS")):
        # Static mode: only a whole-folder write leaves the _SUCCESS marker
        # that tells a retry the staged copy is complete.
        (for_write(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy(*partition_by).parquet(staged))
    return spark.read.schema(df.schema).parquet(staged)


def overwrite_partitions(staged: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace the partitions of ``path`` that ``staged``, a table stored elsewhere, has rows for."""
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def partition_values(spark: SparkSession, path: str, partition_by: Sequence[str],
                     schema: str) -> DataFrame:
    """The partition values present in a table."""
    return read_table(spark, path, schema).select(*partition_by).distinct()


def replace_partitions(spark: SparkSession, path: str, new_content: DataFrame,
                       touched: DataFrame, partition_by: Sequence[str],
                       staging_root: str, schema: str, stage_path: str | None = None,
                       may_empty: bool = True, derived: bool = False) -> None:
    """Replace the partitions listed in ``touched`` with ``new_content``.

    ``touched`` holds the partition values being rewritten (possibly to
    nothing); ``new_content`` holds their complete new rows. A table that
    does not exist yet is created. Callers whose change only adds or updates
    rows pass ``may_empty=False`` to skip the check for emptied partitions.
    A ``derived`` table is computed from other tables only, never from
    itself, so it is written without a staged copy: a retry recomputes it.
    """
    partition_by = list(partition_by)
    columns = columns_of(schema)
    new_content = new_content.select(*columns)
    if not path_exists(spark, path):
        write_table(new_content, path, partition_by)
        return
    if derived and not may_empty:
        (for_write(new_content, partition_by).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path))
        return
    staged = _stage(new_content, staging_root, partition_by, stage_path)
    if not may_empty:
        overwrite_partitions(staged, path, partition_by)
        return
    still_present = staged.select(*partition_by).distinct()
    existing = partition_values(spark, path, partition_by, schema)
    emptied = (touched.select(*partition_by).distinct()
               .join(existing, partition_by, "left_semi")
               .join(still_present, partition_by, "left_anti").limit(1).count() > 0)
    if not emptied:
        overwrite_partitions(staged, path, partition_by)
        return
    current = read_table(spark, path, schema)
    kept = current.join(touched.select(*partition_by).distinct(), partition_by, "left_anti")
    whole = _stage(kept.unionByName(staged), staging_root, partition_by,
                   f"{stage_path}-whole" if stage_path else None)
    (whole.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(*partition_by).parquet(path))


def pruning(touched: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """``touched`` ready to be joined to a keyed table so that only its partitions are read.

    Spark prunes a scan by the other side of a broadcast join if a comparison
    filters that side; this one holds for every partition value. There is one
    row for each touched partition, which bounds the broadcast.
    """
    for name in partition_by:
        touched = touched.where(F.length(F.col(name).cast("string")) >= 0)
    return F.broadcast(touched)


def upsert_rows(spark: SparkSession, path: str, updates: DataFrame, keys: Sequence[str],
                partition_by: Sequence[str], staging_root: str, schema: str,
                stage_path: str | None = None) -> None:
    """Set rows by key: updated keys take the new values, new keys are added,
    untouched rows stay. Only partitions holding an updated key are rewritten.
    """
    keys = list(keys)
    partition_by = list(partition_by)
    columns = columns_of(schema)
    if not path_exists(spark, path):
        write_table(updates.select(*columns), path, partition_by)
        return
    touched = updates.select(*partition_by).distinct()
    current = read_table(spark, path, schema).join(
        pruning(touched, partition_by), partition_by, "left_semi")
    kept = current.join(updates.select(*keys), keys, "left_anti")
    merged = kept.unionByName(updates.select(*columns))
    replace_partitions(spark, path, merged, touched, partition_by, staging_root, schema,
                       stage_path, may_empty=False)


def delete_rows(spark: SparkSession, path: str, condition, partition_by: Sequence[str],
                staging_root: str, schema: str) -> None:
    """Delete the rows matching ``condition``; only partitions holding one are rewritten."""
    partition_by = list(partition_by)
    current = read_table(spark, path, schema)
    touched = current.where(condition).select(*partition_by).distinct()
    remaining = current.join(pruning(touched, partition_by), partition_by, "left_semi").where(~condition)
    replace_partitions(spark, path, remaining, touched, partition_by, staging_root, schema)

