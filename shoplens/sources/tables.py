"""Stored input tables: the two topics landed as tables, lookup calls, the
keyed-store write log, per-batch state deltas and the two dimensions.

Readers take the folder that holds ``<name>.parquet`` and rely on Parquet
column pruning and filter pushdown; nothing here reads all columns eagerly.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Declared schemas, used for streaming reads where inference is not allowed.
ORDER_LOG_SCHEMA = ("msg_id bigint, topic_partition int, msg_offset bigint, "
                    "line string, received_at timestamp")
VIEW_LOG_SCHEMA = ("msg_id bigint, topic_partition int, msg_offset bigint, "
                   "msg_key string, line string, received_at timestamp")
LOOKUP_REQUESTS_SCHEMA = "request_id bigint, fn string, args string, requested_at timestamp"
CELL_PUTS_SCHEMA = ("put_id bigint, table_name string, row_key string, family string, "
                    "qualifier string, value string, written_at timestamp")
STATE_DELTAS_SCHEMA = "delivery_id bigint, txid bigint, day string, cell string, delta decimal(18,2)"
AREA_DIM_SCHEMA = "area_id string, area_name string, display_order int"
PROVINCE_DIM_SCHEMA = "province_id string, province_name string, area_id string"

SCHEMAS = {
    "order_log": ORDER_LOG_SCHEMA,
    "view_log": VIEW_LOG_SCHEMA,
    "lookup_requests": LOOKUP_REQUESTS_SCHEMA,
    "cell_puts": CELL_PUTS_SCHEMA,
    "state_deltas": STATE_DELTAS_SCHEMA,
    "area_dim": AREA_DIM_SCHEMA,
    "province_dim": PROVINCE_DIM_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Path of the stored table ``name`` in ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table by name from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def order_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order topic as stored: one row per delivered message."""
    return read_table(spark, data_dir, "order_log")


def view_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page-view topic as stored: one row per delivered message."""
    return read_table(spark, data_dir, "view_log")


def lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup calls: request id, function and space-separated keys."""
    return read_table(spark, data_dir, "lookup_requests")


def cell_puts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed store's write log."""
    return read_table(spark, data_dir, "cell_puts")


def state_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-batch deltas delivered to a transactional store."""
    return read_table(spark, data_dir, "state_deltas")


def area_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """The area dimension."""
    return read_table(spark, data_dir, "area_dim")


def province_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """The province dimension."""
    return read_table(spark, data_dir, "province_dim")
