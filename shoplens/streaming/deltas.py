"""Per-batch deltas applied to stored totals as they are delivered.

The stored row of a total remembers its last batch and its value before that
batch, which is all it takes to skip or replace a redelivered batch. A
micro-batch is reduced to one row for each total and merged with the stored rows
of its days; earlier deliveries are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shoplens.operators import deltas as delta_ops
from shoplens.sources import keyed_table
from shoplens.streaming.batches import BatchFolders, stage_once
from shoplens.streaming.sinks import start

VALUES = "transactional_value decimal(18,2), opaque_value decimal(18,2), opaque_previous decimal(18,2)"
STATE_SCHEMA = f"day string, cell string, txid bigint, {VALUES}, folder_of_day string"


def stream_deltas(deltas: DataFrame, target: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keeps the stored row of every (day, cell) in ``target``. Deliveries must come in their order."""
    folders = BatchFolders(f"{checkpoint}-staging")

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stored = keyed_table.read_or_empty(spark, target, STATE_SCHEMA)

        def merged(staged: dict[str, DataFrame]) -> DataFrame:
            fresh = staged["changed"]
            days = keyed_table.pruning(fresh.select("folder_of_day").distinct(), ["folder_of_day"])
            kept = stored.join(days, "folder_of_day", "left_semi").join(fresh, ["day", "cell"], "left_anti")
            return kept.unionByName(fresh)

        def changed(_: dict[str, DataFrame]) -> DataFrame:
            summary = delta_ops.summarize_deliveries(batch)
            return delta_ops.apply_deliveries(stored, summary).withColumn("folder_of_day", keyed_table.text_partition("day"))

        staged = stage_once(spark, folders.folder(spark, batch_id),
                            {"changed": (STATE_SCHEMA, changed), "merged": (STATE_SCHEMA, merged)})
        keyed_table.overwrite_partitions(staged["merged"], target, ["folder_of_day"])

    return start(deltas.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process), once)
