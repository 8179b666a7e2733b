"""Lookup requests answered as they arrive, from what the result store holds by then."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shoplens.operators import lookups as lookup_ops
from shoplens.streaming.batches import BatchFolders
from shoplens.streaming.sinks import start

ANSWER_SCHEMA = ("request_id bigint, token_pos int, row_key string, qualifier string, value string, "
                 "written_at timestamp, age_seconds bigint")


def stream_answers(requests: DataFrame, read_writes: Callable[[], DataFrame], target: str, checkpoint: str,
                   once: bool = True) -> StreamingQuery:
    """Writes the answers to each micro-batch of requests to a folder of its own in ``target``.

    ``read_writes`` opens the store's write log and is called for every batch, so
    later requests see what was written after the stream began. A repeated batch
    replaces its own answers; as they depend on the writes up to each request only,
    they stay the same.
    """
    def answer(batch: DataFrame, batch_id: int) -> None:
        name = BatchFolders.batch_name(batch.sparkSession, batch_id)
        (lookup_ops.stored_answers(batch, read_writes())
         .write.mode("overwrite").parquet(f"{target}/batch={name}"))

    return start(requests.writeStream.option("checkpointLocation", checkpoint).foreachBatch(answer), once)
