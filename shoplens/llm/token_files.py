"""Token files: the ids of all documents as one array, with compressed document borders.

Documents are sorted by id and tokenized into blocks. A block holds the ids of
its documents one after another, as plain little-endian integers, and the
documents' ends in that array as an Elias-Fano code: the low bits of each end
side by side, the high bits as one bit string in which the k-th set bit belongs
to the k-th end. That takes about 2 + log2(mean length) bits for a document,
instead of 64, and a sparse count of the set bits finds any end without decoding
the others.

Blocks are rows of Parquet files, so Spark commits them whole, on any file
system, even if executors are lost while writing. A second small table tells how
many ids come before each block.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.packing import token_ids

END_ID = 2
#: A block is closed once it has so many ids or documents. A longer document has a block of its own.
BLOCK_IDS = 1 << 21
BLOCK_DOCUMENTS = 1 << 16
#: The number of set bits is kept before every stretch of so many 64-bit words.
STRETCH = 8

BLOCK_SCHEMA = ("part int, block int, doc_ids array<long>, n_ids long, low_width int, low binary, high binary, "
                "ones_before binary, ids binary")


class Borders:
    """The rising ends of a block's documents as an Elias-Fano code."""

    def __init__(self, count: int, low_width: int, low: bytes, high: bytes, ones_before: bytes):
        self.count, self.low_width = count, low_width
        self.low, self.high, self.ones_before = low, high, ones_before

    @classmethod
    def encode(cls, ends: np.ndarray) -> Borders:
        """Encode rising whole numbers."""
        count = len(ends)
        width = max(0, (int(ends[-1]) // count).bit_length() - 1) if count else 0
        ends = ends.astype(np.uint64)
        low = (ends[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
        ones = (ends >> np.uint64(width)).astype(np.int64) + np.arange(count)
        words = (int(ones[-1]) // 64 + 1) if count else 0
        bits = np.zeros(-(-words // STRETCH) * STRETCH * 64, np.uint8)
        bits[ones] = 1
        high = np.packbits(bits, bitorder="little")
        in_stretch = bits.reshape(-1, STRETCH * 64).sum(axis=1, dtype=np.uint32)
        before = np.cumsum(in_stretch, dtype=np.uint32) - in_stretch
        return cls(count, width, np.packbits(low.astype(np.uint8).ravel(), bitorder="little").tobytes(),
                   high.tobytes(), before.astype("<u4").tobytes())

    def select(self, which: np.ndarray) -> np.ndarray:
        """The ends of the documents numbered ``which`` (from 0)."""
        before = np.frombuffer(self.ones_before, "<u4")
        words = np.frombuffer(self.high, "<u8").reshape(-1, STRETCH)
        stretch = np.searchsorted(before, which, "right") - 1
        left = which - before[stretch]
        ones = np.cumsum(np.bitwise_count(words[stretch]), axis=1, dtype=np.int64)
        word = (ones <= left[:, None]).sum(axis=1)
        rows = np.arange(len(which))
        left = left - np.where(word > 0, ones[rows, word - 1], 0)
        bits = (words[stretch, word][:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1)
        bit = (np.cumsum(bits, axis=1) <= left[:, None]).sum(axis=1)
        high = (stretch * STRETCH + word) * 64 + bit - which
        return (high << self.low_width) + self._low(which)

    def _low(self, which: np.ndarray) -> np.ndarray:
        """The low bits of the ends numbered ``which``, read from the bytes that hold them."""
        if not self.low_width:
            return np.zeros(len(which), np.int64)
        data = np.frombuffer(self.low + bytes(8), np.uint8)
        first = which * self.low_width
        held = data[(first // 8)[:, None] + np.arange(8)].copy().view("<u8").ravel()
        return ((held >> (first % 8).astype(np.uint64)) & np.uint64((1 << self.low_width) - 1)).astype(np.int64)


def write_token_files(docs: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text",
                      tokenizer_dir: str | None = None, end_id: int = END_ID) -> None:
    """Tokenize ``docs`` and write them in the order of their ids to a new folder ``path``.

    A document's ids are those of its text (null: empty) in the byte-level BPE
    vocabulary of ``tokenizer_dir`` (default: TOKENIZER_DIR), then ``end_id``.
    Null ids come first; rows of one id follow one another. An empty table gives
    files without blocks.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    end = np.asarray([end_id], "<u4").tobytes()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, names, sizes, ids, held = TaskContext.get().partitionId(), 0, [], [], [], 0

        def closed() -> pa.RecordBatch:
            ends = np.cumsum(sizes)
            borders = Borders.encode(ends)
            row = [part, block, names, int(ends[-1]), borders.low_width, borders.low, borders.high,
                   borders.ones_before, b"".join(ids)]
            return pa.RecordBatch.from_arrays([pa.array([v], kind) for v, kind in zip(row, kinds)], labels)

        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part_of = batch.slice(at, 512)
                for name, value in zip(part_of.column(0).to_pylist(), part_of.column(1).to_pylist()):
                    own = token_ids(value or "", folder) + end
                    names.append(name)
                    sizes.append(len(own) // 4)
                    ids.append(own)
                    held += sizes[-1]
                    if held >= BLOCK_IDS or len(names) == BLOCK_DOCUMENTS:
                        yield closed()
                        block, names, sizes, ids, held = block + 1, [], [], [], 0
        if names:
            yield closed()

    kinds = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.int64(), pa.int32(), *[pa.binary()] * 4]
    labels = [field.split()[0] for field in BLOCK_SCHEMA.split(", ")]
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    spread = F.xxhash64("text")  # a repeated id can fill several partitions
    (rows.repartitionByRange("doc_id", spread).sortWithinPartitions("doc_id", spread)
     .mapInArrow(blocks, BLOCK_SCHEMA).write.option("compression", "zstd").parquet(f"{path}/blocks"))
    _write_starts(docs.sparkSession, path)


def _write_starts(spark: SparkSession, path: str) -> None:
    """Write the number of ids before each block, from the sizes of blocks and partitions."""
    sizes = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks").select("part", "block", "n_ids")
    before = (Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("_n")).select(
        "part", F.coalesce(F.sum("_n").over(Window.orderBy("part").rowsBetween(*before)), F.lit(0)).alias("_before"))
    within = F.sum("n_ids").over(Window.partitionBy("part").orderBy("block").rowsBetween(*before))
    (sizes.join(parts, "part")
     .select("part", "block", (F.col("_before") + F.coalesce(within, F.lit(0))).cast("long").alias("first"))
     .write.parquet(f"{path}/starts"))


def read_token_files(spark: SparkSession, path: str, keep_ids: bool = False) -> DataFrame:
    """A row for each document of the files in ``path``.

    ``start`` is the number of ids before the document in the whole array,
    ``n_tokens`` its number of ids with the end id, and ``ids_crc32`` the checksum
    of those ids as little-endian 32-bit integers. With ``keep_ids`` they follow.
    """
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                count = len(row["doc_ids"])
                borders = Borders(count, row["low_width"], row["low"], row["high"], row["ones_before"])
                ids = memoryview(row["ids"])
                for at in range(0, count, 4096):
                    which = np.arange(at, min(at + 4096, count))
                    ends = borders.select(which)
                    starts = np.concatenate([borders.select(which[:1] - 1) if at else [0], ends[:-1]])
                    own = [ids[4 * a:4 * b] for a, b in zip(starts.tolist(), ends.tolist())]
                    columns = [pa.array([row["part"]] * len(which), pa.int32()),
                               pa.array([row["block"]] * len(which), pa.int32()),
                               pa.array(row["doc_ids"][at:at + 4096], pa.int64()), pa.array(starts, pa.int64()),
                               pa.array(ends - starts, pa.int64()), pa.array(map(zlib.crc32, own), pa.int64())]
                    if keep_ids:
                        columns.append(pa.array([bytes(o) for o in own], pa.binary()))
                    yield pa.RecordBatch.from_arrays(columns, labels)

    schema = "part int, block int, doc_id long, _in_block long, n_tokens long, ids_crc32 long" + ", ids binary" * keep_ids
    labels = [field.split()[0] for field in schema.split(", ")]
    found = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks").mapInArrow(documents, schema)
    starts = spark.read.schema("part int, block int, first long").parquet(f"{path}/starts")
    return found.join(starts, ["part", "block"]).select(
        "doc_id", (F.col("first") + F.col("_in_block")).alias("start"), "n_tokens", "ids_crc32",
        *["ids"] * keep_ids)
