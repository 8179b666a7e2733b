"""Packing tokenized documents into as few fixed-length sequences as possible.

Documents are tokenized once into pieces of at most the sequence length.
Groups of pieces then start from a best-fit packing, which a local search
improves: it moves documents out of the emptiest sequence, or exchanges one or
two of them for one of another underfull sequence, always increasing the sum of
squared fills, until sequences run empty. It ends when the count reaches its
lower bound or no exchange helps.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import cut_lineage

SEQUENCE = 2048
#: Pieces packed together: enough that the last, partly filled sequence of a
#: group hardly counts, and a bound on a task's memory.
GROUP = 8192
END_ID = 0

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_END_TEXT = "<|endoftext|>"


@lru_cache(maxsize=1)
def _coder(folder: str) -> tiktoken.Encoding:
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as ranks:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=_SPLIT, mergeable_ranks=table,
                             special_tokens={_END_TEXT: len(table)})


def token_ids(text: str, folder: str) -> bytes:
    """The text's ids as little-endian 32-bit integers; an end-of-text mark in it is one id."""
    coder = _coder(folder)
    ids = coder.encode(text, allowed_special="all") if _END_TEXT in text else coder.encode_ordinary(text)
    return np.asarray(ids, "<u4").tobytes()


def cut_pieces(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = SEQUENCE,
               tokenizer_dir: str | None = None, keep_ids: bool = False) -> DataFrame:
    """Tokenize documents and cut those longer than ``length``.

    A document's ids are those of its text (null: empty) in the byte-level BPE
    vocabulary of ``tokenizer_dir`` (default: TOKENIZER_DIR), then the id 0.
    Returns a row for each piece: doc_id, piece, start, length, ids_crc32 and,
    if asked for, the ids as little-endian 32-bit integers. Of several pieces
    only the first may be shorter than ``length``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    end = np.asarray([END_ID], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                source, rows, kept = [], [], []
                for k, value in enumerate(part.column(1).to_pylist()):
                    ids = token_ids(value or "", folder) + end
                    size = len(ids) // 4
                    first = size % length or length
                    begins = [0, *range(first, size, length)]
                    for piece, begin in enumerate(begins):
                        stop = first if piece == 0 else begin + length
                        own = ids[4 * begin:4 * stop]
                        source.append(k)
                        rows.append((piece, begin, stop - begin, zlib.crc32(own)))
                        kept.append(own if keep_ids else None)
                piece, begin, size, crc = map(list, zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(source)), pa.array(piece, pa.int32()),
                     pa.array(begin, pa.int64()), pa.array(size, pa.int64()), pa.array(crc, pa.int64()),
                     *([pa.array(kept, pa.binary())] if keep_ids else [])],
                    ["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if keep_ids else [])])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids
    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text)).mapInArrow(cut, schema)


def pack_sizes(sizes: np.ndarray, capacity: int = SEQUENCE) -> np.ndarray:
    """The sequence number of each size, for as few sequences as the search finds."""
    owner = _best_fit(sizes, capacity)
    least = -(-int(sizes.sum()) // capacity)
    fill = np.bincount(owner, sizes).astype(np.int64)
    stuck = np.zeros(len(fill), bool)
    while (fill > 0).sum() > least:
        open_ = (fill > 0) & (fill < capacity) & ~stuck
        if not open_.any():
            break
        emptiest = int(np.flatnonzero(open_)[np.argmin(fill[open_])])
        if _improve(sizes, owner, fill, emptiest, capacity):
            stuck[:] = False  # the exchange may have made room that another sequence needs
        else:
            stuck[emptiest] = True
    return np.unique(owner, return_inverse=True)[1]


def _best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Largest first, each into the fullest sequence with room for it."""
    owner = np.zeros(len(sizes), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, count = 0, 0  # bit r of rooms is set while some sequence has r free places
    for k in np.argsort(-sizes, kind="stable"):
        size = int(sizes[k])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            number = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, number, count = capacity, count, count + 1
        owner[k] = number
        if room > size:
            with_room[room - size].append(number)
            rooms |= 1 << (room - size)
    return owner


def _improve(sizes: np.ndarray, owner: np.ndarray, fill: np.ndarray, donor: int, capacity: int) -> bool:
    """One exchange that moves as much as possible out of ``donor`` into a fuller sequence."""
    own = np.flatnonzero(owner == donor)
    fuller = (fill >= fill[donor]) & (fill < capacity)
    fuller[donor] = False
    others = np.flatnonzero(fuller[owner])
    if not len(others):
        return False
    room = capacity - fill[owner[others]]
    distinct, first = np.unique(sizes[own], return_index=True)
    offers = [(int(size), (own[k],)) for size, k in zip(distinct, first)]
    best, change = 0, None
    for size, given in offers:
        free = np.flatnonzero(room >= size)
        if len(free) and size > best:
            best, change = size, (given, others[free[np.argmin(room[free])]], False)
    if change is None:
        by_size = {int(s): own[sizes[own] == s] for s in distinct}
        offers += [(a + b, (by_size[a][0], by_size[b][-1])) for a in by_size for b in by_size
                   if a < b or a == b and len(by_size[a]) > 1]
        for size, given in offers:
            gain = size - sizes[others]
            gain = np.where(gain <= room, gain, 0)
            k = int(np.argmax(gain))
            if gain[k] > best:
                best, change = int(gain[k]), (given, others[k], True)
    if change is None:
        return False
    given, other, exchanged = change
    target = owner[other]
    owner[list(given)] = target
    if exchanged:
        owner[other] = donor
    fill[target] += best
    fill[donor] -= best
    return True


def pack_pieces(pieces: DataFrame, length: int = SEQUENCE) -> DataFrame:
    """Add sequence_id and offset to pieces of at most ``length`` tokens.

    The pieces of a sequence follow one another without gaps from offset 0.
    Every row is packed, repeated ones too; no pieces give no sequences.
    """
    pieces = cut_lineage(pieces, "pieces")
    groups = max(1, -(-pieces.count() // GROUP))
    fields = pieces.schema.names

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        held, rows = [], 0

        def packed() -> pa.RecordBatch:
            nonlocal number
            group = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            sizes = group.column(fields.index("length")).to_numpy(zero_copy_only=False)
            owner = pack_sizes(sizes, length)
            order = np.argsort(owner, kind="stable")
            before = np.cumsum(sizes[order]) - sizes[order]
            firsts = np.searchsorted(owner[order], np.arange(owner.max() + 1))
            offset = before - before[firsts][owner[order]]
            group = group.take(pa.array(order))
            out = pa.RecordBatch.from_arrays(
                [*group.columns, pa.array(owner[order] + number, pa.int64()), pa.array(offset, pa.int64())],
                [*fields, "sequence_id", "offset"])
            number += int(owner.max()) + 1
            return out

        for batch in batches:
            at = 0
            while at < batch.num_rows:
                part = batch.slice(at, 2 * GROUP - rows)
                held.append(part)
                at, rows = at + part.num_rows, rows + part.num_rows
                if rows == 2 * GROUP:
                    yield packed()
                    held, rows = [], 0
        if rows:
            yield packed()

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return pieces.repartition(groups).mapInArrow(pack, f"{schema}, sequence_id long, offset long")
