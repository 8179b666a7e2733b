"""Hard negatives: rows of another label that are almost as near to an anchor as its positives.

Nearness is the inner product. Rows are dealt into blocks, and every anchor
visits every block. A block's rows are held in buckets of similar length, each
with its vectors' coordinates in sorted lists. How much a row must reach at least
gives, for a bucket, the widest angle it may have to the anchor, and so the range
in which each of its coordinates must lie. The ranges of the anchor's few largest
coordinates are looked up in the sorted lists; only rows in all of them are
multiplied out, exactly, in whole numbers. The method is that of LEMP
(Teflioudi, Gemulla and Mykytiuk, 2015).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import cut_lineage

#: Entries of the vectors in one block, which bounds a task's memory.
BLOCK_ENTRIES = 1 << 23
#: A bucket's shortest vector has at least this part of its longest one's length.
SIMILAR_LENGTH = 0.9
#: Coordinates of an anchor that are looked up in the sorted lists.
FOCUS = 4
#: Covers rounding in the coordinates of vectors scaled to length 1.
SLACK = 2e-7
#: Squared lengths must stay below this, so that no inner product overflows.
LONGEST = 2.0 ** 62

CANDIDATES = "anchor_id long, place int, other_id long, score long"


class _Bucket:
    """Vectors of similar length with sorted lists of their coordinates."""

    def __init__(self, x: np.ndarray, lengths: np.ndarray, ids: np.ndarray, labels: np.ndarray):
        self.x, self.ids, self.labels, self.longest = x, ids, labels, float(lengths.max())
        self.unit = np.asfortranarray((x / np.maximum(lengths, 1e-300)[:, None]).astype(np.float32))
        self.order = np.argsort(self.unit, axis=0).astype(np.int32).T.copy()
        self.sorted = np.take_along_axis(self.unit.T, self.order, axis=1)

    def reaching(self, unit: np.ndarray, focus: np.ndarray, cosine: float) -> np.ndarray | slice:
        """Rows whose coordinates allow at least ``cosine`` to the vector ``unit`` of length 1."""
        widest = np.arccos(np.clip(cosine, -1, 1))
        own = np.arccos(np.clip(unit[focus], -1, 1))
        low = np.cos(np.minimum(own + widest, np.pi)) - SLACK
        high = np.cos(np.maximum(own - widest, 0)) + SLACK
        spans = [(np.searchsorted(self.sorted[f], a, "left"), np.searchsorted(self.sorted[f], b, "right"))
                 for f, a, b in zip(focus, low, high)]
        first = int(np.argmin([b - a for a, b in spans]))
        a, b = spans[first]
        if 2 * (b - a) > len(self.ids):  # reading all in order is cheaper than picking so many
            return slice(None)
        rows = self.order[focus[first], a:b]
        for k, f in enumerate(focus):
            if k != first:
                rows = rows[(self.unit[rows, f] >= low[k]) & (self.unit[rows, f] <= high[k])]
        return rows


class _Buckets:
    """The buckets of one block, longest vectors first."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, x: np.ndarray):
        lengths = np.sqrt((x.astype(np.float64) ** 2).sum(axis=1))
        order = np.argsort(-lengths, kind="stable")
        ids, labels, x, lengths = ids[order], labels[order], x[order], lengths[order]
        self.parts, at = [], 0
        while at < len(ids):
            end = int(np.searchsorted(-lengths, -SIMILAR_LENGTH * lengths[at], "right"))
            self.parts.append(_Bucket(x[at:end], lengths[at:end], ids[at:end], labels[at:end]))
            at = end

    def visit(self, anchor: np.ndarray, least: Callable[[], float],
              see: Callable[[np.ndarray, np.ndarray, np.ndarray], None]) -> None:
        """Show ``see`` the ids, labels and scores of all rows that may reach ``least()``, which may rise."""
        length = float(np.sqrt((anchor.astype(np.float64) ** 2).sum()))
        unit = anchor / length if length else np.zeros(len(anchor))
        focus = np.argsort(-np.abs(unit), kind="stable")[:FOCUS]
        for part in self.parts:
            need, most = least(), length * part.longest
            if need > most * (1 + SLACK) + SLACK:
                break
            rows = part.reaching(unit, focus, need / most) if most and need > -most else slice(None)
            see(part.ids[rows], part.labels[rows], (part.x[rows] @ anchor.astype(part.x.dtype)).astype(np.int64))


def _nearest(scores: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` highest scores with their ids, ties by smaller id."""
    if len(scores) > 4 * count:
        kept = scores >= np.partition(scores, -count)[-count]
        scores, ids = scores[kept], ids[kept]
    order = np.lexsort((ids, -scores))[:count]
    return scores[order], ids[order]


def _positives(block: dict, anchor_id: int, label: int, anchor: np.ndarray, known: None, count: int) -> Iterator[tuple]:
    """The nearest other rows of the anchor's label in a block."""
    best = (np.zeros(0, np.int64), np.zeros(0, np.int64))

    def see(ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> None:
        nonlocal best
        fine = ids != anchor_id
        best = _nearest(np.append(best[0], scores[fine]), np.append(best[1], ids[fine]), count)

    if label in block:
        block[label].visit(anchor, lambda: best[0][-1] if len(best[0]) == count else -np.inf, see)
    for score, other in zip(*best):
        yield 0, int(other), int(score)


def _negatives(block: dict, anchor_id: int, label: int, anchor: np.ndarray, positives: list[int], count: int,
               percent: tuple[int, int]) -> Iterator[tuple]:
    """For each positive's score, the nearest rows of other labels in a block that score so many percent of it."""
    bands = [(-(-percent[0] * score // 100), percent[1] * score // 100) for score in positives]
    best = {k: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for k, (low, high) in enumerate(bands) if low <= high}

    def least() -> float:
        return min(found[0][-1] if len(found[0]) == count else bands[k][0] for k, found in best.items())

    def see(ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> None:
        other = (labels != label) & (scores >= least())
        ids, scores = ids[other], scores[other]
        for k, found in best.items():
            fine = (scores >= bands[k][0]) & (scores <= bands[k][1])
            best[k] = _nearest(np.append(found[0], scores[fine]), np.append(found[1], ids[fine]), count)

    if best:
        block[None].visit(anchor, least, see)
    for k, found in best.items():
        for score, other in zip(*found):
            yield k, int(other), int(score)


def _search(rows: DataFrame, anchors: DataFrame, blocks: int, kind: type, find: Callable,
            by_label: bool) -> DataFrame:
    """What ``find`` returns for every anchor in every block of rows, whose vectors are held as ``kind``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, block = [], None
        for batch in batches:
            anchor_from = batch.num_rows - int(np.sum(batch.column(0).to_numpy(zero_copy_only=False)))
            if anchor_from:
                held.append(batch.slice(0, anchor_from))
            asked = batch.slice(anchor_from)
            if not asked.num_rows or not held and block is None:
                continue
            if block is None:
                block, held = built(held), []
            found = []
            vectors = asked.column(3).flatten().to_numpy(zero_copy_only=False).reshape(asked.num_rows, -1)
            for anchor_id, label, x, known in zip(asked.column(1).to_pylist(), asked.column(2).to_pylist(), vectors,
                                                  asked.column(4).to_pylist()):
                found += [(anchor_id, *row) for row in find(block, anchor_id, label, x, known)]
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int32(), pa.int64(), pa.int64()))],
                    ["anchor_id", "place", "other_id", "score"])

    def built(held: list[pa.RecordBatch]) -> dict:
        ids, labels = (np.concatenate([b.column(c).to_numpy(zero_copy_only=False) for b in held]) for c in (1, 2))
        x = np.concatenate([b.column(3).flatten().to_numpy(zero_copy_only=False).reshape(b.num_rows, -1) for b in held])
        x = x.astype(kind)
        if not by_label:
            return {None: _Buckets(ids, labels, x)}
        return {label: _Buckets(*(a[labels == label] for a in (ids, labels, x))) for label in np.unique(labels).tolist()}

    shape = lambda df, anchor: df.select(
        "_block", F.lit(int(anchor)).alias("is_anchor"), "vec_id", "label", "x",
        F.col("known") if anchor else F.lit(None).cast("array<long>").alias("known"))
    dealt = shape(rows.withColumn("_block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")), False)
    copies = shape(anchors.withColumn("_block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))), True)
    return (dealt.unionByName(copies).repartitionById(blocks, F.col("_block")).sortWithinPartitions("is_anchor")
            .drop("_block").mapInArrow(run, CANDIDATES))


def _first(found: DataFrame, per: list[str], count: int) -> DataFrame:
    """The ``count`` highest scores of each group with their ranks."""
    order = Window.partitionBy(*per).orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   percent: tuple[int, int] = (50, 95)) -> DataFrame:
    """Hard negatives of each anchor and positive.

    ``rows`` has vec_id, label and an integer vector x, all of one length;
    ``is_anchor`` is a condition on vec_id. An anchor's positives are the nearest
    other rows of its label. Its negatives for a positive are the nearest rows of
    other labels whose score is between the two percentages of the positive's.
    Fewer are returned where there are fewer; ties go to the smaller id.

    Rows without an id, a label or a vector take no part, nor do those too long
    for a 64-bit score. Of several anchors with one id the smallest row counts; as
    candidates repeated rows count each.
    """
    squared = F.aggregate("x", F.lit(0.0), lambda s, c: s + c.cast("double") * c.cast("double"))
    rows = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "x").dropna()
    rows = cut_lineage(rows.withColumn("squared", squared).where(F.col("squared") < LONGEST), "scored_vectors")
    count, length, longest = rows.agg(F.count(F.lit(1)), F.max(F.size("x")), F.max("squared")).first()
    at_once = rows.sparkSession.sparkContext.defaultParallelism
    blocks = max(1, min(count, max(at_once, -(-count * (length or 1) // BLOCK_ENTRIES))))
    # The smallest type in which no sum of products of these vectors loses a digit.
    kind = np.float32 if (longest or 0) < 2 ** 24 else np.float64 if longest < 2 ** 53 else np.int64
    anchors = (rows.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "x")).alias("_a"))
               .select("vec_id", "_a.label", "_a.x"))
    near = _search(rows, anchors.withColumn("known", F.lit(None).cast("array<long>")), blocks, kind,
                   partial(_positives, count=positives), True)
    near = cut_lineage(_first(near, ["anchor_id"], positives).select(
        "anchor_id", F.col("rank").alias("place"), F.col("other_id").alias("positive_id"),
        F.col("score").alias("positive_score")), "positives")
    scores = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_list(F.struct("place", "positive_score"))).positive_score.alias("known"))
    far = _search(rows, anchors.join(scores, "vec_id"), blocks, kind,
                  partial(_negatives, count=negatives, percent=percent), False)
    far = _first(far, ["anchor_id", "place"], negatives).withColumn("place", F.col("place") + 1)
    return far.join(near, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
