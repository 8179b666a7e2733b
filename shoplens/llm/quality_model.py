"""Grading texts by ordinal regression on hashed character features.

Ratings have an order (poor, fair, good) but no scale. A cumulative-link model
fits that: one weight for each feature is shared by all grades, and ordered
thresholds cut the resulting score. It gives the expected grade and the
probability of reaching a grade, by which documents are selected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import text_slices

FEATURES = 2048
#: Rated documents that a model is fitted to, at most.
TRAINING_ROWS = 6_000

# Letters of one case look alike to half of the features, so that they see a text's form.
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[97:123], _SHAPE[65:91], _SHAPE[48:58], _SHAPE[128:] = 97, 65, 48, 97


def features(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text the square roots of its hashed character-triple frequencies."""
    half = FEATURES // 2
    for _, raw, borders in text_slices(texts):
        triples = []
        for codes in (raw, _SHAPE[raw]):
            code = codes.astype(np.uint32)
            code[:-2] = code[:-2] << 16 | code[1:-1] << 8 | code[2:]
            triples.append((code * np.uint32(2654435761) >> np.uint32(22)).astype(np.int64))
        for start, end in zip(borders[:-1], borders[1:]):
            row = np.zeros(FEATURES, np.float32)
            if end - start > 2:
                row[:half] = np.bincount(triples[0][start:end - 2], minlength=half)
                row[half:] = np.bincount(triples[1][start:end - 2], minlength=half)
                row = np.sqrt(row / (end - start - 2))
            yield row


@dataclass
class GradeModel:
    """Shared weights and ordered thresholds; grade k means above k thresholds."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, x: np.ndarray) -> np.ndarray:
        """The probability of reaching each grade from 1 on, a row for each text."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - (x @ self.weights)[:, None], -30, 30)))


def fit_grades(x: np.ndarray, grades: np.ndarray, steps: int = 250, ridge: float = 1e-4) -> GradeModel:
    """Fit by gradient steps on the likelihood of the observed grades."""
    top = int(grades.max())
    shares = np.array([(grades >= k).mean() for k in range(1, top + 1)])
    cuts = -np.log(np.clip(shares, 1e-3, 1 - 1e-3) / np.clip(1 - shares, 1e-3, 1))
    # The first threshold and the logs of the gaps above it keep the thresholds ordered.
    free = np.concatenate([cuts[:1], np.log(np.maximum(np.diff(cuts), 1e-2))])
    centre = x.mean(0, dtype=np.float64)
    x = (x - centre).astype(np.float32)
    w = np.zeros(x.shape[1])
    state = [np.zeros(len(w) + top) for _ in range(2)]
    rows = np.arange(len(x))
    for step in range(1, steps + 1):
        cuts = free[0] + np.concatenate([[0], np.cumsum(np.exp(free[1:]))])
        tail = 1 / (1 + np.exp(np.clip(cuts - (x @ w.astype(np.float32))[:, None], -30, 30)))
        bounds = np.column_stack([np.ones(len(x)), tail, np.zeros(len(x))])
        slope = bounds * (1 - bounds)
        chance = np.maximum(bounds[rows, grades] - bounds[rows, grades + 1], 1e-9)
        g_score = -(slope[rows, grades] - slope[rows, grades + 1]) / chance / len(x)
        g_cuts = np.array([((slope[:, k] / chance) * ((grades == k) * 1.0 - (grades == k - 1))).sum()
                           for k in range(1, top + 1)]) / len(x)
        g_free = np.concatenate([[g_cuts.sum()], [g_cuts[k:].sum() * np.exp(free[k]) for k in range(1, top)]])
        grad = np.concatenate([x.T @ g_score.astype(np.float32) + ridge * w, g_free])
        state[0] = 0.9 * state[0] + 0.1 * grad
        state[1] = 0.99 * state[1] + 0.01 * grad ** 2
        move = 0.05 * (state[0] / (1 - 0.9 ** step)) / (np.sqrt(state[1] / (1 - 0.99 ** step)) + 1e-8)
        w, free = w - move[:len(w)], free - move[len(w):]
    cuts = free[0] + np.concatenate([[0], np.cumsum(np.exp(free[1:]))])
    return GradeModel(w, cuts + centre @ w)


def learn_grades(docs: DataFrame, ratings: DataFrame, grade: Column, doc_id: str = "doc_id",
                 text: str = "text") -> GradeModel:
    """Fit to at most ``TRAINING_ROWS`` rated documents, chosen by hash.

    ``grade`` counts from 0 and is an expression on ``ratings``; null grades are
    left out. With fewer than two grades present every text gets the one there is.
    """
    chosen = (ratings.select(F.col(doc_id).alias("_id"), grade.cast("int").alias("_grade"))
              .where("_id is not null and _grade >= 0").dropDuplicates(["_id"])
              .orderBy(F.xxhash64("_id"), "_id").limit(TRAINING_ROWS))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x.astype(np.float16).tobytes() for x in features(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["grade", "x"])

    # One text for each id: a repeated id must not fill the driver or outweigh the others.
    table = (docs.select(F.col(doc_id).alias("_doc"), F.col(text).alias("_text")).join(chosen, F.col("_doc") == F.col("_id"))
             .groupBy("_id").agg(F.min("_grade").alias("_grade"), F.min("_text").alias("_text")).select("_grade", "_text")
             .mapInArrow(rows, "grade int, x binary").toArrow())
    grades = table.column("grade").to_numpy().astype(np.int64)
    if len(set(grades)) < 2:
        only = int(grades[0]) if len(grades) else 0
        return GradeModel(np.zeros(FEATURES), np.concatenate([np.full(only, -30.0), [30.0]]))
    x = np.frombuffer(b"".join(table.column("x").to_pylist()), np.float16).reshape(-1, FEATURES)
    return fit_grades(x.astype(np.float32), grades)


def grade_texts(docs: DataFrame, model: GradeModel, reach: int = 1, least: float = 0.5,
                text: str = "text") -> DataFrame:
    """Add expected_grade, tail_probability (of grade ``reach`` or more) and kept.

    Every document is returned; ``kept`` is true from a tail probability of
    ``least`` on. Null, empty and one- or two-character texts show nothing to
    grade: they get grade 0 and are not kept.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            expected, chance = [], []
            for x in features(batch.column(batch.schema.get_field_index(text))):
                tails = model.tails(x[None, :])[0] if x.any() else np.zeros(len(model.thresholds))
                expected.append(float(tails.sum()))
                chance.append(float(tails[reach - 1]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(expected, pa.float64()), pa.array(chance, pa.float64()),
                 pa.array([c >= least for c in chance], pa.bool_())],
                [*batch.schema.names, "expected_grade", "tail_probability", "kept"])

    docs = docs.drop("expected_grade", "tail_probability", "kept")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(score, f"{fields}, expected_grade double, tail_probability double, kept boolean")
