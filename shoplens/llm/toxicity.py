"""Scoring texts by a weighted lexicon of toxic words.

Texts are folded first: case, lookalikes from other alphabets and
digits written for letters. One Aho-Corasick automaton then finds every lexicon
entry (a word, or a stem that covers inflected forms) at a word's start. Hits in
an exception phrase do not count. The weights of the others, alone and divided
by the text's length, give a probability.

The lexicon, its weights and its exceptions are learnt from labelled texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled rows that a lexicon is learnt from, at most.
TRAINING_ROWS = 20_000
#: Least log-likelihood ratio between an entry and the toxic label.
LEAST_EVIDENCE = 16.0
STEMS = range(4, 9)

#: Letters of other alphabets that look like Latin ones.
LOOKALIKES = dict(zip("аеорсухіјѕԁһкмтвнαορενικτυχ", "aeopcyxijsdhkmtbhaopeviktux"))
#: Digits and signs written for letters.
SUBSTITUTES = dict(zip("013457@$", "oieastas"))
_FOLDED = str.maketrans(LOOKALIKES | SUBSTITUTES)


def fold(text: str) -> str:
    """Lower case, with lookalikes and substitutes as the letters they stand for."""
    return text.lower().translate(_FOLDED)


@dataclass
class Lexicon:
    """Entries with weights, phrases that cancel a hit, and the score's coefficients."""

    weights: dict[str, float]
    exceptions: set[str] = field(default_factory=set)
    coefficients: tuple[float, float, float] = (-3.0, 1.0, 0.0)

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry in self.weights:
            found.add_word(entry, entry)
        if self.weights:
            found.make_automaton()
        return found


def hits(automaton: ahocorasick.Automaton, text: str) -> Iterator[tuple[str, str, str]]:
    """Entry and the phrases (word before and hit, hit and word after) of each hit."""
    if not len(automaton):
        return
    for end, entry in automaton.iter(text):
        start = end - len(entry) + 1
        if start and text[start - 1].isalnum():
            continue
        stop = end + 1
        while stop < len(text) and text[stop].isalnum():
            stop += 1
        word = text[start:stop]
        before = text[max(0, start - 40):start].split()[-1:]
        after = text[stop:stop + 40].split()[:1]
        yield entry, " ".join([*before, word]), " ".join([word, *after])


def measures(lexicon: Lexicon, automaton: ahocorasick.Automaton, text: str) -> tuple[float, float, int]:
    """Log of the total weight, weight for each hundred characters, number of hits."""
    total, count = 0.0, 0
    for entry, before, after in hits(automaton, fold(text)):
        if before not in lexicon.exceptions and after not in lexicon.exceptions:
            total, count = total + lexicon.weights[entry], count + 1
    return math.log1p(total), 100 * total / (100 + len(text)), count


def learn_lexicon(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  label: str = "toxic") -> Lexicon:
    """Learn from at most ``TRAINING_ROWS`` labelled documents, chosen by hash.

    Copies of a text count once. Words and stems are counted in Spark; only those that clearly go with the
    label reach the driver. Without labels of both kinds the lexicon is empty.
    """
    chosen = (labels.where(F.col(doc_id).isNotNull() & F.col(label).isNotNull())
              .select(F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("_toxic"))
              .dropDuplicates(["_id"]).orderBy(F.xxhash64("_id"), "_id").limit(TRAINING_ROWS))
    sample = (docs.select(F.col(doc_id).alias("_doc"), F.col(text).alias("_text")).where("_text is not null")
              .join(chosen, F.col("_doc") == F.col("_id")).select("_toxic", "_text").dropDuplicates()).persist()
    try:
        counts = {int(r["_toxic"]): r["count"] for r in sample.groupBy("_toxic").count().collect()}
        toxic, clean = counts.get(1, 0), counts.get(0, 0)
        if not toxic or not clean:
            return Lexicon({})
        lexicon = Lexicon(_entries(sample, toxic, clean))
        lexicon.exceptions = _exceptions(sample, lexicon)
        lexicon.coefficients = _coefficients(sample, lexicon)
        return lexicon
    finally:
        sample.unpersist()


def _entries(sample: DataFrame, toxic: int, clean: int) -> dict[str, float]:
    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for flag, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = {"".join(c for c in w if c.isalnum()) for w in set(fold(text).split())}
                found = [w for w in found if 2 < len(w) <= 40]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([flag] * len(found), pa.int32()), pa.array(found, pa.string())], ["toxic", "word"])

    share = lambda n, of: (F.col(n) + 0.5) / (of + 1)
    seen = F.col("toxic") + F.col("clean")
    expected = seen * toxic / (toxic + clean)
    evidence = 2 * (F.col("toxic") * F.log(F.col("toxic") / expected)
                    + F.when(F.col("clean") > 0, F.col("clean") * F.log(
                        F.col("clean") / (seen - expected))).otherwise(0.0))
    stems = F.array(*[F.substring("word", 1, n) for n in STEMS], F.col("word"))
    found = (sample.select("_toxic", "_text").mapInArrow(words, "toxic int, word string")
             .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
             .select(F.explode(F.array_distinct(stems)).alias("entry"), "toxic", "clean")
             .groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
             .where("toxic > 1").withColumn("evidence", evidence)
             .withColumn("weight", F.log(share("toxic", toxic) / share("clean", clean)))
             .where((F.col("evidence") >= LEAST_EVIDENCE) & (F.col("weight") > 2))
             .orderBy(F.desc("evidence"), F.desc(F.length("entry")), "entry"))
    kept: dict[str, float] = {}
    for row in found.collect():
        if not any(row.entry.startswith(k) or k.startswith(row.entry) for k in kept):
            kept[row.entry] = row.weight
    return kept


def _exceptions(sample: DataFrame, lexicon: Lexicon) -> set[str]:
    """Phrases around hits that occur in several clean texts and no toxic one."""
    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            flags, found = [], []
            for flag, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for phrase in {p for _, *both in hits(automaton, fold(text)) for p in both if " " in p}:
                    flags.append(flag)
                    found.append(phrase)
            yield pa.RecordBatch.from_arrays([pa.array(flags, pa.int32()), pa.array(found, pa.string())],
                                             ["toxic", "phrase"])

    counted = (sample.select("_toxic", "_text").mapInArrow(phrases, "toxic int, phrase string")
               .groupBy("phrase").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
               .where("toxic = 0 and n >= 3"))
    return {row.phrase for row in counted.collect()}


def _coefficients(sample: DataFrame, lexicon: Lexicon) -> tuple[float, float, float]:
    """Fit bias, log weight and density by regularised logistic regression."""
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            rows = [measures(lexicon, automaton, t)[:2] for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([r[k] for r in rows], pa.float64()) for k in (0, 1))],
                ["toxic", "total", "density"])

    rows = np.array(sample.select("_toxic", "_text").mapInArrow(
        measured, "toxic int, total double, density double").collect(), float)
    y, x = rows[:, 0], np.column_stack([np.ones(len(rows)), rows[:, 1:]])
    w = np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.diag([1e-3, 0.1, 0.1])
        w -= np.linalg.solve(hessian, x.T @ (p - y) + np.array([0, 0.1, 0.1]) * w)
    return float(w[0]), max(float(w[1]), 0.0), max(float(w[2]), 0.0)


def score_texts(docs: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """Add toxic_hits and toxicity (0 to 1) to every document.

    The whole text is searched. A null or empty text scores as one without hits.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        bias, by_total, by_density = lexicon.coefficients
        for batch in batches:
            counts, scores = [], []
            for value in batch.column(batch.schema.get_field_index(text)).to_pylist():
                total, density, count = measures(lexicon, automaton, value or "")
                counts.append(count)
                scores.append(1 / (1 + math.exp(-max(-30.0, min(30.0, bias + by_total * total + by_density * density)))))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(counts, pa.int64()), pa.array(scores, pa.float64())],
                [*batch.schema.names, "toxic_hits", "toxicity"])

    docs = docs.drop("toxic_hits", "toxicity")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(score, f"{schema}, toxic_hits long, toxicity double")
