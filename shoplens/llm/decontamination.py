"""Finding benchmark questions in documents, re-parameterised ones included.

Words are put in a canonical form in which numbers, names and units of measure
become typed placeholders. Windows of five such words are matched between
documents and benchmark by a hash join. A document holds a question when it has
at least 80 percent of its windows and fills the placeholders consistently: one
value of the question always becomes the same value in the document. Both are
judged for each occurrence, so that a document may hold several versions of a
question. The windows of an occurrence are shifted alike against the question,
but for words put in or left out. A document that quotes 13 words of a question
in a row, values included, holds it too, however long the question is. Windows of
nothing but placeholders count only beside one with a word or with equal values.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import free_name, mix, runs, span_hashes, text_slices, window_hashes
from shoplens.session import cut_lineage

WINDOW = 5
COVERAGE = 0.8
QUOTED_WORDS = 13
#: Occurrences are sought among windows of equal shift, then in bands of shifts 2 * 2**n
#: wide, which overlap by half, and last in the whole document.
BANDS = (1, 3, 5, 7, 9)
UNITS = ("mm cm m km in ft yd mi mg g kg t oz lb ml cl l gal s sec seconds min minutes h hours days weeks months "
         "years mph kmh kwh w kw mw v a hz khz mhz ghz kb mb gb tb usd eur gbp dollars euros cents percent degrees "
         "meters metres kilometers kilometres miles feet inches grams kilograms pounds liters litres").split()

#: Entries of the filter that documents' windows pass before the join; fixed, whatever the benchmark's size.
FILTER_SIZE = 1 << 20

NUMBER, NAME, UNIT = (mix(np.array([k], np.uint64))[0] for k in (1, 2, 3))

_BYTES = np.arange(256)
_DIGIT = (_BYTES >= 48) & (_BYTES < 58)
_UPPER = (_BYTES >= 65) & (_BYTES < 91)
_WORD = _DIGIT | _UPPER | (_BYTES >= 97) & (_BYTES < 123) | (_BYTES >= 128)
_STOP = np.isin(_BYTES, [ord(c) for c in ".!?:;\n\"|"])
_LOWER = np.where(_UPPER, _BYTES + 32, _BYTES).astype(np.uint8)


def _unit_hashes() -> np.ndarray:
    raw = np.frombuffer(" ".join(UNITS).encode(), np.uint8)
    return span_hashes(raw, *runs(_WORD[raw], np.array([0, len(raw)])))


def canonical_words(raw: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of canonical words, the values behind placeholders (else 0), text borders.

    A name is a capitalised word within a sentence; a unit follows a number.
    """
    digit = _DIGIT[raw]
    inside = _WORD[raw].copy()
    if len(raw) > 2:  # 3.5 and 1,000 are one number
        inside[1:-1] |= ((raw[1:-1] == 46) | (raw[1:-1] == 44)) & digit[:-2] & digit[2:]
    starts, ends = runs(inside, borders)
    values = span_hashes(_LOWER[raw], starts, ends)
    count = lambda flags: np.concatenate([[0], np.cumsum(flags)])
    digits, stops = count(digit), count(_STOP[raw] & ~inside)
    places = np.searchsorted(starts, borders)
    is_number = digits[ends] > digits[starts]
    opens = np.ones(len(starts), bool)
    opens[1:] = stops[starts[1:]] > stops[ends[:-1]]
    opens[places[:-1][places[:-1] < len(starts)]] = True
    second = raw[np.minimum(starts + 1, len(raw) - 1)] if len(starts) else raw[:0]
    capital = _UPPER[raw[starts]] | (raw[starts] == 0xC3) & (second >= 0x80) & (second <= 0x9E)
    is_name = capital & ~opens & ~is_number
    after_number = np.zeros(len(starts), bool)
    after_number[1:] = is_number[:-1]
    is_unit = after_number & ~opens & ~is_number & np.isin(values, _unit_hashes())
    words = np.select([is_number, is_unit, is_name], [NUMBER, UNIT, NAME], values)
    return words, np.where(is_number | is_name | is_unit, values, np.uint64(0)), places


def _windows(texts: pa.Array, within: np.ndarray | None) -> Iterator[tuple[np.ndarray, ...]]:
    """Rows, places, hashes and slot values (five for each window) of the windows in ``within``."""
    for first, raw, borders in text_slices(texts):
        words, slots, places = canonical_words(raw, borders)
        if len(words) < WINDOW:
            continue
        windows = window_hashes(words, WINDOW)
        at = np.arange(len(windows)) if within is None else np.flatnonzero(
            within[windows & np.uint64(FILTER_SIZE - 1)])
        row = np.searchsorted(places, at, "right") - 1
        inside = at + WINDOW <= places[row + 1]  # not over the border to the next text
        at, row = at[inside], row[inside]
        yield first + row, at - places[row], windows[at], slots[at[:, None] + np.arange(WINDOW)]


def template_windows(table: DataFrame, key: str, text: str, within: np.ndarray | None = None) -> DataFrame:
    """The windows of each row: key, digest of the text, place (first word's number), window, slots.

    ``within`` marks the hash classes to return; the others are left out.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, places, hashes, values in _windows(batch.column(2), within):
                at = pa.array(rows)
                slots = pa.FixedSizeListArray.from_arrays(pa.array(values.reshape(-1).view(np.int64)), WINDOW)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(at), batch.column(1).take(at), pa.array(places),
                     pa.array(hashes.view(np.int64)), slots.cast(pa.list_(pa.int64()))],
                    ["key", "digest", "place", "window", "slots"])

    kind = table.schema[key].dataType.simpleString()
    return table.select(F.col(key), F.md5(F.coalesce(F.col(text), F.lit(""))), F.col(text)).mapInArrow(
        cut, f"key {kind}, digest string, place long, window long, slots array<long>")


def _quotes(hits: DataFrame) -> DataFrame:
    """The key, digest and item of documents that quote ``QUOTED_WORDS`` words of an item in a row."""
    further = QUOTED_WORDS - WINDOW
    in_a_row = F.exists(F.transform("places", lambda p, k: F.get("places", k + further) - p), lambda d: d == further)
    return (hits.where(F.col("slots") == F.col("item_slots")).groupBy("key", "digest", "item", "shift")
            .agg(F.sort_array(F.collect_set("item_place")).alias("places"))
            .where(in_a_row).select("key", "digest", "item").distinct())


def _occurrences(hits: DataFrame) -> DataFrame:
    """The documents that quote the question or hold a whole and consistent occurrence of it.

    Keeps the columns key, digest, item, windows, found and quoted, and adds verbatim.
    """
    whole = len(BANDS) + 1
    band = lambda level, number: F.struct(F.lit(level).alias("level"), number.cast("long").alias("number"))
    bands = [band(0, F.col("shift")), band(whole, F.lit(0))]
    for level, n in enumerate(BANDS, 1):
        bands += [band(level, F.shiftright("shift", n)), band(level, F.shiftright("shift", n) - 1)]
    part = lambda is_window, value, slot: F.struct(
        F.lit(is_window).alias("is_window"), value.alias("value"), slot.alias("slot"))
    values = F.transform(F.arrays_zip("item_slots", "slots"), lambda s: part(False, s.item_slots, s.slots))
    parts = F.concat(F.array(part(True, F.col("window"), F.col("window"))), F.filter(values, lambda s: s.value != 0))
    question = ["key", "digest", "item", "windows", "found", "quoted"]
    of_values = lambda value: F.when(~F.col("is_window"), value)
    return (hits.select(*question, F.explode(parts).alias("part"), F.array(*bands).alias("bands"))
            .select(*question, "part.*", F.explode("bands").alias("band"))
            .groupBy(*question, "band", "is_window", "value")
            .agg((F.min("slot") == F.max("slot")).alias("single"), F.max(F.col("slot") == F.col("value")).alias("same"))
            .groupBy(*question, "band")
            .agg(F.count_if("is_window").alias("here"),
                 F.coalesce(F.avg(of_values((F.col("same") | F.col("single")).cast("int"))), F.lit(1.0)).alias("consistent"),
                 F.coalesce(F.min(of_values(F.col("same"))), F.lit(True)).alias("same"))
            .withColumn("held", (F.col("here") >= COVERAGE * F.col("windows")) & (F.col("consistent") >= COVERAGE))
            .groupBy(*question)
            .agg(F.max(F.when(F.col("held"), F.struct(-F.col("band.level"), "same"))).alias("closest"),
                 F.min(F.when(F.col("band.level") == whole, F.col("same"))).alias("same"))
            .where(F.col("closest").isNotNull() | F.col("quoted"))
            .select(*question, F.when(F.col("closest").isNull(), True).otherwise(
                F.col("closest.same") & F.col("same")).alias("verbatim")))


def find_questions(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Documents that hold a benchmark question: doc_id, digest, item_id, coverage, verbatim.

    ``digest`` is the MD5 of the text; rows equal in id and text count once.
    ``coverage`` is the share of the question's windows found, ``verbatim``
    whether all placeholders of an occurrence, or of a quoted part, kept their values. Questions of fewer than five
    words are too short to tell and match nothing, as do null and empty texts.
    """
    items = template_windows(benchmark, item_id, item_text).select(
        F.col("key").alias("item_id"), F.col("digest").alias("item"), F.col("place").alias("item_place"), "window",
        F.col("slots").alias("item_slots"))
    sizes = items.groupBy("item").agg(F.countDistinct("window").alias("windows"))
    classes = items.select((F.col("window").bitwiseAND(F.lit(FILTER_SIZE - 1))).alias("c")).distinct().toArrow()
    within = np.zeros(FILTER_SIZE, bool)
    within[classes.column("c").to_numpy()] = True
    questions = items.drop("item_id").distinct()
    hits = cut_lineage(template_windows(docs, doc_id, text, within).join(questions, "window").withColumn(
        "shift", F.col("place") - F.col("item_place")), "question_windows")
    # Placeholders alone would match any numbers in a row.
    telling = F.exists("item_slots", lambda value: value == 0) | (F.col("slots") == F.col("item_slots"))
    marks = hits.select("key", "digest", "item", "window", F.lit(False).alias("quoted"), telling.alias("telling")).unionByName(
        _quotes(hits).withColumn("quoted", F.lit(True)), allowMissingColumns=True)
    covered = marks.groupBy("key", "digest", "item").agg(
        F.countDistinct("window").alias("found"), F.max("quoted").alias("quoted"),
        F.max("telling").alias("telling")).join(sizes, "item").where(
        (F.col("found") >= COVERAGE * F.col("windows")) & F.col("telling") | F.col("quoted")).select(
        F.col("key").alias("in_key"), F.col("digest").alias("in_digest"), F.col("item").alias("in_item"),
        "found", "windows", "quoted")
    same = F.col("key").eqNullSafe(F.col("in_key")) & F.expr("digest = in_digest and item = in_item")
    held = _occurrences(hits.join(covered, same)).select(
        F.col("key").alias("doc_id"), "digest", "item", (F.col("found") / F.col("windows")).alias("coverage"), "verbatim")
    names = items.select("item_id", "item").distinct()
    return held.join(names, "item").select("doc_id", "digest", "item_id", "coverage", "verbatim")


def drop_questions(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without a benchmark question in them, columns unchanged."""
    digest = free_name(docs, "digest")
    found = find_questions(docs, benchmark, doc_id, text).select(F.col("digest").alias(digest)).distinct()
    return docs.join(found, F.md5(F.coalesce(F.col(text), F.lit(""))) == F.col(digest), "left_anti")
