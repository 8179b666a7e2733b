"""Rules on the form of a text, with thresholds that adapt to where it comes from.

Fixed rules reject very short texts and texts that mostly repeat themselves.
Every other measure is judged against the documents of the same language and
source: mergeable quantile sketches of each measure give an upper fence, and a
text beyond a fence is rejected. A source with few documents takes the merged
sketches of its language, and a language with few documents those of all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import BLANK_RUN, BLANKS, free_name, let, words_of
from shoplens.session import cut_lineage

SYMBOLS = "#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

#: Measures judged by adaptive fences, each with the least distance that a
#: fence keeps from the upper quartile, so that even sources without any spread
#: tolerate ordinary variation.
MARGINS = {"symbols_per_word": 0.2, "dup_line_share": 0.3, "capitals_share": 0.3,
           "mean_word_chars": 6.0}

#: A fence lies this many interquartile ranges above the upper quartile.
FENCE = 6.0

#: A source's fence is the weighted geometric mean of its own and its language's, which counts
#: as so many documents; that of a language likewise. So fences move gradually as a source grows.
PRIOR_DOCUMENTS = 200

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeat_words(words: Column) -> Column:
    """Words covered by the windows that occur at least twice in the text."""
    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(placed, lambda s: let(
            F.sort_array(F.transform(
                F.filter(s, lambda x, k: (x.h == F.get(s, k - 1).h) | (x.h == F.get(s, k + 1).h)),
                lambda x: x.i)),
            lambda at: F.aggregate(
                F.transform(at, lambda p, k: F.least(
                    F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - p, F.lit(WINDOW)))),
                F.lit(0), lambda total, n: total + n)))

    def windows(hashes: Column) -> Column:
        return F.when(F.size(hashes) > WINDOW, F.transform(
            F.sequence(F.lit(0), F.size(hashes) - WINDOW),
            lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)])))

    return let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: let(windows(h), lambda w: F.when(
        F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0)))


def measure_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures of each text; a null text has no words and measures 0.

    Adds n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words
    (bigint) and the ratios named in ``MARGINS``. Columns of these names are
    replaced.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    without = lambda pattern: F.length(F.regexp_replace(value, pattern, ""))
    lines = F.filter(F.split(value, "\n"), lambda x: F.length(F.translate(x, BLANKS, "")) > 0)
    words, line, capitals = (free_name(docs, name) for name in ("words", "lines", "capitals"))
    measured = docs.withColumns({
        "word_chars": without(BLANK_RUN).cast("long"),
        "n_symbols": (F.length(value) - without(f"[{SYMBOLS}]+")).cast("long"),
        words: let(words_of(value), lambda w: F.struct(
            F.size(w).cast("long").alias("n"), _repeat_words(w).cast("long").alias("repeats"))),
        line: let(lines, lambda x: F.struct(
            F.size(x).cast("long").alias("n"), F.size(F.array_distinct(x)).cast("long").alias("distinct"))),
        capitals: F.length(value) - without(r"\p{Lu}+"),
    })
    share = lambda part, whole: F.coalesce(F.try_divide(part.cast("double"), whole), F.lit(0.0))
    return measured.withColumns({
        "n_words": F.col(words)["n"],
        "n_repeat_words": F.coalesce(F.col(words)["repeats"], F.lit(0).cast("long")),
        "n_dup_lines": F.col(line)["n"] - F.col(line)["distinct"],
        "symbols_per_word": share(F.col("n_symbols"), F.col(words)["n"]),
        "dup_line_share": share(F.col(line)["n"] - F.col(line)["distinct"], F.col(line)["n"]),
        "capitals_share": share(F.col(capitals), F.col("word_chars")),
        "mean_word_chars": share(F.col("word_chars"), F.col(words)["n"]),
    }).drop(words, line, capitals)


def fences(measured: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """The upper fence of each ratio by language and source: one row for each pair."""
    by = [F.col(lang).alias("_lang"), F.col(source).alias("_source")]
    own = measured.groupBy(*by).agg(*[F.kll_sketch_agg_double(m).alias(m) for m in MARGINS])

    def merged(sketches: DataFrame, *keys: str) -> DataFrame:
        return sketches.groupBy(*keys).agg(*[F.kll_merge_agg_double(m).alias(m) for m in MARGINS])

    def bounds(sketches: DataFrame, *keys: str) -> DataFrame:
        quantile = lambda m, q: F.kll_sketch_get_quantile_double(m, F.lit(q))
        fence = lambda m: quantile(m, 0.75) + F.greatest(
            F.lit(MARGINS[m]), FENCE * (quantile(m, 0.75) - quantile(m, 0.25)))
        return sketches.select(*keys, F.kll_sketch_get_n_double(next(iter(MARGINS))).alias("n"),
                               F.struct(*[fence(m).alias(m) for m in MARGINS]).alias("fence"))

    def blended(general: Column) -> Column:
        share = F.col("n") / (F.col("n") + PRIOR_DOCUMENTS)
        return F.struct(*[(F.pow(F.col(f"fence.{m}"), share) * F.pow(general[m], 1 - share)).alias(m) for m in MARGINS])

    languages = merged(own, "_lang")
    general = bounds(merged(languages)).select("fence").scalar()
    by_language = bounds(languages, "_lang").select(
        F.col("_lang").alias("_of"), blended(general).alias("_language_fence"))
    return (bounds(own, "_lang", "_source")
            .join(by_language, F.col("_lang").eqNullSafe(F.col("_of")), "left")
            .select("_lang", "_source", blended(F.col("_language_fence")).alias("_fence")))


def judge_texts(measured: DataFrame, limits: DataFrame, lang: str = "lang",
                source: str = "source") -> DataFrame:
    """Add base_failed and kept to measured documents; every row is returned.

    ``base_failed``: fewer than 10 words, or more than a fifth of the words
    repeat. ``kept``: not so, and no ratio lies beyond its fence.
    """
    base_failed = ((F.col("n_words") < MIN_WORDS)
                   | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    within = F.lit(True)
    for m in MARGINS:
        within = within & F.coalesce(F.col(m) <= F.col(f"_fence.{m}"), F.lit(True))
    same = (F.col(lang).eqNullSafe(F.col("_lang")) & F.col(source).eqNullSafe(F.col("_source")))
    return (measured.join(limits, same, "left")
            .withColumn("base_failed", base_failed)
            .withColumn("kept", ~base_failed & within)
            .drop("_lang", "_source", "_fence"))


def keep_good_texts(docs: DataFrame, text: str = "text", lang: str = "lang",
                    source: str = "source") -> DataFrame:
    """The documents that pass the rules, with their own columns only."""
    row = "_row"
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias(row),
                         F.col(text).alias("text"), F.col(lang).alias("lang"),
                         F.col(source).alias("source"))
    measured = cut_lineage(measure_texts(packed).drop("text"), "measured_texts")
    limits = cut_lineage(fences(measured), "fences")  # so that its size is known, and texts need no shuffle if it is small
    return judge_texts(measured, limits).where("kept").select(f"{row}.*")
