"""Finding secrets in texts: known forms, and strings that look random.

Known forms (assignments to a password-like name, access keys, long hex runs)
are found by pattern. Every other long token that mixes letters and digits, and
every shorter or letters-only one whose letters speak against prose, is put to
three tests of randomness in its inferred encoding: a chi-squared test of even
use of the alphabet, a runs test, and a test of serial correlation.
Structured tokens (identifiers, numbered names, padding) fail them. Which
failures count is decided for each encoding and length class by controlling the
false-discovery rate, so that among the tokens dismissed as structured at most
a small expected share is truly random, however many tokens a corpus holds.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.common import free_name, let

ASSIGN = (r"(?i:password|passwd|secret|token|api_?key)"
          r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
MIN_ASSIGNED = 6
#: A text without any of these, in lower case, has no such assignment. None has an i, whose case depends on the locale.
ASSIGN_WORDS = ("passw", "secret", "token", "key")
#: Runs of the full length at once: a shorter run holds no match.
ACCESS = r"AKIA[A-Z0-9]{16,}+"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}+"
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{16,}+"
#: Access keys, long hex runs and candidates all lie in a run of at least so many of these characters.
LONG_RUN = r"(?<![\w+/=-])[\w+/=-]{16}"
#: Tokens that need no further evidence to be tested.
MIXED = r"^(?=.*[0-9]).{24,}"

KINDS = ("assign", "access", "hex", "random")

#: Encodings from the narrowest on: the characters a token may have, and the alphabet in order.
_DIGITS, _LOWER, _UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ENCODINGS = {
    "hex": (r"^[0-9a-f]+$", _DIGITS + "abcdef"),
    "HEX": (r"^[0-9A-F]+$", _DIGITS + "ABCDEF"),
    "base32": (r"^[A-Z2-7]+=*$", _UPPER + "234567"),
    "base36": (r"^[0-9a-z]+$", _DIGITS + _LOWER),
    "base62": (r"^[0-9A-Za-z]+$", _UPPER + _LOWER + _DIGITS),
    "base64": (r"", _UPPER + _LOWER + _DIGITS + "+/"),
}
#: The alphabet is cut into so many parts for the chi-squared test.
PARTS = 8

#: Evidence that a token is random, in bits: for each letter how much rarer it is in
#: prose than among 26 equally likely ones, and for each pair of neighbours whether the kind of
#: character (lower, upper, digit) changes, as it seldom does in names.
RARITY = {"e": -2, "t": -1, "a": -1, "o": -1, "i": -1, "n": -1, "s": -1, "h": 0, "r": -1, "d": 0, "l": 0, "c": 0,
          "u": 0, "m": 1, "w": 1, "f": 1, "g": 1, "y": 1, "p": 1, "b": 1, "v": 2, "k": 2, "j": 5, "x": 5, "q": 5, "z": 5}
CHANGE, NO_CHANGE = 2, -1
#: Odds of a thousand to one.
MIN_EVIDENCE = 10

#: Expected share of random tokens among those dismissed as structured.
FALSE_DISCOVERIES = 0.01


#: Long arrays are built in parts of this length, as each appended element copies the array.
PART = 128


def gather(values: Column, item: str, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """All items (of SQL type ``item``) that ``step`` gives for the values in turn.

    ``step(at, value)`` returns the next ``at``, which starts at 0, and an array of items.
    """
    def one(state: Column, value: Column) -> Column:
        at, items = step(state.at, value)
        return F.struct(at.alias("at"), F.concat(state["items"], items).alias("items"))

    def part(state: Column, own: Column) -> Column:
        begin = F.struct(state.at.alias("at"), F.array().cast(f"array<{item}>").alias("items"))
        return let(F.aggregate(own, begin, one), lambda s: F.struct(
            s.at.alias("at"), F.concat(state.parts, F.array(s["items"])).alias("parts")))

    def whole(values: Column) -> Column:
        parts = F.transform(F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(PART)),
                            lambda k: F.slice(values, k, PART))
        begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{item}>>").alias("parts"))
        return F.flatten(F.aggregate(parts, begin, part, lambda s: s.parts))

    return let(values, whole)


def spans(text: Column, pattern: str, kind: int, value_group: int = 0, min_value: int = 0) -> Column:
    """Non-overlapping matches as structs (start, kind, end, value), places in code points.

    Matches whose ``value_group`` has fewer than ``min_value`` characters are dropped.
    """
    found = lambda group: F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    values = [found(value_group).alias("value")] if value_group else []
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found(0).alias("hit"), *values)
    item = "struct<start:int,kind:int,end:int,value:string>"
    none = F.array().cast(f"array<{item}>")

    def step(at: Column, piece: Column) -> tuple[Column, Column]:
        begin = at + F.length(piece.gap)
        end = begin + F.coalesce(F.length(piece.hit), F.lit(0))
        value = piece.value if value_group else piece.hit
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), value.alias("value"))
        return end, F.when(F.length(value) >= min_value, F.array(span)).otherwise(none)

    return F.when(text.rlike(pattern), gather(pieces, item, step)).otherwise(none)


def _places(found: Column) -> Column:
    return F.transform(found, lambda s: F.struct(s.start.alias("start"), s.kind.alias("kind"), s.end.alias("end")))


def _beside(tokens: Column, known: Column) -> Column:
    """The tokens, which don't overlap one another, that overlap no known span."""
    item = "struct<start:int,kind:int,end:int,value:string>"
    none = F.array().cast(f"array<{item}>")

    def step(at: Column, pair: Column) -> tuple[Column, Column]:
        own, after = pair.own, pair.after
        token = own.kind == KINDS.index("random")
        free = (own.start >= at) & ~F.coalesce((after.kind < own.kind) & (after.start < own.end), F.lit(False))
        return (F.when(token, at).otherwise(F.greatest(at, own.end)),
                F.when(token & free, F.array(own)).otherwise(none))

    def beside(tokens: Column) -> Column:
        pairs = let(F.sort_array(F.concat(known, tokens)), lambda every: F.transform(
            every, lambda s, k: F.struct(s.alias("own"), F.get(every, k + 1).alias("after"))))
        return F.when((F.size(tokens) > 0) & (F.size(known) > 0), gather(pairs, item, step)).otherwise(tokens)

    return let(tokens, beside)


def evidence(token: Column) -> Column:
    """How strongly the letters of a token speak for a random string, in bits."""
    plain = F.regexp_replace(token, "[^A-Za-z0-9]", "")
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(plain, "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "0")
    changes = F.length(kinds) - 1
    total = CHANGE * changes + NO_CHANGE * (F.length(plain) - 1 - changes)
    for bits in sorted(set(RARITY.values()) - {0}):
        letters = "".join(c for c, b in RARITY.items() if b == bits)
        total = total + bits * (F.length(plain) - F.length(F.regexp_replace(plain, f"(?i)[{letters}]+", "")))
    return total


def _tail(z: Column) -> Column:
    """The upper tail of the normal distribution, by its logistic approximation."""
    z = F.greatest(F.lit(-8.0), F.least(F.lit(8.0), z))
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * F.pow(z, F.lit(3))))


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def randomness(token: Column, alphabet: str) -> Column:
    """How likely a random token of this alphabet deviates as much as ``token`` does.

    The smallest of the three tests' probabilities, tripled for having three.
    """
    size = len(alphabet)
    part = lambda v: F.floor(v * PARTS / size)
    widths = [sum(k * PARTS // size == p for k in range(size)) for p in range(PARTS)]

    def tests(v: Column) -> Column:
        n = F.size(v).cast("double")
        counts = [F.size(F.filter(v, lambda x, p=p: part(x) == p)) for p in range(PARTS)]
        chi = sum((F.pow(c - n * w / size, F.lit(2)) / (n * w / size) for c, w in zip(counts, widths)), F.lit(0.0))
        free = PARTS - 1
        even = _tail((F.pow(chi / free, F.lit(1 / 3)) - (1 - 2 / (9 * free))) / (2 / (9 * free)) ** 0.5)
        high = F.size(F.filter(v, lambda x: x >= size / 2)).cast("double")
        low = n - high
        changes = _sum(F.transform(v, lambda x, i: F.when(
            (i > 0) & ((x >= size / 2) != (F.get(v, i - 1) >= size / 2)), 1.0).otherwise(0.0)))
        expected = 2 * high * low / n
        spread = F.sqrt(F.greatest(expected * (2 * high * low - n) / (n * (n - 1)), F.lit(1e-9)))
        in_runs = 2 * _tail(F.abs(changes - expected) / spread)
        mean = _sum(F.transform(v, lambda x: x.cast("double"))) / n
        around = _sum(F.transform(v, lambda x: F.pow(x - mean, F.lit(2))))
        along = _sum(F.transform(v, lambda x, i: F.coalesce((x - mean) * (F.get(v, i + 1) - mean), F.lit(0.0))))
        serial = 2 * _tail(F.abs(along / F.greatest(around, F.lit(1e-9))) * F.sqrt(n))
        return F.least(F.lit(1.0), 3 * F.least(even, in_runs, serial))

    plain = F.translate(F.rtrim(token, F.lit("=")), "-_=", "+/")
    values = F.transform(F.split(plain, ""), lambda c: F.instr(F.lit(alphabet), c) - 1)
    return let(F.filter(values, lambda x: x >= 0), tests)


def scan_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``base`` (spans of known forms) and ``tokens`` (tested tokens beside them).

    A null text has neither. Tokens carry start, end, encoding, length class
    and the probability ``p`` from ``randomness``.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    named = let(F.lower(value), lambda low: reduce(or_, map(low.contains, ASSIGN_WORDS)))
    assigned = F.when(named, value).otherwise("")
    worth_testing = lambda span: span.value.rlike(MIXED) | (evidence(span.value) >= MIN_EVIDENCE)

    def tested(span: Column) -> Column:
        def struct(token: Column) -> Column:
            encoding, p = F.lit(None).cast("string"), F.lit(None).cast("double")
            for name, (pattern, alphabet) in reversed(ENCODINGS.items()):
                if pattern:
                    fits = token.rlike(pattern)
                    encoding = F.when(fits, name).otherwise(encoding)
                    p = F.when(fits, randomness(token, alphabet)).otherwise(p)
                else:
                    encoding, p = F.lit(name), randomness(token, alphabet)
            return F.struct(span.start.alias("start"), span.end.alias("end"), encoding.alias("encoding"),
                            F.floor(F.log2(F.length(token).cast("double")) * 2).cast("int").alias("length_class"),
                            p.alias("p"))
        return let(span.value, struct)

    def scanned(long: Column) -> Column:
        known = F.sort_array(F.concat(spans(assigned, ASSIGN, 0, 1, MIN_ASSIGNED), spans(long, ACCESS, 1),
                                      spans(long, HEX, 2)))
        return let(known, lambda k: F.struct(_places(k).alias("base"), F.transform(
            _beside(F.filter(spans(long, CANDIDATE, 3), worth_testing), k), tested).alias("tokens")))

    found = free_name(docs, "found")
    return (docs.withColumn(found, let(F.when(value.rlike(LONG_RUN), value).otherwise(""), scanned))
            .withColumns({"base": F.col(found)["base"], "tokens": F.col(found)["tokens"]}).drop(found))


def dismissal_levels(scanned: DataFrame) -> DataFrame:
    """One row with a map from encoding and length class to the largest dismissed p.

    Benjamini-Hochberg over all tokens of a class, with p counted in steps of a
    tenth of a decade (upper ends are compared), so the ranking needs one small
    table, whose size depends on neither texts nor tokens.
    """
    kind = F.concat_ws(":", "t.encoding", "t.length_class")
    step = F.floor(10 * F.log10(F.greatest("t.p", F.lit(1e-12)))).cast("int")
    counted = (scanned.select(F.explode("tokens").alias("t")).groupBy(kind.alias("kind"), step.alias("step"))
               .agg(F.count("*").alias("n")))
    ranked = counted.select(
        "kind", F.pow(F.lit(10.0), (F.col("step") + 1) / 10).alias("top"),
        F.sum("n").over(Window.partitionBy("kind").orderBy("step")).alias("rank"),
        F.sum("n").over(Window.partitionBy("kind")).alias("all"))
    levels = ranked.where(F.col("top") * F.col("all") <= FALSE_DISCOVERIES * F.col("rank")).groupBy("kind").agg(
        F.max("top").alias("level"))
    return levels.agg(F.map_from_entries(F.collect_list(F.struct("kind", "level"))).alias("levels"))


def secret_spans(scanned: DataFrame, levels: DataFrame) -> DataFrame:
    """Replace ``tokens`` by ``secrets``: all spans, sorted by start and kind."""
    level = levels.scalar()
    random = F.filter("tokens", lambda t: F.coalesce(
        t.p > F.try_element_at(F.col("_levels"), F.concat_ws(":", t.encoding, t.length_class)), F.lit(True)))
    found = F.transform(random, lambda t: F.struct(
        t.start.alias("start"), F.lit(3).alias("kind"), t.end.alias("end")))
    return (scanned.withColumn("_levels", level)
            .withColumn("secrets", F.sort_array(F.concat("base", found))).drop("_levels", "tokens"))


def span_list(found: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(
        ":", F.element_at(kinds, s.kind + 1), s.start, s.end)), ",")


def mask_secrets(docs: DataFrame, text: str = "text", mask: str = "<secret>") -> DataFrame:
    """The documents with every secret replaced by ``mask``; all rows and columns stay.

    Overlapping spans are masked as one. Texts without secrets, null ones
    included, are unchanged.
    """
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                         F.col(text).alias("text"))
    scanned = scan_texts(packed)
    found = secret_spans(scanned, dismissal_levels(scanned))

    gap = "struct<first:int,end:int>"

    def step(at: Column, s: Column) -> tuple[Column, Column]:
        before = F.array(F.struct(at.alias("first"), s.start.alias("end")))
        return F.greatest(at, s.end), F.when(s.start >= at, before).otherwise(F.array().cast(f"array<{gap}>"))

    def texts(gaps: Column) -> Column:
        """The texts of some gaps, cut from the one stretch that holds them, not each from the whole text."""
        first, end = F.get(gaps, F.lit(0)).first, F.element_at(gaps, -1).end
        return let(F.struct(first.alias("at"), F.substring(F.col("text"), first + 1, end - first).alias("text")),
                   lambda own: F.transform(gaps, lambda g: F.substring(own.text, g.first - own.at + 1, g.end - g.first)))

    last = F.struct(F.array_max(F.transform("secrets", lambda s: s.end)).alias("first"), F.length("text").alias("end"))
    parts = let(F.concat(gather(F.col("secrets"), gap, step), F.array(last)), lambda gaps: F.transform(
        F.sequence(F.lit(1), F.size(gaps), F.lit(PART)), lambda k: let(F.slice(gaps, k, PART), texts)))
    masked = F.when(F.size("secrets") == 0, F.col("text")).otherwise(F.array_join(F.flatten(parts), mask))
    return found.select(F.col("row").withField(f"`{text}`", masked).alias("row")).select("row.*")
