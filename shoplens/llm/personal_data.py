"""Finding e-mail addresses, IP addresses, card numbers and phone numbers.

Well-formed ones are found by pattern. A character tagger (``char_tagger``) adds
those that the patterns miss, such as a phone number that runs into a card
number, or one without a country code. It decodes overlapping windows; each
window decides the characters around its middle, so the decisions join to one
tag sequence for the whole text, from which spans are read. A span must still
hold up as its kind (a card number needs its check digit), and never overlaps
one found by pattern.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoplens.llm.char_tagger import Tagger, char_classes, train

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, kind, end

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _is_ip(text: str) -> bool:
    parts = text.split(".")
    return len(parts) == 4 and all(0 < len(_digits(p)) == len(p) and int(p[-400:]) <= 255 and
                                   (len(p) <= 400 or not p[:-400].strip("0")) for p in parts)


def _is_card(text: str) -> bool:
    digits = _digits(text)
    if not 12 <= len(digits) <= 19:
        return False
    doubled = (int(c) * (1 + k % 2) for k, c in enumerate(reversed(digits)))
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _is_phone(text: str) -> bool:
    return 9 <= len(_digits(text)) <= 15


def pattern_spans(text: str) -> list[Span]:
    """Spans of well-formed personal data, leftmost and non-overlapping for each kind."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            last = domain.end()
            found.append((start, 0, last))
        at = text.find("@", max(at + 1, last))
    for kind, pattern, holds in ((1, _IP, _is_ip), (2, _CARD, _is_card), (3, _PHONE, _is_phone)):
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if holds(m[0])]
    return sorted(found)


def example_texts(count: int = 1500, seed: int = 3) -> tuple[list[str], list[list[tuple[int, int, int]]]]:
    """Labelled lines to train on: invented words with personal data and lookalikes among them.

    Lookalikes (dates, versions, prices, hex keys, long numbers) stay unlabelled.
    Neighbours often follow each other directly, which patterns get wrong.
    """
    rng = random.Random(seed)
    number = lambda n: "".join(rng.choices("0123456789", k=n))
    word = lambda: "".join(rng.choices("abcdefghiklmnoprstuvwé", k=rng.randint(1, 10)))
    makers = (
        lambda: f"{word()}{rng.choice(['.', '_', '', '-'])}{rng.choice([word(), number(2)])}@"
                f"{word()}{rng.choice(['', number(1)])}.{rng.choice(['example.com', 'org', 'net', 'co.uk'])}".replace("é", "e"),
        lambda: ".".join(str(rng.randint(0, 255)) for _ in range(4)),
        lambda: rng.choice(["{}{}{}{}", "{} {} {} {}", "{}-{}-{}-{}"]).format(*(number(4) for _ in range(4))),
        lambda: rng.choice(["+{0} ({1}) {2}-{3}", "+{0} {1} {2} {3}", "({1}) {2}-{3}", "{1}-{2}-{3}", "+{0}{1}{2}{3}",
                            "+{0}-{1}-{2}-{3}", "+{0} {1}.{2}.{3}"]).format(
                                rng.choice(["1", "33", "49", "34"]), number(3), number(3), number(4)),
    )
    lookalikes = (
        lambda: f"{rng.randint(1, 9)}.{rng.randint(0, 20)}", lambda: f"20{number(2)}-0{rng.randint(1, 9)}-{number(2)}",
        lambda: f"token = \"{''.join(rng.choices('0123456789abcdef', k=40))}\"", lambda: number(rng.randint(1, 8)),
        lambda: f"{number(2)}:{number(2)}", lambda: f"${number(3)}.{number(2)}", lambda: f"@{word()}",
        lambda: "AKIA" + "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=16)), lambda: number(24),
    )
    texts, labels = [], []
    for _ in range(count):
        line, spans = "", []
        for _ in range(rng.randint(4, 12)):
            draw = rng.random()
            if draw < 0.35:
                kind = rng.randrange(4)
                value = makers[kind]()
                spans.append((kind + 1, len(line), len(line) + len(value)))
            elif draw < 0.5:
                value = rng.choice(lookalikes)()
            else:
                value = " ".join(word() for _ in range(rng.randint(1, 4)))
                value = value.capitalize() if rng.random() < 0.2 else value
            line += value + rng.choice([" ", " ", " ", " ", ". ", ", ", "### "])
        texts.append(line + "\n")
        labels.append(spans)
    return texts, labels


@lru_cache(maxsize=1)
def default_tagger() -> Tagger:
    """The tagger trained on ``example_texts``, once in a process."""
    return train(*example_texts(), tags=len(KINDS) + 1)


#: Characters that a window decides, with as many half on either side as context.
STRIDE = 48
_ROWS = 4096


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """The spans that the tagger finds in each text, checked as their kind.

    Personal data of these kinds holds a digit or an @, so only the windows
    around one of these, and their neighbours, are decoded.
    """
    half = STRIDE // 2
    windows, places = [], []
    for k, text in enumerate(texts):
        if not re.search(r"[0-9@]", text):
            continue
        codes = char_classes(text)
        blocks = -(-len(codes) // STRIDE)
        padded = np.zeros((blocks + 1) * STRIDE, np.uint8)  # class 0: line ends around the text
        padded[half:half + len(codes)] = codes
        marks = np.flatnonzero(np.isin(codes, char_classes("0@"))) // STRIDE
        wanted = np.unique(np.concatenate([marks - 1, marks, marks + 1]))
        wanted = wanted[(wanted >= 0) & (wanted < blocks)]
        windows.append(padded[wanted[:, None] * STRIDE + np.arange(2 * STRIDE)])
        places += [(k, int(b)) for b in wanted]
    found: list[list[Span]] = [[] for _ in texts]
    if not places:
        return found
    rows = np.concatenate(windows)
    middle = np.concatenate([tagger.decode(rows[at:at + _ROWS])[:, half:half + STRIDE]
                             for at in range(0, len(rows), _ROWS)])
    # One long tag sequence; a gap of one "outside" separates blocks that are not neighbours.
    joined, origin = [], []
    for row, (k, block) in zip(middle, places):
        if not origin or origin[-1][0] != k or origin[-1][1] + len(joined[-1]) != block * STRIDE:
            joined.append(np.zeros(0, np.uint8))
            origin.append((k, block * STRIDE))
        joined[-1] = np.concatenate([joined[-1], row])
    for tags, (k, first) in zip(joined, origin):
        change = np.flatnonzero(np.diff(tags, prepend=0, append=0))
        for start, end in zip(change[:-1], change[1:]):
            if tags[start]:
                span = _checked(texts[k], first + int(start), int(tags[start]) - 1, first + int(end))
                if span:
                    found[k].append(span)
    return found


def _checked(text: str, start: int, kind: int, end: int) -> Span | None:
    """The span fitted to whole words, if it holds up as its kind."""
    end = min(end, len(text))
    while start > 0 and text[start - 1].isalnum() and text[start].isalnum():
        start -= 1
    while end < len(text) and text[end].isalnum() and text[end - 1].isalnum():
        end += 1
    while start < end and not (text[start].isalnum() or kind == 3 and text[start] in "+("):
        start += 1
    while end > start and not text[end - 1].isalnum():
        end -= 1
    value = text[start:end]
    if kind == 0:
        name, _, domain = value.partition("@")
        holds = bool(name and _DOMAIN.fullmatch(domain)) and not set(name) - _LOCAL
    elif kind == 1:
        holds = _is_ip(value)
    else:
        holds = not re.search(r"[^\x20().0-9+-]", value) and (_is_card if kind == 2 else _is_phone)(value)
    return (start, kind, end) if holds else None


def find_spans(texts: list[str], tagger: Tagger) -> tuple[list[list[Span]], list[list[Span]]]:
    """For each text the spans found by pattern, and those with the tagger's added."""
    base = [pattern_spans(t) for t in texts]
    every = []
    for known, more in zip(base, tagged_spans(texts, tagger)):
        every.append(sorted(known + [s for s in more if not any(s[0] < k[2] and k[0] < s[2] for k in known)]))
    return base, every


_SPAN = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())]))


def scan_personal_data(docs: DataFrame, text: str = "text", tagger: Tagger | None = None) -> DataFrame:
    """Add ``pattern_spans`` and ``personal_data`` to every document.

    Both are arrays of (start, kind, end) in code points, sorted; the second
    holds the first. Null and empty texts have none.
    """
    model = tagger or default_tagger()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                texts = [t or "" for t in part.column(part.schema.get_field_index(text)).to_pylist()]
                columns = [pa.array([[{"start": s, "kind": KINDS[k], "end": e} for s, k, e in own] for own in each],
                                    _SPAN) for each in find_spans(texts, model)]
                yield pa.RecordBatch.from_arrays([*part.columns, *columns],
                                                 [*part.schema.names, "pattern_spans", "personal_data"])

    docs = docs.drop("pattern_spans", "personal_data")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    span = "array<struct<start:long,kind:string,end:long>>"
    return docs.mapInArrow(scan, f"{fields}, pattern_spans {span}, personal_data {span}")
