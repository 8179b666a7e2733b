"""Column expressions that read the text lines of the two topics.

All of them are native Spark expressions, so parsing stays inside whole-stage
code generation and runs wherever the rows are. ANSI mode is assumed: every
cast that can fail is a ``try_cast``. Days and times read their text only once:
a filter on them would otherwise split the line again for every reading.

The field rules follow the producers' line format:

* a line is split on a separator (a tab by default) after trailing empty
  fields are dropped, so ``a<TAB>b<TAB><TAB>`` has two fields;
* an amount is a signed decimal number, exponent allowed, trimmed of white space
  and rounded half-up to cents; ``NaN``, ``Infinity``, thousands separators
  and currency signs are not amounts;
* a day is a real calendar date ``yyyy-MM-dd`` at the start of the time text,
  and an event time a real ``yyyy-MM-dd HH:mm:ss`` at its start (later
  characters such as fractions of a second are ignored).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAB = "\t"

# A signed decimal number with an optional exponent: 12, -3.5, .5, 5., 7.25E+01; white space may surround it.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# The shape of a date and of a date-time at the start of a time field.
DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
DATETIME_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"

MONEY = "decimal(18,2)"
# Characters with a meaning of their own in a regex.
REGEX_SPECIALS = ".$|()[]{}^?*+\\"


def split_fields(line: Column | str, sep: str = TAB) -> Column:
    """Split a line on the ``sep`` regex, dropping trailing empty fields.

    For a single plain character (the tab of both topics) the trailing
    separators are trimmed without a regex, which halves the cost of the
    split.
    """
    line = F.col(line) if isinstance(line, str) else line
    if len(sep) == 1 and sep not in REGEX_SPECIALS:
        return F.split(F.rtrim(line, F.lit(sep)), sep)
    return F.split(F.regexp_replace(line, f"(?:{sep})+$", ""), sep)


def field(parts: Column, position: int) -> Column:
    """The 1-based ``position``-th field, or null when the line is shorter."""
    return F.get(parts, position - 1)


def parse_amount(text: Column) -> Column:
    """Amount text to ``decimal(18,2)``, rounded half-up; null when not a number."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast(MONEY))


def parse_day(text: Column) -> Column:
    """The real date ``yyyy-MM-dd`` that begins ``text``, else null."""
    return F.regexp_extract(text, DATE_PREFIX, 0).try_cast("date")


def parse_local_time(text: Column) -> Column:
    """The real local date-time ``yyyy-MM-dd HH:mm:ss`` that begins ``text``.

    Returned as ``timestamp_ntz``: event times are wall-clock times of the
    shop's zone and must not move with the session time zone.
    """
    return F.regexp_extract(text, DATETIME_PREFIX, 0).try_cast("timestamp_ntz")


def lenient_day(text: Column) -> Column:
    """Calendar roll-over reading of a ``dddd-dd-dd`` prefix.

    Year Y, month M and day D give 1 January of Y plus M-1 months plus D-1
    days, so 2026-02-30 reads as 2026-03-02 and month 13 rolls into the next
    year. Null when the prefix does not have that shape.
    """
    ok = text.rlike(DATE_PREFIX)
    year = F.substring(text, 1, 4).try_cast("int")
    month = F.substring(text, 6, 2).try_cast("int")
    day = F.substring(text, 9, 2).try_cast("int")
    january = F.make_date(year, F.lit(1), F.lit(1))
    rolled = F.date_add(F.add_months(january, month - 1), day - 1)
    return F.when(ok, rolled)
