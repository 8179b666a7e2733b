"""Pairing days with the members of a dimension.

A dashboard needs one row per day *and* per member of a dimension, even when
the member sold nothing. Every such pair is part of the result, so the two small
tables (one row per day, one per member) are joined directly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def with_every_member(days: DataFrame, dim: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every row of ``days`` once for each row of ``dim``, whose ``columns`` are added."""
    return days.crossJoin(dim.select(*columns))
