"""What a log had said about a key by the moment it was asked.

Joining every question to all earlier facts of its key would pair them all, and a
running aggregate over the whole key would send a hot key to one task. Here the
key's time is cut into chunks: a running aggregate inside a chunk covers the facts
since the chunk began, and a small table with a row for each chunk carries what
came before. Facts and questions are each read by key and time only once a level,
so the work grows with their number, not with their product.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Width of the chunks of time in seconds.
CHUNK = 60


def as_of(facts: DataFrame, questions: DataFrame, keys: Sequence[str], sums: Sequence[str] = (),
          latest: Sequence[str] = (), chunk: int = CHUNK) -> DataFrame:
    """Each question with aggregates of its key's facts whose ``at`` is not later than its own.

    ``facts`` has the keys, ``at`` and the columns named in ``sums``, which are
    added up, and in ``latest``, which are ordered values (such as a struct that
    begins with the time) of which the largest counts. A question without such
    facts gets nulls. ``questions`` has the keys, ``at`` and any other columns.
    """
    keys, measures = list(keys), [*sums, *latest]
    others = [c for c in questions.columns if c not in (*keys, "at")]
    known = {f.name: f.dataType for f in facts.schema if f.name in measures}
    part = F.floor(F.unix_micros("at") / F.lit(chunk * 1_000_000)).alias("_part")
    asked = questions.select(*keys, "at", part, F.struct(F.lit(True).alias("_asked"), *others).alias("_question"),
                             *[F.lit(None).cast(kind).alias(name) for name, kind in known.items()])
    relevant = facts.join(questions.select(*keys).distinct(), keys, "left_semi")
    told = relevant.select(*keys, "at", part, F.lit(None).cast(asked.schema["_question"].dataType).alias("_question"), *known)
    events = told.unionByName(asked)

    def total(name: str):
        return F.sum(name) if name in sums else F.max(name)

    chunks = events.groupBy(*keys, "_part").agg(*[total(name).alias(name) for name in measures])
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = chunks.select(*keys, "_part", *[total(name).over(earlier).alias(f"_before_{name}") for name in measures])
    # At the same time a fact comes first, since its question is not earlier.
    within = (Window.partitionBy(*keys, "_part").orderBy("at", F.col("_question").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = (events.select(*keys, "at", "_part", "_question", *[total(name).over(within).alias(name) for name in measures])
               .where(F.col("_question").isNotNull()))

    def both(name: str):
        old, new = F.col(f"_before_{name}"), F.col(name)
        joined = F.coalesce(old + new, old, new) if name in sums else F.greatest(old, new)
        return joined.alias(name)

    return running.join(before, [*keys, "_part"]).select(
        *keys, "at", *[F.col(f"_question.{name}").alias(name) for name in others], *map(both, measures))
