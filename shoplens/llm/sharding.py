"""Placing rows on named shards through a permutation-filled lookup table.

The shards take turns claiming slots of a table of prime size, each in its own
order of preference, so every shard holds an almost equal number of slots and
adding or removing a shard moves few slots between the others. A row's key is
hashed to a slot, which names its shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.common import free_name

#: Slots of the table; a prime, and the bound of what is broadcast.
SLOTS = 65_537


def fill_slots(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The shard number of each slot. ``slots`` is a prime above the shard count."""
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shards must be named, each once")
    if slots <= len(shards) or any(slots % k == 0 for k in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("slots must be a prime above the number of shards")
    position, stride = [], []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        position.append(int.from_bytes(digest[:8], "big") % slots)
        stride.append(int.from_bytes(digest[8:16], "big") % (slots - 1) + 1)
    owner = [-1] * slots
    for turn in range(slots):
        shard = turn % len(shards)
        while owner[position[shard]] >= 0:
            position[shard] = (position[shard] + stride[shard]) % slots
        owner[position[shard]] = shard
    return owner


def slot_table(spark: SparkSession, shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """The lookup table as rows (slot, shard)."""
    owners = F.split(F.lit(",".join(map(str, fill_slots(shards, slots)))), ",")
    names = F.array(*map(F.lit, shards))
    return (spark.range(1).select(F.posexplode(owners).alias("slot", "owner"))
            .select("slot", F.element_at(names, F.col("owner").cast("int") + 1).alias("shard")))


def assign_shards(df: DataFrame, key: Sequence[Column], shards: Sequence[str],
                  slots: int = SLOTS, column: str = "shard") -> DataFrame:
    """Add each row's shard, chosen by the hash of its ``key`` columns.

    Equal keys go to one shard, so a key should tell rows apart: name several
    columns where one may repeat or be null (a null counts as a value of its
    own). All rows and columns are kept; an existing column of the same name
    is replaced.
    """
    slot = free_name(df, "slot")
    table = slot_table(df.sparkSession, shards, slots).select(
        F.col("slot").alias(slot), F.col("shard").alias(column))
    keyed = df.drop(column).withColumn(
        slot, F.pmod(F.xxhash64(*[F.struct(k) for k in key]), F.lit(slots)).cast("int"))
    return keyed.join(F.broadcast(table), slot).drop(slot)


def write_shards(df: DataFrame, path: str, shard: str = "shard", pieces: int = 8) -> None:
    """Write one folder for each shard, its rows spread over ``pieces`` tasks."""
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(pieces))
    df.repartition(F.col(shard), salt).write.partitionBy(shard).parquet(path)
