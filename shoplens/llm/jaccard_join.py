"""Joining documents whose sets of word n-grams overlap strongly.

The join is exact. It works in three steps, each on fewer documents:

1. Documents with equal sets form a class, and one stands for all.
2. Two sets as similar as asked for must share one of their rarest n-grams.
   The documents that share one are compared by small bitmaps, which give an
   upper bound of the overlap; pairs that could reach it are put in one block.
3. In each block a T-occurrence search finds for every set those that share at
   least the overlap T with it: short inverted lists are merged and counted,
   long ones only probed for the candidates that the merge leaves (DivideSkip).

Only links between separate groups matter for the result, so a search passes
over sets that are connected already, and large groups of copies never turn
into all their pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import free_name, text_slices, window_hashes, word_hashes
from shoplens.llm.graph import components
from shoplens.session import cut_lineage

#: Documents whose n-grams are counted to tell frequent ones; this steers only speed.
SAMPLE = 10_000
FREQUENT_IN_SAMPLE = 4
MAX_FREQUENT = 200_000

#: Members of a block that one task compares; larger blocks are cut into parts, which meet in pairs.
BLOCK = 4_000


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's n-grams of words."""
    for _, raw, borders in text_slices(texts):
        words, places = word_hashes(raw, borders)
        grams = window_hashes(words, size)
        for start, end in zip(places[:-1], places[1:]):
            own = np.sort(grams[start:end - size + 1] if end - start >= size else window_hashes(words[start:end], size))
            yield own[np.diff(own, prepend=~own[:1]) != 0]


def _digest(own: np.ndarray) -> bytes:
    return hashlib.blake2b(own.tobytes(), digest_size=16).digest()


def _bitmap(own: np.ndarray) -> bytes:
    """The parity of the set's members in each of about as many classes as it has members."""
    bits = 64 << max(0, (len(own) - 1) // 64).bit_length()
    odd = np.bincount((own & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def _frequent(docs: DataFrame, text: str, size: int) -> np.ndarray:
    """Frequent n-grams of a sample of documents, the least frequent first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [*shingle_sets(batch.column(0), size), np.zeros(0, np.uint64)]
            value, times = np.unique(np.concatenate(own), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(value.view(np.int64)), pa.array(times)], ["h", "n"])

    share = min(1.0, SAMPLE / max(1, docs.count()))
    found = (docs.sample(share, seed=1).select(text).mapInArrow(count, "h long, n long")
             .groupBy("h").agg(F.sum("n").alias("n")).where(F.col("n") >= FREQUENT_IN_SAMPLE)
             .orderBy(F.desc("n"), "h").limit(MAX_FREQUENT).select("h").toArrow())
    return found.column("h").to_numpy()[::-1].view(np.uint64)


def _sets(docs: DataFrame, text: str, size: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """For each document: id, n, digest of the set, its rarest n-grams, bitmap."""
    order = np.argsort(frequent)
    ordered = frequent[order]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, rare, maps = [], [], [], []
            for own in shingle_sets(batch.column(1), size):
                n = len(own)
                sizes.append(n)
                digests.append(_digest(own))
                maps.append(_bitmap(own) if n else b"")
                first = n - -(-percent * n // 100) + 1 if n else 0
                if len(ordered) and n:
                    at = np.minimum(np.searchsorted(ordered, own), len(ordered) - 1)
                    rank = np.where(ordered[at] == own, order[at] + 1, 0)
                    own = own[np.argsort(rank, kind="stable")[:first]]
                rare.append(own[:first].view(np.int64))
            lengths = np.cumsum([0, *map(len, rare)])
            tokens = pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), pa.array(
                np.concatenate([*rare, np.zeros(0, np.int64)])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), tokens,
                 pa.array(maps, pa.binary())], ["id", "n", "digest", "rare", "bits"])

    return docs.select("id", text).mapInArrow(
        describe, f"id {docs.schema['id'].dataType.simpleString()}, n long, digest binary, rare array<long>, bits binary")


def _in_parts(members: DataFrame, count: Column, key: Column) -> DataFrame:
    """Add ``part``: blocks above ``BLOCK`` members are cut, and each part meets every other."""
    parts = F.greatest(F.lit(1), F.ceil(count / BLOCK)).cast("int")
    own = F.pmod(F.xxhash64(key), parts).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_other")
    return (members.withColumn("_parts", parts).withColumn("_own", own).select("*", other)
            .withColumn("part", F.concat_ws(":", F.least("_own", "_other"), F.greatest("_own", "_other")))
            .drop("_parts", "_own", "_other"))


class _Groups:
    """Union-find over 0 .. n-1."""

    def __init__(self, n: int):
        self.up = list(range(n))

    def root(self, k: int) -> int:
        while self.up[k] != k:
            self.up[k] = self.up[self.up[k]]
            k = self.up[k]
        return k

    def join(self, a: int, b: int) -> bool:
        a, b = self.root(a), self.root(b)
        self.up[max(a, b)] = min(a, b)
        return a != b


def _possible_links(sizes: np.ndarray, maps: list[bytes], percent: int) -> list[tuple[int, int]]:
    """Links that join all members whose sets could be similar enough.

    The parities of two sets differ in no more classes than the sets have
    members apart, so more differing classes rule a pair out.
    """
    order = np.argsort(sizes, kind="stable")
    sizes, groups, links = sizes[order], _Groups(len(order)), []
    own = [np.frombuffer(maps[k], np.uint64) for k in order]
    width = np.array([len(b) for b in own])
    for level in np.unique(width):
        here = np.flatnonzero((width == level) | (width == 2 * level))
        # A larger bitmap folds into half its width, since classes are the low bits.
        table = np.stack([own[k] if width[k] == level else own[k][:level] ^ own[k][level:] for k in here])
        for i in np.flatnonzero(width[here] == level):
            n = sizes[here[i]]
            last = int(np.searchsorted(sizes[here], n * 100 // percent, "right"))
            if last <= i + 1:
                continue
            apart = np.bitwise_count(table[i + 1:last] ^ table[i]).sum(1, dtype=np.int64)
            for j in np.flatnonzero(apart * (100 + percent) <= (100 - percent) * (n + sizes[here[i + 1:last]])):
                if groups.join(int(here[i]), int(here[i + 1 + j])):
                    links.append((int(order[here[i]]), int(order[here[i + 1 + j]])))
    return links


def _compare_maps(percent: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by block; a block may run over the end of a batch."""
        rest = None
        for batch in _with_end(batches):
            table = pa.Table.from_batches([b for b in (rest, batch) if b is not None]).combine_chunks()
            if not table.num_rows:
                continue
            token, part = table.column("token").to_numpy(), table.column("part").to_pylist()
            edge = [0, *(k for k in range(1, len(part)) if token[k] != token[k - 1] or part[k] != part[k - 1])]
            stop = edge[-1] if batch is not None else len(part)
            rest = table.slice(stop).combine_chunks().to_batches()[0] if stop < len(part) else None
            sizes, keys = table.column("n").to_numpy(), table.column("key").to_numpy()
            maps, a, b = table.column("bits").to_pylist(), [], []
            for start, end in zip(edge, [*edge[1:], len(part)]):
                if end <= stop and end - start > 1:
                    for i, j in _possible_links(sizes[start:end], maps[start:end], percent):
                        a.append(keys[start + i])
                        b.append(keys[start + j])
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
    return compare


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def similar_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets whose similarity is at least ``percent`` of 100.

    For each set, in order of size, a T-occurrence search over the inverted
    lists of the sets before it. All lists are sorted by their sets' numbers.
    """
    order = sorted(range(len(sets)), key=lambda k: len(sets[k]))
    values, numbers = np.unique(np.concatenate([sets[k] for k in order]), return_inverse=True)
    own = np.split(numbers, np.cumsum([len(sets[k]) for k in order])[:-1])
    # Inverted lists side by side: the sets of value v are lists[begin[v]:begin[v + 1]].
    holder = np.repeat(np.arange(len(order)), [len(o) for o in own])
    lists = holder[np.argsort(numbers, kind="stable")]
    begin = np.searchsorted(np.sort(numbers), np.arange(len(values) + 1))
    filled = begin[:-1].copy()  # ends of the lists as far as they hold earlier sets
    sizes = np.array([len(o) for o in own])
    groups, links = _Groups(len(order)), []
    for k, mine in enumerate(own):
        n = sizes[k]
        first = int(np.searchsorted(sizes, -(-percent * n // 100)))  # smaller sets can't reach the similarity
        if first < k:
            least = -(-percent * (n + sizes[first]) // (100 + percent))  # T for the smallest of them
            length = filled[mine] - begin[mine]
            by_length = mine[np.argsort(length, kind="stable")]
            longest = int(length.max()) if n else 0
            long = min(least - 1, int(least / (0.01 * np.log2(longest + 2) + 1)))
            short, long_lists = by_length[:n - long], by_length[n - long:]
            merged = np.sort(np.concatenate([lists[begin[v]:filled[v]] for v in short]), kind="stable")
            found, count = np.unique(merged, return_counts=True)
            enough = (found >= first) & (count >= least - long)
            for j, seen in sorted(zip(found[enough].tolist(), count[enough].tolist()), key=lambda c: -c[1]):
                if groups.root(j) == groups.root(k):
                    continue
                need = -(-percent * (n + int(sizes[j])) // (100 + percent))
                for left, v in zip(range(len(long_lists), 0, -1), long_lists):
                    if seen >= need or seen + left < need:
                        break
                    at = begin[v] + np.searchsorted(lists[begin[v]:filled[v]], j)
                    seen += bool(at < filled[v] and lists[at] == j)
                if seen >= need and groups.join(j, k):
                    links.append((order[j], order[k]))
        filled[mine] += 1
    return links


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """For each document its id, n_shingles, digest (of its set) and component_id.

    Two documents link when the Jaccard similarity of their sets of distinct
    ``size``-word n-grams (A-Z lower-cased) is at least ``percent`` of 100; a
    text of fewer words counts as one n-gram, and one without words links with
    nothing. ``component_id`` is the least id that links lead to. Repeated rows
    and ids are returned as often as they come; a null id never names a
    component unless all its ids are null.
    """
    narrow = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    described = cut_lineage(_sets(narrow, "text", size, percent, _frequent(narrow, "text", size)), "shingle_sets")
    key = F.xxhash64("digest").alias("key")
    classes = described.where("n > 0").select(key, "n", "rare", "bits").dropDuplicates(["key"])
    tokens = classes.select("key", "n", F.explode("rare").alias("token"))
    # N-grams shared by the same documents make the same block: one of them is enough.
    shared = (tokens.groupBy("token").agg(F.count("*").alias("count"), F.sum(F.xxhash64("key").cast("decimal(20,0)")).alias("who"))
              .where("count > 1").groupBy("count", "who").agg(F.min("token").alias("token")).select("token", "count"))
    members = tokens.select("key", "token").join(shared, "token").join(classes.select("key", "n", "bits"), "key")
    parts = _in_parts(members, F.col("count"), F.col("key")).select("token", "part", "key", "n", "bits")
    possible = (parts.repartition("token", "part").sortWithinPartitions("token", "part", "key")
                .mapInArrow(_compare_maps(percent), "a long, b long"))
    blocks = cut_lineage(components(possible), "blocks")

    # The sets of blocks are made again from the texts of one document for each class.
    wanted = (described.where("n > 0").groupBy(key).agg(F.min("id").alias("id"))
              .join(blocks, F.col("key") == F.col("node")).select("key", "id", "component"))
    texts = narrow.join(wanted.select(F.col("id").alias("_id")).distinct(), F.col("id").eqNullSafe(F.col("_id")), "left_semi")

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = list(shingle_sets(batch.column(0), size))
            yield pa.RecordBatch.from_arrays([pa.array([_digest(o) for o in own], pa.binary()),
                                              pa.array([o.tobytes() for o in own], pa.binary())], ["digest", "members"])

    sets = (texts.select("text").mapInArrow(full, "digest binary, members binary").withColumn("key", F.xxhash64("digest"))
            .join(wanted.select("key", "component"), "key"))
    counts = blocks.groupBy("component").agg(F.count("*").alias("count"))
    split = _in_parts(sets.join(counts, "component"), F.col("count"), F.col("key"))

    def search(table: pa.Table) -> pa.Table:
        own = dict(zip(table.column("digest").to_pylist(), table.column("members").to_pylist()))
        names = sorted(own)
        links = similar_sets([np.frombuffer(own[d], np.uint64) for d in names], percent)
        return pa.table({side: pa.array([names[link[k]] for link in links], pa.binary())
                         for k, side in enumerate("ab")})

    links = split.select("component", "part", "digest", "members").groupBy("component", "part").applyInArrow(
        search, "a binary, b binary")
    linked = components(links).select(F.col("node").alias("digest"), F.col("component").alias("group"))
    grouped = (described.select("id", "n", "digest").join(linked, "digest", "left")
               .withColumn("group", F.when(F.col("n") > 0, F.coalesce("group", "digest"))))
    least = grouped.where("n > 0").groupBy("group").agg(F.min("id").alias("component_id"))
    return grouped.join(least, "group", "left").select(
        F.col("id").alias(doc_id), F.col("n").alias("n_shingles"), "digest",
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame, size: int = 5, percent: int = 80, doc_id: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """One document of each group of similar texts, columns unchanged.

    The one with the least id stays (null ids last; of equal ids the least MD5
    of the text). Rows equal in id and text count as one document. Texts without
    words are in no group.
    """
    key, copies, chosen_key = (free_name(docs, name) for name in ("key", "copies", "chosen"))
    keyed = docs.withColumn(key, F.struct(F.col(doc_id).isNull(), F.col(doc_id), F.md5(F.coalesce(text, F.lit("")))))
    chosen = (similar_groups(keyed, size, percent, key, text).where(F.col(key).eqNullSafe(F.col("component_id")))
              .groupBy(F.col(key).alias(chosen_key)).agg(F.count("*").alias(copies)))
    kept = keyed.join(chosen, F.col(key).eqNullSafe(F.col(chosen_key))).drop(chosen_key)
    return (kept.where(F.col(copies) == 1)
            .unionByName(kept.where(F.col(copies) > 1).dropDuplicates([key])).drop(key, copies))
