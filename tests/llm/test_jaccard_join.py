import random

from shoplens.llm import jaccard_join
from shoplens.llm.graph import components


def brute_force(rows, size, percent):
    sets = {}
    for doc, text in rows:
        words = (text or "").lower().split()
        sets[doc] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    group = {doc: doc for doc in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {doc: new if g == old else g for doc, g in group.items()}
    return {doc: (len(sets[doc]), group[doc]) for doc in sets}


def test_groups_equal_a_brute_force_join(make_docs, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 8)  # blocks are cut into parts here too
    rng = random.Random(5)
    word = lambda: rng.choice("abcdefghij") + rng.choice("klmnopqrst") + rng.choice("uvwxyz")
    texts = ["", None, "lone", "lone", "two words", "Two  WORDS"]
    for _ in range(12):
        base = [word() for _ in range(rng.randint(20, 90))]
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    docs = make_docs(*texts)
    found = jaccard_join.similar_groups(docs, 4, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(
        [(r.doc_id, r.text) for r in docs.collect()], 4, 85)


def test_odd_rows_come_back_and_one_of_each_group_stays(odd_docs):
    assert jaccard_join.similar_groups(odd_docs).count() == 9
    kept = jaccard_join.keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    assert kept.count() == 8  # only the repeated row is a copy
    assert jaccard_join.keep_one_of_each(odd_docs.limit(0)).count() == 0


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}
