"""Token files give back every document's ids and place."""

import os
import tempfile
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from shoplens.llm import token_files


@pytest.mark.parametrize("sizes", [[1], [1] * 700, [5, 1, 100_000, 1, 3], list(range(1, 1500)), [1 << 40, 1, 1 << 33]])
def test_borders_find_every_end(sizes):
    ends = np.cumsum(sizes)
    borders = token_files.Borders.encode(ends)
    assert borders.select(np.arange(len(ends))).tolist() == ends.tolist()
    assert borders.select(np.array([len(ends) - 1, 0])).tolist() == [ends[-1], ends[0]]


def test_borders_take_little_room():
    ends = np.cumsum(np.random.default_rng(1).integers(1, 1000, 50_000))
    borders = token_files.Borders.encode(ends)
    bits = 8 * (len(borders.low) + len(borders.high) + len(borders.ones_before)) / len(ends)
    assert bits < 2.5 + np.log2(ends[-1] / len(ends))


@pytest.mark.parametrize("block_documents", [3, 1 << 16])
def test_files_give_back_the_ids(spark, odd_docs, monkeypatch, block_documents):
    monkeypatch.setattr(token_files, "BLOCK_DOCUMENTS", block_documents)
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    path = f"{tempfile.mkdtemp(prefix='tokens-')}/files"
    token_files.write_token_files(odd_docs.withColumnRenamed("lang", "part").repartition(4), path)
    got = sorted(token_files.read_token_files(spark, path, keep_ids=True).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in got] == sorted((r["doc_id"] for r in odd_docs.collect()), key=lambda i: (i is not None, i))
    want = [(r["doc_id"], coder.encode(r["text"] or "", add_special_tokens=False).ids + [2]) for r in odd_docs.collect()]
    assert sorted((str(r["doc_id"]), np.frombuffer(r["ids"], "<u4").tolist()) for r in got) == \
        sorted((str(i), ids) for i, ids in want)
    at = 0
    for r in got:
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (at, len(r["ids"]) // 4, zlib.crc32(r["ids"]))
        at += r["n_tokens"]


def test_no_documents_give_no_rows(spark, odd_docs):
    path = f"{tempfile.mkdtemp(prefix='tokens-')}/files"
    token_files.write_token_files(odd_docs.limit(0), path)
    assert token_files.read_token_files(spark, path).count() == 0
