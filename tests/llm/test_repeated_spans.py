"""Removed passages equal those that comparing all windows of 13 words finds."""

import hashlib
import re

import numpy as np
import pytest

from reachcast.llm import repeated_spans as S
from reachcast.llm.queries import repeated_spans


def brute_force(docs, window=13):
    """Words, removed words and kept text of every (id, text)."""
    split = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in docs]
    order = [float("inf") if i is None else i for i, _ in docs]
    first = {}
    for own, words in zip(order, split):
        for s in range(len(words) - window + 1):
            w = tuple(words[s:s + window])
            first[w] = min(first.get(w, own), own)
    out = []
    for (i, _), own, words in zip(docs, order, split):
        gone = {p for s in range(len(words) - window + 1) if first[tuple(words[s:s + window])] < own
                for p in range(s, s + window)}
        out.append((i, len(words), len(gone), " ".join(w for p, w in enumerate(words) if p not in gone)))
    return sorted(out, key=repr)


def _found(spark, docs):
    table = spark.createDataFrame([(*d, "own") for d in docs], "doc_id long, text string, first string")
    return sorted(map(tuple, S.remove_repeated_spans(table).collect()), key=repr)


@pytest.mark.parametrize("bucket_bytes", [S.BUCKET_BYTES, 2000])
def test_random_texts(spark, monkeypatch, bucket_bytes):
    monkeypatch.setattr(S, "BUCKET_BYTES", bucket_bytes)
    rng = np.random.default_rng(8)
    source = [f"w{n}" for n in rng.integers(0, 400, 3000)]
    docs = []
    for i in rng.permutation(150):
        parts = []
        for _ in range(rng.integers(1, 5)):  # passages of 8 to 40 words, and words of its own
            at = rng.integers(0, 2900)
            parts += source[at:at + rng.integers(8, 40)] + [f"own{i}_{n}" for n in range(rng.integers(0, 9))]
        docs.append((int(i), " ".join(parts)))
    docs += docs[:5] + [(7, docs[9][1]), (None, docs[3][1]), (None, docs[3][1] + " end"), (900, None),
                        (901, ""), (902, "short"), (-3, " \t".join(source[:60]) + "\n")]
    expected = brute_force(docs)
    assert sum(r[2] for r in expected) > 1000
    assert _found(spark, docs) == expected


def test_very_long_equal_and_missing_texts(spark, monkeypatch):
    monkeypatch.setattr(S, "BROADCAST_BYTES", 0)  # ranges reach the texts by a shuffle
    long = " ".join(map(str, range(200_000)))
    same = "all words of this text are the same in each of very many rows here"
    docs = [(2, long), (1, "x " + long)] + [(n, same) for n in range(10, 400)]
    got = _found(spark, docs)
    assert (2, 200_000, 200_000, "") in got and (1, 200_001, 0, "x " + long) in got
    assert sum(r[2] == 0 for r in got) == 2 and len(got) == len(docs)
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert S.remove_repeated_spans(empty).collect() == []
    assert _found(spark, [(1, None)]) == [(1, 0, 0, "")]


def test_query_over_odd_documents(spark, odd_dir):
    docs = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()]
    expected = sorted(((i, n, gone, hashlib.sha256(kept.encode()).hexdigest())
                       for i, n, gone, kept in brute_force(docs)), key=repr)
    assert sorted(map(tuple, repeated_spans(spark, odd_dir).collect()), key=repr) == expected
