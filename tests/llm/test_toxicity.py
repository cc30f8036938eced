"""Toxicity scores; all texts and labels are invented for the tests."""

import random

import pytest

from reachcast.llm import toxicity


@pytest.fixture(scope="module")
def tables(spark):
    # The toxic documents come last, as in tables that are stored by source.
    words = [f"w{n}" for n in range(300)]
    texts = [" ".join(random.Random(n).choices(words, k=40)) + (" vilestuff" if n >= 400 else "")
             for n in range(500)]
    docs = spark.createDataFrame([*enumerate(texts), (900, None), (901, "")],
                                 "doc_id long, text string").coalesce(1)
    labels = spark.createDataFrame([(n, int(n >= 400)) for n in range(500)], "doc_id long, toxic int")
    return docs, labels


def scores(tables):
    return {r.doc_id: r.score for r in toxicity.score_toxicity(*tables).collect()}


def test_model_of_any_size_keeps_every_sequence(tables, monkeypatch):
    sent = scores(tables)
    monkeypatch.setattr(toxicity, "BROADCAST_TERMS", 10)
    joined = scores(tables)
    assert joined == pytest.approx(sent, abs=1e-6)
    assert all((joined[n] >= 0.5) == (n >= 400) for n in range(500))


def test_calibration_holds_both_classes(tables, monkeypatch):
    monkeypatch.setattr(toxicity, "MAX_CALIBRATION", 20)
    found = scores(tables)
    assert all((found[n] >= 0.5) == (n >= 400) for n in range(500))


def plain_sequences(word):
    """The same as ``_sequences`` for one word, symbol by symbol."""
    symbols = [0] * 4
    for letter in map(ord, word + "\1"):
        symbols += [letter] if letter < 0x5E0 else [0x5E0 + letter // 2048, 2048 + letter % 2048]
    return [sum(s << 12 * (4 - i) for i, s in enumerate(symbols[n:n + 5])) for n in range(len(symbols) - 4)]


def test_letters_of_all_scripts_stay_apart():
    words = ["plain", "", "\u4e01", "\u0e01\u0e02", "a\u4e01b", "\U0010ffff", "\u05df\u05e0", "end"]
    packed, word = toxicity._sequences(words)
    assert [list(packed[word == n]) for n in range(len(words))] == [plain_sequences(w) for w in words]
    assert len({tuple(plain_sequences(w)) for w in words}) == len(words)
    assert [len(part) for part in toxicity._sequences([])] == [0, 0]


def test_toxic_word_in_another_script(spark):
    # The lower 12 bits of these Thai and Chinese letters are the same.
    words = ["\u0e01\u0e02\u0e03", "\u0e05\u0e06", "\u0e07\u0e08\u0e09"]
    texts = [" ".join(random.Random(n).choices(words, k=20)) + (" \u4e01\u4e02\u4e03" if n >= 300 else "")
             for n in range(400)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(n, int(n >= 300)) for n in range(400)], "doc_id long, toxic int")
    found = scores((docs, labels))
    assert all((found[n] >= 0.5) == (n >= 300) for n in range(400))
