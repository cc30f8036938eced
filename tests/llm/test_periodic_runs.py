"""Periodic runs equal those that trying every period finds."""

import numpy as np
import pytest

from reachcast.llm import periodic_runs as P


def brute_force(words):
    """Every run by its definition: all periods, all maximal stretches, smallest period."""
    n, found = len(words), {}
    for q in range(1, n // 3 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(24, 3 * q):
                found.setdefault((i, j + q), q)
            i = max(j, i + 1)
    return sorted((s, e - s, q) for (s, e), q in found.items())


def _cases():
    rng = np.random.default_rng(5)
    yield np.zeros(100, int)
    for _ in range(250):
        parts = []
        for _ in range(rng.integers(1, 6)):
            unit = rng.integers(0, rng.choice([2, 3, 50]), rng.integers(1, 40))
            parts.append(np.tile(unit, rng.integers(1, 7))[: rng.integers(5, 200)])
        yield np.concatenate(parts)
    # A period made of long plain stretches: blocks occur many times in one window.
    unit = np.concatenate([np.zeros(37, int), [1], np.zeros(50, int), [2, 2]])
    yield np.concatenate([[3], np.tile(unit, 5)[:330], [4]])
    fibonacci = ["0", "01"]
    while len(fibonacci[-1]) < 400:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    yield np.array([int(c) for c in fibonacci[-1]])


def test_equals_trying_every_period():
    found = 0
    for words in _cases():
        expected = brute_force(words.tolist())
        assert [tuple(r) for r in P.runs_of(words).tolist()] == expected
        found += len(expected)
    assert found > 200


def test_texts_of_a_table(spark):
    phrase = "the cat sat down "
    rows = [(1, "start " + phrase * 9 + "end", "x"), (2, None, "x"), (3, "", None), (None, "one", "x"),
            (5, "\tA b  c\r\n", "x"), (1, "start " + phrase * 9 + "end", "x"),
            (7, phrase * 5, "x"), (8, "w " * 50_000, "x"),
            (9, " ".join(map(str, range(3000))) + " again" * 24, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = {r["doc_id"]: r for r in P.find_periodic_runs(docs).collect()}
    assert P.find_periodic_runs(docs).count() == len(rows)
    runs = {k: [tuple(x) for x in r["runs"]] for k, r in got.items()}
    assert runs == {1: [(1, 36, 4)], 2: [], 3: [], None: [], 5: [], 7: [], 8: [(0, 50_000, 1)],
                    9: [(3000, 24, 1)]}
    assert got[1]["collapsed"] == "start the cat sat down end"
    assert (got[2]["collapsed"], got[5]["collapsed"], got[8]["collapsed"]) == ("", "A b c", "w")
    assert P.find_periodic_runs(docs.where("false")).collect() == []
    with pytest.raises(ValueError):
        P.find_periodic_runs(docs, least_length=10)
