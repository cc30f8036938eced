"""Words that a mix takes meet the targets of their sources; texts are invented."""

from collections import Counter

from reachcast.llm.source_mix import mix_documents, mix_sources

WEIGHTS = [1, 2, 3]


def targets(sizes, most=3):
    """Targets by the rule: shares by weight, excess of capped sources passed on."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: WEIGHTS[i % 3] for i, s in enumerate(order)}
    out, free, rest = {}, set(order), sum(sizes.values())
    while True:
        share = {s: rest * weight[s] / sum(weight[t] for t in free) for s in free}
        over = {s for s in free if share[s] > most * sizes[s]}
        if not over:
            return out | share
        out |= {s: most * sizes[s] for s in over}
        rest -= sum(out[s] for s in over)
        free -= over


def _check(rows):
    sizes, taken = Counter(), Counter()
    for r in rows:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
        assert 0 <= r["copies"] <= 3
    expected = targets(sizes)
    for r in rows:
        assert abs(r["target"] - expected[r["source"]]) < 1e-6 * sum(sizes.values())
    for source, target in expected.items():
        assert abs(taken[source] - target) <= 0.02 * target + 60, source


def test_words_taken_meet_targets(spark):
    sources = ["a"] * 500 + ["b"] * 90 + [None] * 30 + ["é"] * 200
    rows = [(n, "word " * (1 + n * 37 % 60), s, 0, 0) for n, s in enumerate(sources)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int, row int")
    source = {r[0]: r[2] for r in rows}
    got = [{**r.asDict(), "source": source[r["doc_id"]]} for r in mix_sources(docs, WEIGHTS).collect()]
    _check(got)
    mixed = mix_documents(docs, WEIGHTS)
    assert mixed.columns == docs.columns
    copies = Counter(r["doc_id"] for r in mixed.collect())
    assert copies == Counter({r["doc_id"]: r["copies"] for r in got if r["copies"]})


def test_repeated_rows_share_their_copies(spark):
    rows = [(1, "one two three", "a")] * 300 + [(n, "four five", "b") for n in range(2, 400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    _check([{**r.asDict(), "source": "a" if r["doc_id"] == 1 else "b"}
            for r in mix_sources(docs, WEIGHTS).collect()])
    words = Counter()
    for r in mix_documents(docs, WEIGHTS).collect():
        words[r["source"]] += len(r["text"].split())
    expected = targets({"a": 900, "b": 796})
    assert all(abs(words[s] - t) < 0.15 * t for s, t in expected.items())


def test_nothing_to_mix(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, " ", None)], "doc_id long, text string, source string")
    assert {r["copies"] for r in mix_sources(docs, WEIGHTS).collect()} == {0}
    assert mix_documents(docs.where("false"), WEIGHTS).collect() == []
