"""The whole pipeline over small tables: bad, repeated and contaminated texts go."""

import random

import corpus_pipeline


def _prose(seed, n=120):
    # Invented prose of ordinary words.
    words = "river mountain valley people village market morning winter garden story".split()
    draw = random.Random(seed)
    return " ".join(draw.choice(words) + str(draw.randrange(90)) * draw.randrange(2) for _ in range(n)) + "."


def test_stages_take_effect(spark, tmp_path):
    junk = lambda n: " ".join("$$ >> {} 0x1F ;;".split() * (10 + n % 5))
    bench = _prose(999, 40)
    good = {n: _prose(n) for n in range(1, 161)}
    bad = {n: junk(n) for n in range(1001, 1161)}
    extra = {2001: good[1], 2002: good[2].rsplit(" ", 1)[0] + " changed", 2003: _prose(2003, 60) + " " + bench}
    rows = [(n, t, "ab"[n % 2], len(t), n, n) for n, t in {**good, **bad, **extra}.items()]
    columns = "doc_id long, text string, source string, n_chars int, removed long, score long"
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/documents.parquet")
    (spark.createDataFrame([(n, int(n < 1000)) for n in [*good, *bad]], "doc_id long, quality int")
     .write.parquet(f"{tmp_path}/labels.parquet"))
    (spark.createDataFrame([("i1", bench)], "item_id string, text string")
     .write.parquet(f"{tmp_path}/benchmark.parquet"))
    got = corpus_pipeline.run(spark, str(tmp_path))
    assert got.columns == ["doc_id", "text", "source", "n_chars", "removed", "score"]
    mixed = got.collect()
    kept = {r["doc_id"] for r in mixed}
    assert all(r["removed"] == r["score"] == r["doc_id"] for r in mixed)
    assert not kept & {2001, 2002, 2003} and len(kept & set(bad)) <= 8
    spark.createDataFrame([], columns).write.mode("overwrite").parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
