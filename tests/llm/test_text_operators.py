"""Text operators against brute-force versions; all texts are invented for the tests."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reachcast.llm.decontaminate import benchmark_overlap, drop_contaminated
from reachcast.llm.license_scan import scan_licenses
from reachcast.llm.line_dedup import remove_repeated_passages
from reachcast.llm.nearest_vectors import nearest_vectors
from reachcast.llm.quality_rules import score_quality
from reachcast.llm.similar_documents import keep_one_of_each, similar_documents
from reachcast.llm.source_mix import mix_sources
from reachcast.llm.text import small_batches, split_words
from reachcast.llm.token_counts import BYTE_SCORE, count_pieces, count_tokens
from reachcast.llm.toxicity import score_toxicity
from reachcast.llm.warc import read_arc, read_warc, write_warc

WORDS = [f"w{n}" for n in range(300)]
DOCS = "doc_id long, text string, source string, at string, node string"


def prose(seed, n=60):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    near = prose(1).replace(prose(1).split()[-1], "changed", 1)
    texts = [prose(1), prose(1), near, prose(2), prose(3, 5000), "", None, "  \n ", "w1", "w1 w2",
             "É Y " + prose(4), prose(2, 20) + " tail"]
    rows = [(n, t, "ab"[n % 2] if n % 5 else None, "x", "y") for n, t in enumerate(texts)]
    rows += [rows[3], (None, prose(9), "a", None, None)]
    return spark.createDataFrame(rows, DOCS)


def test_words_of_small_batches():
    texts = [None, "  A b", "", "C\td É", " ", *[f"Text {n} É" for n in range(2500)]]
    parts = list(small_batches([pa.RecordBatch.from_pydict({"text": texts})]))
    assert [len(part) for part in parts] == [1000, 1000, 505]
    found = [split_words(part.column("text")) for part in parts]
    assert [w for words, _ in found for w in words.to_pylist()] == [
        w.lower().replace("é", "É") for text in texts for w in (text or "").split()]
    assert np.concatenate([n for _, n in found]).tolist() == [len((t or "").split()) for t in texts]


def test_similar_documents(spark, docs):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()

    own = {r.doc_id: shingles(r.text) for r in docs.where("doc_id is not null").collect()}
    alike = lambda a, b: a and b and 100 * len(a & b) >= 90 * len(a | b)
    got = similar_documents(docs, 3, 90).where("doc_id is not null").collect()
    assert len(got) == 13
    for row in got:
        low = min([i for i, s in own.items() if alike(s, own[row.doc_id])] + [row.doc_id])
        assert (row.n_shingles, row.component_id) == (len(own[row.doc_id]), low)
    kept = [r.doc_id for r in keep_one_of_each(docs, 3, 90).collect()]
    assert kept.count(3) == 1 and 0 in kept and not {1, 2} & set(kept) and {5, 6, 7} <= set(kept)
    assert similar_documents(docs.where("false")).count() == 0


def test_benchmark_overlap(spark, docs):
    long, short = prose(3, 5000).split()[100:130], prose(4).split()[10:17]
    bench = spark.createDataFrame([(1, " ".join(long)), (2, " ".join(short)), (3, None), (4, "..."),
                                   (5, "w1")], "item_id long, text string")
    got = {r.doc_id: (r.n_words, len(r.hit_words), r.item_ids)
           for r in benchmark_overlap(docs, bench.where("item_id <> 5")).collect()}
    assert got[4] == (5000, 30, ["1"]) and got[10] == (62, 7, ["2"])
    assert got[5] == got[6] == (0, 0, []) and len(got) == 13
    single = {r.doc_id: len(r.hit_words) for r in benchmark_overlap(docs, bench).collect()}
    assert single[8] == single[9] == 1
    kept = {r.doc_id for r in drop_contaminated(docs, bench.where("item_id <> 5")).collect()}
    assert 10 not in kept and {4, 6, None} <= kept


def test_benchmark_overlap_of_long_repeats(spark):
    # Every window of the long text matches; a copy of the text for each would fill the memory.
    item = [f"w{i}" for i in range(40)]
    rows = [(1, " ".join(item * 500)), (2, " ".join(item[10:30])), (3, " ".join(item[10:20]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(n, " ".join(item)) for n in (7, 8)], "item_id long, text string")
    got = {r.doc_id: (r.hit_words, r.item_ids) for r in benchmark_overlap(docs, bench).collect()}
    assert got == {1: ([*range(20_000)], ["7", "8"]), 2: ([*range(20)], ["7", "8"]), 3: ([], [])}


def test_benchmark_overlap_in_passes(spark, docs, monkeypatch):
    words = prose(3, 5000).split()
    bench = spark.createDataFrame([(n, " ".join(words[100:130 + n])) for n in range(9)],
                                  "item_id long, text string")
    once = sorted(map(str, benchmark_overlap(docs, bench).collect()))
    monkeypatch.setattr("reachcast.llm.decontaminate.FINGERPRINTS_PER_PASS", 20)
    assert sorted(map(str, benchmark_overlap(docs, bench).collect())) == once


def test_repeated_passages(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\n a\n\nb\nc\ny"), (3, "q\nq\nq\nq"), (4, None), (5, ""),
            (6, "a\nb"), (7, "a\nb\nc\nd")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.text, r.lines_removed) for r in remove_repeated_passages(docs).collect()}
    assert got == {1: ("a\nb\nc\nd", 0), 2: ("x\n\ny", 3), 3: ("q\nq\nq", 1), 4: (None, 0),
                   5: ("", 0), 6: ("a\nb", 0), 7: ("", 4)}


def test_token_counts(docs):
    scores = {"▁": -3.0, "▁w": -2.0, "w": -4.0, "1": -3.0, "2": -3.0, "12": -3.5, "▁w1": -2.5}

    def best(word):
        if not word:
            return 0.0, 0
        ways = [(best(word[:-1])[0] + BYTE_SCORE * len(word[-1].encode()),
                 best(word[:-1])[1] - len(word[-1].encode()))]
        ways += [(best(word[:-n])[0] + scores[word[-n:]], best(word[:-n])[1] - 1)
                 for n in range(1, len(word) + 1) if word[-n:] in scores]
        return max(ways)

    words = ["▁w12", "▁w1", "▁é", "▁", "▁w112", "▁2w"]
    assert count_pieces(words, scores) == [-best(w)[1] for w in words]
    got = {r.doc_id: r.n_tokens for r in count_tokens(docs, scores).collect()}
    assert got[8] == 1 and got[5] == got[6] == got[7] == 0


def test_source_mix(docs):
    got = mix_sources(docs, [1, 2, 3]).toPandas()
    assert len(got) == docs.count() and got["copies"].between(0, 3).all()
    assert abs(got.drop_duplicates("source_size")["target"].sum() - got["size"].sum()) < 1e-6
    assert mix_sources(docs.where("false"), [1, 2, 3]).count() == 0


def test_nearest_vectors(spark):
    figures = np.random.default_rng(5).normal(size=(400, 16))
    rows = [(n, v.tolist()) for n, v in enumerate(figures)]
    rows += [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0]),
             (904, rows[7][1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_vectors(table, F.col("vec_id") % 100 == 0, 5).toPandas()
    assert set(got["query_id"]) == {0, 100, 200, 300}
    every = np.vstack([figures, figures[7]])
    ids = np.array([*range(400), 904])
    for query, found in got.sort_values("rank").groupby("query_id"):
        apart = np.sqrt(((every - figures[query]) ** 2).sum(axis=1))
        apart[query] = np.inf
        assert found["vec_id"].tolist() == ids[np.lexsort((ids, apart))[:5]].tolist()


def test_licenses(spark):
    docs = spark.createDataFrame(
        [(1, "Hi. Released under the  MIT License.\nAll rights reserved."), (2, None), (3, "No.")],
        "doc_id long, text string")
    got = {r.doc_id: r.licenses for r in scan_licenses(docs).collect()}
    assert got == {1: ["MIT", "All rights reserved"], 2: [], 3: []}


def test_archives_round_trip(spark, scratch):
    body = "é WARC/1.1\r\n\r\nbody"
    message = f"HTTP/1.1 200 OK\r\nA: b\r\n\r\n{body}"
    size = len(message.encode())
    block = "1 0 X\nURL IP-address Archive-date Content-type Archive-length\n"
    lines = [f"filedesc://x 0.0.0.0 20000101000000 text/plain {len(block)}\n{block}",
             f"http://a/ 192.0.2.1 20000101000002 text/html {size}\n{message}",
             f"http://b/ 192.0.2.1 20000101000001 text/html {size}\n{message}",
             "dns:a 192.0.2.1 20000101000003 text/dns 0\n"]
    spark.createDataFrame([("\n".join(lines),)], "value string").coalesce(1).write.text(f"{scratch}/arc")
    write_warc(read_arc(spark, f"{scratch}/arc"), f"{scratch}/warc")
    got = {r.headers["WARC-Target-URI"]: r for r in read_warc(spark, f"{scratch}/warc").collect()}
    assert bytes(got["http://b/"].content).decode() == message
    assert got["http://a/"].headers["WARC-Type"] == "revisit"
    assert got["http://a/"].headers["WARC-Refers-To"] == got["http://b/"].headers["WARC-Record-ID"]
    assert got["dns:a"].headers["WARC-Type"] == "resource"


def test_scores_learn_labels(spark):
    bad = [(n, prose(n) + (" vilestuff" if n % 3 == 0 else ""), int(n % 3 == 0)) for n in range(300)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in bad] + [(900, None), (901, "")],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(i, y, y) for i, _, y in bad],
                                   "doc_id long, toxic int, quality int")
    got = {r.doc_id: r.score for r in score_toxicity(docs, labels).collect()}
    assert np.mean([(got[i] >= 0.5) == (y == 1) for i, _, y in bad]) > 0.95 and got[901] < 0.5
    assert {r.score for r in score_toxicity(docs, labels.where("false")).collect()} == {0.0}
    scored = score_quality(docs, labels).toPandas()["score"]
    assert len(scored) == 302 and scored.between(0, 1).all()


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_vectors(empty, F.col("vec_id") % 2 == 0).collect() == []


def test_long_texts_with_common_shingles(spark):
    """Sets of thousands of shingles, alike or not, against a comparison of all pairs."""
    draw = random.Random(11)
    common = [prose(n, 40) for n in range(30)]
    texts = []
    for n in range(12):
        own = " ".join(draw.sample(common, 12)) + " " + " ".join(f"o{n}_{i}" for i in range(2500))
        words = own.split()
        texts.append(own)
        for share in (40, 16):  # one word in so many changed: 3-shingles of about 86 and 68 % alike
            texts.append(" ".join(w if i % share else f"c{n}_{share}_{i}" for i, w in enumerate(words)))
    sets = [{tuple(t.split()[i:i + 3]) for i in range(len(t.split()) - 2)} for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in similar_documents(docs, words=3, percent=80).collect()}
    assert got == dict(enumerate(group)) and 12 < len(set(group)) < 36
