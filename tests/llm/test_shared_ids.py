"""Near-duplicates among rows whose ids repeat or are missing; the texts are invented."""

from reachcast.llm.similar_documents import keep_one_of_each


def test_unlike_texts_with_one_id_stay(spark):
    text = lambda name: " ".join(f"{name}{n}" for n in range(30))
    rows = [(None, text("a")), (None, text("b")), (5, text("c")), (5, text("d")), (6, text("c")),
            (None, text("d"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in keep_one_of_each(docs).collect()} == set(rows[:4])


def test_no_documents_or_only_blank_ones(spark):
    rows = [(1, None), (2, ""), (3, " \t")]
    for given in ([], rows):
        docs = spark.createDataFrame(given, "doc_id long, text string")
        assert sorted(map(tuple, keep_one_of_each(docs).collect()), key=lambda r: r[0]) == given
