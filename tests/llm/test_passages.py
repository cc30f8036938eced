"""Repeated passages in few or differently spaced lines; the texts are invented."""

import random

import corpus_pipeline
from reachcast.llm.line_dedup import remove_repeated_passages


def removed(spark, *texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in remove_repeated_passages(docs).orderBy("doc_id").collect()]


def test_long_passages_on_one_or_two_lines(spark):
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    one, half, short = words("a", 51), words("b", 30), words("c", 50)
    assert removed(spark, f"x\n{one}\ny", f"z\n{one}", f"{half}\n{half}s", f"{half}\n{half}s\nq",
                   short, f"{short}\nr") == [
        f"x\n{one}\ny", "z", f"{half}\n{half}s", "q", short, f"{short}\nr"]


def test_white_space_around_lines(spark):
    assert removed(spark, "a\nb\nc\nd", "a\r\n\tb\r\n\r\nc \r\ne") == ["a\nb\nc\nd", "\r\ne"]
    docs = spark.createDataFrame([(1, "a\nb\nc"), (2, "a\r\nb\r\n\r\nc\r\n")], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.remove_repeated_lines(spark, docs, "").collect()] == [1]


def test_texts_of_very_many_lines(spark):
    long = "\n".join(f"line {i}" for i in range(100_000))
    assert removed(spark, long, f"first\n{long}", "") == [long, "first", ""]


def test_clashing_columns_and_empty_tables(spark):
    same = "a\nb\nc"
    docs = spark.createDataFrame([(1, same, 1, 2, 3), (2, same + "\nd", 4, 5, 6)],
                                 "doc_id long, text string, gone int, parts int, lines int")
    got = [tuple(r) for r in remove_repeated_passages(docs).orderBy("doc_id").collect()]
    assert got == [(1, same, 1, 2, 3, 0), (2, "d", 4, 5, 6, 3)]
    assert remove_repeated_passages(docs.where("false")).collect() == []


def brute_force(texts):
    """Texts without the lines of later copies, passage by passage."""
    first, gone = {}, [set() for _ in texts]
    passages = []
    for n, text in enumerate(texts):
        lines = [(i, line.strip()) for i, line in enumerate(text.split("\n")) if line.strip()]
        for at in range(len(lines)):
            for size in (1, 2, 3):
                own = lines[at:at + size]
                long = sum(len(line.split()) for _, line in own) > 50
                if len(own) == size and (size == 3 or long):
                    passages.append((n, at, tuple(line for _, line in own), [i for i, _ in own]))
    for n, _, passage, covered in passages:
        kept = first.setdefault(passage, (n, covered))
        if kept[1] is not covered:
            gone[n] |= set(covered) - (set(kept[1]) if kept[0] == n else set())
    return ["\n".join(line for i, line in enumerate(text.split("\n")) if i not in own)
            for text, own in zip(texts, gone)]


def test_equals_comparing_all_passages(spark):
    draw = random.Random(6)
    source = [f"line {i} " + "word " * draw.choice([0, 3, 26, 51]) for i in range(40)] + ["", " "]
    texts = ["\n".join(source[(at + i) % 42] for part in range(3) for at in [draw.randrange(42)]
                       for i in range(draw.randrange(1, 7))) for _ in range(60)]
    assert removed(spark, *texts) == brute_force(texts)
