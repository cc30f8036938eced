"""Score toxicity with one Kneser-Ney letter model per class.

Both classes' models predict a word's next letter from the four before it. What a class
hasn't seen is smoothed by lower orders that both share, counted over all training text, so
a rare expression is judged by its parts and an unknown one favours neither class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachcast.llm.labels import FOLDS, training_texts
from reachcast.llm.text import small_batches, split_words
from reachcast.session import materialize

ORDER = 5
LETTER_BITS = 12
# Letters from here on (Arabic, Thai, Chinese and so on) take two symbols of 12 bits each.
WIDE = 0x5E0
DISCOUNT = 0.75
# Terms of a model that is sent to every task, at 16 bytes each; a larger one is joined instead.
BROADCAST_TERMS = 2_000_000
# Documents that fit the final two weights and the intercept, about.
MAX_CALIBRATION = 20_000


def _sequences(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Every symbol with the four before it, packed into an integer, and its word's index.

    A letter is one symbol, or two (block and place in it) from ``WIDE`` on, so no two letters
    are taken for each other.
    """
    pad = "\0" * (ORDER - 1)
    letters = np.frombuffer("".join(f"{pad}{w}\1" for w in words).encode("utf-32-le",
                                                                        "surrogatepass"), np.uint32)
    wide, letters = letters >= WIDE, letters.astype(np.int64)
    symbols = np.repeat(np.where(wide, WIDE + (letters >> 11), letters), 1 + wide)
    symbols[(np.cumsum(1 + wide) - 1)[wide]] = 2048 + (letters[wide] & 2047)
    packed = np.zeros(max(0, len(symbols) - ORDER + 1), np.int64)
    for n in range(ORDER):
        packed = (packed << LETTER_BITS) | symbols[n:len(packed) + n]
    lengths = np.array([len(w) + 1 for w in words], np.int64)
    of_letter = np.repeat(np.arange(len(words)), lengths + ORDER - 1)
    lengths += np.bincount(of_letter[wide], minlength=len(words))
    starts = np.cumsum(lengths + ORDER - 1) - lengths - ORDER + 1
    place = np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
    return packed[place], np.repeat(np.arange(len(words)), lengths)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        words, counts = split_words(batch.column("text"))
        coded = words.dictionary_encode()
        toxic = np.repeat(batch.column("label").to_numpy(), counts)
        index, distinct = coded.indices.to_numpy(), len(coded.dictionary)
        of_word = [np.bincount(index[toxic == c], minlength=distinct) for c in (1, 0)]
        packed, word = _sequences(coded.dictionary.to_pylist())
        keys, place = np.unique(packed, return_inverse=True)
        sums = [np.bincount(place, weights=n[word], minlength=len(keys)).astype(np.int64)
                for n in of_word]
        yield pa.RecordBatch.from_arrays([pa.array(keys), *map(pa.array, sums)],
                                         names=["sequence", "toxic", "ordinary"])


def _context(key: str) -> Column:
    return F.shiftright(key, LETTER_BITS)


def _left(total: Column, kinds: Column) -> Column:
    """Share of a context's probability that Kneser-Ney leaves to the lower order."""
    return F.when(total > 0, DISCOUNT * kinds / total).otherwise(1.0)


def _shared(keys: DataFrame, order: int) -> DataFrame:
    """``end`` and its probability ``lower``, by how many longer sequences (``key``) end in it."""
    ends = (keys.groupBy(F.col("key").bitwiseAND(F.lit((1 << LETTER_BITS * order) - 1)).alias("end"))
            .agg(F.count(F.lit(1)).alias("before")))
    # A context has at most 2 ** LETTER_BITS continuations.
    context = Window.partitionBy(_context("end"))
    total, kinds = F.sum("before").over(context), F.count(F.lit(1)).over(context)
    if order == 1:
        return ends.select("end", (F.col("before") / total).alias("lower"))
    below = _shared(ends.select(F.col("end").alias("key")), order - 1)
    return (ends.select("end", ((F.col("before") - DISCOUNT) / total).alias("own"),
                        _left(total, kinds).alias("left"),
                        F.col("end").bitwiseAND(F.lit((1 << LETTER_BITS * (order - 1)) - 1))
                        .alias("shorter"))
            .join(below.withColumnRenamed("end", "shorter"), "shorter")
            .select("end", (F.col("own") + F.col("left") * F.col("lower")).alias("lower")))


def fit_letter_model(texts: DataFrame) -> DataFrame:
    """Fit on every row of ``texts`` (``text``, and ``label`` 1 for toxic or 0).

    Returns a table of ``term`` and ``ratio``, the log-likelihood ratio of toxic to ordinary.
    A term is a letter sequence, or -1 minus a context for what never followed that context.
    Every sequence counts, however rare.
    """
    counts = materialize(
        texts.select("text", "label").mapInArrow(_count, "key long, toxic long, ordinary long")
        .groupBy("key").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")),
        "letter-counts")
    context = Window.partitionBy(_context("key"))
    totals = {c: F.sum(c).over(context) for c in ("toxic", "ordinary")}
    kinds = {c: F.sum((F.col(c) > 0).cast("int")).over(context) for c in totals}
    end = F.col("key").bitwiseAND(F.lit((1 << LETTER_BITS * (ORDER - 1)) - 1))
    rows = counts.select(
        "key", end.alias("end"),
        *[_left(totals[c], kinds[c]).alias(f"{c}_left") for c in totals],
        *[(F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) / F.greatest(totals[c], F.lit(1)))
          .alias(f"{c}_own") for c in totals]).join(_shared(counts.select("key"), ORDER - 1), "end")
    chance = lambda c: F.col(f"{c}_own") + F.col(f"{c}_left") * F.col("lower")
    rows = materialize(rows.select(
        "key", F.log(chance("toxic") / chance("ordinary")).alias("ratio"),
        F.log(F.col("toxic_left") / F.col("ordinary_left")).alias("unseen")), "letter-ratios")
    return rows.select(F.col("key").alias("term"), "ratio").union(
        rows.groupBy((-1 - _context("key")).alias("term")).agg(F.first("unseen").alias("ratio")))


def _lookup(terms: np.ndarray, ratios: np.ndarray, wanted: np.ndarray,
            other: np.ndarray | float) -> np.ndarray:
    if not len(terms):
        return np.broadcast_to(np.asarray(other, float), wanted.shape)
    place = np.minimum(np.searchsorted(terms, wanted), len(terms) - 1)
    return np.where(terms[place] == wanted, ratios[place], other)


def expression_ratios(words: list[str], terms: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Each word's log-likelihood ratio, toxic to ordinary, by letter; ``terms`` are sorted."""
    packed, word = _sequences(words)
    unseen = _lookup(terms, ratios, -1 - (packed >> LETTER_BITS), 0.0)
    ratio = _lookup(terms, ratios, packed, unseen)
    return (np.bincount(word, weights=ratio, minlength=len(words))
            / np.maximum(np.bincount(word, minlength=len(words)), 1))


def _with_evidence(rows: DataFrame, model: DataFrame) -> DataFrame:
    """``rows`` with ``evidence``: the highest ratio of any word, and the mean of all."""
    if model.limit(BROADCAST_TERMS + 1).count() > BROADCAST_TERMS:
        return _with_joined_evidence(rows, model)
    known = model.toPandas().sort_values("term")
    shared = rows.sparkSession.sparkContext.broadcast(
        (known["term"].to_numpy(np.int64), known["ratio"].to_numpy(float)))
    kept = [f for f in rows.schema if f.name != "text"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words, counts = split_words(batch.column("text"))
            coded = words.dictionary_encode()
            ratios = expression_ratios(coded.dictionary.to_pylist(), *shared.value)
            ratios = np.append(ratios[coded.indices.to_numpy()], 0.0)
            starts = np.cumsum(counts) - counts
            some = counts > 0
            highest, total = (np.where(some, f.reduceat(ratios, starts), 0.0) if len(starts)
                              else np.zeros(0) for f in (np.maximum, np.add))
            mean = total / np.maximum(counts, 1)
            evidence = pa.FixedSizeListArray.from_arrays(
                pa.array(np.column_stack([highest, mean]).astype(float).ravel()), 2)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(f.name) for f in kept], evidence.cast(pa.list_(pa.float64()))],
                names=[*[f.name for f in kept], "evidence"])

    schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in kept],
                        "evidence array<double>"])
    return rows.mapInArrow(score, schema)


def _text_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        words, counts = split_words(batch.column("text"))
        text = pa.array(np.repeat(np.arange(len(batch)), counts))
        found = pa.table({"text": text, "word": words}).group_by(["text", "word"]).aggregate(
            [([], "count_all")]).combine_chunks()
        for part in found.to_batches():
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c).take(part.column("text")) for c in ("_a", "_b")],
                 part.column("word").cast(pa.string()), part.column("count_all")],
                names=["_a", "_b", "word", "n"])


def _word_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        packed, word = _sequences(batch.column("word").to_pylist())
        yield pa.RecordBatch.from_arrays(
            [batch.column("word").take(pa.array(word)), pa.array(packed),
             pa.array(-1 - (packed >> LETTER_BITS))], names=["word", "term", "unseen"])


def _with_joined_evidence(rows: DataFrame, model: DataFrame) -> DataFrame:
    """The same as ``_with_evidence``, for a model of any size: it is joined to distinct words."""
    keyed = rows.select("*", *[F.xxhash64("text", F.lit(n)).alias(c) for n, c in ((1, "_a"), (2, "_b"))])
    found = materialize(keyed.select("_a", "_b", "text").dropDuplicates(["_a", "_b"])
                        .mapInArrow(_text_words, "_a long, _b long, word string, n long"), "text-words")
    words = materialize(
        found.select("word").distinct().mapInArrow(_word_terms, "word string, term long, unseen long")
        .join(model, "term", "left")
        .join(model.select(F.col("term").alias("unseen"), F.col("ratio").alias("other")), "unseen", "left")
        .groupBy("word").agg(F.avg(F.coalesce("ratio", "other", F.lit(0.0))).alias("ratio")),
        "word-ratios")
    evidence = found.join(words, "word").groupBy("_a", "_b").agg(
        F.array(F.max("ratio"), F.sum(F.col("ratio") * F.col("n")) / F.sum("n")).alias("evidence"))
    return (keyed.drop("text").join(materialize(evidence, "text-evidence"), ["_a", "_b"], "left")
            .withColumn("evidence", F.coalesce("evidence", F.array(F.lit(0.0), F.lit(0.0))))
            .drop("_a", "_b"))


def _calibration(known: DataFrame) -> DataFrame | None:
    """``text``, ``label`` and ``weight`` of about ``MAX_CALIBRATION`` rows, chosen by hash.

    Of too many rows, each class gives up to half, weighted by what it stands for. They come
    from the last fold, or from all if that one lacks a class; without both classes there are none.
    """
    for rows in (known.where(F.col("fold") == FOLDS - 1), known):
        sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
        if len(sizes) == 2:
            break
    else:
        return None
    few = sum(sizes.values()) <= MAX_CALIBRATION
    toxic, ordinary = (1.0 if few else min(1.0, MAX_CALIBRATION / 2 / sizes[c]) for c in (1, 0))
    share = F.when(F.col("label") == 1, toxic).otherwise(ordinary)
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 40)) / (1 << 40)
    return rows.where(place < share).select("text", "label", (1 / share).alias("weight"))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher for toxic) of every row of ``docs``.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0; rows with anything else are ignored).
    Labels of held-out documents are never read. Three folds train the letter models, and
    the last one, about 20,000 documents of it at most, weighs their evidence. The whole text counts: a
    document is as toxic as its most toxic word, by letter. Null and empty texts hold no
    evidence and take the lowest weight it gives. Without labels of both classes, every score
    is 0.
    """
    known = training_texts(docs, labels, "toxic")
    sample = _calibration(known)
    if sample is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"))
    model = materialize(fit_letter_model(known.where(F.col("fold") < FOLDS - 1)), "letter-model")
    rows = (_with_evidence(sample, model)
            .select("label", "weight", array_to_vector("evidence").alias("features")).persist())
    fitted = LogisticRegression(regParam=1e-4, weightCol="weight").fit(rows)
    rows.unpersist()
    a, b = fitted.coefficients
    z = F.col("evidence")[0] * float(a) + F.col("evidence")[1] * float(b) + fitted.intercept
    return _with_evidence(docs.select("doc_id", "text"), model).select(
        "doc_id", (1 / (1 + F.exp(-z))).alias("score"))
