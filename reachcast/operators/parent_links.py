"""Parent indicators suggested for indicators that have none.

An indicator without a parent is missing from every parent-indicator result. The linked
indicator whose statements use the most similar words shows which parent it should have.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reachcast.session import materialize

PARENT_MARK = "IVS"
WHITE_SPACE = r"(?U)\s+"


def suggest_parent_links(hub: DataFrame) -> DataFrame:
    """One row per indicator that no row of ``hub`` links to a parent indicator.

    Similarity is the number of words two indicators share over the number either has;
    ``similar_indicator`` is the most similar linked one (the smallest code of several) and
    ``suggested_link`` its smallest parent. Both are null where no linked indicator shares a
    word, as for an indicator without statements.

    Not every pair with a common word is compared. The linked indicators with the rarest word
    of an indicator give a first similarity. Whatever reaches it shares so many words that one
    of the other rare ones is among them, so only those are looked up.
    """
    texts = materialize(
        hub.groupBy("indicator_code", "indicator_statement").agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min(F.when(F.col("meta_link").contains(PARENT_MARK), F.col("meta_link"))).alias("link")),
        "indicator-texts")
    words = materialize(
        texts.select("indicator_code", F.explode(F.split(F.lower("indicator_statement"), WHITE_SPACE))
                     .alias("word")).where("word <> ''").distinct(), "indicator-words")
    # Indicators with the same words have the same sums, and are compared once.
    same = ["n_words", "first_sum", "second_sum"]
    sums = words.groupBy("indicator_code").agg(
        F.count(F.lit(1)).alias("n_words"), F.bit_xor(F.xxhash64("word")).alias("first_sum"),
        F.bit_xor(F.xxhash64("word", F.lit(1))).alias("second_sum"))
    indicators = materialize(
        texts.groupBy("indicator_code").agg(F.sum("n_rows").alias("n_rows"), F.min("link").alias("link"))
        .join(sums, "indicator_code", "left"), "indicators")
    linked, unlinked = indicators.where("link is not null"), indicators.where("link is null")
    known = linked.where("n_words > 0").groupBy(*same).agg(F.min("indicator_code").alias("known"))
    asked = unlinked.where("n_words > 0").groupBy(*same).agg(F.min("indicator_code").alias("asked"))

    best = _most_similar(_words_of(asked, words, "asked"), _words_of(known, words, "known"))
    parents = linked.select(F.col("indicator_code").alias("similar_indicator"),
                            F.col("link").alias("suggested_link"))
    found = asked.join(best, "asked").join(parents, "similar_indicator").drop("asked")
    return unlinked.drop("link").join(found, same, "left").select(
        "indicator_code", "suggested_link", "similar_indicator", "similarity", "n_rows")


def _words_of(sets: DataFrame, words: DataFrame, name: str) -> DataFrame:
    """``name``, ``word`` and the number of words, for every word of ``sets``."""
    return materialize(sets.select(name, F.col("n_words").alias(f"{name}_words"))
                       .join(words.withColumnRenamed("indicator_code", name), name), f"{name}-words")


def _most_similar(asked: DataFrame, known: DataFrame) -> DataFrame:
    """``similar_indicator`` and ``similarity`` for each of ``asked`` that shares a word."""
    own = Window.partitionBy("asked")
    common = known.groupBy("word").agg(F.count(F.lit(1)).alias("holders"))
    rare_first = materialize(
        asked.join(common, "word")
        .withColumns({"place": F.row_number().over(own.orderBy("holders", "word")),
                      "known_of_own": F.count(F.lit(1)).over(own)}), "rare-words")

    first = _scored(rare_first.where("place = 1").join(known, "word"), asked, known)
    bound = first.groupBy("asked").agg(F.max_by(F.struct("shared", "either"), "similarity").alias("least"))
    # Whole numbers throughout: a rounded similarity could lose an equal one.
    needed = F.expr("(least.shared * asked_words + least.either - 1) div least.either")
    pairs = (rare_first.join(bound, "asked").withColumn("needed", needed)
             .where("place <= known_of_own - needed + 1").join(known, "word")
             .where("known_words >= needed and least.shared * known_words <= least.either * asked_words"))
    return (_scored(pairs, asked, known).groupBy("asked")
            .agg(F.min(F.struct((-F.col("similarity")).alias("apart"), "known")).alias("best"))
            .select("asked", F.col("best.known").alias("similar_indicator"),
                    (-F.col("best.apart")).alias("similarity")))


def _scored(pairs: DataFrame, asked: DataFrame, known: DataFrame) -> DataFrame:
    """Words shared by each distinct pair, words that either has, and their ratio."""
    either = F.col("asked_words") + F.col("known_words") - F.col("shared")
    return (pairs.select("asked", "known").distinct().join(asked, "asked").join(known, ["known", "word"])
            .groupBy("asked", "known", "asked_words", "known_words").agg(F.count(F.lit(1)).alias("shared"))
            .withColumn("either", either).withColumn("similarity", F.col("shared") / F.col("either")))
