"""Mix sources of text to target shares of words, by entropy balancing.

Each document gets a rate: how often the mix repeats it. Of all rates that meet every source's
target and none above a limit, the chosen ones stay closest to 1 in relative entropy. They have
the form ``exp(tilt * size)``, cut at the limit, with one tilt per source, which Newton's method
finds on counts of documents by size. Rates are then rounded to whole copies.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachcast.llm.text import text_key, unused_name
from reachcast.operators.joins import bounded_broadcast
from reachcast.operators.ranking import spread_row_number
from reachcast.session import materialize

# Documents of one source that are rounded together.
ROUNDED_TOGETHER = 4000
CLOSE_ENOUGH = 1e-5


def source_targets(sizes: DataFrame, weights: list[int], most: int) -> DataFrame:
    """Each source's size and target, from ``source`` and ``size`` of all documents.

    Sources in order of name, null last, take the weights in turn and share the total size by
    them. No target passes ``most`` times its source's size; the excess goes to the others.
    """
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"),
        F.min(F.when(F.col("size") > 0, F.col("size"))).alias("smallest"))
    ranked = spread_row_number(totals, [], [F.col("source").asc_nulls_last()], "number")
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]),
                          (F.col("number") - 1) % len(weights) + 1)
    sources = materialize(ranked.withColumn("weight", weight), "sources")
    limit, level, last = most * F.col("source_size"), 0.0, None
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    while level != last:
        full = limit <= level * F.col("weight")
        taken, left = sources.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))
                                  ).first()
        last, level = level, (total - (taken or 0)) / left if left else level
    return sources.withColumn("target", F.least(limit, level * F.col("weight")).cast("double"))


def _tilts(sizes: DataFrame, sources: DataFrame, most: int) -> DataFrame:
    """``number`` and ``tilt`` of each source with words, by safeguarded Newton steps.

    Sizes are taken relative to the source's mean. A step that leaves the bounds known to hold
    the tilt, which each pass narrows, is replaced by their middle.
    """
    relative = F.col("size") * F.col("documents") / F.col("source_size")
    smallest = F.col("smallest") * F.col("documents") / F.col("source_size")
    counts = materialize(sizes.where("size > 0").groupBy("number", "size").count(), "size-counts")
    state = materialize(sources.where("source_size > 0").select(
        "number", "documents", "source_size", "target", F.lit(0.0).alias("tilt"),
        F.least(F.lit(0.0), F.log(F.col("target") / F.col("source_size")) / smallest).alias("low"),
        (F.lit(math.log(most)) / smallest).alias("high")), "tilts")
    for _ in range(60):
        power = F.col("tilt") * relative
        rate = F.exp(F.least(power, F.lit(math.log(most))))
        words = F.col("count") * F.col("size") * rate
        sums = (counts.join(bounded_broadcast(state), "number").groupBy("number")
                .agg(F.sum(words).alias("words"),
                     F.sum(F.when(power < math.log(most), words * relative).otherwise(0.0))
                     .alias("slope")))
        gap = F.col("words") - F.col("target")
        step = F.col("tilt") - F.try_divide(gap, F.col("slope"))
        inside = (step > F.col("low")) & (step < F.col("high"))
        state = materialize(
            state.join(sums, "number")
            .withColumn("low", F.when(gap < 0, F.col("tilt")).otherwise(F.col("low")))
            .withColumn("high", F.when(gap > 0, F.col("tilt")).otherwise(F.col("high")))
            .withColumn("gap", F.abs(gap) / F.col("target"))
            .withColumn("tilt", F.when(F.col("gap") < CLOSE_ENOUGH, F.col("tilt"))
                        .when(inside, step).otherwise((F.col("low") + F.col("high")) / 2))
            .drop("words", "slope"), "tilts")
        if (state.agg(F.max("gap")).first()[0] or 0) < CLOSE_ENOUGH:
            break
        state = state.drop("gap")
    return state.select("number", "tilt")


def _copies(most: int):
    """Rounds rates, large documents first; what one misses or exceeds passes to the next."""
    def round_rates(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "doc_id", "key"], ascending=[False, True, True])
        copies, owed = [], 0.0
        for size, rate in zip(rows["size"], rows["rate"]):
            owed += rate * size
            copies.append(min(most, max(0, round(owed / size))) if size else 0)
            owed -= copies[-1] * size
        return rows.assign(copies=copies)
    return round_rates


def mix_sources(docs: DataFrame, weights: list[int], most: int = 3) -> DataFrame:
    """How many copies of each document a mix takes so that sources meet their targets.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are ignored. Sizes are in
    words: runs of characters other than ASCII white space. See ``source_targets`` for
    ``weights`` and ``most``, which also limits the copies of a document. Returns ``doc_id``,
    ``key`` (the text's hash), ``size``, ``source_size``, ``target``, ``rate`` and ``copies``.
    Null and blank texts have size 0 and no copies. Documents without a source form one.
    Repeated rows each count and get their own copies. Reruns give the same copies.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
    own = docs.select("doc_id", text_key(F.col("text")).alias("key"), "source",
                      words.cast("long").alias("size"))
    # Repeats of a row are counted and numbered, so that they spread over groups below.
    sizes = materialize(own.groupBy(*own.columns).count()
                        .withColumn("repeat", F.explode(F.sequence(F.lit(1), F.col("count")))).drop("count"),
                        "sizes")
    sources = materialize(source_targets(sizes, weights, most), "targets")
    known = bounded_broadcast(sources.select(
        F.col("source").alias("_source"), "number", "source_size", "documents", "target"))
    sized = sizes.join(known, F.col("source").eqNullSafe(F.col("_source"))).drop("_source", "source")
    tilts = bounded_broadcast(_tilts(sized.select("number", "size"), sources, most))
    power = F.col("tilt") * F.col("size") * F.col("documents") / F.col("source_size")
    rate = F.when(F.col("size") > 0, F.exp(F.least(power, F.lit(math.log(most))))).otherwise(0.0)
    groups = F.ceil(F.col("documents") / ROUNDED_TOGETHER)
    rated = (sized.join(tilts, "number", "left").withColumn("rate", F.coalesce(rate, F.lit(0.0)))
             .withColumn("part", F.pmod(F.xxhash64("doc_id", "key", "repeat"), groups).cast("int"))
             .select("number", "part", "doc_id", "key", "size", "source_size", "target", "rate"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rated.schema)
    return (rated.groupBy("number", "part")
            .applyInPandas(_copies(most), f"{schema}, copies int").drop("number", "part"))


def mix_documents(docs: DataFrame, weights: list[int], most: int = 3) -> DataFrame:
    """``docs`` with each row repeated as often as ``mix_sources`` says; columns stay as they are.

    Rows that repeat both id and text share their copies as evenly as a hash deals them.
    """
    copies = (mix_sources(docs, weights, most).groupBy("doc_id", "key")
              .agg(F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("rows"))
              .where("copies > 0"))
    row, copy = unused_name(docs, "row"), unused_name(docs, "copy")
    numbered = docs.withColumn(row, F.xxhash64(F.monotonically_increasing_id()))
    total, rows = copies["copies"], copies["rows"]
    own = F.floor(total / rows) + (F.pmod(F.col(row), rows) < total % rows).cast("int")
    return (numbered.join(copies, numbered["doc_id"].eqNullSafe(copies["doc_id"])
                          & (text_key(numbered["text"]) == copies["key"]))
            .select(*[numbered[c] for c in docs.columns],
                    F.explode(F.array_repeat(F.lit(1), own.cast("int"))).alias(copy)).drop(copy))
