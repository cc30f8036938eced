"""Remove passages of three lines or over 50 words that appeared before, anywhere in a corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachcast.llm.text import stripped, text_key, unused_name
from reachcast.session import materialize

# One or two lines are a passage if they have more words.
SHORT_PASSAGE = 50
BROADCAST_BYTES = 64 << 20


def _windows(docs: DataFrame) -> DataFrame:
    """Every passage of up to three lines, hashed to 128 bits; blank lines are left out."""
    numbered = F.transform(F.split("text", "\n"),
                           lambda x, i: F.struct(i.alias("at"), stripped(x).alias("line")))
    counted = F.transform(F.filter(numbered, lambda x: x["line"] != ""), lambda x: F.struct(
        x["at"].alias("at"), x["line"].alias("line"), F.size(F.split(x["line"], r"\s+")).alias("words")))

    def passage(lines: Column, size: int) -> Column:
        own = [lines[str(n)] for n in range(size)]
        enough = (own[-1].isNotNull() if size == 3 else
                  sum((x["words"] for x in own), F.lit(0)) > SHORT_PASSAGE)
        return F.when(enough, F.struct(
            *[F.xxhash64(F.lit(seed), *[x["line"] for x in own]).alias(name)
              for seed, name in ((1, "hash_a"), (2, "hash_b"))],
            F.array(*[x["at"] for x in own]).alias("covered")))

    # Each line beside the two that follow. Passages are made within the document, so what is
    # exploded holds hashes and places only, never the lines of a long text.
    shifted = [F.slice("lines", n + 1, F.size("lines")).alias(str(n)) for n in range(3)]
    passages = F.flatten(F.transform(
        F.arrays_zip("0", "1", "2"),
        lambda lines: F.array_compact(F.array(*[passage(lines, n) for n in (1, 2, 3)]))))
    return (docs.select("doc_id", text_key(F.col("text")).alias("key"), counted.alias("lines"))
            .select("doc_id", "key", *shifted)
            # Documents in order of id, without an id last.
            .select(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key")
                    .alias("document"), F.explode(passages).alias("passage"))
            .select("passage.hash_a", "passage.hash_b", "document",
                    F.get("passage.covered", F.lit(0)).alias("at"), "passage.covered"))


def remove_repeated_passages(docs: DataFrame, removed: str = "lines_removed") -> DataFrame:
    """``docs`` without lines in a later copy of a passage.

    A passage is three consecutive lines, or one or two that have over 50 words together.
    Lines are compared without the white space around them, and blank lines don't count.
    The first copy, by ``doc_id`` and place in the text, stays; the lines that its repeats
    cover are merged and removed. A repeat that overlaps the first copy removes only what
    lies beyond it. All columns of ``docs`` stay, with ``text`` rebuilt; the column named by
    ``removed`` is added (or replaced) with the number of lines taken out. Null, empty and
    short texts stay as they are; texts may have any number of lines. Rows that repeat both id and text are treated alike: they
    count as one document.
    """
    gone, parts = (unused_name(docs, name) for name in ("gone", "parts"))
    windows = materialize(_windows(docs), "passages")
    # Written before the join: Spark then splits a passage that very many documents hold. Rows
    # that repeat both id and text have equal places, so they don't count as copies.
    place = F.struct("document", "at")
    repeated = materialize(
        windows.groupBy("hash_a", "hash_b")
        .agg(F.max(place).alias("last"), F.min(place).alias("kept"),
             F.min_by("covered", place).alias("kept_lines"))
        .where("last > kept").drop("last"), "repeated-lines")
    later = (windows.join(repeated, ["hash_a", "hash_b"])
             .where(F.struct("document", "at") > F.col("kept")))
    beyond = F.when(F.col("document") == F.col("kept")["document"],
                    F.array_except("covered", "kept_lines")).otherwise(F.col("covered"))
    lines = (later.select("document", F.explode(beyond).alias("line"))
             .groupBy("document").agg(F.collect_set("line").alias("lines"))
             .select(F.struct(F.col("document")["doc_id"].alias("id"), F.col("document")["key"].alias("key"),
                              "lines").alias(gone)))
    # Lines to remove go to every task if they are few; otherwise texts are shuffled to them.
    lines = materialize(lines, "removed-lines")
    size = lines.agg(F.sum(4 * F.size(F.col(gone)["lines"]) + 64)).first()[0] or 0
    lines = F.broadcast(lines) if size <= BROADCAST_BYTES else lines
    joined = docs.join(lines, docs["doc_id"].eqNullSafe(F.col(gone)["id"])
                       & (text_key(docs["text"]) == F.col(gone)["key"]), "left")
    # Both uses of the split text read it from one column, so it is split once per text.
    split, count = F.col(parts), F.size(F.col(parts))
    rest = F.concat_ws("\n", F.transform(
        F.array_except(F.sequence(F.lit(0), count - 1), F.col(gone)["lines"]), lambda i: F.get(split, i)))
    columns = [F.when(F.col(gone).isNull(), F.col("text")).otherwise(rest).alias("text")
               if c == "text" else F.col(c) for c in docs.columns if c != removed]
    return (joined.withColumn(parts, F.when(F.col(gone).isNotNull(), F.split("text", "\n")))
            .select(*columns, F.when(F.col(gone).isNull(), F.lit(0))
                    .otherwise(F.size(F.col(gone)["lines"])).alias(removed)))
