"""The text operators applied to whole tables, with their results as identifiers and figures.

Each function takes a session and the folder that holds the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachcast.llm.decontaminate import benchmark_overlap, is_contaminated
from reachcast.llm.labels import fold
from reachcast.llm.license_scan import scan_licenses
from reachcast.llm.line_dedup import remove_repeated_passages
from reachcast.llm.nearest_vectors import nearest_vectors
from reachcast.llm.periodic_runs import find_periodic_runs
from reachcast.llm.quality_rules import score_quality
from reachcast.llm.repeated_spans import remove_repeated_spans
from reachcast.llm.similar_documents import similar_documents
from reachcast.llm.source_mix import mix_sources
from reachcast.llm.token_counts import count_tokens, piece_scores
from reachcast.llm.toxicity import score_toxicity
from reachcast.llm.whitening import fit_whitening, usable_vectors

VOCABULARY = "piece_bpe_32k.model"
SOURCE_WEIGHTS = [1, 2, 3]


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document, by the vocabulary in the folder TOKENIZER_DIR names."""
    scores = piece_scores(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return count_tokens(_table(spark, sf_dir, "documents"), scores)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    mix = mix_sources(_table(spark, sf_dir, "documents"), SOURCE_WEIGHTS)
    return mix.select("doc_id", "size", "source_size", "target",
                      (F.col("size") * F.col("copies")).alias("taken"), "copies", "rate")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text without lines that repeat an earlier passage."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents linked by 90 % of their three-word shingles."""
    found = similar_documents(_table(spark, sf_dir, "documents"), words=3, percent=90)
    return found.select("doc_id", "n_shingles", "component_id")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document; 0.3 and more is predicted good."""
    scored = score_quality(_table(spark, sf_dir, "documents").select("doc_id", "text"),
                           _table(spark, sf_dir, "labels"))
    return scored.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; 0.5 and more is predicted toxic."""
    scored = score_toxicity(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))
    return scored.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences named in every document."""
    return scan_licenses(_table(spark, sf_dir, "documents"))


def vector_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return nearest_vectors(_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document that repeat passages of benchmark items."""
    found = benchmark_overlap(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
    n_hit = F.size("hit_words").cast("long")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"),
                        F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        is_contaminated(F.col("n_words"), n_hit).alias("contaminated"))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document in figures: how many, the one that repeats most often
    (then the first, then the shortest period), and checksums of all runs and of the text that
    is left when each run keeps its first period only."""
    found = find_periodic_runs(docs)
    # Orders 1000 * length / period exactly: fractions are compared by cross-multiplying.
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda a, b: F.when(more(b, a), b).otherwise(a))
    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    return (found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.*",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256")))


def whitened_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first 32 whitened components of every vector, fitted to steps of 1/64, with each
    vector's exact squared distance from the mean (times the squared number of vectors; null
    where it exceeds a long)."""
    vectors = usable_vectors(_table(spark, sf_dir, "embeddings").select("vec_id", "embedding"))
    steps = F.transform("embedding", lambda c: F.floor(64 * c.cast("double")) + 1_000_000)
    fitted = fit_whitening(vectors.select("vec_id", steps.alias("embedding")))
    exact = lambda x: x.cast("decimal(19,0)")
    apart = F.zip_with("embedding", F.array(*[F.lit(str(s)) for s in fitted.sums]),
                       lambda x, s: exact(x * F.lit(fitted.count)) - exact(s))
    squares = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"),
                          lambda total, x: (total + exact(x) * exact(x)).cast("decimal(38,0)"))
    shares = F.array(*[F.lit(float(e)) for e in fitted.explained]).cast("array<double>")
    return (fitted.transform().withColumn("deviation", squares.try_cast("long"))
            .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"),
                    F.lit(fitted.count).cast("long").alias("n"), "deviation", "whitened",
                    F.get(shares, F.col("at")).alias("explained"),
                    F.lit(fitted.identity_error).alias("identity_error")))


def repeated_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document that stand in a passage of an earlier one, and a checksum of
    the rest."""
    found = remove_repeated_spans(_table(spark, sf_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
