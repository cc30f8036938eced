"""Prepare a corpus for training: filter, deduplicate, decontaminate and mix documents.

Every stage takes the session, the documents that the stage before it kept and the folder of
the other tables, and returns documents. ``run`` writes each stage's result to the shared
folder, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachcast.llm.decontaminate import drop_contaminated
from reachcast.llm.line_dedup import remove_repeated_passages
from reachcast.llm.quality_rules import score_quality
from reachcast.llm.queries import SOURCE_WEIGHTS
from reachcast.llm.similar_documents import keep_one_of_each
from reachcast.llm.source_mix import mix_documents
from reachcast.llm.text import stripped, unused_name
from reachcast.session import materialize

LEAST_QUALITY = 0.3


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules don't reject."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    score = unused_name(docs, "score")
    # Written before the filter, which would otherwise work out every score a second time.
    scored = materialize(score_quality(docs, labels, score=score), "quality-scores")
    return scored.where(F.col(score) >= LEAST_QUALITY).select(docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages seen before; those that held nothing else go."""
    removed = unused_name(docs, "removed")
    cleaned = remove_repeated_passages(docs, removed=removed)
    kept = cleaned.where((F.col(removed) == 0) | (stripped(F.col("text")) != ""))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        kept = kept.withColumn("n_chars", F.when(F.col(removed) > 0, length)
                               .otherwise(F.col("n_chars")))
    return kept.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return keep_one_of_each(docs, words=5, percent=80)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't hold a notable share of a benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the number of copies that gives each source its share; one row per copy."""
    return mix_documents(docs, SOURCE_WEIGHTS).select(docs.columns)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", remove_repeated_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("mixing sources to target weights", mix_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
