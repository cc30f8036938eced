"""Hub fact table: normalised names, row validation and quarantine."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachcast.operators.joins import bounded_broadcast
from reachcast.sources.tables import read_table

# Raw column name -> published name.
HUB_RENAMES = {
    "sector_for_reporting_in_fy23": "sector",
    "external_programming_type": "programming_type",
}

PEOPLE_LABELS = ("people", "non-people")

# Reason codes of quarantined rows, in the order they are checked.
INVALID_REASONS = ("unknown_age_group", "null_numerator", "negative_numerator",
                   "null_equivalency", "bad_p_np")


def normalize_hub(hub: DataFrame) -> DataFrame:
    """Lower-case names and apply the published renames; values stay unchanged."""
    lowered = hub.toDF(*[c.lower() for c in hub.columns])
    return lowered.withColumnsRenamed(HUB_RENAMES)


def flag_invalid(hub: DataFrame, agemap: DataFrame, age_group_count: int | None = None) -> DataFrame:
    """Add ``invalid_reason``: null for a valid row, else the failed rules.

    A row is invalid when its age group is missing or unknown (exact match), its
    numerator is null or negative, its equivalency is null, or its people label is
    neither ``people`` nor ``non-people``.
    """
    known = bounded_broadcast(
        agemap.select("age_group").distinct().withColumn("__known_age", F.lit(True)),
        row_bound=agemap.count() if age_group_count is None else age_group_count)
    flagged = hub.join(known, on="age_group", how="left")
    checks = [
        (F.col("__known_age").isNull(), "unknown_age_group"),
        (F.col("numerator").isNull(), "null_numerator"),
        (F.col("numerator") < 0, "negative_numerator"),
        (F.col("equivalency").isNull(), "null_equivalency"),
        (~F.coalesce(F.col("p_np").isin(*PEOPLE_LABELS), F.lit(False)), "bad_p_np"),
    ]
    # Reasons are put together for invalid rows only.
    reasons = F.concat_ws(",", *[F.when(cond, F.lit(code)) for cond, code in checks])
    invalid = reduce(or_, [cond for cond, _ in checks])
    return (flagged
            .withColumn("invalid_reason", F.when(invalid, reasons))
            .drop("__known_age")
            .select(*hub.columns, "invalid_reason"))


def read_hub(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hub with its declared schema and published column names."""
    return normalize_hub(read_table(spark, base_dir, "hub_results"))


def ingest_hub(hub: DataFrame, agemap: DataFrame, out_path: str):
    """Write the cleaned hub and its quarantine.

    Rows land under ``out_path/status=clean`` or ``out_path/status=quarantine`` (the
    latter with ``invalid_reason``). Returns both tables read back from storage, so
    later steps start from the written copy rather than the raw lineage. Each has a pass
    of its own: one pass for both would sort the whole hub by status.
    """
    flagged = flag_invalid(normalize_hub(hub), agemap)
    spark = hub.sparkSession
    valid = F.col("invalid_reason").isNull()
    for status, rows in (("clean", flagged.where(valid)), ("quarantine", flagged.where(~valid))):
        rows.write.mode("errorifexists").parquet(f"{out_path}/status={status}")
    stored = spark.read.parquet(out_path)
    clean = stored.filter(F.col("status") == "clean").drop("status", "invalid_reason")
    quarantine = stored.filter(F.col("status") == "quarantine").drop("status")
    return clean, quarantine
