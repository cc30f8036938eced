"""Data-quality checks on the hub: repeated submissions, late entries, problem counts
and statement frequencies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachcast.operators.joins import bounded_broadcast
from reachcast.session import materialize
from reachcast.sources.hub import PEOPLE_LABELS

SEX_LABELS = ("Male", "Female", "Total")
STREAM_CODES = ("SPN", "PNS", "GNT", "GIK", "WFP", "OTH")
# Fiscal year FYnn ends on 1 October 20nn; entries are late after this many days.
FISCAL_YEAR_END_MONTH = 10
REPORTING_WINDOW_DAYS = 90
# Columns that do not take part in deciding whether two rows are copies.
COPY_IGNORED = ("row_id", "submitted_at")
# Hashes of repeated rows sent to every task, at about 60 bytes each; more are joined instead.
MAX_REPEATED_HASHES = 5_000_000


def copy_groups(hub: DataFrame) -> DataFrame:
    """One row per group of copies (rows equal in every column but the row id and
    the entry time, nulls equal): the group's columns, its first row id and entry
    time, its size and its last row id.

    Hashes of the rows travel first; only rows whose hash repeats are then grouped as a whole,
    so every other row stays in its task. Both steps aggregate before the shuffle, so a group
    of a billion copies costs no more than a group of two.
    """
    compared = [c for c in hub.columns if c not in COPY_IGNORED]
    rows = hub.withColumn("__hash", F.xxhash64(*compared))
    repeated = bounded_broadcast(materialize(
        rows.groupBy("__hash").count().where("count > 1").select("__hash"), "repeated-hashes"), MAX_REPEATED_HASHES)
    single = (rows.join(repeated, "__hash", "left_anti")
              .select(*compared, "row_id", "submitted_at", F.lit(1).cast("long").alias("n_copies"),
                      F.col("row_id").alias("last_row_id")))
    groups = (rows.join(repeated, "__hash", "left_semi").groupBy(*compared)
              .agg(F.min("row_id").alias("row_id"),
                   F.min_by("submitted_at", F.col("row_id")).alias("submitted_at"),
                   F.count(F.lit(1)).alias("n_copies"),
                   F.max("row_id").alias("last_row_id")))
    return single.unionByName(groups)


def repeated_rows(hub: DataFrame) -> DataFrame:
    """Per period, how many rows repeat an earlier one (see ``copy_groups``).

    Rows are compared by 128 bits of hash, so only those travel, not the rows. A hash skips
    nulls, so it also covers which columns are null.
    """
    compared = [c for c in hub.columns if c not in COPY_IGNORED]
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in compared])
    return (hub.groupBy("period", F.xxhash64(nulls, *compared).alias("__hash"),
                        F.xxhash64(F.lit(1), nulls, *compared).alias("__hash_2"))
            .agg((F.count(F.lit(1)) - 1).alias("n_more"))
            .filter(F.col("n_more") > 0)
            .groupBy("period").agg(F.sum("n_more").alias("n_rows")))


def fiscal_year_close(period) -> F.Column:
    """Time the reporting window of fiscal year FYnn closes; null if unparsable."""
    year = F.when(period.rlike(r"^FY[0-9]{2}$"),
                  F.expr("try_cast(substring(period, 3) AS INT)") + F.lit(2000))
    end = F.make_timestamp_ntz(year, F.lit(FISCAL_YEAR_END_MONTH), F.lit(1),
                               F.lit(0), F.lit(0), F.lit(0))
    return end + F.expr(f"INTERVAL {REPORTING_WINDOW_DAYS} DAYS")


def submission_lateness(hub: DataFrame) -> DataFrame:
    """Per country and period: rows, rows entered after the window closed, and the
    first and last entry times."""
    late = F.col("submitted_at") > fiscal_year_close(F.col("period"))
    return (hub.groupBy("country", "period")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count(F.when(late, F.lit(1))).alias("n_late"),
                 F.min("submitted_at").alias("first_submitted"),
                 F.max("submitted_at").alias("last_submitted")))


def hub_quality_report(hub: DataFrame, agemap: DataFrame, age_group_count: int | None = None) -> DataFrame:
    """Rows per (problem, period); a row counts under every problem it has."""
    known = bounded_broadcast(
        agemap.select("age_group").distinct().withColumn("__known", F.lit(True)),
        row_bound=agemap.count() if age_group_count is None else age_group_count)
    rows = hub.join(known, on="age_group", how="left")

    def not_in(col: str, values) -> F.Column:
        return ~F.coalesce(F.col(col).isin(*values), F.lit(False))

    problems = [
        ("unknown_age_group", F.col("__known").isNull()),
        ("bad_sex", not_in("sex_disaggregation", SEX_LABELS)),
        ("bad_p_np", not_in("p_np", PEOPLE_LABELS)),
        ("bad_funding", not_in("funding", STREAM_CODES)),
        ("null_numerator", F.col("numerator").isNull()),
        ("negative_numerator", F.col("numerator") < 0),
        ("null_equivalency", F.col("equivalency").isNull()),
        ("null_overlap", F.col("overlap").isNull()),
    ]
    flags = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in problems]))
    per_row = (rows.select("period", F.explode(flags).alias("problem"))
               .groupBy("problem", "period").agg(F.count(F.lit(1)).alias("n_rows")))
    repeated = repeated_rows(hub).select(F.lit("repeated").alias("problem"), "period", "n_rows")
    return per_row.unionByName(repeated)


def statement_frequency(hub: DataFrame) -> DataFrame:
    """For every row, how many rows share exactly its indicator statement (null for a
    null statement). The counts are written before they are joined back: only then does
    adaptive skew handling split a statement that a third of all rows share."""
    counts = (hub.filter(F.col("indicator_statement").isNotNull())
              .groupBy("indicator_statement")
              .agg(F.count(F.lit(1)).alias("statement_count")))
    return hub.join(materialize(counts, "statement-counts"), on="indicator_statement", how="left")
