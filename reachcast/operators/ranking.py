"""Numbering rows in order within groups.

Result tables (one row per parent indicator and project, programme or country) are
small per group, so a window ``row_number`` ranks them. Reported hub rows are not: one
project may hold a third of all rows, and a window would pull that whole group into one
task. ``spread_row_number`` ranks them without that: a global sort range-partitions the
rows (splitting a hot group across partitions by its sort keys), rows are numbered by
their position within their partition, and each group's per-partition counts give the
offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachcast.functions.labels import level_of_change_rank
from reachcast.operators.joins import join_on_keys
from reachcast.session import materialize


def row_number_within(df: DataFrame, groups: list[str], order: list[Column],
                      name: str = "rank") -> DataFrame:
    """1, 2, ... per group in ``order``; for groups of bounded size."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int"))


def result_order(key_columns: list[str], total: str = "total") -> list[Column]:
    """People rows first, by level-of-change rank then size; then things by size.
    Remaining ties break by the key columns ascending, nulls last."""
    people = F.col("p_np") == "people"
    return [F.when(people, F.lit(0)).otherwise(F.lit(1)).asc(),
            F.when(people, F.col("loc_rank")).otherwise(F.lit(0)).asc_nulls_last(),
            F.col(total).desc_nulls_last(),
            *[F.col(k).asc_nulls_last() for k in key_columns]]


def rank_results(results: DataFrame, groups: list[str], key_columns: list[str]) -> DataFrame:
    """Rank parent-indicator results within ``groups`` (people and things only)."""
    rows = (results.filter(F.col("p_np").isin("people", "non-people"))
            .withColumn("loc_rank", level_of_change_rank(F.col("level_of_change"))))
    return row_number_within(rows, groups, result_order(key_columns))


def spread_row_number(df: DataFrame, groups: list[str], order: list[Column],
                      name: str = "rank") -> DataFrame:
    """1, 2, ... per group in ``order`` without gathering a group in one task.

    A global sort range-partitions the rows by (groups, order), so a group's rows are
    contiguous within each partition, and ``monotonically_increasing_id`` counts rows
    one by one within a partition. A row's number is then its position less the
    position of its group's first row in that partition, plus the group's rows in
    earlier partitions. Only (partition, group) counts meet in a window, at most one
    row per partition for any group.

    ``order`` must end with a unique column so the numbering is deterministic. The
    sorted, tagged rows are written once before counting, so counts and positions
    always come from the same partitioning, even when a lost executor forces a
    recomputation.
    """
    sort_keys = [F.col(g).asc_nulls_last() for g in groups] + list(order)
    tagged = materialize(df.orderBy(*sort_keys)
                         .withColumns({"__part": F.spark_partition_id(),
                                       "__pos": F.monotonically_increasing_id()}),
                         "numbered-rows")
    counts = (tagged.groupBy("__part", *groups)
              .agg(F.min("__pos").alias("__first"), F.count(F.lit(1)).alias("__n")))
    before = Window.partitionBy(*groups).orderBy("__part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    joined = join_on_keys(tagged, offsets.select("__part", *groups, "__first", "__offset"),
                          ["__part", *groups], "inner")
    number = F.col("__offset") + F.col("__pos") - F.col("__first") + F.lit(1)
    return (joined.withColumn(name, number.cast("int"))
            .drop("__part", "__pos", "__first", "__offset"))
