"""Joins split a key that very many rows share."""

import pytest
from pyspark.sql import functions as F

from reachcast.operators.quality import statement_frequency
from reachcast.plans.results import lookup_surrogate_ids

SPLIT_EARLY = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
}


@pytest.fixture()
def split_early(spark):
    before = {key: spark.conf.get(key, None) for key in SPLIT_EARLY}
    for key, value in SPLIT_EARLY.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture()
def rows(spark):
    """Made-up rows: two thirds share one statement and one project."""
    hot = F.when(F.col("id") % 3 > 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), F.col("id") % 500))
    return spark.range(0, 30000, 1, 8).select(
        F.col("id").alias("row_id"), hot.alias("indicator_statement"), hot.alias("project_code"),
        F.lit("p1").alias("ivs_program_code"))


def test_hot_statement_is_split(spark, split_early, rows, capsys):
    counted = statement_frequency(rows)
    got = counted.collect()
    counted.explain()
    assert "skew=true" in capsys.readouterr().out
    assert len(got) == 30000
    assert {r["statement_count"] for r in got if r["indicator_statement"] == "hot"} == {20000}


def test_hot_project_is_split(spark, split_early, rows, capsys):
    projects = rows.select(F.col("project_code").alias("ivs_project_code"),
                           F.length("project_code").cast("long").alias("dim_project_id")).distinct()
    programs = spark.createDataFrame([("p1", 7), ("p1", 9)],
                                     "ivs_program_code string, dim_program_id long")
    found = lookup_surrogate_ids(rows, projects, programs)
    got = found.collect()
    found.explain()
    assert "skew=true" in capsys.readouterr().out
    assert len(got) == 30000 and {r["program_id"] for r in got} == {9}
    assert all(r["project_id"] == len(r["project_code"]) for r in got)
