"""Whole counts from fractional people: reconciliation, floors and thing totals."""

import pytest
from pyspark.sql import functions as F

from reachcast.functions.rounding import thing_total, with_reconciled_counts
from reachcast.operators.demographics import age_weights


def _reconcile(spark, g, b, w, m, floor_only=False):
    df = spark.createDataFrame([(g, b, w, m)], "g double, b double, w double, m double")
    out = with_reconciled_counts(df, *[F.col(c) for c in df.columns], floor_only=floor_only).first()
    return out["girls"], out["boys"], out["women"], out["men"], out["total"]


@pytest.mark.parametrize("raw, expected", [
    ((2.5, 2.5, 2.5, 2.5), (4, 2, 2, 2, 10)),
    ((0.0, 0.2, 0.0, 0.1), (0, 1, 0, 0, 1)),
    ((0.0, 0.0, 0.0, 0.0), (0, 0, 0, 0, 0)),
    ((3.00001, 0.0, 0.0, 0.0), (3, 0, 0, 0, 3)),
    ((3.0002, 0.0, 0.0, 0.0), (4, 0, 0, 0, 4)),
    ((0.4, 0.4, 0.4, 0.4), (2, 0, 0, 0, 2)),
    ((0.1, 0.6, 0.6, 0.6), (-1, 1, 1, 1, 2)),
    ((None, 1.5, None, 2.5), (0, 2, 0, 2, 4)),
])
def test_reconciled_counts(spark, raw, expected):
    assert _reconcile(spark, *raw) == expected


def test_floored_counts_floor_each_bucket(spark):
    assert _reconcile(spark, 1.9999999, 2.5, 0.0, 7.0000001, floor_only=True) == (2, 2, 0, 7, 11)


@pytest.mark.parametrize("value, expected", [(None, 1), (-3.0, 1), (0.4, 1), (1.0, 1),
                                             (7.9, 7), (2.9999999, 3)])
def test_thing_total(spark, value, expected):
    df = spark.createDataFrame([(value,)], "v double")
    assert df.select(thing_total(F.col("v")).alias("t")).collect()[0]["t"] == expected


def test_age_weights_example(spark, sf001):
    from reachcast.sources.tables import read_table
    w = age_weights(read_table(spark, sf001, "agelist"), read_table(spark, sf001, "agemap"))
    under5 = {r["bracket"]: r["weight"] for r in
              w.filter((F.col("age_group") == "under5") & (F.col("shift") == 0)).collect()}
    assert under5 == pytest.approx({"b00": 0.1, "b01": 0.1, "b02": 0.2, "b03": 0.2,
                                    "b04": 0.2, "b05": 0.2})
    sums = w.groupBy("age_group", "shift").agg(F.sum("weight").alias("s")).collect()
    assert all(abs(r["s"] - 1) < 1e-9 for r in sums)
    assert w.filter(F.col("age_group").isin("Non-people", "N/A", "Not Applicable")).count() == 0
