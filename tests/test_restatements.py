"""Restated reach equals reach over the rows delivered so far, however batches are taken in."""

import pytest
from pyspark.sql import functions as F

from reachcast.plans import reach as R
from reachcast.sources.tables import read_table
from reachcast.streaming.restatements import restate_reach


def _rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def tables(spark, odd_dir):
    return R.ReachInputs.read(spark, odd_dir), read_table(spark, odd_dir, "hub_deliveries")


def test_equals_reach_of_rows_delivered_so_far(spark, tables, scratch):
    inputs, deliveries = tables
    got = restate_reach(inputs, deliveries, scratch).cache()
    first = deliveries.groupBy("row_id").agg(F.min("batch_time").alias("batch_time"))
    times = sorted(r[0] for r in got.select("batch_time").distinct().collect())
    for time in (times[0], times[len(times) // 2], times[-1]):
        so_far = inputs.hub.join(first.where(F.col("batch_time") <= F.lit(time)), "row_id", "left_semi")
        own = got.where(F.col("batch_time") == F.lit(time)).select("period", "country", *R.COUNT_COLUMNS)
        expected = R.reach_single_year(inputs, hub=so_far).country_counts.select(own.columns)
        assert own.count() and _rows(own) == _rows(
            expected.join(own.select("period", "country"), ["period", "country"], "left_semi"))
    last = {}
    for r in sorted(got.collect(), key=lambda r: r["batch_time"]):
        assert r["previous_total"] == last.get((r["period"], r["country"]))
        last[r["period"], r["country"]] = r["total"]


def test_stops_and_repeated_deliveries_change_nothing(spark, tables, tmp_path):
    inputs, deliveries = tables
    recent = sorted(r[0] for r in deliveries.select("batch_time").distinct().collect())[-4:]
    late = deliveries.where(F.col("batch_time") >= F.lit(recent[0]))
    whole = restate_reach(inputs, late, str(tmp_path / "whole"))
    folder = str(tmp_path / "steps")
    for time in recent[:2]:
        restate_reach(inputs, late.where(F.col("batch_time") <= F.lit(time)), folder)
    steps = restate_reach(inputs, late.union(late), folder, batches_per_step=1)
    assert _rows(steps) == _rows(whole)
    assert _rows(restate_reach(inputs, late, folder)) == _rows(whole)
