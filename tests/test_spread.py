"""Spreading combined rows equals spreading every row on its own."""


import pytest
from pyspark.sql import functions as F

from reachcast.operators.demographics import age_weights, cell_extremes, spread_cells
from reachcast.plans import reach as R
from reachcast.operators import cascade as C
from tests.builders import age_tables, hub_frame

KEYS = ["period", "country"] + C.PROJECT_KEYS


def brute_force(rows, weights, keys):
    cells = spread_cells(rows, weights, keep_unspread=True)
    return cells.groupBy(*keys, "bracket", "is_child").agg(
        F.sum("m").alias("sm"), F.max("m").alias("mm"),
        F.sum("f").alias("sf"), F.max("f").alias("mf"))


MEASURES = ["sm", "mm", "sf", "mf"]


def by_key(df, keys):
    rows = df.select(*keys, "bracket", "is_child", *MEASURES).collect()
    out = {tuple(r[: len(keys) + 2]): tuple(r[len(keys) + 2:]) for r in rows}
    assert len(out) == len(rows)
    return out


def assert_same(got, want, keys):
    # Sums taken in another order differ in the last bits only.
    g, w = by_key(got, keys), by_key(want, keys)
    assert g.keys() == w.keys()
    for k in w:
        assert g[k] == pytest.approx(w[k], rel=1e-9, abs=1e-9), k


def test_combined_spread_on_odd_tables(spark, odd_dir):
    inputs = R.ReachInputs.read(spark, odd_dir)
    valid = inputs.flagged().filter(F.col("invalid_reason").isNull()).withColumn("shift", F.lit(0))
    rows = valid.select(*KEYS, *R.CELL_INPUT_COLUMNS, "shift")
    assert_same(cell_extremes(rows, KEYS, inputs.weights),
                brute_force(rows, inputs.weights, KEYS), KEYS)


def test_combined_spread_on_odd_rows(spark, sf001):
    # Invented rows: labels outside the list, shares above one (a negative female
    # factor), a negative equivalency, unknown and sentinel age groups, shifted ages.
    specs = [
        {"sex_disaggregation": "Total", "male_percentage": 1.2, "numerator": 10.0},
        {"sex_disaggregation": "Total", "male_percentage": 1.2, "numerator": 30.0},
        {"sex_disaggregation": "Total", "male_percentage": None, "numerator": 5.0},
        {"sex_disaggregation": "Other", "numerator": 7.0},
        {"sex_disaggregation": None, "numerator": 7.0},
        {"sex_disaggregation": "Male", "equivalency": -2.0, "numerator": 4.0},
        {"sex_disaggregation": "Male", "numerator": 9.0},
        {"age_group": "unknown", "numerator": 3.0},
        {"age_group": "Non-people", "numerator": 3.0},
        {"age_group": "everyone", "numerator": 100.0, "funding": "WFP", "project_code": "P2"},
        {"age_group": "everyone", "numerator": 50.0, "funding": "WFP", "project_code": "P2"},
        {"age_group": "youth", "numerator": 12.0, "period": "FY20"},
    ]
    agelist, agemap = age_tables(spark, sf001)
    weights = age_weights(agelist, agemap)
    hub = hub_frame(spark, specs).withColumn(
        "shift", F.when(F.col("period") == "FY20", F.lit(3)).otherwise(F.lit(0)))
    rows = hub.select(*KEYS, *R.CELL_INPUT_COLUMNS, "shift")
    assert_same(cell_extremes(rows, KEYS, weights), brute_force(rows, weights, KEYS), KEYS)


def test_household_rollup_equals_direct(spark, odd_dir):
    from reachcast.operators.demographics import (household_inputs, household_rollup,
                                                  latest_household_rows)
    from reachcast.plans.results import household_for_mode

    inputs = R.ReachInputs.read(spark, odd_dir)
    rows = inputs.flagged()
    fine = ["period", "country", "sector", "programming_type", "ivs_program_code"]
    latest = latest_household_rows(rows, fine)
    for mode, source in (("single", rows), ("multi", R.cohort_shift(rows))):
        for dims in ([], ["sector"]):
            keys = ["period", "country", *dims, "ivs_program_code"]
            got = household_rollup(household_for_mode(latest, mode), keys)
            want = household_inputs(source, keys)
            cols = want.columns
            assert sorted(map(tuple, got.select(*cols).collect()), key=repr) == \
                sorted(map(tuple, want.collect()), key=repr)


def test_a_project_stays_one_row(spark, odd_dir):
    inputs = R.ReachInputs.read(spark, odd_dir)
    run = R.reach_single_year(inputs)
    projects = run.valid.select(*KEYS).distinct().count()
    assert run.project_cells.count() == run.project_counts.count() == projects
    assert run.country_cells.count() == run.valid.select("period", "country").distinct().count()
