"""What travels between tasks: codes and hashes rather than wide rows, groups rather than
brackets."""

import re

from builders import hub_frame
from pyspark.sql import functions as F

from reachcast.operators.demographics import spread_combined
from reachcast.operators.quality import copy_groups, hub_quality_report
from reachcast.plans import meta as M
from reachcast.plans.reach import ReachInputs, spread_extremes
from reachcast.session import fresh_path
from reachcast.sources.hub import ingest_hub
from reachcast.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_repeated_rows_are_compared_by_hash(spark, odd_dir):
    rows = [{"overlap": None, "meta_link": "a"}, {"overlap": "a", "meta_link": None}]
    hub = hub_frame(spark, rows + rows[:1] * 2 + [{"period": "FY22"}])
    report = hub_quality_report(hub, read_table(spark, odd_dir, "agemap"))
    found = {(r.problem, r.period): r.n_rows for r in report.collect()}
    assert found[("repeated", "FY23")] == 2 and ("repeated", "FY22") not in found
    groups = re.findall(r"hashpartitioning\((.*)\)", plan(report))
    assert groups and not any("indicator_statement" in g for g in groups)


def test_ingest_of_an_empty_hub(spark, odd_dir):
    hub = hub_frame(spark, [{}]).where("false")
    clean, quarantine = ingest_hub(hub, read_table(spark, odd_dir, "agemap"),
                                   fresh_path(spark, "empty-hub"))
    assert clean.count() == quarantine.count() == 0 and "invalid_reason" in quarantine.columns


def test_spread_rows_stay_in_their_task(spark):
    combos = spark.createDataFrame(
        [("a", "g", 0, "Male", 0.5, 6.0, 4.0, 2.0)],
        "k string, age_group string, shift int, sex_disaggregation string, male_percentage double, "
        "people_sum double, people_max double, people_min double")
    weights = spark.createDataFrame([("g", 0, "b1", True, 0.25), ("g", 0, "b2", True, 0.75)],
                                    "age_group string, shift int, bracket string, is_child boolean, "
                                    "weight double")
    cells = spread_combined(combos, ["k"], F.broadcast(weights))
    assert {(r.bracket, r.sm, r.mm) for r in cells.collect()} == {("b1", 1.5, 1.0), ("b2", 4.5, 3.0)}
    assert not re.search(r"hashpartitioning\([^)]*bracket", plan(cells))


def test_parent_statements_travel_as_codes(spark, odd_dir):
    hub = hub_frame(spark, [{"meta_statement": "Parent"}, {"meta_statement": None}])
    run = M.meta_single_year(ReachInputs(hub, *[read_table(spark, odd_dir, t)
                                                for t in ("agelist", "agemap")]))
    assert dict(run.project_cells.dtypes)["meta_statement"] == "binary"
    assert {r.meta_statement for r in run.country_counts.collect()} == {"Parent", None}


def test_parent_attributes_travel_as_one_code(spark, odd_dir):
    # A missing attribute isn't an empty one, and its group keeps things but has no people.
    rows = [{}, {"meta_sector": None}, {"meta_sector": "", "level_of_change": None},
            {"meta_sector": None, "p_np": "non-people", "age_group": "Not Applicable"}]
    inputs = ReachInputs(hub_frame(spark, rows + rows[:1]), *[read_table(spark, odd_dir, t)
                                                             for t in ("agelist", "agemap")])
    run = M.meta_single_year(inputs)
    assert not {"meta_link", "meta_sector", "multi_year", "level_of_change"} & set(run.project_cells.columns)
    found = {(r.meta_sector, r.level_of_change, r.p_np): r.total for r in run.country_counts.collect()}
    level = "4.a. Direct Provision"
    assert found == {("MS", level, "people"): 10, (None, level, "people"): 0,
                     ("", None, "people"): 0, (None, level, "non-people"): 10}


def test_linked_rows_travel_once_to_their_project(spark, odd_dir):
    inputs = ReachInputs.read(spark, odd_dir)
    valid = M.linked_rows(inputs.flagged()).where("invalid_reason is null").withColumn("shift", F.lit(0))
    extremes = M.meta_extremes(valid, M.PARENT_KEYS, inputs.bracket_weights)
    assert len(re.findall(r"hashpartitioning\([^)]*project_code", plan(extremes))) == 1


def test_only_repeated_rows_are_grouped_whole(spark):
    hub = hub_frame(spark, [{"overlap": "a"}, {"overlap": "a"}, {"overlap": None}])
    groups = copy_groups(hub)
    assert sorted((r.overlap or "", r.n_copies) for r in groups.collect()) == [("", 1), ("a", 2)]
    assert "LeftAnti" in plan(groups)


def test_reported_rows_travel_once_to_their_project(spark, odd_dir):
    inputs = ReachInputs.read(spark, odd_dir)
    valid = inputs.flagged().where("invalid_reason is null").withColumn("shift", F.lit(0))
    extremes = spread_extremes(valid, ["period", "country"], inputs.bracket_weights)
    assert len(re.findall(r"hashpartitioning\([^)]*project_code", plan(extremes))) == 1
