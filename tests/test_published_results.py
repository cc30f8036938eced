"""The published result tables hold every level of every run."""

import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from reachcast import jobs
from reachcast.oracle import AGG_RUNS
from reachcast.plans import meta as M
from reachcast.plans import results as RS
from reachcast.plans.reach import ReachInputs
from reachcast.sources.tables import read_table

DIVISION = {1: "sector", 2: "sector", 3: "programming_type", 4: "programming_type",
            5: "data_request_id"}
RUN_LABELS = {1: "single-year_sector_{}_Reach", 2: "multi-year_sector_{}_Reach",
              3: "single-year_programming_type_{}_Reach", 4: "multi-year_programming_type_{}_Reach",
              5: "single-year_causeid_{}_Reach", 6: "single-year__{}_Reach",
              7: "multi-year__{}_Reach", 8: "single-year_{}_Meta", 9: "multi-year_{}_Meta",
              10: "single-year__{}_Meta_GHC"}


@pytest.fixture(scope="module")
def published(spark, odd_dir):
    return [r.asDict() for r in jobs.agg_results_checked(spark, odd_dir).collect()]


def _rows(published, run):
    return Counter((r["result_type"], r["period"], r["country_name"],
                    r[DIVISION[run]] if run in DIVISION else r["sector"], r["ivs_indicator_code"],
                    r["ivs_program_code"], r["ivs_project_code"], r["girls"], r["boys"], r["women"],
                    r["men"], None if r["total"] is None else float(r["total"]))
                   for r in published if r["run_no"] == run)


def _expected(run, rows):
    return Counter((RUN_LABELS[run].format(level), "FY_ALL" if "_" in period else period, country,
                    *keys, *[c or 0 for c in counts], None if total is None else round(float(total), 2))
                   for level, period, country, *rest in rows
                   for keys, counts, total in [(rest[:4], rest[4:8], rest[8])])


@pytest.mark.parametrize("run", sorted(AGG_RUNS))
def test_every_run_equals_its_statement(published, odd_dir, run):
    con = duckdb.connect()
    for f in os.listdir(odd_dir):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{odd_dir}/{f}')")
    expected = _expected(run, con.sql(AGG_RUNS[run]).fetchall())
    assert expected and _rows(published, run) == expected


def test_multi_year_parent_indicators_equal_a_run_over_the_hub(spark, published, odd_dir):
    run, _ = M.meta_multi_year(ReachInputs.read(spark, odd_dir))
    levels = [("Project", run.project_counts, None, "project_code"),
              ("Program", run.program_counts, "ivs_program_code", None),
              ("Country", run.country_counts, None, None)]
    text = lambda c: F.col(c) if c else F.lit(None).cast("string")
    rows = [r for level, frame, program, project in levels for r in frame.select(
        F.lit(level), "period", "country", "meta_sector", "meta_link", text(program), text(project),
        "girls", "boys", "women", "men", "total").collect()]
    assert rows and _rows(published, 9) == _expected(9, rows)


def test_ids_flags_and_dates(spark, published, odd_dir):
    ids = {r[0]: r[1] for r in read_table(spark, odd_dir, "dim_project").groupBy("ivs_project_code")
           .agg(F.max("dim_project_id")).collect()}
    assert all(r["project_id"] == ids.get(r["ivs_project_code"]) for r in published)
    assert {str(r["insert_date"]) for r in published} == {"2025-07-14 09:00:00"}
    assert all((r["is_people"] is None) == (r["run_no"] < 8) for r in published if r["run_no"] < 10)


def test_refresh_reads_the_hub_once(spark, odd_dir):
    summary = RS.summarise_hub(ReachInputs.read(spark, odd_dir).hub)
    plan = summary._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "SortAggregate" not in plan


def test_union_results_keeps_rows_of_every_run(spark, published, odd_dir):
    stacked = jobs.union_results(spark, odd_dir).groupBy("run_no").count().collect()
    assert dict(map(tuple, stacked)) == Counter(r["run_no"] for r in published)


def test_one_spread_serves_both_year_modes(spark, odd_dir):
    inputs = ReachInputs.read(spark, odd_dir)
    valid = inputs.flagged().where("invalid_reason is null")
    keys = ["period", "country", *RS.SHARED_DIMS, *RS.PROJECT_KEYS]
    shared = RS.shared_reach_extremes(inputs)
    for mode, rows in (("single", valid), ("multi", RS.cohort_shift(valid))):
        groups = shared.where(F.col("mode") == mode).select(*keys).collect()
        assert groups and Counter(groups) == Counter(rows.select(*keys).distinct().collect())


def test_parent_indicator_runs_read_the_hub_once(spark, odd_dir, monkeypatch):
    inputs = ReachInputs.read(spark, odd_dir)
    used = []
    valid_linked = M._valid_linked
    monkeypatch.setattr(M, "_valid_linked", lambda inputs, groups, hub=None: (
        used.append(hub), valid_linked(inputs, groups, hub))[1])
    for step in RS.meta_run_steps(inputs):
        step()
    assert len(used) == 2 and used[0] is used[1] and used[0] is not None
    assert not set(used[0].inputFiles()) & set(inputs.hub.inputFiles())
