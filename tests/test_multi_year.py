"""Cohorts matched across years by ageing earlier years forward."""

from reachcast.plans import reach as R
from tests.builders import age_tables, hub_frame


def test_same_cohort_in_two_years(spark, sf001):
    agelist, agemap = age_tables(spark, sf001)
    rows = [{"period": p, "funding": "GNT", "age_group": "primary", "numerator": 60.0,
             "sex_disaggregation": "Female"} for p in ("FY21", "FY23")]
    inputs = R.ReachInputs(hub=hub_frame(spark, rows), agelist=agelist, agemap=agemap)
    out = R.reach_multi_year(inputs).country_counts.collect()
    assert [(r["period"], r["total"], r["girls"]) for r in out] == [("FY16_23", 80, 80)]


def test_years_outside_the_range_are_left_out(spark, sf001):
    agelist, agemap = age_tables(spark, sf001)
    rows = [{"period": "FY15"}, {"period": "FY2x"}, {"period": "FY23"}]
    inputs = R.ReachInputs(hub=hub_frame(spark, rows), agelist=agelist, agemap=agemap)
    out = R.reach_multi_year(inputs).country_counts.collect()
    assert [(r["period"], r["total"]) for r in out] == [("FY16_23", 10)]


def test_both_year_modes_from_one_pass(spark, odd_dir):
    from pyspark.sql import functions as F

    from reachcast.functions.labels import result_type_label
    from reachcast.operators.demographics import cohort_shift
    from reachcast.plans import reach as R
    from reachcast.plans.results import rows_in_both_modes

    rows = R.ReachInputs.read(spark, odd_dir).hub
    level = "indicator_Project"
    got = rows_in_both_modes(rows, level).select("row_id", "period", "shift", "result_type")
    single = rows.select("row_id", "period", F.lit(0).alias("shift"),
                         F.lit(result_type_label("single", level, "Reach")).alias("result_type"))
    multi = cohort_shift(rows).select("row_id", "period", "shift",
                                      F.lit(result_type_label("multi", level, "Reach"))
                                      .alias("result_type"))
    want = single.unionByName(multi)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_both_year_modes_skip_periods_outside_the_range(spark):
    from reachcast.plans.results import rows_in_both_modes

    # Invented periods: before the range, malformed, first and last year of the range.
    rows = hub_frame(spark, [{"period": p} for p in ("FY15", "FY2x", "FY16", "FY23")])
    got = sorted((r["period"], r["shift"]) for r in
                 rows_in_both_modes(rows, "indicator_Project").collect())
    assert got == sorted([("FY15", 0), ("FY2x", 0), ("FY16", 0), ("FY23", 0),
                          ("FY16_23", 7), ("FY16_23", 0)])


def test_ranges_longer_than_eight_years_keep_everyone(spark, sf001):
    agelist, agemap = age_tables(spark, sf001)
    rows = [{"period": p, "project_code": p, "funding": "GNT", "age_group": "primary",
             "numerator": 60.0, "overlap": "No Overlap"} for p in ("FY12", "FY23")]
    inputs = R.ReachInputs(hub=hub_frame(spark, rows), agelist=agelist, agemap=agemap)
    out = R.reach_multi_year(inputs, from_year=12, to_year=23).project_counts.collect()
    assert len(out) == 2 and all(r["total"] >= 60 for r in out)


def test_cause_listed_for_all_objectives_twice_matches_once(spark):
    from reachcast.operators.causes import attach_causes

    causes = spark.createDataFrame(
        [("C1", "P1", None, "Available", "D1"), ("C1", "P1", "All", "Available", "D2")],
        "causeid string, ivs_project_code string, objectivecode string, "
        "fy23_data_status string, descode string")
    hub = hub_frame(spark, [{}])
    assert attach_causes(hub, causes, distinct_causes=True, null_objective_is_all=True).count() == 1
    assert attach_causes(hub, causes).count() == 1


def test_stream_reads_folders_and_keeps_country_codes(spark, sf001, scratch):
    from reachcast.sources.schemas import HUB_RESULTS
    from reachcast.streaming.reach_stream import run_country_stream

    agelist, agemap = age_tables(spark, sf001)
    rows = hub_frame(spark, [{"country": "007"}])
    raw = spark.read.schema(HUB_RESULTS).parquet(f"{sf001}/hub_results.parquet").limit(1)
    raw = raw.withColumns({"country": rows.select("country").limit(1).scalar()})
    raw.write.parquet(f"{scratch}/in/hub_results.parquet")
    out = run_country_stream(spark, f"{scratch}/in", agelist, agemap, f"{scratch}/work").collect()
    assert [r["country"] for r in out] == ["007"]
