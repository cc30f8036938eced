"""Ready-to-run jobs: each takes a session and the folder holding the input tables
and returns the result as a lazy DataFrame with the published columns."""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachcast.functions import labels as L
from reachcast.operators import cascade as C
from reachcast.operators import demographics as D
from reachcast.operators import quality as Q
from reachcast.operators import ranking as RK
from reachcast.operators.ordering import sort_report
from reachcast.operators.parent_links import suggest_parent_links as suggest_links
from reachcast.plans import archive as A
from reachcast.plans import meta as M
from reachcast.plans import reach as R
from reachcast.plans import results as RS
from reachcast.plans import views as V
from reachcast.plans.history import SnapshotHistory
from reachcast.session import fresh_path, materialize, shuffles_removed
from reachcast.sources.hub import read_hub
from reachcast.sources.schemas import AGG_RESULT_CONTRACT, HUB_RESULTS, INDICATOR_RESULT_CONTRACT
from reachcast.sources.tables import read_table, table_path
from reachcast.streaming import reach_stream as S
from reachcast.streaming.reach_state import StoredReachState
from reachcast.streaming.restatements import restate_reach

PROJECT_COLUMNS = ["period", "country", "overlap", "funding", "ivs_program_code", "project_code"]
COUNTS = R.COUNT_COLUMNS
META_KEYS = M.PARENT_KEYS
PROJECT_ORDER = ["ivs_program_code", "project_code", "overlap", "funding"]
RESULT_COLUMNS = [name for name, *_ in AGG_RESULT_CONTRACT]
ARCHIVE_COLUMNS = ["archive_date"] + RESULT_COLUMNS
INDICATOR_COLUMNS = [name for name, *_ in INDICATOR_RESULT_CONTRACT]
# Publish time of jobs whose reruns must agree, unless they are given another.
PUBLISH_TIME = dt.datetime(2025, 7, 14, 9)
# What identifies a reported value across indicator snapshots.
VALUE_KEYS = ["result_type", "period", "ivs_project_code", "ivs_objective_code", "indicator_code",
              "age_group", "sex_disaggregation"]
HUB_COLUMNS = [{"sector_for_reporting_in_fy23": "sector",
                "external_programming_type": "programming_type"}.get(f.name, f.name)
               for f in HUB_RESULTS.fields]


def _inputs(spark: SparkSession, base_dir: str, causes: bool = False) -> R.ReachInputs:
    return R.ReachInputs.read(spark, base_dir, with_causes=causes)


# ------------------------------------------------------------------ reach

def reach_project(spark: SparkSession, base_dir: str) -> DataFrame:
    """People reached per project and fiscal year, by sex and child/adult."""
    run = R.reach_single_year(_inputs(spark, base_dir))
    return run.project_counts.select(*PROJECT_COLUMNS, *COUNTS)


def reach_program_spn(spark: SparkSession, base_dir: str) -> DataFrame:
    """People reached per sponsorship programme, after the household estimate."""
    run = R.reach_single_year(_inputs(spark, base_dir))
    return run.spn_counts.select("period", "country", "ivs_program_code", "overlap", "funding",
                                 *COUNTS)


def reach_program_additive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Programme reach of the additive streams: sums of rounded project counts."""
    run = R.reach_single_year(_inputs(spark, base_dir))
    return run.additive_counts.select("period", "country", "funding", "ivs_program_code", *COUNTS)


def reach_program_gik(spark: SparkSession, base_dir: str) -> DataFrame:
    """Programme reach of gift-in-kind: per-count maxima of rounded project counts."""
    run = R.reach_single_year(_inputs(spark, base_dir))
    return run.gik_counts.select("period", "country", "funding", "ivs_program_code", *COUNTS)


def reach_program(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published programme reach: sponsorship, additive and gift-in-kind rows stacked."""
    run = R.reach_single_year(_inputs(spark, base_dir))
    return run.program_counts.select("period", "country", "funding", "ivs_program_code", *COUNTS)


def household_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Household-based estimate of the people each sponsorship programme reaches."""
    from reachcast.operators.demographics import household_estimates, household_inputs
    keys = ["period", "country", "ivs_program_code"]
    hub = _inputs(spark, base_dir).hub
    inputs = household_inputs(hub.select(*keys, *R.HOUSEHOLD_INPUT_COLUMNS), keys)
    return (household_estimates(inputs.filter(F.col("has_spn")))
            .select(*keys, "est_girls", "est_boys", "est_women", "est_men"))


def observed_or_household(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each sponsorship programme keeps observed children/adults or the estimate."""
    run = R.reach_single_year(_inputs(spark, base_dir))
    return run.household_decisions.select(
        "period", "country", "ivs_program_code", "observed_girls", "observed_women",
        "children_source", "adults_source")


def reach_zone(spark: SparkSession, base_dir: str) -> DataFrame:
    """People reached per overlap zone and year."""
    run = R.reach_single_year(_inputs(spark, base_dir))
    return run.zone_counts.select("period", "country", "overlap", "funding", *COUNTS)


def reach_zone_streams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per zone, each zoned stream's people before the zone takes the maximum."""
    run = R.reach_single_year(_inputs(spark, base_dir))
    return run.zone_stream_counts.select("period", "country", "overlap", "funding", *COUNTS)


def reach_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct people reached per country and fiscal year."""
    run = R.reach_single_year(_inputs(spark, base_dir))
    return sort_report(run.country_counts.select("period", "country", *COUNTS),
                       ["period", "country"])


def reach_country_count_once(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country reach with 'No Overlap' projects counted once."""
    run = R.reach_single_year(_inputs(spark, base_dir), count_once=True)
    return run.country_counts.select("period", "country", *COUNTS)


def reach_global(spark: SparkSession, base_dir: str) -> DataFrame:
    """People reached per fiscal year across all countries."""
    run = R.reach_single_year(_inputs(spark, base_dir))
    return sort_report(run.global_counts.select("period", *COUNTS), ["period"])


def reach_by_sector(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country reach per sector, each sector its own cascade."""
    run = R.reach_single_year(_inputs(spark, base_dir), dims=("sector",))
    return run.country_counts.select("period", "country", "sector", *COUNTS)


def reach_by_programming_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country reach per programming type, each type its own cascade."""
    run = R.reach_single_year(_inputs(spark, base_dir), dims=("programming_type",))
    return run.country_counts.select("period", "country", "programming_type", *COUNTS)


def reach_by_response_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country reach per programming type with crisis types folded into 'Response'."""
    run = R.reach_response_type(_inputs(spark, base_dir))
    return run.country_counts.select("period", "country", "programming_type", *COUNTS)


def reach_by_cause(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country reach per cause for FY23."""
    run = R.reach_by_cause(_inputs(spark, base_dir, causes=True))
    return run.country_counts.select("period", "country", "causeid", *COUNTS)


def reach_multi_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country reach over FY16-FY23 with cohorts matched across years."""
    run = R.reach_multi_year(_inputs(spark, base_dir))
    return run.country_counts.select("period", "country", *COUNTS)


def reach_multi_year_by_sector(spark: SparkSession, base_dir: str) -> DataFrame:
    """Multi-year country reach per sector."""
    run = R.reach_multi_year(_inputs(spark, base_dir), dims=("sector",))
    return run.country_counts.select("period", "country", "sector", *COUNTS)


def reach_project_multi_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Project reach over FY16-FY23 with cohorts matched across years."""
    run = R.reach_multi_year(_inputs(spark, base_dir))
    return run.project_counts.select(*PROJECT_COLUMNS, *COUNTS)


def reach_program_multi_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Programme reach over FY16-FY23 with cohorts matched across years."""
    run = R.reach_multi_year(_inputs(spark, base_dir))
    return run.program_counts.select("period", "country", "funding", "ivs_program_code", *COUNTS)


def reach_growth(spark: SparkSession, base_dir: str, from_year: int = 16,
                 to_year: int = 23) -> DataFrame:
    """People each country has reached since the first year, and how many each year added."""
    inputs = _inputs(spark, base_dir)
    # Every row enters up to one range per year: rows that no result tells apart go in as one.
    summary = replace(inputs, hub=materialize(RS.summarise_hub(inputs.hub), "hub-summary"))
    return R.reach_growth(summary, from_year, to_year).select("country", "period", *COUNTS,
                                                              "newly_reached")


# ------------------------------------------------------------------ hub and demographics

def _now() -> dt.datetime:
    """Current UTC time without zone, to the second (the default publish time)."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def _valid(inputs: R.ReachInputs) -> DataFrame:
    return inputs.flagged().filter(F.col("invalid_reason").isNull()).drop("invalid_reason")


def hub_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate the hub, write the cleaned hub and the quarantine, return the cleaned rows."""
    from reachcast.sources.hub import ingest_hub
    clean, _quarantine = ingest_hub(read_table(spark, base_dir, "hub_results"),
                                    read_table(spark, base_dir, "agemap"),
                                    fresh_path(spark, "hub-ingest"))
    return clean.select(*HUB_COLUMNS)


def age_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each age group's shifted range in each bracket, shifts 0-7."""
    return (D.age_weights(read_table(spark, base_dir, "agelist"),
                          read_table(spark, base_dir, "agemap"))
            .select("age_group", "shift", "bracket", "weight"))


def cohort_shift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of FY16-FY23 aged forward to FY23, relabelled FY16_23."""
    return D.cohort_shift(read_hub(spark, base_dir)).select("row_id", "original_period",
                                                            "period", "shift")


def indicator_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Male and female people per valid row and age bracket."""
    inputs = _inputs(spark, base_dir)
    cells = D.spread_cells(_valid(inputs), inputs.weights)
    return cells.select("row_id", "bracket", "m", "f")


def demographic_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reconciled girls, boys, women and men of each valid reported row."""
    inputs = _inputs(spark, base_dir)
    return D.demographic_totals(_valid(inputs), inputs.class_shares).select("row_id", *COUNTS)


def indicator_counts_multi_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reconciled counts of each valid row of FY16-FY23 aged forward to FY23."""
    inputs = _inputs(spark, base_dir)
    rows = D.cohort_shift(_valid(inputs))
    return D.demographic_totals(rows, inputs.class_shares, extra=["period"]).select(
        "row_id", "period", *COUNTS)


def non_people_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Thing-counting rows with their numerator as the total."""
    return D.non_people_value(read_hub(spark, base_dir))


def level_of_change_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each level-of-change value with its rank and row count."""
    hub = read_hub(spark, base_dir)
    return (hub.groupBy("level_of_change").agg(F.count(F.lit(1)).alias("n_rows"))
            .select("level_of_change", L.level_of_change_rank(F.col("level_of_change"))
                    .alias("loc_rank"), "n_rows"))


def rank_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hub row: people-first, priority-first and level-of-change sort keys."""
    hub = read_hub(spark, base_dir)
    return hub.select("row_id", L.people_rank(F.col("p_np")).alias("uoa_rank"),
                      L.priority_rank(F.col("priority_link")).alias("indicator_rank"),
                      L.level_of_change_rank(F.col("level_of_change")).alias("loc_rank"))


def statement_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every hub row, how many rows share its indicator statement."""
    return Q.statement_frequency(read_hub(spark, base_dir)).select("row_id", "statement_count")


def suggest_parent_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """A parent indicator for each indicator without one, by the words of their statements."""
    return suggest_links(read_hub(spark, base_dir))


def submission_lateness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per country and period, rows entered on time and after the window closed."""
    return Q.submission_lateness(read_hub(spark, base_dir))


def dedupe_submissions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of repeated submissions; writes the de-duplicated hub alongside."""
    hub = read_hub(spark, base_dir)
    path = fresh_path(spark, "hub-deduplicated")
    Q.copy_groups(hub).write.parquet(path)
    return spark.read.parquet(path).select("row_id", "n_copies", "last_row_id")


def hub_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per data-quality problem and period."""
    return Q.hub_quality_report(read_hub(spark, base_dir), read_table(spark, base_dir, "agemap"))


def attach_causes(spark: SparkSession, base_dir: str) -> DataFrame:
    """FY23 hub rows paired with each matching available cause."""
    from reachcast.operators.causes import attach_causes as attach
    matched = attach(read_hub(spark, base_dir), read_table(spark, base_dir, "causes"))
    return matched.select("row_id", "causeid", "objectivecode", "descode")


def lookup_surrogate_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Project and programme surrogate ids of every hub row."""
    rows = RS.lookup_surrogate_ids(read_hub(spark, base_dir).select(
        "row_id", "project_code", "ivs_program_code"),
        read_table(spark, base_dir, "dim_project"), read_table(spark, base_dir, "dim_program"))
    return rows.select("row_id", "project_id", "program_id")


def clean_result_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned period, people flag and sector of every hub row."""
    hub = read_hub(spark, base_dir)
    return hub.select("row_id", L.normalize_period(F.col("period")).alias("period_clean"),
                      L.people_flag(F.col("p_np")).alias("is_people"),
                      L.coalesce_sector(F.col("sector"), F.col("meta_sector")).alias("sector"))


# ------------------------------------------------------------------ parent indicators

def regroup_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    """Linked hub rows with the training codes relabelled 'Training'."""
    return M.linked_rows(read_hub(spark, base_dir)).select("row_id", "meta_link",
                                                           "original_meta_link")


def _meta(spark, base_dir) -> M.MetaRun:
    return M.meta_single_year(_inputs(spark, base_dir))


def meta_project(spark: SparkSession, base_dir: str) -> DataFrame:
    """People and things per project and parent indicator."""
    return _meta(spark, base_dir).project_counts.select(*META_KEYS, *PROJECT_ORDER, *COUNTS)


def meta_program(spark: SparkSession, base_dir: str) -> DataFrame:
    """People and things per programme, stream class and parent indicator."""
    return _meta(spark, base_dir).program_counts.select(*META_KEYS, "ivs_program_code",
                                                        "funding", *COUNTS)


def meta_zone(spark: SparkSession, base_dir: str) -> DataFrame:
    """People and things per overlap zone and parent indicator."""
    return _meta(spark, base_dir).zone_counts.select(*META_KEYS, "overlap", "funding", *COUNTS)


def meta_zone_streams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per zone and parent indicator, each zoned stream's people and things before the
    zone combines them (people by the largest stream, things summed)."""
    return _meta(spark, base_dir).zone_stream_counts.select(*META_KEYS, "overlap", "funding",
                                                            *COUNTS)


def meta_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """People and things per country and parent indicator."""
    return sort_report(_meta(spark, base_dir).country_counts.select(*META_KEYS, *COUNTS),
                       META_KEYS, nulls_first=False)


def meta_country_all_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country results keeping every linked parent code."""
    run = M.meta_single_year(_inputs(spark, base_dir), groups={})
    return run.country_counts.select(*META_KEYS, *COUNTS)


def meta_global(spark: SparkSession, base_dir: str) -> DataFrame:
    """People and things per parent indicator across countries."""
    keys = [k for k in META_KEYS if k != "country"]
    return _meta(spark, base_dir).global_counts.select(*keys, *COUNTS)


def meta_multi_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parent-indicator country results over FY16-FY23."""
    run, _stage = M.meta_multi_year(_inputs(spark, base_dir))
    return run.country_counts.select(*META_KEYS, *COUNTS)


def meta_project_multi_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Project stage of the multi-year parent-indicator results."""
    run, _stage = M.meta_multi_year(_inputs(spark, base_dir))
    return run.project_counts.select(
        "period", "country", "meta_link", "project_code", "multi_year", "p_np",
        "ivs_program_code", "overlap", "funding", *COUNTS)


def meta_by_cause(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parent-indicator country results per cause for FY23."""
    run = M.meta_by_cause(_inputs(spark, base_dir, causes=True))
    return run.country_counts.select(*META_KEYS, "causeid", *COUNTS)


def project_cause_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Project people and things per cause for FY23."""
    projects, policy = M.project_cause_cells(_inputs(spark, base_dir, causes=True))
    keys = ["period", "country", "causeid", "p_np", "ivs_program_code", "project_code",
            "overlap", "funding"]
    return C.level_counts(projects, keys, policy).select(*keys, *COUNTS)


def control_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grand totals of the parent-indicator results at each level."""
    run = _meta(spark, base_dir)
    measures = ["girls", "boys", "women", "men", "total"]
    levels = [("project", run.project_counts), ("program", run.program_counts),
              ("country", run.country_counts), ("global", run.global_counts)]
    parts = [frame.select(F.lit(name).alias("level"), *measures) for name, frame in levels]
    stacked = RS.union_results(*parts)
    names = spark.createDataFrame([(name,) for name, _ in levels], "level string")
    totals = stacked.groupBy("level").agg(*[F.sum(c).alias(c) for c in measures])
    return (names.join(totals, on="level", how="left")
            .select("level", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                               for c in measures]))


def _ranked(frame: DataFrame, groups: list[str], keys: list[str]) -> DataFrame:
    return RK.rank_results(frame, groups, keys).select(*keys, "total", "loc_rank", "rank")


def rank_in_project(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ranks of each project's parent-indicator results."""
    keys = META_KEYS + PROJECT_ORDER
    return _ranked(_meta(spark, base_dir).project_counts, ["country", "project_code", "period"], keys)


def rank_in_program(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ranks of each programme's parent-indicator results."""
    keys = META_KEYS + ["ivs_program_code", "funding"]
    return _ranked(_meta(spark, base_dir).program_counts,
                   ["country", "ivs_program_code", "period"], keys)


def rank_in_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ranks of each country's parent-indicator results."""
    return _ranked(_meta(spark, base_dir).country_counts, ["country", "period"], META_KEYS)


def rank_global(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ranks of all parent-indicator results of a fiscal year."""
    keys = [k for k in META_KEYS if k != "country"]
    return _ranked(_meta(spark, base_dir).global_counts, ["period"], keys)


def rank_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    """Display ranks of each project's reported indicator values."""
    inputs = _inputs(spark, base_dir)
    rows = M.linked_rows(_valid(inputs))
    counted = D.with_demographic_totals(rows, inputs.class_shares)
    keyed = (counted.withColumn("people_total", F.col("total"))
             .drop(*COUNTS)
             .withColumns({
                 "totalrank": F.when(F.col("p_np") == "people", F.col("people_total"))
                 .otherwise(F.lit(0)).cast("long"),
                 "loc_rank": L.level_of_change_rank(F.col("level_of_change")),
                 "uoa_rank": L.people_rank(F.col("p_np")),
                 "indicator_rank": L.priority_rank(F.col("priority_link"))}))
    keyed = Q.statement_frequency(keyed)
    order = [F.col("loc_rank").asc_nulls_last(), F.col("totalrank").desc_nulls_last(),
             F.col("uoa_rank").asc_nulls_last(), F.col("indicator_rank").asc_nulls_last(),
             F.col("statement_count").desc_nulls_last(), F.col("row_id").asc()]
    slim = keyed.select("row_id", "country", "project_code", "period", "totalrank",
                        "loc_rank", "uoa_rank", "indicator_rank", "statement_count")
    ranked = RK.spread_row_number(slim, ["country", "project_code", "period"], order)
    return ranked.select("row_id", "country", "project_code", "period", "totalrank", "rank")


# ------------------------------------------------------------------ published tables

def ingest_manual_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Manual programme rows labelled for stacking with computed results."""
    rows = RS.ingest_manual_results(read_table(spark, base_dir, "manual_results"))
    return rows.select("period", "country", "ivs_program_code", "meta_link", "p_np", "girls",
                       "boys", "women", "men", "total", "result_type", "batch_id", "is_people")


def meta_program_with_manual(spark: SparkSession, base_dir: str) -> DataFrame:
    """Programme parent-indicator results stacked with the manual programme rows."""
    computed = RS.labelled(_meta(spark, base_dir).program_counts,
                           L.result_type_label("single", "Program", "Meta"))
    manual = RS.ingest_manual_results(read_table(spark, base_dir, "manual_results"))
    cols = ["result_type", "batch_id", "period", "country", "ivs_program_code", "meta_link",
            "p_np", "funding", "girls", "boys", "women", "men", "total"]
    stacked = RS.union_results(computed.withColumn("total", F.col("total").cast("double")),
                               manual)
    return stacked.select(*cols)


def batch_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch number of every result type in the staged and archived results."""
    types = (read_table(spark, base_dir, "staged_results").select("result_type")
             .unionByName(read_table(spark, base_dir, "result_archive").select("result_type"))
             .filter(F.col("result_type").isNotNull()).distinct())
    return types.select("result_type", L.batch_id(F.col("result_type")).alias("batch_id"))


def conform_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rule a staged aggregate row breaks."""
    return RS.staged_violations(read_table(spark, base_dir, "staged_results"))


def union_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every level of every refresh run and the manual rows, stacked; columns a grain
    lacks are null."""
    return RS.stage_results(_inputs(spark, base_dir, causes=True),
                            read_table(spark, base_dir, "manual_results"),
                            fresh_path(spark, "stacked-results"),
                            reach_agemap=read_table(spark, base_dir, "agemap_reach"))


def agg_results_checked(spark: SparkSession, base_dir: str,
                        now: dt.datetime = PUBLISH_TIME) -> DataFrame:
    """The aggregate result table published at ``now``, each row with the number of its run."""
    return RS.agg_results(_inputs(spark, base_dir, causes=True),
                          read_table(spark, base_dir, "manual_results"),
                          read_table(spark, base_dir, "dim_project"),
                          read_table(spark, base_dir, "dim_program"), now,
                          reach_agemap=read_table(spark, base_dir, "agemap_reach"))


def agg_results(spark: SparkSession, base_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """The aggregate result table of a full refresh, published at ``now`` (by default the
    current time)."""
    return agg_results_checked(spark, base_dir, now or _now()).drop("run_no")


def indicator_results_checked(spark: SparkSession, base_dir: str,
                              now: dt.datetime = PUBLISH_TIME) -> DataFrame:
    """The indicator result table published at ``now``: every valid hub row once per year
    mode, its ages by the age map of the reach runs."""
    inputs = replace(_inputs(spark, base_dir), agemap=read_table(spark, base_dir, "agemap_reach"))
    return RS.indicator_results(inputs, read_table(spark, base_dir, "dim_project"),
                                read_table(spark, base_dir, "dim_program"), now)


def indicator_results(spark: SparkSession, base_dir: str,
                      now: dt.datetime | None = None) -> DataFrame:
    """The indicator result table, published at ``now`` (by default the current time)."""
    return indicator_results_checked(spark, base_dir, now or _now())


def full_refresh(spark: SparkSession, base_dir: str, store: str | None = None,
                 now: dt.datetime | None = None) -> DataFrame:
    """Refresh and publish both result tables; returns the live aggregate table.

    ``store`` names lasting tables (``<store>_agg_live``, ``<store>_indicator_archive`` and
    so on): each refresh archives what the one before it published. Without it the tables
    are new and begin with the snapshots in ``base_dir``.
    """
    now = now or _now()
    if store:
        refresh = lasting_refresh(spark, store)
    else:
        refresh = _refresh_of(_archive_store(spark, base_dir), _indicator_store(spark, base_dir),
                              f"refresh_log_{uuid.uuid4().hex[:12]}")
    _publish_both(spark, base_dir, refresh, now)
    return refresh.stores["agg_results"].live()


def scheduled_refresh(spark: SparkSession, base_dir: str, store: str,
                      now: dt.datetime = PUBLISH_TIME) -> DataFrame:
    """Refresh the lasting tables named by ``store`` and report what they hold afterwards.

    A refresh that was stopped is finished first; its staged rows are then what is
    published, and the next run publishes new ones.
    """
    refresh = lasting_refresh(spark, store)
    _publish_both(spark, base_dir, refresh, now)
    return refresh.report()


def lasting_refresh(spark: SparkSession, store: str) -> A.Refresh:
    """The refresh of both lasting result tables under their fixed names."""
    return _refresh_of(A.ResultStore.named(spark, f"{store}_agg"),
                       A.ResultStore.named(spark, f"{store}_indicator"), f"{store}_refresh_log")


def _refresh_of(agg: A.ResultStore, indicators: A.ResultStore, log_table: str) -> A.Refresh:
    return A.Refresh({"agg_results": agg, "indicator_results": indicators},
                     {"agg_results": AGG_RESULT_CONTRACT,
                      "indicator_results": INDICATOR_RESULT_CONTRACT}, log_table)


def _publish_both(spark: SparkSession, base_dir: str, refresh: A.Refresh, now: dt.datetime) -> None:
    with shuffles_removed(spark):
        refresh.publish(lambda: {"agg_results": agg_results(spark, base_dir, now),
                                 "indicator_results": indicator_results(spark, base_dir, now)}, now)


def snapshot_changes(spark: SparkSession, base_dir: str, newer: int = 1, older: int = 2) -> DataFrame:
    """Reported values that appeared, vanished or changed between two indicator snapshots."""
    return A.snapshot_changes(read_table(spark, base_dir, "indicator_archive"), VALUE_KEYS,
                              ["numerator", "total"], newer, older)


def _archive_store(spark: SparkSession, base_dir: str, with_live: bool = True) -> A.ResultStore:
    archive = read_table(spark, base_dir, "result_archive")
    store = A.ResultStore.create(spark, "agg_results")
    return store.load(live=A.newest_snapshot(archive) if with_live else None, archive=archive)


def _indicator_store(spark: SparkSession, base_dir: str) -> A.ResultStore:
    archive = read_table(spark, base_dir, "indicator_archive")
    return A.ResultStore.create(spark, "indicator_results").load(
        live=A.newest_snapshot(archive), archive=archive)


def list_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive snapshots numbered from 1, newest first, with row counts."""
    return A.snapshot_dates(read_table(spark, base_dir, "result_archive"))


def prune_archive(spark: SparkSession, base_dir: str, keep: int = A.DEFAULT_KEEP) -> DataFrame:
    """The archive after dropping all but the ``keep`` newest snapshots."""
    store = _archive_store(spark, base_dir, with_live=False)
    store.prune(keep)
    return store.archive().select(*ARCHIVE_COLUMNS)


def archive_snapshot(spark: SparkSession, base_dir: str,
                     now: dt.datetime | None = None) -> DataFrame:
    """The archive after appending the live rows under ``now`` (by default the current time)."""
    store = _archive_store(spark, base_dir)
    store.archive_live(now or _now())
    return store.archive().select(*ARCHIVE_COLUMNS)


def restore_snapshot(spark: SparkSession, base_dir: str, n: int = 1) -> DataFrame:
    """The live aggregate table after restoring the ``n``-th newest snapshot."""
    return _archive_store(spark, base_dir).restore(n).select(*RESULT_COLUMNS)


def restore_indicator_snapshot(spark: SparkSession, base_dir: str, n: int = 1) -> DataFrame:
    """The live indicator table after restoring the ``n``-th newest snapshot."""
    return _indicator_store(spark, base_dir).restore(n).select(*INDICATOR_COLUMNS)


def publish_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """The archive after publishing the second-newest snapshot over the live table."""
    archive = read_table(spark, base_dir, "result_archive")
    store = _archive_store(spark, base_dir)
    new_rows = A.nth_snapshot(archive, 2).drop("archive_date")
    return store.publish(new_rows, _now()).select(*ARCHIVE_COLUMNS)


def republish_staged(spark: SparkSession, base_dir: str,
                     now: dt.datetime | None = None) -> DataFrame:
    """Staged rows published again; returns the rows now live."""
    now = now or _now()
    rows = RS.reload_staged(read_table(spark, base_dir, "staged_results"), now)
    valid = rows.filter(F.col("result_type").isNotNull() & F.col("period").isNotNull()
                        & F.col("girls").isNotNull() & F.col("boys").isNotNull()
                        & F.col("women").isNotNull() & F.col("men").isNotNull())
    store = _archive_store(spark, base_dir)
    store.publish(valid, now)
    return store.live().select(
        "batch_id", "result_type", "country_name", "period", "sector", "ivs_program_code",
        "ivs_project_code", "programming_type", "ivs_indicator_code", "is_people", "girls",
        "boys", "men", "women", "total", "insert_date", "update_date")


def republish_staged_indicators(spark: SparkSession, base_dir: str,
                                now: dt.datetime = PUBLISH_TIME) -> DataFrame:
    """Staged indicator rows published again; returns the rows now live. Rows that break the
    table's rules go to a table of rejected rows instead, with their reasons."""
    rows = RS.reload_staged_indicators(read_table(spark, base_dir, "staged_indicators"), now)
    store = _indicator_store(spark, base_dir)
    valid = store.set_aside_invalid(rows, INDICATOR_RESULT_CONTRACT)
    store.publish(valid, now, contract=INDICATOR_RESULT_CONTRACT)
    return store.live().select(*INDICATOR_COLUMNS)


def indicator_history(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Archived indicator snapshots as one history of changes, extended in ``folder`` (a new
    one by default) by the snapshots it doesn't have yet."""
    archive = read_table(spark, base_dir, "indicator_archive")
    history = SnapshotHistory(spark, folder or fresh_path(spark, "indicator-history"),
                              [c for c in INDICATOR_COLUMNS if c not in ("insert_date", "update_date")])
    history.extend(archive)
    return history.changes()


def _live_stand_in(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.newest_snapshot(read_table(spark, base_dir, "result_archive"))


def view_project_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published single-year project reach."""
    return V.view_project_reach(_live_stand_in(spark, base_dir))


def view_program_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published single-year programme reach."""
    return V.view_program_reach(_live_stand_in(spark, base_dir))


def view_program_meta(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published single-year programme parent-indicator results."""
    return V.view_program_meta(_live_stand_in(spark, base_dir))


def view_project_indicator(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hub values with the registry's statement text."""
    rows = read_hub(spark, base_dir).select("row_id", "indicator_code", "period",
                                            "project_code", "numerator")
    joined = V.view_project_indicator(rows, read_table(spark, base_dir, "indicator_registry"))
    return joined.select("row_id", "indicator_code", "period", "project_code", "numerator",
                         F.col("registry_statement").alias("indicator_statement"))


def view_active_projects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active projects with their type name."""
    return V.view_active_projects(read_table(spark, base_dir, "dim_project"),
                                  read_table(spark, base_dir, "project_type"))


# ------------------------------------------------------------------ incremental and streaming

INCREMENTAL_CUTOFF = "2023-01-01 00:00:00"


def incremental_reach_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country reach stored before the cut-off, refreshed with the rows since."""
    # Both steps use one age map, so their stored states have the same merged brackets.
    inputs = replace(_inputs(spark, base_dir), ageing=False)
    path = fresh_path(spark, "country-reach")
    state = StoredReachState(spark, f"{path}-state")
    for step, select in enumerate((S.rows_before, S.rows_since)):
        S.incremental_refresh(inputs, select(inputs.hub, INCREMENTAL_CUTOFF), state, step, path)
    return S.read_result(spark, path)


def reach_country_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country reach kept by a stream over the hub; returns the stored result."""
    return S.run_country_stream(spark, base_dir,
                                read_table(spark, base_dir, "agelist"),
                                read_table(spark, base_dir, "agemap"),
                                fresh_path(spark, "country-reach-stream"))


def reach_restatements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country reach as restated by every batch of deliveries."""
    return restate_reach(_inputs(spark, base_dir), read_table(spark, base_dir, "hub_deliveries"),
                         fresh_path(spark, "reach-restatements"))
