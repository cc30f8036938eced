"""Building the two published tables: aggregate results and indicator results.

The aggregate table stacks every level of every run (reach per year mode and
disaggregation, parent indicators per year mode) plus externally computed manual rows;
each row is labelled with its result type and batch number, its codes are resolved to
surrogate ids, and its fields are cleaned to the table contract. The indicator table
holds each reported hub value with its own reached girls, boys, women and men, once
per year mode.
"""

from __future__ import annotations

import datetime as dt
import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachcast.functions.labels import (batch_id, coalesce_sector, normalize_period,
                                        parse_bool_text, people_flag, result_type_label)
from reachcast.functions.rounding import BUCKETS
from reachcast.operators.cascade import PROJECT_KEYS
from reachcast.operators.demographics import (HOUSEHOLD_FIELDS, MEASURES, cohort_shift, deal_out,
                                              fiscal_year, latest_household_rows, slim_rows,
                                              with_demographic_totals, with_measures)
from reachcast.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast
from reachcast.plans import meta as M
from reachcast.plans import reach as R
from reachcast.plans.archive import conform, restamped
from reachcast.plans.reach import COUNT_COLUMNS
from reachcast.session import fresh_path, materialize, release_cached, shuffles_removed
from reachcast.sources.hub import PEOPLE_LABELS
from reachcast.sources.schemas import AGG_RESULT_CONTRACT, INDICATOR_RESULT_CONTRACT

MANUAL_RESULT_TYPE = "single-year__Program_Meta_GHC"
# Reach runs of a full refresh: (disaggregation, year modes).
REACH_RUNS = (("sector", ("single", "multi")), ("programming_type", ("single", "multi")),
              ("causeid", ("single",)), ("", ("single", "multi")))
META_MODES = ("single", "multi")
# Disaggregation columns whose runs share one spread of the hub per year mode.
SHARED_DIMS = ("sector", "programming_type")


def union_results(*frames: DataFrame) -> DataFrame:
    """Stack results of different grains, filling columns a frame lacks with nulls."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def labelled(df: DataFrame, result_type: str) -> DataFrame:
    return df.withColumns({"result_type": F.lit(result_type),
                           "batch_id": batch_id(F.lit(result_type))})


def ingest_manual_results(manual: DataFrame) -> DataFrame:
    """Manual programme rows labelled for stacking with computed parent-indicator rows."""
    return (labelled(manual, MANUAL_RESULT_TYPE)
            .withColumn("is_people", people_flag(F.col("p_np"))))


def latest_ids(dim: DataFrame, code: str, dim_id: str, out_code: str, out_id: str) -> DataFrame:
    """One id per code: a code listed twice resolves to its largest id.

    Written before it is joined: only then does adaptive skew handling split a code, or a
    missing one, that very many rows have.
    """
    ids = (dim.filter(F.col(code).isNotNull())
           .groupBy(F.col(code).alias(out_code)).agg(F.max(dim_id).alias(out_id)))
    return materialize(ids, out_id.replace("_", "-"))


def lookup_surrogate_ids(df: DataFrame, dim_project: DataFrame, dim_program: DataFrame,
                         project_col: str = "project_code",
                         program_col: str = "ivs_program_code",
                         broadcast_rows: int | None = None) -> DataFrame:
    """Add ``project_id`` and ``program_id`` by code; no match gives null and rows
    never multiply, because each dimension is first reduced to one row per code.

    Ids of up to ``broadcast_rows`` codes are sent to every task, so wide rows stay where they
    are; by default Spark chooses how to join."""
    projects = latest_ids(dim_project, "ivs_project_code", "dim_project_id",
                          "__project_code", "project_id")
    programs = latest_ids(dim_program, "ivs_program_code", "dim_program_id",
                          "__program_code", "program_id")
    if broadcast_rows is not None:
        projects, programs = (bounded_broadcast(ids, broadcast_rows) for ids in (projects, programs))
    out = df.join(projects, F.col(project_col) == F.col("__project_code"), "left").drop("__project_code")
    return out.join(programs, F.col(program_col) == F.col("__program_code"), "left").drop("__program_code")


def clean_result_fields(df: DataFrame) -> DataFrame:
    """Multi-year periods become FY_ALL, the people flag becomes boolean, and the
    sector falls back to the parent sector."""
    out = df.withColumn("period", normalize_period(F.col("period")))
    if "p_np" in df.columns:
        out = out.withColumn("is_people", people_flag(F.col("p_np")))
    if "meta_sector" in df.columns:
        sector = F.col("sector") if "sector" in df.columns else F.lit(None).cast("string")
        out = out.withColumn("sector", coalesce_sector(sector, F.col("meta_sector")))
    return out


def summarise_hub(hub: DataFrame) -> DataFrame:
    """Hub rows that no run of a refresh tells apart, combined into one row each.

    The result serves as the hub of reach and parent-indicator runs: it has the hub's columns
    that they read, the people and things of the combined rows (``MEASURES``), their household
    figures, and the ``row_id`` of the latest of them. Parent attributes are kept for
    the parent indicators that runs report. Invalid rows stay apart, with a ``numerator`` of
    null: a programme's household figures may come from them. Unknown age groups are left
    for each run to find by its own age map.
    """
    linked = F.coalesce(F.col("meta_link").isin(*[c for codes in M.TRAINING_GROUPS.values()
                                                  for c in codes]), F.lit(False))
    parent = ["meta_link", "meta_sector", "meta_statement", "level_of_change", "multi_year"]
    valid = F.coalesce((F.col("numerator") >= 0) & F.col("equivalency").isNotNull()
                       & F.col("p_np").isin(*PEOPLE_LABELS), F.lit(False))
    keys = ["period", "country", *SHARED_DIMS, *PROJECT_KEYS, "ivs_objective_code", "p_np",
            *parent, "age_group", "sex_disaggregation", "valid"]
    # A programme's rows mostly agree on these, so they hardly ever keep rows apart.
    keys += [c for c in HOUSEHOLD_FIELDS if c not in keys]
    rules = {"people_sum": F.sum, "things_sum": F.sum, "people_min": F.min}
    rows = with_measures(hub.withColumns({"valid": valid, **{
        c: F.when(linked, F.col(c)) for c in parent}}))
    combined = rows.groupBy(*keys).agg(
        F.max("row_id").alias("row_id"), *[rules.get(m, F.max)(m).alias(m) for m in MEASURES])
    return (combined.withColumns({"numerator": F.when(F.col("valid"), F.col("things_sum")),
                                  "equivalency": F.lit(1.0)}).drop("valid"))


def _reach_levels(run: R.ReachRun, mode: str, dim: str) -> list[DataFrame]:
    out = []
    for level, frame in (("Project", run.project_counts), ("Program", run.program_counts),
                         ("Country", run.country_counts)):
        out.append(labelled(frame, result_type_label(mode, level, "Reach", dim)))
    return out


def shared_reach_extremes(inputs: R.ReachInputs) -> DataFrame:
    """Spread of the hub for both year modes (``mode``) at the finest grain any run groups by
    (period, country, every disaggregation column, project), written once to the shared
    folder; each run rolls its mode up to its own keys. Rows are dealt out by project
    before they enter a mode, so they travel once."""
    valid = inputs.flagged().filter(F.col("invalid_reason").isNull())
    project = ["country", *SHARED_DIMS, *PROJECT_KEYS]
    dealt = deal_out(slim_rows(valid, ["period", *project]), project)
    return materialize(R.spread_extremes(in_year_modes(dealt), ["mode", "period", "country", *SHARED_DIMS],
                                         inputs.bracket_weights, dealt=True), "shared-extremes")


def shared_household_rows(inputs: R.ReachInputs) -> DataFrame:
    """Latest household rows of every (period, country, disaggregation columns,
    programme), from all hub rows, written once to the shared folder; runs of either
    year mode roll them up to their own programme keys."""
    keys = ["period", "country", *SHARED_DIMS, "ivs_program_code"]
    cols = list(dict.fromkeys(keys + R.HOUSEHOLD_INPUT_COLUMNS))
    return materialize(latest_household_rows(inputs.flagged().select(*cols), keys),
                       "latest-household-rows")


def household_for_mode(latest: DataFrame, mode: str) -> DataFrame:
    """``latest`` as the runs of ``mode`` see it: multi-year runs keep the periods of
    their range, relabelled to the range."""
    if mode != "multi":
        return latest
    return cohort_shift(latest).drop("shift", "original_period")


def reach_run_steps(inputs: R.ReachInputs) -> list[Callable[[], tuple[list[DataFrame], list]]]:
    """One step per reach run of a full refresh; a step returns the run's project,
    programme and country levels and the objects holding its cached intermediates.

    Runs without causes share one spread of the hub and one table of latest household rows; the returned steps compute each once, on first use.
    """
    shared: dict[str, DataFrame] = {}
    lock = threading.Lock()

    def extremes(mode: str) -> DataFrame:
        with lock:
            if "extremes" not in shared:
                shared["extremes"] = shared_reach_extremes(inputs)
            return shared["extremes"].where(F.col("mode") == mode).drop("mode")

    def household(mode: str) -> DataFrame:
        with lock:
            if "household" not in shared:
                shared["household"] = shared_household_rows(inputs)
            return household_for_mode(shared["household"], mode)

    def step(dim: str, mode: str):
        def run_step():
            if dim not in SHARED_DIMS + ("",):
                run = R.reach_by_cause(inputs)
            elif mode == "single":
                run = R.reach_single_year(inputs, dims=(dim,) if dim else (),
                                          shared_extremes=extremes(mode),
                                          shared_household=household(mode))
            else:
                run = R.reach_multi_year(inputs, dims=(dim,) if dim else (),
                                         shared_extremes=extremes(mode),
                                         shared_household=household(mode))
            return _reach_levels(run, mode, dim), [run]
        return run_step

    return [step(dim, mode) for dim, modes in REACH_RUNS for mode in modes]


def meta_run_steps(inputs: R.ReachInputs) -> list[Callable[[], tuple[list[DataFrame], list]]]:
    """Project, programme and country parent-indicator results per year mode. The runs share the
    rows they report, which the first of them reads from the hub."""
    shared: dict[str, DataFrame] = {}
    lock = threading.Lock()

    def reported() -> DataFrame:
        with lock:
            if "rows" not in shared:
                shared["rows"] = M.reported_rows(inputs.hub)
            return shared["rows"]

    def step(mode: str):
        def run_step():
            if mode == "single":
                run = M.meta_single_year(inputs, hub=reported())
                holders = [run]
            else:
                run, stage = M.meta_multi_year(inputs, hub=reported())
                holders = [run, stage]
            frames = [labelled(frame, f"{mode}-year_{level}_Meta")
                      for level, frame in (("Project", run.project_counts),
                                           ("Program", run.program_counts),
                                           ("Country", run.country_counts))]
            return frames, holders
        return run_step

    return [step(mode) for mode in META_MODES]


def _stackable(frame: DataFrame) -> DataFrame:
    # One numeric type per measure, so runs of every grain stack into one table.
    casts = {c: F.col(c).cast("long") for c in COUNT_COLUMNS if c != "total" and c in frame.columns}
    casts["total"] = F.col("total").cast("double")
    return frame.withColumns(casts)


def stage_results(inputs: R.ReachInputs, manual: DataFrame, path: str,
                  parallel_runs: int | None = None,
                  reach_agemap: DataFrame | None = None) -> DataFrame:
    """Run every reach and parent-indicator run of a full refresh and stack all their
    levels, with the manual rows, into one table below ``path``.

    Every row carries the number of its run, ``run_no``: reach runs in the order of
    ``REACH_RUNS``, then the parent-indicator runs, then the manual rows. Reach runs take
    ``reach_agemap``, when given, as their age map. Nearly every reported value differs from
    all others, so runs read the columns they need from the hub itself, not from a summary.

    Each run is its own Spark job writing its levels to its own folder below ``path``,
    and its cached intermediates are released when it is done, so plans stay the size
    of one cascade and a failure loses at most one run's work. Up to ``parallel_runs``
    runs (by default one per core of the cluster, so every run when the cluster is
    large) are submitted at once: the stages of one cascade are small and few-tasked
    after the spread, and concurrent runs keep the executors busy. Levels of different
    grains have different columns; reading the folders back with merged schemas fills
    the columns a level lacks with nulls.
    """
    spark = inputs.hub.sparkSession
    meta_inputs = inputs
    inputs = replace(inputs, agemap=inputs.agemap if reach_agemap is None else reach_agemap)
    # Resolve the shared lookups once, before threads read them.
    _ = inputs.bracket_weights, meta_inputs.bracket_weights
    base = path.rstrip("/")

    def write_manual():
        return [ingest_manual_results(manual)], []

    steps = reach_run_steps(inputs) + meta_run_steps(meta_inputs) + [write_manual]
    paths = [f"{base}/run-{i:02d}" for i in range(len(steps))]
    if parallel_runs is None:
        parallel_runs = spark.sparkContext.defaultParallelism

    def execute(i: int) -> None:
        frames, holders = steps[i]()
        (_stackable(union_results(*frames)).withColumn("run_no", F.lit(i + 1))
         .write.mode("errorifexists").parquet(paths[i]))
        for holder in holders:
            release_cached(holder)

    workers = max(1, min(parallel_runs, len(steps)))
    with shuffles_removed(spark), ThreadPoolExecutor(max_workers=workers) as pool:
        for done in [pool.submit(execute, i) for i in range(len(steps))]:
            done.result()
    return spark.read.option("mergeSchema", "true").parquet(*paths)


def to_agg_results(stacked: DataFrame, dim_project: DataFrame, dim_program: DataFrame,
                   now: dt.datetime) -> DataFrame:
    """Clean, resolve ids and conform stacked results to the aggregate table, after
    ``run_no``. Rows of projects don't show their programme."""
    cols = set(stacked.columns)

    def col(name):
        return F.col(name) if name in cols else F.lit(None).cast("string")

    rows = clean_result_fields(stacked).select(
        "run_no", "batch_id", "result_type", col("country").alias("country_name"), "period",
        col("sector").alias("sector"),
        F.when(~F.col("result_type").contains("_Project_"), col("ivs_program_code"))
        .alias("ivs_program_code"),
        col("project_code").alias("ivs_project_code"),
        col("programming_type").alias("programming_type"),
        col("causeid").alias("data_request_id"),
        col("meta_link").alias("ivs_indicator_code"), col("is_people").alias("is_people"),
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in BUCKETS],
        F.col("total").cast("decimal(38,2)").alias("total"))
    rows = lookup_surrogate_ids(rows, dim_project, dim_program, project_col="ivs_project_code",
                                broadcast_rows=DEFAULT_BROADCAST_ROWS)
    numbered = [("run_no", "int", None, True), *AGG_RESULT_CONTRACT]
    return restamped(conform(rows, numbered), now)


def agg_results(inputs: R.ReachInputs, manual: DataFrame, dim_project: DataFrame,
                dim_program: DataFrame, now: dt.datetime, stage_path: str | None = None,
                reach_agemap: DataFrame | None = None) -> DataFrame:
    """The aggregate result table of a full refresh, built from the stacked runs
    staged under ``stage_path`` (a fresh folder below the shared folder by default).
    ``run_no`` tells the run of each row (see ``stage_results``)."""
    path = stage_path or fresh_path(inputs.hub.sparkSession, "agg-results-stage")
    stacked = stage_results(inputs, manual, path, reach_agemap=reach_agemap)
    return to_agg_results(stacked, dim_project, dim_program, now)


def in_year_modes(rows: DataFrame, from_year: int = 16, to_year: int = 23) -> DataFrame:
    """Each row once as reported (``mode`` 'single', shift 0) and, when its fiscal year lies in
    ``from_year``..``to_year``, once more aged forward to ``to_year`` under the range label
    ('multi'); one pass over ``rows``."""
    year = fiscal_year(F.col("period"))

    def mode(name: str, period: Column, shift: Column) -> Column:
        return F.struct(F.lit(name).alias("mode"), period.alias("period"),
                        shift.cast("int").alias("shift"))

    single = mode("single", F.col("period"), F.lit(0))
    multi = F.when(year.between(from_year, to_year),
                   mode("multi", F.lit(f"FY{from_year}_{to_year}"), F.lit(to_year) - year))
    others = [c for c in rows.columns if c not in ("period", "shift")]
    return (rows.withColumn("__mode", F.explode(F.array_compact(F.array(single, multi))))
            .select(*others, "__mode.*"))


def rows_in_both_modes(rows: DataFrame, level: str, from_year: int = 16,
                       to_year: int = 23) -> DataFrame:
    """``in_year_modes`` with each row labelled with its result type and batch number."""
    single, multi = (F.lit(result_type_label(name, level, "Reach")) for name in ("single", "multi"))
    is_single = F.col("mode") == "single"
    return (in_year_modes(rows, from_year, to_year)
            .withColumns({"result_type": F.when(is_single, single).otherwise(multi),
                          "batch_id": F.when(is_single, batch_id(single)).otherwise(batch_id(multi))})
            .drop("mode"))


def indicator_results(inputs: R.ReachInputs, dim_project: DataFrame, dim_program: DataFrame,
                      now: dt.datetime) -> DataFrame:
    """The indicator result table: every valid hub row once per year mode, from one
    scan of the hub (the per-row counts need only a broadcast lookup)."""
    rows = inputs.flagged().filter(F.col("invalid_reason").isNull()).drop("invalid_reason")
    # Ids are added before rows come once per year mode.
    rows = lookup_surrogate_ids(rows, dim_project, dim_program, broadcast_rows=DEFAULT_BROADCAST_ROWS)
    both = rows_in_both_modes(rows, "indicator_Project")
    # A reported value keeps its own sector, even a missing one.
    stacked = clean_result_fields(
        with_demographic_totals(both, inputs.class_shares).drop("meta_sector"))
    out = stacked.select(
        "batch_id", "result_type", F.col("country").alias("country_name"), "period", "year",
        "sector", "program_id", "ivs_program_code", "project_id",
        F.col("project_code").alias("ivs_project_code"), "programming_type",
        "objective_level", "ivs_objective_code", "indicator_code", "age_group",
        "unit_of_measure", "unit_of_analysis", "is_people", "sex_disaggregation",
        F.col("meta_link").alias("meta_indicator_code"), "multi_year",
        F.col("numerator").cast("decimal(38,2)").alias("numerator"),
        F.col("denominator").cast("decimal(38,2)").alias("denominator"),
        "girls", "boys", "women", "men", F.col("total").cast("decimal(38,2)").alias("total"))
    return restamped(conform(out, INDICATOR_RESULT_CONTRACT), now)


def reload_staged(staged: DataFrame, now: dt.datetime) -> DataFrame:
    """Staged aggregate rows ready to publish again: the export index dropped, the
    people flag parsed ('True'/'False' exactly), batch ids derived from the result
    type, the total rounded to cents and both audit dates set to ``now``."""
    rows = (staged.drop("unnamed_0")
            .withColumns({"is_people": parse_bool_text(F.col("is_people")),
                          "batch_id": batch_id(F.col("result_type")),
                          "total": F.round(F.col("total"), 2).cast("decimal(38,2)")}))
    return restamped(rows, now)


def reload_staged_indicators(staged: DataFrame, now: dt.datetime) -> DataFrame:
    """Staged indicator rows ready to publish again: as ``reload_staged``, with missing
    counts set to zero and amounts rounded to cents. A missing total stays missing."""
    counts = {c: F.coalesce(F.col(c), F.lit(0)) for c in BUCKETS}
    amounts = {c: F.round(F.col(c), 2) for c in ("numerator", "denominator", "total")}
    rows = staged.withColumns({"is_people": parse_bool_text(F.col("is_people")),
                               "batch_id": batch_id(F.col("result_type")), **counts, **amounts})
    return restamped(conform(rows, INDICATOR_RESULT_CONTRACT), now)


def staged_violations(staged: DataFrame) -> DataFrame:
    """Rule breaks of staged rows, one row per (export index, rule, column)."""
    limits = {name: max_len for name, _t, max_len, _r in AGG_RESULT_CONTRACT if max_len}
    null_str = F.lit(None).cast("string")
    checks = [
        F.when(F.col("result_type").isNull(), F.struct(F.lit("null_result_type").alias("rule"),
                                                       null_str.alias("column_name"))),
        F.when(F.col("period").isNull(), F.struct(F.lit("null_period").alias("rule"),
                                                  null_str.alias("column_name"))),
        F.when(F.col("girls").isNull() | F.col("boys").isNull() | F.col("women").isNull()
               | F.col("men").isNull(),
               F.struct(F.lit("null_count").alias("rule"), null_str.alias("column_name"))),
        F.when(F.col("is_people").isNotNull() & ~F.col("is_people").isin("True", "False"),
               F.struct(F.lit("bad_is_people").alias("rule"), null_str.alias("column_name"))),
    ]
    for name in staged.columns:
        if name in limits:
            checks.append(F.when(F.length(F.col(name)) > limits[name],
                                 F.struct(F.lit("too_long").alias("rule"),
                                          F.lit(name).alias("column_name"))))
    return (staged.select("unnamed_0", F.explode(F.array_compact(F.array(*checks))).alias("v"))
            .select("unnamed_0", "v.rule", "v.column_name"))
