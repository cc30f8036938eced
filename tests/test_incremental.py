"""Incremental and streaming country reach end equal to the batch computation."""

import os
import re
import tempfile
from dataclasses import replace

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from reachcast import jobs
from reachcast.operators.cascade import PROJECT_KEYS
from reachcast.plans import reach as R
from reachcast.sources.tables import read_table
from reachcast.streaming import reach_stream as S
from reachcast.streaming.reach_state import ReachState, StoredReachState


def _rows(df):
    return sorted(tuple(r) for r in df.select(*S.RESULT_COLUMNS).collect())


def test_incremental_refresh_equals_batch(spark, sf001):
    assert _rows(jobs.incremental_reach_refresh(spark, sf001)) == _rows(jobs.reach_country(spark, sf001))


def test_stream_restart_equals_batch(spark, sf001):
    table = pq.read_table(os.path.join(sf001, "hub_results.parquet")).sort_by("submitted_at")
    source = tempfile.mkdtemp(prefix="hub-landing-")
    work = tempfile.mkdtemp(prefix="stream-work-")
    n = table.num_rows
    parts = [table.slice(0, n // 3), table.slice(n // 3, n // 3), table.slice(2 * (n // 3))]
    agelist, agemap = read_table(spark, sf001, "agelist"), read_table(spark, sf001, "agemap")
    pq.write_table(parts[0], os.path.join(source, "hub_results_0.parquet"))
    pq.write_table(parts[1], os.path.join(source, "hub_results_1.parquet"))
    S.run_country_stream(spark, source, agelist, agemap, work, files_per_batch=1)
    # A stop here, then a new extract arrives and the stream restarts from its checkpoint.
    pq.write_table(parts[2], os.path.join(source, "hub_results_2.parquet"))
    result = S.run_country_stream(spark, source, agelist, agemap, work, files_per_batch=1)
    assert _rows(result) == _rows(jobs.reach_country(spark, sf001))


def test_refresh_reads_new_rows_only(spark, sf001):
    """The first rows are gone when later ones arrive: their stored state stands for them."""
    inputs, folder = R.ReachInputs.read(spark, sf001), tempfile.mkdtemp(prefix="state-")
    state, path = StoredReachState(spark, os.path.join(folder, "state")), os.path.join(folder, "result")
    odd = F.col("row_id") % 2 == 1
    for step, rows in enumerate((inputs.hub.where(odd), inputs.hub.where(~odd))):
        S.incremental_refresh(inputs, rows, state, step, path)
    assert _rows(S.read_result(spark, path)) == _rows(jobs.reach_country(spark, sf001))


def test_pairs_recompute_only_touched(spark, sf001):
    inputs = R.ReachInputs.read(spark, sf001)
    path = os.path.join(tempfile.mkdtemp(prefix="pairs-"), "result")
    full = R.reach_single_year(inputs).country_counts.select(*S.RESULT_COLUMNS)
    S.upsert_pairs(full, path)
    one = full.limit(1)
    S.upsert_pairs(one, path)
    assert _rows(S.read_result(spark, path)) == _rows(full)


def test_brackets_that_no_age_group_tells_apart_go_as_one(spark, odd_dir):
    inputs = R.ReachInputs.read(spark, odd_dir)
    merged = replace(inputs, ageing=False)
    assert len(merged.bracket_weights.brackets) < len(inputs.bracket_weights.brackets)
    for level in ("program_counts", "country_counts"):
        whole, few = (getattr(R.reach_single_year(i), level) for i in (inputs, merged))
        rows = sorted(map(repr, whole.collect()))
        assert rows and sorted(map(repr, few.select(*whole.columns).collect())) == rows


def test_stored_projects_are_not_grouped_again(spark, sf001):
    inputs = replace(R.ReachInputs.read(spark, sf001), ageing=False)
    state = StoredReachState(spark, os.path.join(tempfile.mkdtemp(prefix="state-"), "state"))
    run = state.write(ReachState.of_rows(inputs, inputs.hub), 0).run(inputs, stored=True)
    plan = run.project_cells._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Aggregate|Exchange", plan)
    assert run.project_cells.count() == run.project_cells.select("period", "country", *PROJECT_KEYS).distinct().count()
