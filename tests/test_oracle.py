"""Jobs agree with their independent DuckDB statements, as multisets of rows.

The odd tables carry nulls, repeated rows, repeated keys, unknown labels and late
entries; the smallest scale covers the remaining jobs.
"""

import os

import duckdb
import pytest

from reachcast import jobs
from reachcast.oracle import ORACLE_SQL

ODD_JOBS = ["reach_project", "reach_program", "reach_zone", "reach_country", "meta_zone_streams",
            "reach_by_sector", "reach_multi_year", "reach_by_cause", "observed_or_household",
            "hub_ingest", "demographic_totals", "dedupe_submissions", "hub_quality_report",
            "conform_schema", "lookup_surrogate_ids", "meta_project", "meta_program",
            "meta_country", "meta_by_cause", "rank_in_project", "rank_indicators",
            "list_snapshots", "prune_archive", "view_project_indicator",
            "suggest_parent_links"]


def _duck(base):
    con = duckdb.connect()
    for f in os.listdir(base):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{base}/{f}')")
    return con


def _norm(rows):
    def value(v):
        if isinstance(v, float):
            return round(v, 6)
        if hasattr(v, "as_tuple"):
            return float(v)
        return v
    return sorted((tuple(value(v) for v in r) for r in rows), key=repr)


def _check(spark, base, name):
    expected = _duck(base).sql(ORACLE_SQL[name])
    got = getattr(jobs, name)(spark, base)
    assert got.columns == expected.columns
    assert _norm(got.collect()) == _norm(expected.fetchall())


@pytest.mark.parametrize("name", ODD_JOBS)
def test_odd_tables(spark, odd_dir, name):
    _check(spark, odd_dir, name)


@pytest.mark.parametrize("name", sorted(set(ORACLE_SQL) - set(ODD_JOBS)))
def test_smallest_scale(spark, sf001, name):
    _check(spark, sf001, name)
