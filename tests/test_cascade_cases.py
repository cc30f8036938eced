"""Whole-cascade cases worked out by hand: one country and year, every row a female
5-year-old count, so each project has one non-zero cell."""

import pytest

from reachcast.plans import reach as R
from tests.builders import age_tables, hub_frame

BASE_PROJECTS = [
    # project, programme, funding, overlap, numerators
    ("P1", "A", "SPN", "Z1", [100, 80]),
    ("P2", "A", "SPN", "Z1", [120]),
    ("P3", "B", "SPN", "Z1", [50]),
    ("P4", "C", "PNS", "Z1", [90]),
    ("P5", "C", "PNS", "Z1", [95]),
    ("P6", "D", "GNT", "Z1", [150]),
    ("P7", "D", "GNT", "Z2", [40]),
    ("P8", "E", "OTH", "No Overlap", [30]),
    ("P9", "F", "GIK", "Z1", [200]),
    ("P10", "G", "WFP", "Z1", [10, 15]),
]


def cascade_rows(changes=None, rc_for=None):
    changes = changes or {}
    rows = []
    for project, program, funding, overlap, values in BASE_PROJECTS:
        spec = {"project_code": project, "ivs_program_code": program, "funding": funding,
                "overlap": overlap}
        spec.update(changes.get(project, {}))
        for v in values:
            row = dict(spec, numerator=float(spec.get("numerator", v)))
            if rc_for and row["ivs_program_code"] == rc_for[0]:
                row["rc_number"] = rc_for[1]
            rows.append(row)
    return rows


def run_for(spark, sf001, rows, **kw):
    agelist, agemap = age_tables(spark, sf001)
    inputs = R.ReachInputs(hub=hub_frame(spark, rows), agelist=agelist, agemap=agemap)
    return R.reach_single_year(inputs, **kw)


def country_total(spark, sf001, rows, **kw):
    out = run_for(spark, sf001, rows, **kw).country_counts.collect()
    assert len(out) == 1
    return out[0]["total"]


def test_base_case_levels(spark, sf001):
    run = run_for(spark, sf001, cascade_rows())
    projects = {r["project_code"]: r["total"] for r in run.project_counts.collect()}
    assert projects == {"P1": 100, "P2": 120, "P3": 50, "P4": 90, "P5": 95, "P6": 150,
                        "P7": 40, "P8": 30, "P9": 200, "P10": 25}
    programs = {(r["ivs_program_code"], r["funding"]): r["total"]
                for r in run.program_counts.collect()}
    assert programs == {("A", "SPN"): 120, ("B", "SPN"): 50, ("C", "PNS"): 185,
                        ("D", "GNT"): 190, ("E", "OTH"): 30, ("F", "GIK"): 200,
                        ("G", "WFP"): 25}
    zones = {r["overlap"]: r["total"] for r in run.zone_counts.collect()}
    assert zones == {"Z1": 185, "Z2": 40}
    assert run.country_counts.collect()[0]["total"] == 280


@pytest.mark.parametrize("changes, expected", [
    ({"P9": {"numerator": 300.0}}, 325),
    ({"P7": {"overlap": "No Overlap"}}, 320),
    ({"P10": {"overlap": "No Overlap"}}, 305),
    ({"P8": {"overlap": "Z1"}}, 250),
    ({"P7": {"overlap": None}}, 240),
    ({"P6": {"ivs_program_code": "A"}}, 295),
])
def test_single_changes(spark, sf001, changes, expected):
    assert country_total(spark, sf001, cascade_rows(changes)) == expected


def test_household_estimate_replaces_short_adults(spark, sf001):
    run = run_for(spark, sf001, cascade_rows(rc_for=("A", 100.0)))
    spn = {r["ivs_program_code"]: r for r in run.spn_counts.collect()}
    a = spn["A"]
    assert (a["girls"], a["boys"], a["women"], a["men"]) == (120, 0, 100, 100)
    assert run.country_counts.collect()[0]["total"] == 480


def test_count_once_does_not_double_no_overlap(spark, sf001):
    rows = cascade_rows({"P7": {"overlap": "No Overlap"}})
    assert country_total(spark, sf001, rows, count_once=True) == 280


def test_repeated_rows_leave_max_projects_unchanged(spark, sf001):
    rows = cascade_rows()
    doubled = rows + [r for r in rows if r["funding"] != "WFP"]
    assert country_total(spark, sf001, doubled) == 280
