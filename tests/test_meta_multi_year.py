"""Parent-indicator results over a range of years, worked out by hand.

One grant project in one zone, so project, zone and country agree. Every row is a
female 5-year-old count of the relabelled training parent code; the indicator's own
rule decides whether two values of the same cohort combine by maximum or by sum.
"""

from reachcast.plans import meta as M
from reachcast.plans import reach as R
from tests.builders import age_tables, hub_frame

BASE = {"funding": "GNT", "overlap": "Z1", "meta_link": "IVS-GIC-062",
        "age_group": "age5", "sex_disaggregation": "Female"}


def _rows():
    rows = []
    for rule in ("Max", "Sum"):
        for value in (60.0, 80.0):
            rows.append(dict(BASE, multi_year=rule, numerator=value, period="FY23"))
        for value in (3.5, 2.0):
            rows.append(dict(BASE, multi_year=rule, numerator=value, period="FY22",
                             p_np="non-people", age_group="Non-people"))
    # Outside the range, and a rule that is neither Max nor Sum: both left out.
    rows.append(dict(BASE, multi_year="Max", numerator=500.0, period="FY15"))
    rows.append(dict(BASE, multi_year="Avg", numerator=500.0, period="FY23"))
    return rows


def test_rules_combine_people_and_things(spark, sf001):
    agelist, agemap = age_tables(spark, sf001)
    inputs = R.ReachInputs(hub=hub_frame(spark, _rows()), agelist=agelist, agemap=agemap)
    run, _stage = M.meta_multi_year(inputs)
    projects = {(r["multi_year"], r["p_np"]): (r["period"], r["meta_link"], r["girls"], r["total"])
                for r in run.project_counts.collect()}
    assert projects == {
        ("Max", "people"): ("FY16_23", "Training", 80, 80),
        ("Sum", "people"): ("FY16_23", "Training", 140, 140),
        ("Max", "non-people"): ("FY16_23", "Training", 0, 3),
        ("Sum", "non-people"): ("FY16_23", "Training", 0, 5),
    }
    countries = {(r["multi_year"], r["p_np"]): r["total"] for r in run.country_counts.collect()}
    assert countries == {("Max", "people"): 80, ("Sum", "people"): 140,
                         ("Max", "non-people"): 3, ("Sum", "non-people"): 5}
