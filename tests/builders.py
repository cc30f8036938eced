"""Small hub tables built inside tests (all values are invented for the tests)."""

from pyspark.sql import types as T

from reachcast.sources.hub import normalize_hub
from reachcast.sources.schemas import HUB_RESULTS

HUB_COLUMNS = [f.name for f in HUB_RESULTS.fields]

DEFAULTS = {
    "period": "FY23", "year": "Y1", "country": "Aland", "ivs_program_code": "PGM-A",
    "project_code": "P1", "funding": "SPN", "overlap": "Z1",
    "sector_for_reporting_in_fy23": "S1", "external_programming_type": "Development",
    "objective_level": "Output", "ivs_objective_code": "OBJ-1", "indicator_code": "IND-1",
    "indicator_statement": "Indicator 1", "unit_of_measure": "Number",
    "unit_of_analysis": "Person", "p_np": "people", "age_group": "age5",
    "sex_disaggregation": "Female", "numerator": 10.0, "denominator": None,
    "equivalency": 1.0, "meta_link": "IVS-GIC-062", "meta_sector": "MS",
    "meta_statement": "Parent", "level_of_change": "4.a. Direct Provision",
    "multi_year": "Max", "priority_link": "PRI-1", "rc_number": 0.0, "avg_hh_size": 4.0,
    "male_percentage": 0.5, "female_percentage": 0.5, "under_18_percentage": 0.5,
    "over_18_percentage": 0.5, "submitted_at": None,
}


def hub_frame(spark, rows):
    """A normalised hub from dicts; missing fields take DEFAULTS, row_id counts up."""
    data = []
    for i, row in enumerate(rows, start=1):
        full = dict(DEFAULTS)
        full["row_id"] = i
        full.update(row)
        data.append(tuple(full[c] for c in HUB_COLUMNS))
    return normalize_hub(spark.createDataFrame(data, HUB_RESULTS))


def age_tables(spark, base_dir):
    from reachcast.sources.tables import read_table
    return read_table(spark, base_dir, "agelist"), read_table(spark, base_dir, "agemap")
