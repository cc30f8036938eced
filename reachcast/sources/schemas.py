"""Declared schemas of the input tables and of the two published result tables."""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, B = T.StringType(), T.DoubleType(), T.LongType(), T.BooleanType()
TS = T.TimestampNTZType()
AMOUNT = T.DecimalType(38, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


HUB_RESULTS = _schema(
    ("row_id", L), ("period", S), ("year", S), ("country", S), ("ivs_program_code", S),
    ("project_code", S), ("funding", S), ("overlap", S), ("sector_for_reporting_in_fy23", S),
    ("external_programming_type", S), ("objective_level", S), ("ivs_objective_code", S),
    ("indicator_code", S), ("indicator_statement", S), ("unit_of_measure", S),
    ("unit_of_analysis", S), ("p_np", S), ("age_group", S), ("sex_disaggregation", S),
    ("numerator", D), ("denominator", D), ("equivalency", D), ("meta_link", S),
    ("meta_sector", S), ("meta_statement", S), ("level_of_change", S), ("multi_year", S),
    ("priority_link", S), ("rc_number", D), ("avg_hh_size", D), ("male_percentage", D),
    ("female_percentage", D), ("under_18_percentage", D), ("over_18_percentage", D),
    ("submitted_at", TS),
)

AGELIST = _schema(("bracket", S), ("start_bracket", D), ("length_bracket", D))
AGEMAP = _schema(("age_group", S), ("start_group", D), ("end_group", D))
CAUSES = _schema(("causeid", S), ("ivs_project_code", S), ("objectivecode", S),
                 ("fy23_data_status", S), ("descode", S))
DIM_PROJECT = _schema(("dim_project_id", L), ("ivs_project_code", S), ("project_type", L),
                      ("active_ind", S))
DIM_PROGRAM = _schema(("dim_program_id", L), ("ivs_program_code", S))
PROJECT_TYPE = _schema(("projecttype_id", L), ("projecttype_name", S))
INDICATOR_REGISTRY = _schema(("indicator_code", S), ("indicator_statement", S))
MANUAL_RESULTS = _schema(
    ("period", S), ("country", S), ("ivs_program_code", S), ("meta_link", S),
    ("meta_sector", S), ("meta_statement", S), ("p_np", S), ("boys", L), ("men", L),
    ("male", L), ("girls", L), ("women", L), ("female", L), ("total", D),
)

# The published aggregate result table; (name, type, max length, required).
AGG_RESULT_CONTRACT = [
    ("batch_id", L, None, True), ("result_type", S, 100, True), ("country_id", S, 200, False),
    ("country_name", S, 50, False), ("period", S, 20, True), ("sector", S, 100, False),
    ("program_id", L, None, False), ("ivs_program_code", S, 50, False),
    ("project_id", L, None, False), ("ivs_project_code", S, 50, False),
    ("programming_type", S, 100, False), ("data_request_id", S, 200, False),
    ("indicator_id", S, 200, False), ("ivs_indicator_code", S, 200, False),
    ("is_people", B, None, False), ("boys", L, None, True), ("men", L, None, True),
    ("girls", L, None, True), ("women", L, None, True), ("total", AMOUNT, None, False),
    ("insert_date", TS, None, True), ("update_date", TS, None, True),
]

# The published indicator result table; (name, type, max length, required).
INDICATOR_RESULT_CONTRACT = [
    ("batch_id", L, None, True), ("result_type", S, 100, True), ("country_id", S, 200, False),
    ("country_name", S, 50, False), ("period", S, 20, True), ("year", S, 10, True),
    ("sector", S, 100, False), ("program_id", L, None, False),
    ("ivs_program_code", S, 50, False), ("project_id", L, None, False),
    ("ivs_project_code", S, 50, False), ("programming_type", S, 100, False),
    ("objective_level", S, 50, False), ("ivs_objective_code", S, 50, False),
    ("indicator_id", S, 200, False), ("indicator_code", S, 50, False),
    ("age_group_id", L, None, False), ("age_group", S, 50, False),
    ("unit_of_measure", S, 50, False), ("unit_of_analysis", S, 50, False),
    ("is_people", B, None, False), ("sex_disaggregation", S, 50, False),
    ("meta_indicator_id", L, None, False), ("meta_indicator_code", S, 100, False),
    ("multi_year", S, 3, False), ("numerator", AMOUNT, None, False),
    ("denominator", AMOUNT, None, False), ("girls", L, None, False), ("boys", L, None, False),
    ("women", L, None, False), ("men", L, None, False), ("total", AMOUNT, None, False),
    ("insert_date", TS, None, True), ("update_date", TS, None, True),
]


def contract_schema(contract, with_archive_date: bool = False) -> T.StructType:
    fields = [T.StructField(name, dtype, True) for name, dtype, _, _ in contract]
    if with_archive_date:
        fields = [T.StructField("archive_date", TS, True)] + fields
    return T.StructType(fields)


AGG_RESULTS = contract_schema(AGG_RESULT_CONTRACT)
RESULT_ARCHIVE = contract_schema(AGG_RESULT_CONTRACT, with_archive_date=True)
INDICATOR_RESULTS = contract_schema(INDICATOR_RESULT_CONTRACT)

INDICATOR_ARCHIVE = contract_schema(INDICATOR_RESULT_CONTRACT, with_archive_date=True)

STAGED_RESULTS = _schema(
    ("unnamed_0", L), ("result_type", S), ("country_name", S), ("period", S), ("sector", S),
    ("ivs_program_code", S), ("ivs_project_code", S), ("programming_type", S),
    ("ivs_indicator_code", S), ("is_people", S), ("girls", L), ("boys", L), ("men", L),
    ("women", L), ("total", D), ("insert_date", TS), ("update_date", TS),
)

HUB_DELIVERIES = _schema(("row_id", L), ("batch_time", TS))

TABLE_SCHEMAS = {
    "hub_results": HUB_RESULTS,
    "agelist": AGELIST,
    "agemap": AGEMAP,
    "agemap_reach": AGEMAP,
    "causes": CAUSES,
    "dim_project": DIM_PROJECT,
    "dim_program": DIM_PROGRAM,
    "project_type": PROJECT_TYPE,
    "indicator_registry": INDICATOR_REGISTRY,
    "manual_results": MANUAL_RESULTS,
    "result_archive": RESULT_ARCHIVE,
    "indicator_archive": INDICATOR_ARCHIVE,
    "staged_results": STAGED_RESULTS,
    "hub_deliveries": HUB_DELIVERIES,
}
