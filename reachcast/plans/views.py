"""Reporting views over the published tables and the dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VIEW_COLUMNS = ["period", "country_name", "{id}", "{code}", "girls", "boys", "women", "men",
                "total", "insert_date", "update_date"]
# Batch-number ranges of the single-year result types shown by each view.
PROJECT_REACH_BATCHES = (111000, 111100)
PROGRAM_REACH_BATCHES = (112000, 112100)
PROGRAM_META_BATCHES = (122000, 122100)


def _batch_view(results: DataFrame, batches: tuple[int, int], id_col: str, code_col: str) -> DataFrame:
    lo, hi = batches
    cols = [c.format(id=id_col, code=code_col) for c in VIEW_COLUMNS]
    return results.filter((F.col("batch_id") >= lo) & (F.col("batch_id") < hi)).select(*cols)


def view_project_reach(results: DataFrame) -> DataFrame:
    """Published single-year project reach."""
    return _batch_view(results, PROJECT_REACH_BATCHES, "project_id", "ivs_project_code")


def view_program_reach(results: DataFrame) -> DataFrame:
    """Published single-year programme reach."""
    return _batch_view(results, PROGRAM_REACH_BATCHES, "program_id", "ivs_program_code")


def view_program_meta(results: DataFrame) -> DataFrame:
    """Published single-year programme parent-indicator results, manual rows included."""
    return _batch_view(results, PROGRAM_META_BATCHES, "program_id", "ivs_program_code")


def view_project_indicator(indicator_rows: DataFrame, registry: DataFrame,
                           code_col: str = "indicator_code") -> DataFrame:
    """Indicator rows with the registry's official statement (rows whose code is not
    registered are left out). Spark chooses the join by the registry's size in bytes, since
    statements can be long."""
    reg = registry.select(F.col("indicator_code").alias(code_col),
                          F.col("indicator_statement").alias("registry_statement"))
    return indicator_rows.join(reg, on=code_col, how="inner")


def view_active_projects(dim_project: DataFrame, project_type: DataFrame) -> DataFrame:
    """Active projects with their type name, ordered by project id."""
    joined = dim_project.join(project_type,
                              dim_project["project_type"] == project_type["projecttype_id"])
    return (joined.filter(F.col("active_ind") == "Y")
            .select("dim_project_id", "ivs_project_code", "project_type", "active_ind",
                    "projecttype_id", "projecttype_name")
            .orderBy("dim_project_id"))
