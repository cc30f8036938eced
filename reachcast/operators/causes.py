"""Matching hub rows to causes (packages of projects or objectives)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AVAILABLE = "Available"
ALL_OBJECTIVES = "All"


def available_causes(causes: DataFrame, distinct_causes: bool = False) -> DataFrame:
    """Cause rows whose data is available and that name a project.

    With ``distinct_causes`` the description code is ignored and repeated rows
    collapse to one.
    """
    rows = causes.filter((F.col("fy23_data_status") == AVAILABLE)
                         & F.col("ivs_project_code").isNotNull())
    if distinct_causes:
        rows = rows.drop("descode").distinct()
    return rows


def attach_causes(hub: DataFrame, causes: DataFrame, period: str | None = "FY23",
                  distinct_causes: bool = False, null_objective_is_all: bool = False) -> DataFrame:
    """Hub rows (of ``period``, if given) paired with each matching cause row.

    A cause matches a row of its project when it covers all objectives or names the
    row's objective. A missing objective matches nothing, or everything with
    ``null_objective_is_all``. Every match is one output row.

    The join is an equi-join on the project code with the objective test as a
    residual condition; adaptive execution broadcasts a small cause table and splits
    a project that holds many rows.
    """
    rows = hub if period is None else hub.filter(F.col("period") == period)
    if null_objective_is_all:  # before repeats are dropped, so such a cause matches once
        causes = causes.fillna({"objectivecode": ALL_OBJECTIVES})
    cause_rows = available_causes(causes, distinct_causes).select(
        "causeid", F.col("ivs_project_code").alias("__cause_project"), "objectivecode",
        *(["descode"] if not distinct_causes else []))
    objective = F.col("objectivecode")
    matches = (objective == ALL_OBJECTIVES) | (objective == F.col("ivs_objective_code"))
    cond = (F.col("project_code") == F.col("__cause_project")) & matches
    return rows.join(cause_rows, cond, "inner").drop("__cause_project")
