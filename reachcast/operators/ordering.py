"""Presentation order of result tables.

Reach reports list rows by their keys ascending with missing keys first; parent-indicator
reports put missing keys last. A global sort range-partitions the rows, so it is applied
only to small, final levels (countries and years), never to intermediate ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sort_report(df: DataFrame, keys: list[str], nulls_first: bool = True) -> DataFrame:
    """``df`` ordered by ``keys`` ascending, missing values first or last."""
    order = [F.col(k).asc_nulls_first() if nulls_first else F.col(k).asc_nulls_last()
             for k in keys]
    return df.orderBy(*order)
