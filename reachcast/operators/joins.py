"""Join helpers: size-checked broadcasts and joins on keys that may hold nulls."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup tables broadcast to every task must stay well below executor memory.
DEFAULT_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                      row_bound: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only when it is known to be small.

    ``row_bound`` is a proven upper bound on its rows (for example a product of lookup
    table sizes); without one the rows are counted. Above ``max_rows`` the plain
    DataFrame is returned and Spark plans a shuffle join (adaptive execution may still
    broadcast it once it sees the runtime size).
    """
    if row_bound is None:
        row_bound = df.limit(max_rows + 1).count()
    if row_bound <= max_rows:
        return F.broadcast(df)
    return df


def join_on_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where null equals null, keeping one copy of each key column.

    Grouping keys such as a sector may be null, and a group with a null key is still
    a group; an ordinary equality would lose it.
    """
    if not keys:
        raise ValueError("join_on_keys needs at least one key")
    renamed = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b,
                  [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys])
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    if how in ("inner", "left", "left_outer", "leftouter"):
        return joined.drop(*[f"__r_{k}" for k in keys])
    # right / full joins: take whichever side holds the key
    for k in keys:
        joined = joined.withColumn(k, F.coalesce(F.col(k), F.col(f"__r_{k}")))
    return joined.drop(*[f"__r_{k}" for k in keys])


def any_null(keys: list[str]):
    """True when any of ``keys`` is null."""
    if not keys:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
