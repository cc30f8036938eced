"""Turning fractional people into whole counts.

Floating-point sums can land a hair either side of a boundary depending on the order
of addition, which differs between partitions. Every value is therefore rounded to six
decimals before any floor, ceiling, half-to-even rounding or threshold test.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STABLE_DECIMALS = 6
# A fractional part below this rounds the target down instead of up.
TARGET_TOLERANCE = 0.0001

BUCKETS = ("girls", "boys", "women", "men")


def stable(c: Column) -> Column:
    """Value rounded to six decimals, with null as 0."""
    return F.round(F.coalesce(c, F.lit(0.0)), STABLE_DECIMALS)


def _target_of_stable(t: Column) -> Column:
    """Whole number of people for an unrounded total: at least 1, rounded up unless the
    fraction is within the tolerance."""
    return (F.when(t < 1, F.lit(1.0))
            .when(t - F.floor(t) < TARGET_TOLERANCE, F.floor(t).cast("double"))
            .otherwise(F.ceil(t).cast("double")))


def with_reconciled_counts(df: DataFrame, girls: Column, boys: Column, women: Column,
                          men: Column, floor_only: bool = False) -> DataFrame:
    """``df`` with whole girls, boys, women, men, male, female and total added.

    The four unrounded buckets are rounded so that they add up to the rounded-up total:
    each is rounded half to even, and the whole difference goes to the first bucket (girls,
    boys, women, men) whose value is not zero. If all four are zero they stay zero. A small
    bucket can become negative. With ``floor_only`` each bucket is floored on its own.

    Every rounded value feeds several counts, partly inside conditional branches where
    Spark does not share common subexpressions; each intermediate is therefore its own
    column, so every value is rounded once per row.
    """
    raw = ["__raw_" + name for name in BUCKETS]
    out = df.withColumns({name: stable(c) for name, c in zip(raw, (girls, boys, women, men))})
    if floor_only:
        buckets = {name: F.floor(F.col(r)).cast("long") for name, r in zip(BUCKETS, raw)}
        out = out.withColumns(buckets)
    else:
        rounded = ["__rounded_" + name for name in BUCKETS]
        out = out.withColumns({
            **{r: F.bround(F.col(v), 0) for r, v in zip(rounded, raw)},
            "__total": F.round(F.col(raw[0]) + F.col(raw[1]) + F.col(raw[2]) + F.col(raw[3]),
                               STABLE_DECIMALS),
        })
        out = out.withColumn("__target", _target_of_stable(F.col("__total")))
        out = out.withColumn("__diff", F.col("__target") - (F.col(rounded[0]) + F.col(rounded[1])
                                                            + F.col(rounded[2]) + F.col(rounded[3])))
        buckets = {}
        earlier_zero = F.lit(True)
        for name, value, r in zip(BUCKETS, raw, rounded):
            takes_rest = earlier_zero & (F.col(value) != 0)
            buckets[name] = (F.col(r) + F.when(takes_rest, F.col("__diff")).otherwise(F.lit(0.0))).cast("long")
            earlier_zero = earlier_zero & (F.col(value) == 0)
        out = out.withColumns(buckets).drop(*rounded, "__total", "__target", "__diff")
    sums = with_sums({name: F.col(name) for name in BUCKETS})
    return out.withColumns({k: v for k, v in sums.items() if k not in BUCKETS}).drop(*raw)


def with_sums(buckets: dict[str, Column]) -> dict[str, Column]:
    """Add male, female and total to four bucket expressions."""
    out = dict(buckets)
    out["male"] = buckets["boys"] + buckets["men"]
    out["female"] = buckets["girls"] + buckets["women"]
    out["total"] = out["male"] + out["female"]
    return out


def thing_total(summed: Column) -> Column:
    """Whole number of things: a sum below 1, or no value at all, counts as 1;
    otherwise the sum is floored."""
    s = F.round(summed, STABLE_DECIMALS)
    return F.when(s.isNull() | (s < 1), F.lit(1)).otherwise(F.floor(s)).cast("long")
