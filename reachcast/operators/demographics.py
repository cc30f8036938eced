"""Spreading reported values over age brackets and sexes.

A reported value covers an age group (say 6 to 12 years). Its share of each age bracket
is the part of the group's range that the bracket covers; cohort shifts age a group
forward by whole years so earlier years line up with the last year of a range. Groups of
values hold their people as arrays with an entry per bracket, null where they reach
nobody; single values are spread long, one row per (reported value, bracket).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachcast.functions.rounding import BUCKETS, with_reconciled_counts
from reachcast.operators.joins import bounded_broadcast

CHILD_AGE_LIMIT = 18.0
# Age groups of rows that count things; they never reach a bracket.
SENTINEL_AGE_GROUPS = ("Not Applicable", "N/A", "Non-people")
DEFAULT_SHIFTS = tuple(range(0, 8))
# Fiscal years have two digits, so no range ages a cohort further than this.
ALL_SHIFTS = tuple(range(0, 100))
# Groups whose weights spread a household estimate over children and adults.
CHILDREN_GROUP = "children"
ADULTS_GROUP = "adults"
# Age weights are a product of two fixed lookups; this bounds what is broadcast.
MAX_WEIGHT_ROWS = 1_000_000
COUNT_COLUMNS = [*BUCKETS, "male", "female", "total"]


def brackets(agelist: DataFrame) -> DataFrame:
    """Age brackets with a child flag (brackets starting before 18)."""
    return agelist.select(
        "bracket",
        F.col("start_bracket").alias("s"),
        F.col("length_bracket").alias("n"),
        (F.col("start_bracket") < CHILD_AGE_LIMIT).alias("is_child"))


def age_weights(agelist: DataFrame, agemap: DataFrame, shifts=DEFAULT_SHIFTS,
                sentinels=SENTINEL_AGE_GROUPS) -> DataFrame:
    """Share of each age group's shifted range in each bracket.

    For a group [lo, hi) shifted by k years and a bracket starting at s with length n,
    the bracket covers ``min(n, hi + k - s)`` if ``lo + k <= s < hi + k`` and nothing
    otherwise (a bracket starting before the range gets nothing even if it overlaps).
    Weights are the covered amounts divided by their sum for the group and shift.
    Only positive weights are kept; sentinel groups have none.

    The range condition is evaluated as an equi-join on whole-year buckets followed by
    a filter, so no pair of unrelated rows is ever formed.
    Columns: age_group, shift, bracket, is_child, weight.
    """
    groups = (agemap
              .filter(~F.col("age_group").isin(*sentinels))
              .select("age_group", "start_group", "end_group",
                      F.explode(F.array(*[F.lit(int(k)) for k in shifts])).alias("shift"))
              .withColumn("lo", F.col("start_group") + F.col("shift"))
              .withColumn("hi", F.col("end_group") + F.col("shift"))
              .filter(F.col("hi") > F.col("lo"))
              .withColumn("year_bucket", F.explode(F.sequence(
                  F.floor("lo"), F.greatest(F.floor("lo"), F.ceil("hi") - 1)))))
    bracket_rows = brackets(agelist).withColumn("year_bucket", F.floor("s"))
    pairs = (groups.join(bracket_rows, on="year_bucket")
             .filter((F.col("s") >= F.col("lo")) & (F.col("s") < F.col("hi")))
             .withColumn("covered", F.least(F.col("n"), F.col("hi") - F.col("s")))
             .filter(F.col("covered") > 0))
    per_group = Window.partitionBy("age_group", "shift")
    return (pairs
            .withColumn("weight", F.col("covered") / F.sum("covered").over(per_group))
            .select("age_group", F.col("shift").cast("int").alias("shift"), "bracket",
                    "is_child", "weight"))


def weight_row_bound(agelist: DataFrame, agemap: DataFrame, shifts=DEFAULT_SHIFTS) -> int:
    """Upper bound on age-weight rows: groups x shifts x brackets (Parquet row counts
    come from file footers, so this reads no data)."""
    return agemap.count() * len(tuple(shifts)) * agelist.count()


def weights_for_join(agelist: DataFrame, agemap: DataFrame, shifts=DEFAULT_SHIFTS,
                     row_bound: int | None = None) -> DataFrame:
    """Age weights, broadcast when their proven size bound allows."""
    bound = row_bound if row_bound is not None else weight_row_bound(agelist, agemap, shifts)
    return bounded_broadcast(age_weights(agelist, agemap, shifts), MAX_WEIGHT_ROWS, bound)


# Sums and maxima of a group's male and female people, and how they combine.
EXTREMES = {"sm": "sum", "mm": "max", "sf": "sum", "mf": "max"}


def each_bracket(count: int, sql: str) -> Column:
    """An array with the value of ``sql`` for every bracket; ``{i}`` stands for its number."""
    return F.expr(f"cast(array({', '.join(sql.format(i=i) for i in range(count))}) as array<double>)")


@dataclass(frozen=True)
class BracketWeights:
    """Age weights as arrays, so a group of people stays one row however many brackets it has.

    ``brackets`` are the names and child flags by position. ``table`` has ``age_group``,
    ``shift`` and ``weights``, null where the age group does not reach the bracket.
    """
    brackets: tuple[tuple[str, bool], ...]
    table: DataFrame

    @classmethod
    def of(cls, weights: DataFrame, bracket_rows: DataFrame | None = None,
           row_bound: int | None = None) -> "BracketWeights":
        """The arrays of ``weights`` (see ``age_weights``). ``bracket_rows`` list the brackets,
        by default those that have a weight; these few rows are read when this is called."""
        rows = weights if bracket_rows is None else bracket_rows
        found = sorted(tuple(r) for r in rows.select("bracket", "is_child").distinct().collect())
        entries = [F.max(F.when(F.col("bracket") == name, F.col("weight"))) for name, _ in found]
        table = weights.groupBy("age_group", "shift").agg(
            F.array(*entries).cast("array<double>").alias("weights"))
        return cls(tuple(found), bounded_broadcast(table, MAX_WEIGHT_ROWS, row_bound))

    @property
    def children(self) -> tuple[bool, ...]:
        return tuple(child for _, child in self.brackets)

    def each(self, sql: str) -> Column:
        return each_bracket(len(self.brackets), sql)

    def merged(self) -> "BracketWeights":
        """The weights with brackets as one that always share people in the same ratio.

        No age group tells such brackets apart, so neither do sums and maxima of their people:
        the children and adults of every group stay the same with fewer entries per group. Good
        for few shifts, as the more there are, the fewer brackets are alike. The age groups,
        a lookup, are read when this is called.
        """
        rows = [r["weights"] for r in self.table.select("weights").collect()]
        alike: dict[tuple, list[int]] = {}
        for i, (_, child) in enumerate(self.brackets):
            own = [r[i] for r in rows]
            largest = max((w for w in own if w is not None), default=1.0)
            ratios = [None if w is None else round(w / largest, 12) for w in own]
            alike.setdefault((child, *ratios), []).append(i)
        entries = [F.expr(" + ".join(f"weights[{i}]" for i in group)) for group in alike.values()]
        return BracketWeights(tuple(self.brackets[group[0]] for group in alike.values()),
                              F.broadcast(self.table.withColumn("weights", F.array(*entries))))


def fiscal_year(period: Column) -> Column:
    """The year number of an ``FY<number>`` period label; null for any other label."""
    return F.when(period.rlike(r"^FY[0-9]+$"), F.substring(period, 3, 10).try_cast("int"))


def cohort_shift(hub: DataFrame, from_year: int = 16, to_year: int = 23) -> DataFrame:
    """Rows of fiscal years ``from_year``..``to_year``, aged forward to ``to_year``.

    ``shift`` is the number of years to add to the row's ages; ``period`` becomes the
    range label (for example ``FY16_23``) and ``original_period`` keeps the old value.
    Periods that are not ``FY`` followed by a number are dropped.
    """
    year = fiscal_year(F.col("period"))
    label = f"FY{from_year}_{to_year}"
    return (hub
            .withColumn("__year", year)
            .filter(F.col("__year").between(from_year, to_year))
            .withColumn("original_period", F.col("period"))
            .withColumn("period", F.lit(label))
            .withColumn("shift", (F.lit(to_year) - F.col("__year")).cast("int"))
            .drop("__year"))


def with_zero_shift(rows: DataFrame) -> DataFrame:
    if "shift" in rows.columns:
        return rows
    return rows.withColumn("shift", F.lit(0).cast("int"))


def sex_split(value: Column) -> tuple[Column, Column]:
    """Male and female people of a bracket value, by the row's sex label.

    'Male' and 'Female' rows go to one sex; 'Total' is split by the country's male
    share (a missing share counts as 0); any other label gives nothing.
    """
    sex = F.col("sex_disaggregation")
    male_share = F.coalesce(F.col("male_percentage"), F.lit(0.0))
    m = (F.when(sex == "Male", value)
         .when(sex == "Total", value * male_share)
         .otherwise(F.lit(0.0)))
    f = (F.when(sex == "Female", value)
         .when(sex == "Total", value - value * male_share)
         .otherwise(F.lit(0.0)))
    return m, f


def spread_cells(rows: DataFrame, weights: DataFrame, keep_unspread: bool = False) -> DataFrame:
    """Male and female people per (row, bracket): weight x numerator x equivalency.

    ``rows`` carry ``shift`` (0 when absent). With ``keep_unspread`` a row that reaches
    no bracket keeps one row with a null bracket and zero people, so groups made only
    of such rows still exist downstream.
    """
    rows = with_zero_shift(rows)
    how = "left" if keep_unspread else "inner"
    joined = rows.join(weights, on=["age_group", "shift"], how=how)
    value = F.col("weight") * F.col("numerator") * F.col("equivalency")
    m, f = sex_split(value)
    return (joined
            .withColumn("m", F.coalesce(m, F.lit(0.0)))
            .withColumn("f", F.coalesce(f, F.lit(0.0)))
            .drop("weight"))


def _sex_factors() -> tuple[Column, Column]:
    """Share of a reported value that is male and female, by the row's sex label."""
    sex = F.col("sex_disaggregation")
    male_share = F.coalesce(F.col("male_percentage"), F.lit(0.0))
    m = F.when(sex == "Male", F.lit(1.0)).when(sex == "Total", male_share).otherwise(F.lit(0.0))
    f = (F.when(sex == "Female", F.lit(1.0)).when(sex == "Total", F.lit(1.0) - male_share)
         .otherwise(F.lit(0.0)))
    return m, f


COMBO_KEYS = ["age_group", "shift", "sex_disaggregation", "male_percentage"]
# What a row brings to its group: people (numerator x equivalency) and things (numerator).
MEASURES = ["people_sum", "people_max", "people_min", "things_sum", "things_max"]
MEASURED_COLUMNS = ["row_id", "age_group", "sex_disaggregation", "male_percentage", *MEASURES]


def with_measures(rows: DataFrame) -> DataFrame:
    """``rows`` with ``MEASURES``; rows of a hub summary, which stand for several reported
    values each, have them already."""
    if MEASURES[0] in rows.columns:
        return rows
    people = F.col("numerator") * F.col("equivalency")
    return rows.withColumns({m: people if m.startswith("people") else F.col("numerator")
                             for m in MEASURES})


def combine_rows(rows: DataFrame, keys: list[str], extra=()) -> DataFrame:
    """Rows of each group (``keys``) combined per age group, shift, sex label and male
    share: the sum, maximum and minimum of their values (numerator x equivalency), plus
    any ``extra`` aggregates. Such rows have the same bracket weights and sex factors,
    so ``spread_people`` gives exact per-bracket sums and maxima from them."""
    rows = with_measures(with_zero_shift(rows))
    return rows.groupBy(*keys, *COMBO_KEYS).agg(
        F.sum("people_sum").alias("people_sum"), F.max("people_max").alias("people_max"),
        F.min("people_min").alias("people_min"), *extra)


def slim_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with only ``keys`` and what their people are spread by. The male share is null
    where the sex label doesn't ask for it, so more rows are alike."""
    values = [c for c in ("numerator", "equivalency") if MEASURES[0] not in rows.columns] or MEASURES[:3]
    share = F.when(F.col("sex_disaggregation") == "Total", F.col("male_percentage"))
    columns = [c for c in dict.fromkeys([*keys, *COMBO_KEYS, *values]) if c in rows.columns]
    return rows.withColumn("male_percentage", share).select(*columns)


def deal_out(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with each group (``keys``) in one task, for groups of few rows.

    What is spread or repeated afterwards within its group stays there, so it does not
    travel. The number of partitions is given, since Spark would merge them by their size
    before the spread.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(partitions, *keys)


def spread_people(combos: DataFrame, keys: list[str], weights: BracketWeights,
                  extra: dict | None = None) -> DataFrame:
    """One row per group (``keys``) with the sum and maximum over the combined rows of male
    people (``sm``, ``mm``) and female people (``sf``, ``mf``), each an array with an entry per
    bracket: a bracket's sum is weight x factor x (sum of values), its maximum weight x factor x
    (largest value, or smallest when the factor is negative). Brackets that the group does not
    reach are null, all of them if it reaches none. ``unspread`` tells whether a combination of
    the group reaches no bracket, and ``extra`` gives further columns the function that combines
    them, such as ``F.sum``.

    ``combos`` should be dealt out by ``keys`` or some of them (see ``deal_out``), so they travel
    once and as single values.
    """
    fm, ff = _sex_factors()
    others = [rule(name).alias(name) for name, rule in (extra or {}).items()]

    def largest(factor: Column) -> Column:
        return F.greatest(F.col("people_max") * factor, F.col("people_min") * factor)

    people = {"__sm": F.col("people_sum") * fm, "__mm": largest(fm),
              "__sf": F.col("people_sum") * ff, "__mf": largest(ff)}
    # People of the same ages get the same weights, so only their sum and maximum are spread.
    ages = combos.withColumns({name: F.coalesce(value, F.lit(0.0)) for name, value in people.items()})
    ages = ages.groupBy(*keys, "age_group", "shift").agg(
        *[F.expr(f"{rule}(__{name})").alias(f"__{name}") for name, rule in EXTREMES.items()], *others)
    return (ages.join(weights.table, on=["age_group", "shift"], how="left")
            .groupBy(*keys)
            .agg(*[weights.each(f"{rule}(weights[{{i}}] * __{name})").alias(name)
                   for name, rule in EXTREMES.items()],
                 F.max(F.col("weights").isNull()).alias("unspread"), *others))


def spread_combined(combos: DataFrame, keys: list[str], weights: DataFrame) -> DataFrame:
    """``spread_people`` with one row per group and bracket that it reaches.

    A combination whose age group reaches no bracket gives one row with a null bracket
    and zero people, so groups made only of such rows still exist.
    """
    arrays = BracketWeights.of(weights)
    cells = [F.struct(F.lit(name).alias("bracket"), F.lit(child).alias("is_child"),
                      *[F.get(c, F.lit(i)).alias(c) for c in EXTREMES])
             for i, (name, child) in enumerate(arrays.brackets)]
    none = F.struct(F.lit(None).cast("string").alias("bracket"),
                    F.lit(None).cast("boolean").alias("is_child"),
                    *[F.when(F.col("unspread"), F.lit(0.0)).alias(c) for c in EXTREMES])
    return (spread_people(deal_out(combos, keys), keys, arrays).select(*keys, F.inline(F.array(*cells, none)))
            .where(F.col("sm").isNotNull()))


def cell_extremes(rows: DataFrame, keys: list[str], weights: DataFrame) -> DataFrame:
    """Per group of rows (``keys``) and bracket: the sum and the maximum over the rows
    of their male people (``sm``, ``mm``) and female people (``sf``, ``mf``).

    Rows are combined before spreading (``combine_rows``), so spreading handles one row
    per combination rather than one per reported value, and partial aggregation keeps
    a group holding a large share of the rows from reaching one task whole.
    Columns: keys, bracket, is_child, sm, mm, sf, mf.
    """
    return spread_combined(combine_rows(rows, keys), keys, weights)


def age_class_shares(weights: DataFrame, row_bound: int | None = None) -> DataFrame:
    """Per age group and shift, the summed weight of its child brackets and of its
    adult brackets. At most one row per (age group, shift) pair of ``weights``, so
    the weights' row bound also bounds it."""
    w = F.col("weight")
    child = F.col("is_child")
    shares = weights.groupBy("age_group", "shift").agg(
        F.sum(F.when(child, w)).alias("child_share"),
        F.sum(F.when(~child, w)).alias("adult_share"))
    return bounded_broadcast(shares, MAX_WEIGHT_ROWS, row_bound)


def with_demographic_totals(rows: DataFrame, shares: DataFrame) -> DataFrame:
    """``rows`` with their own reconciled girls, boys, women, men, male, female and
    total added.

    A row's child people are its value (numerator x equivalency) times the summed
    weight of its child brackets, split by sex; adults alike. This equals spreading
    the row over brackets and summing the cells, without forming a row per bracket or
    grouping: ``shares`` (see ``age_class_shares``) is a broadcast lookup, so the rows
    keep their partitioning. A row that reaches no bracket has all counts 0.
    """
    had_shift = "shift" in rows.columns
    shifted = with_zero_shift(rows)
    joined = shifted.join(shares, on=["age_group", "shift"], how="left")
    value = F.col("numerator") * F.col("equivalency")
    fm, ff = _sex_factors()
    child = F.coalesce(F.col("child_share"), F.lit(0.0))
    adult = F.coalesce(F.col("adult_share"), F.lit(0.0))
    out = with_reconciled_counts(joined, child * value * ff, child * value * fm,
                                 adult * value * ff, adult * value * fm)
    out = out.select(*shifted.columns, *COUNT_COLUMNS)
    return out if had_shift else out.drop("shift")


def demographic_totals(rows: DataFrame, shares: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Reconciled girls, boys, women, men, male, female and total per reported row.

    Every row appears; one that reaches no bracket has all counts 0.
    """
    keys = ["row_id"] + list(extra or [])
    return with_demographic_totals(rows, shares).select(*keys, *COUNT_COLUMNS)


def non_people_value(hub: DataFrame) -> DataFrame:
    """Thing-counting rows: their numerator as the total, with no demographic split."""
    zero = F.lit(0).cast("long")
    return (hub
            .filter((F.col("p_np") == "non-people") & F.col("numerator").isNotNull())
            .select("row_id", F.col("numerator").alias("total"),
                    zero.alias("girls"), zero.alias("boys"), zero.alias("women"),
                    zero.alias("men")))


HOUSEHOLD_FIELDS = ("overlap", "rc_number", "avg_hh_size", "male_percentage",
                    "female_percentage", "under_18_percentage", "over_18_percentage")


def latest_household_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per group (``keys``) and zone: the household attributes of its latest row (highest
    row_id) as ``last``, that row_id, and ``spn_flag``, 1 when any of its rows is funded
    by the sponsorship stream. ``household_rollup`` combines the zones, and other groups
    finer than a programme.

    The zone is a key and every other attribute a number, so Spark aggregates by hash and
    never sorts the rows."""
    latest = [F.max_by(c, "row_id").alias(c) for c in HOUSEHOLD_FIELDS if c != "overlap"]
    return (rows.groupBy(*keys, "overlap")
            .agg(*latest, F.max("row_id").alias("last_row_id"),
                 F.max((F.col("funding") == "SPN").cast("int")).alias("spn_flag"))
            .select(*keys, F.struct(*HOUSEHOLD_FIELDS).alias("last"), "last_row_id", "spn_flag"))


def household_rollup(latest: DataFrame, keys: list[str]) -> DataFrame:
    """Household inputs per programme (``keys``) from the latest rows of finer groups:
    the latest of their latest rows, and a sponsorship flag if any group has one."""
    return (latest.groupBy(*keys)
            .agg(F.max_by("last", "last_row_id").alias("last"),
                 F.max("spn_flag").alias("__has_spn"))
            .select(*keys, "last.*", (F.col("__has_spn") == 1).alias("has_spn")))


def household_inputs(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per programme (``keys``), the attributes of its row with the highest row_id,
    and whether any of its rows is funded by the sponsorship stream."""
    return household_rollup(latest_household_rows(rows, keys), keys)


def household_estimates(inputs: DataFrame) -> DataFrame:
    """Estimated girls, boys, women and men from registered children, household size
    and country shares; any missing factor gives a missing estimate."""
    h = F.coalesce(F.col("avg_hh_size"), F.lit(0.0)) * F.col("rc_number")
    return inputs.withColumns({
        "est_girls": h * F.col("female_percentage") * F.col("under_18_percentage"),
        "est_boys": h * F.col("male_percentage") * F.col("under_18_percentage"),
        "est_women": h * F.col("female_percentage") * F.col("over_18_percentage"),
        "est_men": h * F.col("male_percentage") * F.col("over_18_percentage"),
    })
