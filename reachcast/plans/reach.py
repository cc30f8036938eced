"""Reach: distinct people reached per project, programme, zone, country and year.

A run takes the hub rows it covers (one fiscal year at a time, a range of years aged
to the last one, or the rows of each cause) and an optional disaggregation column
that joins the keys at every level. All levels are lazy DataFrames over one plan.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reachcast.functions.labels import merge_categories
from reachcast.operators import cascade as C
from reachcast.operators.causes import attach_causes
from reachcast.operators.demographics import (ALL_SHIFTS, MEASURED_COLUMNS, BracketWeights,
                                              age_class_shares, brackets, cohort_shift, deal_out,
                                              fiscal_year, household_estimates, household_inputs,
                                              household_rollup, slim_rows, spread_people,
                                              weights_for_join, with_measures)
from reachcast.operators.household import (ESTIMATES, household_program_cells, household_weights,
                                           observed_or_household)
from reachcast.session import keep, materialize
from reachcast.sources.hub import flag_invalid, read_hub
from reachcast.sources.tables import read_table

COUNT_COLUMNS = ["girls", "boys", "women", "men", "male", "female", "total"]
CELL_INPUT_COLUMNS = ["row_id", "age_group", "numerator", "equivalency",
                      "sex_disaggregation", "male_percentage"]
HOUSEHOLD_INPUT_COLUMNS = ["row_id", "funding", "overlap", "rc_number", "avg_hh_size",
                           "male_percentage", "female_percentage", "under_18_percentage",
                           "over_18_percentage"]


@dataclass
class ReachRun:
    """One reach cascade over ``rows`` (already selected, shifted and keyed).

    ``rows`` are hub rows with an ``invalid_reason`` column (null when valid) and a
    ``shift`` column. Valid rows give the cells; all rows of a programme give its
    household inputs and zone (from its latest row).
    """
    rows: DataFrame
    weights: BracketWeights
    dims: tuple[str, ...] = ()
    count_once: bool = False
    shared_extremes: DataFrame | None = None
    shared_household: DataFrame | None = None
    # Whether ``shared_extremes`` have one row per project of this run, stored already.
    rolled_up: bool = False

    @property
    def policy(self) -> C.Policy:
        return C.Policy(keys=("period", "country") + tuple(self.dims),
                        children=self.weights.children, count_once=self.count_once)

    @property
    def keys(self) -> list[str]:
        return self.policy.key_list

    @property
    def program_keys(self) -> list[str]:
        return self.keys + ["ivs_program_code"]

    @cached_property
    def valid(self) -> DataFrame:
        return self.rows.filter(F.col("invalid_reason").isNull())

    @cached_property
    def extremes(self) -> DataFrame:
        """Per project, sums and maxima of the spread rows; a run given
        ``shared_extremes`` (spread once at a finer grain for several runs) rolls
        them up instead of spreading the hub again."""
        if self.rolled_up:
            return self.shared_extremes
        if self.shared_extremes is not None:
            return C.roll_up(self.shared_extremes, self.keys + C.PROJECT_KEYS,
                             len(self.weights.brackets))
        return spread_extremes(self.valid, self.keys, self.weights)

    @cached_property
    def project_cells(self) -> DataFrame:
        # Read by every later level. Spread from the hub, they are written once to the
        # shared folder, so the hub is spread only once, later plans start from a small
        # scan, and a lost executor costs no recomputation of the hub. Rolled up from a
        # shared spread that is already written, caching them is enough: a lost block is
        # recomputed from that spread.
        cells = C.project_cells(self.extremes, self.policy)
        if self.rolled_up:
            return cells
        if self.shared_extremes is not None:
            return keep(cells)
        return materialize(cells, "project-cells")

    @cached_property
    def project_counts(self) -> DataFrame:
        keys = self.keys + C.PROJECT_KEYS
        return C.level_counts(self.project_cells, keys, self.policy)

    @cached_property
    def household(self) -> DataFrame:
        """Household inputs and estimates per programme, from its latest row; rolled up
        from ``shared_household`` (latest rows of finer groups) when given."""
        if self.shared_household is not None:
            inputs = household_rollup(self.shared_household, self.program_keys)
        else:
            cols = self.program_keys + HOUSEHOLD_INPUT_COLUMNS
            inputs = household_inputs(self.rows.select(*dict.fromkeys(cols)), self.program_keys)
        return household_estimates(inputs)

    @cached_property
    def household_decisions(self) -> DataFrame:
        programs = self.household.select(*self.program_keys, "overlap", *ESTIMATES)
        cells = C.sponsorship_program_cells(self.project_cells, self.policy, programs)
        return observed_or_household(cells, self.policy)

    @cached_property
    def spn_cells(self) -> DataFrame:
        # Read by the programme, zone and country levels: written once, so the levels
        # start from a small scan and a caller's session holds no cached copy.
        return materialize(household_program_cells(self.household_decisions,
                                                   household_weights(self.weights), self.policy),
                           "sponsorship-cells")

    @cached_property
    def spn_counts(self) -> DataFrame:
        counts = C.level_counts(self.spn_cells, self.program_keys + ["overlap"], self.policy,
                                floor_only=True)
        return counts.withColumn("funding", F.lit(self.policy.streams.sponsorship))

    @cached_property
    def additive_counts(self) -> DataFrame:
        s = self.policy.streams
        projects = self.project_counts.filter(
            F.col("funding").isNotNull() & ~F.col("funding").isin(s.sponsorship, s.gift_in_kind))
        return (projects.groupBy(*self.keys, "funding", "ivs_program_code")
                .agg(*[F.sum(c).alias(c) for c in COUNT_COLUMNS]))

    @cached_property
    def gik_counts(self) -> DataFrame:
        projects = self.project_counts.filter(F.col("funding") == self.policy.streams.gift_in_kind)
        return (projects.groupBy(*self.keys, "funding", "ivs_program_code")
                .agg(*[F.max(c).alias(c) for c in COUNT_COLUMNS]))

    @cached_property
    def program_counts(self) -> DataFrame:
        cols = self.keys + ["funding", "ivs_program_code"] + COUNT_COLUMNS
        return (self.spn_counts.select(*cols)
                .unionByName(self.additive_counts.select(*cols))
                .unionByName(self.gik_counts.select(*cols)))

    @cached_property
    def zone_cells(self) -> DataFrame:
        return C.zone_cells(self.project_cells, self.spn_cells, self.policy)

    @cached_property
    def zone_counts(self) -> DataFrame:
        return (C.level_counts(self.zone_cells, self.keys + ["overlap"], self.policy)
                .withColumn("funding", F.lit("Mixed")))

    @cached_property
    def zone_stream_counts(self) -> DataFrame:
        cells = C.zone_stream_cells(self.project_cells, self.spn_cells, self.policy)
        return C.level_counts(cells, self.keys + ["overlap", "funding"], self.policy)

    @cached_property
    def country_cells(self) -> DataFrame:
        return C.country_cells(self.project_cells, self.zone_cells, self.policy)

    @cached_property
    def country_counts(self) -> DataFrame:
        return C.level_counts(self.country_cells, self.keys, self.policy)

    @cached_property
    def global_counts(self) -> DataFrame:
        keys = [k for k in self.keys if k != "country"]
        return (self.country_counts.groupBy(*keys)
                .agg(*[F.sum(c).alias(c) for c in COUNT_COLUMNS]))


def spread_extremes(valid: DataFrame, keys: list[str], weights: BracketWeights,
                    dealt: bool = False) -> DataFrame:
    """Sums and maxima per (``keys``, project) of valid, shifted rows, with an entry per bracket;
    those that the project's stream doesn't use are null. ``dealt`` tells that the rows of a
    project are in one task already (see ``deal_out``).

    Rows travel once, as they were reported, and are combined where they arrive, as few rows
    of one task are alike before that.
    """
    group = list(dict.fromkeys(keys + C.PROJECT_KEYS))
    rows = valid if dealt else deal_out(slim_rows(valid, group), group)
    extremes = spread_people(with_measures(rows), group, weights).drop("unspread")
    return C.needed_extremes(extremes, C.Policy(keys=tuple(keys), children=weights.children))


# ---------------------------------------------------------------- building runs

@dataclass
class ReachInputs:
    """The tables a reach run reads: the hub (published names) and the age tables."""
    hub: DataFrame
    agelist: DataFrame
    agemap: DataFrame
    causes: DataFrame | None = None
    # Whether runs may age cohorts; without that, fewer age brackets need telling apart.
    ageing: bool = True

    @classmethod
    def read(cls, spark, base_dir: str, with_causes: bool = False) -> "ReachInputs":
        return cls(hub=read_hub(spark, base_dir),
                   agelist=read_table(spark, base_dir, "agelist"),
                   agemap=read_table(spark, base_dir, "agemap"),
                   causes=read_table(spark, base_dir, "causes") if with_causes else None)

    @cached_property
    def age_group_count(self) -> int:
        return self.agemap.count()

    @cached_property
    def bracket_count(self) -> int:
        return self.agelist.count()

    @property
    def shifts(self) -> tuple[int, ...]:
        return ALL_SHIFTS if self.ageing else (0,)

    @cached_property
    def weights(self) -> DataFrame:
        bound = self.age_group_count * len(self.shifts) * self.bracket_count
        return weights_for_join(self.agelist, self.agemap, self.shifts, row_bound=bound)

    @cached_property
    def class_shares(self) -> DataFrame:
        """Child and adult weight per age group and shift, for per-row counts."""
        bound = self.age_group_count * len(self.shifts)
        return age_class_shares(self.weights, row_bound=bound)

    @cached_property
    def bracket_weights(self) -> BracketWeights:
        weights = BracketWeights.of(self.weights, brackets(self.agelist),
                                    row_bound=self.age_group_count * len(self.shifts))
        return weights if self.ageing else weights.merged()

    def flagged(self, rows: DataFrame | None = None) -> DataFrame:
        return flag_invalid(self.hub if rows is None else rows, self.agemap,
                            age_group_count=self.age_group_count)


def reach_single_year(inputs: ReachInputs, dims: tuple[str, ...] = (),
                      count_once: bool = False, hub: DataFrame | None = None,
                      shared_extremes: DataFrame | None = None,
                      shared_household: DataFrame | None = None) -> ReachRun:
    """Reach of each fiscal year on its own, optionally per ``dims``.

    ``shared_extremes`` is a spread of the same rows at a grain finer than ``dims``
    (see ``spread_extremes``) and ``shared_household`` their latest household rows at
    such a grain (see ``latest_household_rows``), reused instead of reading the hub
    again.
    """
    rows = inputs.flagged(hub).withColumn("shift", F.lit(0))
    return ReachRun(rows, inputs.bracket_weights, dims=dims, count_once=count_once,
                    shared_extremes=shared_extremes, shared_household=shared_household)


def reach_response_type(inputs: ReachInputs) -> ReachRun:
    """Reach per programming type with the crisis types folded into 'Response'."""
    hub = inputs.hub.withColumn("programming_type", merge_categories(F.col("programming_type")))
    return reach_single_year(inputs, dims=("programming_type",), hub=hub)


def reach_multi_year(inputs: ReachInputs, from_year: int = 16, to_year: int = 23,
                     dims: tuple[str, ...] = (),
                     shared_extremes: DataFrame | None = None,
                     shared_household: DataFrame | None = None) -> ReachRun:
    """Reach over a range of fiscal years; earlier years' ages move forward so the
    same cohort combines across years. The shared inputs are as for
    ``reach_single_year``, already relabelled to the range."""
    rows = cohort_shift(inputs.flagged(), from_year, to_year)
    return ReachRun(rows, inputs.bracket_weights, dims=dims,
                    shared_extremes=shared_extremes, shared_household=shared_household)


def reach_by_cause(inputs: ReachInputs, period: str = "FY23") -> ReachRun:
    """Reach per cause for one fiscal year; each match of a row to a cause counts."""
    hub = inputs.hub.filter(F.col("period") == period)
    matched = attach_causes(hub, inputs.causes, period=None, distinct_causes=False)
    rows = inputs.flagged(matched).withColumn("shift", F.lit(0))
    return ReachRun(rows, inputs.bracket_weights, dims=("causeid",))


def reach_growth(inputs: ReachInputs, from_year: int = 16, to_year: int = 23) -> DataFrame:
    """People each country has reached since ``from_year``, year by year.

    The counts of a year are those of the range that ends with it, so people reached in several
    years count once, at their age in that year. ``newly_reached`` is what the year added to
    the total; it may be negative, as cohorts age and household estimates change. One cascade
    handles all years: a row enters every range it belongs to. Rows are dealt out by project
    first, so none travels once per range.
    """
    def in_ranges(rows: DataFrame) -> DataFrame:
        return (rows.withColumn("year", F.explode(F.sequence("own_year", F.lit(to_year))))
                .withColumns({"shift": F.col("year") - F.col("own_year"),
                              "period": F.concat(F.lit("FY"), F.col("year").cast("string"))}))

    rows = (inputs.flagged().withColumn("own_year", fiscal_year(F.col("period")))
            .where(F.col("own_year").between(from_year, to_year)))
    project = ["country", *C.PROJECT_KEYS]
    valid = with_measures(rows.where(F.col("invalid_reason").isNull())).select(
        *project, "own_year", *MEASURED_COLUMNS)
    extremes = materialize(spread_extremes(in_ranges(deal_out(valid, project)), ["period", "country"],
                                           inputs.bracket_weights, dealt=True), "growth-extremes")
    counts = ReachRun(in_ranges(rows), inputs.bracket_weights, shared_extremes=extremes).country_counts
    by_year = Window.partitionBy("country").orderBy(fiscal_year(F.col("period")))
    before = F.coalesce(F.lag("total").over(by_year), F.lit(0))
    return counts.withColumn("newly_reached", F.col("total") - before)
