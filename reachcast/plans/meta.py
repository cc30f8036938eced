"""Parent-indicator results: people and things per parent indicator.

Hub rows linked to a parent indicator (``meta_link`` containing 'IVS') are combined per
parent indicator, with the parent attributes in the key at every level. People follow
the reach cascade without the household step; things are summed at every level and
made whole at the project level (below one counts as one, otherwise floored).
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachcast.functions.rounding import thing_total
from reachcast.operators import cascade as C
from reachcast.operators.causes import attach_causes
from reachcast.operators.demographics import (MEASURED_COLUMNS, MEASURES, BracketWeights,
                                              cohort_shift, combine_rows, deal_out, slim_rows,
                                              spread_people, with_measures)
from reachcast.operators.joins import any_null
from reachcast.plans.reach import COUNT_COLUMNS, ReachInputs
from reachcast.session import keep, materialize

LINK_MARKER = "IVS"
# Parent-indicator codes reported together as one training group.
TRAINING_GROUPS = {"Training": ["IVS-GIC-062", "IVS-GIC-063", "IVS-GIC-244"]}
PARENT_KEYS = ["period", "country", "meta_link", "meta_sector", "meta_statement",
               "multi_year", "p_np", "level_of_change"]
# What describes a parent indicator: few different, long texts.
ATTRIBUTES = ["meta_link", "meta_sector", "meta_statement", "multi_year", "level_of_change"]
# The keys when ``meta_statement`` holds a code for all of these texts.
CODED_KEYS = [k for k in PARENT_KEYS if k == "meta_statement" or k not in ATTRIBUTES]
MULTI_YEAR_RULES = ("Max", "Sum")


def linked_rows(hub: DataFrame, groups: dict[str, list[str]] | None = TRAINING_GROUPS) -> DataFrame:
    """Rows linked to a parent indicator, relabelled by ``groups``.

    Keeps rows whose ``meta_link`` contains 'IVS' (case-sensitive). With a non-empty
    mapping only listed codes stay, relabelled to their group; with an empty one every
    linked row keeps its own code. ``original_meta_link`` keeps the code as reported.
    """
    rows = (hub.filter(F.col("meta_link").contains(LINK_MARKER))
            .withColumn("original_meta_link", F.col("meta_link")))
    if not groups:
        return rows
    label = None
    for name, codes in groups.items():
        cond = F.col("meta_link").isin(*codes)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    return rows.withColumn("meta_link", label).filter(F.col("meta_link").isNotNull())


def reported_rows(hub: DataFrame, groups: dict[str, list[str]] = TRAINING_GROUPS) -> DataFrame:
    """The hub rows that parent-indicator runs with ``groups`` report, and the columns they read,
    written once: a hub for runs of every year mode."""
    codes = [code for listed in groups.values() for code in listed]
    columns = [*PARENT_KEYS, *C.PROJECT_KEYS, "row_id", "age_group", "sex_disaggregation",
               "male_percentage", "numerator", "equivalency"]
    return materialize(hub.where(F.col("meta_link").isin(*codes)).select(*columns), "meta-rows")


def meta_combined(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows combined per (``keys``, project, age group, shift, sex label, male share),
    with the summed numerators (things) and the latest row_id of each combination.

    Few rows are alike, so they are dealt out by project as they are and combined where they
    arrive; what is made of a project's combinations stays there too."""
    base = list(dict.fromkeys(keys + C.PROJECT_KEYS))
    dealt = deal_out(slim_rows(rows, [*base, "row_id", *MEASURES]), base)
    return combine_rows(with_measures(dealt), base,
                        extra=[F.sum("things_sum").alias("__things"),
                               F.max("row_id").alias("last_row_id")])


def meta_extremes_from(combos: DataFrame, keys: list[str], weights: BracketWeights) -> DataFrame:
    """Per (``keys``, project): sums and maxima of the people of 'people' combinations in each
    bracket, or the summed things ``sq`` of 'non-people' ones (``p_np`` is a key, so the two
    never share a group), and the ``last_row_id``. ``combos`` are those of ``meta_combined``."""
    base = list(dict.fromkeys(keys + C.PROJECT_KEYS))
    people = F.col("p_np") == "people"
    # Without an age group, things reach no bracket: both kinds take the same one pass.
    split = combos.filter(F.col("p_np").isin("people", "non-people")).withColumns({
        "age_group": F.when(people, F.col("age_group")),
        "sq": F.when(people, F.lit(0.0)).otherwise(F.col("__things"))})
    return spread_people(split, base, weights, extra={"sq": F.sum, "last_row_id": F.max})


def meta_extremes(rows: DataFrame, keys: list[str], weights: BracketWeights) -> DataFrame:
    """``meta_extremes_from`` of the rows' combinations."""
    return meta_extremes_from(meta_combined(rows, keys), keys, weights)


@dataclass
class MetaRun:
    """One parent-indicator cascade from project cells (``project_cells``) and the
    zone of each sponsorship programme's latest row (``program_overlap``)."""
    project_cells: DataFrame
    program_overlap: DataFrame
    children: tuple[bool, ...]
    extra_keys: tuple[str, ...] = ()
    # The ``ATTRIBUTES`` by the ``__code`` that cells have as ``meta_statement``; None if the
    # cells have the texts.
    parents: DataFrame | None = None

    @property
    def policy(self) -> C.Policy:
        keys = PARENT_KEYS if self.parents is None else CODED_KEYS
        return C.Policy(keys=(*keys, *self.extra_keys), children=self.children, things=True)

    @property
    def keys(self) -> list[str]:
        """Keys of the country results; those of the cells are the policy's."""
        return [*PARENT_KEYS, *self.extra_keys]

    def _counts(self, cells: DataFrame, level: list[str]) -> DataFrame:
        """Counts of a level; its cells have the keys ``level`` besides the policy's."""
        counts = C.level_counts(cells, self.policy.key_list + level, self.policy)
        if self.parents is not None:
            counts = (counts.withColumnRenamed("meta_statement", "__code")
                      .join(self.parents, on="__code", how="left"))
        return counts.select(*self.keys, *level, *COUNT_COLUMNS)

    @cached_property
    def project_counts(self) -> DataFrame:
        return self._counts(self.project_cells, C.PROJECT_KEYS)

    @cached_property
    def spn_cells(self) -> DataFrame:
        return materialize(C.sponsorship_program_cells(self.project_cells, self.policy,
                                                       self.program_overlap),
                           "meta-sponsorship-cells")

    def _program_class(self, projects: DataFrame, people_rule: str) -> DataFrame:
        level = ["ivs_program_code", "funding"]
        cells = projects.groupBy(*self.policy.keys, *level).agg(
            *[self.policy.each(f"{people_rule}({c}[{{i}}])").alias(c) for c in ("m", "f")],
            F.sum("q").alias("q"))
        return self._counts(cells, level)

    @cached_property
    def program_counts(self) -> DataFrame:
        """Sponsorship programmes (max over all projects), additive streams (sums) and
        gift-in-kind (max of people, sum of things), one row per programme and class."""
        s = self.policy.streams
        cols = self.keys + ["ivs_program_code", "funding"] + COUNT_COLUMNS
        spn = (self._counts(self.spn_cells, ["ivs_program_code"])
               .withColumn("funding", F.lit(s.sponsorship)))
        funding = F.col("funding")
        additive = self._program_class(
            self.project_cells.filter(funding.isNotNull()
                                      & ~funding.isin(s.sponsorship, s.gift_in_kind)), "sum")
        gik = self._program_class(self.project_cells.filter(funding == s.gift_in_kind), "max")
        return (spn.select(*cols).unionByName(additive.select(*cols))
                .unionByName(gik.select(*cols)))

    @cached_property
    def zone_cells(self) -> DataFrame:
        return C.zone_cells(self.project_cells, self.spn_cells, self.policy)

    @cached_property
    def zone_counts(self) -> DataFrame:
        return (self._counts(self.zone_cells, ["overlap"])
                .withColumn("funding", F.lit("Mixed")))

    @cached_property
    def zone_stream_counts(self) -> DataFrame:
        """Per zone and zoned stream (sponsorship programmes, partner and grant
        projects): people and things before the zone combines the streams."""
        cells = C.zone_stream_cells(self.project_cells, self.spn_cells, self.policy)
        return self._counts(cells, ["overlap", "funding"])

    @cached_property
    def country_counts(self) -> DataFrame:
        cells = C.country_cells(self.project_cells, self.zone_cells, self.policy)
        return keep(self._counts(cells, []))

    @cached_property
    def global_counts(self) -> DataFrame:
        keys = [k for k in self.keys if k != "country"]
        return (self.country_counts.groupBy(*keys)
                .agg(*[F.sum(c).alias(c) for c in COUNT_COLUMNS]))


# ---------------------------------------------------------------- building runs

def _valid_linked(inputs: ReachInputs, groups, hub: DataFrame | None = None) -> DataFrame:
    flagged = inputs.flagged(linked_rows(inputs.hub if hub is None else hub, groups))
    return flagged.filter(F.col("invalid_reason").isNull()).drop("invalid_reason")


def attributes_code() -> Column:
    """A code of 16 bytes that stands for a row's ``ATTRIBUTES``.

    Each text counts with its length and a missing one with a mark of its own, so different
    attributes never read the same."""
    texts = [F.coalesce(F.concat(F.length(c), F.lit(":"), F.col(c)), F.lit("-")) for c in ATTRIBUTES]
    return F.unhex(F.md5(F.concat(*texts)))


def _single_year_run(rows: DataFrame, inputs: ReachInputs, extra: tuple[str, ...] = ()) -> MetaRun:
    # Attributes are keys of every level: rows and cells carry a code for them.
    keys = CODED_KEYS + list(extra)
    rows = rows.withColumns({"shift": F.lit(0), "__code": attributes_code()})
    parents = materialize(rows.select("__code", *ATTRIBUTES).distinct(), "meta-parents")
    # A group whose keys hold a null has no people, so such rows reach no age.
    rows = rows.withColumns({"age_group": F.when(~any_null(ATTRIBUTES), F.col("age_group")),
                             "meta_statement": F.col("__code")})
    # No cohort ages within a year, so fewer age brackets need telling apart.
    weights = replace(inputs, ageing=False).bracket_weights
    policy = C.Policy(keys=tuple(keys), children=weights.children, things=True)
    # Read by every later level: written once, so a lost executor costs no new scan of the hub.
    projects = materialize(C.project_cells(meta_extremes(rows, keys, weights), policy,
                                           also=("last_row_id",)), "meta-project-cells")
    # A programme's zone is that of its latest row; zone is a key of the projects,
    # so the project holding the programme's highest row_id carries it.
    sponsored = F.max(F.col("funding") == policy.streams.sponsorship)
    overlap = (projects.groupBy(*keys, "ivs_program_code")
               .agg(F.max_by("overlap", "last_row_id").alias("overlap"), sponsored.alias("__sponsored"))
               .where("__sponsored").drop("__sponsored"))
    return MetaRun(projects, overlap, weights.children, extra_keys=extra, parents=parents)


def meta_single_year(inputs: ReachInputs, groups=TRAINING_GROUPS,
                     hub: DataFrame | None = None) -> MetaRun:
    """Parent-indicator results of each fiscal year. ``hub`` replaces that of ``inputs`` (see
    ``reported_rows``)."""
    return _single_year_run(_valid_linked(inputs, groups, hub), inputs)


def meta_by_cause(inputs: ReachInputs, period: str = "FY23", groups=TRAINING_GROUPS) -> MetaRun:
    """Parent-indicator results per cause for one fiscal year."""
    rows = attach_causes(_valid_linked(inputs, groups), inputs.causes, period=period,
                         distinct_causes=True, null_objective_is_all=True)
    return _single_year_run(rows, inputs, extra=("causeid",))


def project_cause_cells(inputs: ReachInputs, period: str = "FY23") -> tuple[DataFrame, C.Policy]:
    """Project cells per cause without parent-indicator keys (all valid rows)."""
    valid = inputs.flagged().filter(F.col("invalid_reason").isNull())
    rows = attach_causes(valid, inputs.causes, period=period, distinct_causes=True,
                         null_objective_is_all=True).withColumn("shift", F.lit(0))
    keys = ["period", "country", "causeid", "p_np"]
    weights = inputs.bracket_weights
    policy = C.Policy(keys=tuple(keys), children=weights.children, things=True)
    return C.project_cells(meta_extremes(rows, keys, weights), policy), policy


@dataclass
class MultiYearProjects:
    """Project stage over a range of years: one group per (country, parent code,
    project, rule, people label); people cells and thing totals combine by the
    indicator's own rule ('Max' or 'Sum'); other attributes come from the group's
    latest row."""
    cells: DataFrame
    attributes: DataFrame

    GROUP = ["period", "country", "meta_link", "project_code", "multi_year", "p_np"]
    ATTRIBUTES = ["ivs_program_code", "overlap", "funding", "meta_sector", "meta_statement",
                  "level_of_change"]


def meta_multi_year_projects(inputs: ReachInputs, from_year: int = 16, to_year: int = 23,
                             groups=TRAINING_GROUPS,
                             hub: DataFrame | None = None) -> MultiYearProjects:
    rows = (cohort_shift(_valid_linked(inputs, groups, hub), from_year, to_year)
            .filter(F.col("multi_year").isin(*MULTI_YEAR_RULES)))
    g = MultiYearProjects.GROUP
    attributes = MultiYearProjects.ATTRIBUTES
    cols = list(dict.fromkeys(g + MEASURED_COLUMNS + ["shift"] + attributes))
    # People cells, thing totals and attributes all come from this one written pass. The
    # attributes are keys of the combinations, so the rows are aggregated by hash.
    combos = materialize(combine_rows(
        with_measures(rows).select(*cols), g + attributes,
        extra=[F.sum("things_sum").alias("__things_sum"), F.max("things_max").alias("__things_max"),
               F.max("row_id").alias("__last_row_id")]), "meta-multi-year-combined")
    people_cells = spread_people(deal_out(combos.filter(F.col("p_np") == "people"), g), g,
                                 inputs.bracket_weights)
    is_max = F.col("multi_year") == "Max"
    by_rule = [F.when(is_max, F.col(f"m{c}")).otherwise(F.col(f"s{c}")).alias(c) for c in ("m", "f")]
    people_cells = people_cells.select(*g, *by_rule, F.lit(0.0).alias("q"))
    things = (combos.filter(F.col("p_np") == "non-people")
              .groupBy(*g).agg(F.max("__things_max").alias("xq"), F.sum("__things_sum").alias("sq"))
              .select(*g, *[F.lit(None).cast("array<double>").alias(c) for c in ("m", "f")],
                      thing_total(F.when(is_max, F.col("xq")).otherwise(F.col("sq")))
                      .cast("double").alias("q")))
    combined = people_cells.unionByName(things)
    # A group's attributes are those of its latest row, held by the combination with
    # the group's highest row_id.
    attrs = (combos.groupBy(*g)
             .agg(F.max_by(F.struct(*attributes), "__last_row_id").alias("a"),
                  F.max("__last_row_id").alias("last_row_id"))
             .select(*g, "a.*", "last_row_id"))
    return MultiYearProjects(cells=combined, attributes=keep(attrs))


def meta_multi_year(inputs: ReachInputs, from_year: int = 16, to_year: int = 23,
                    groups=TRAINING_GROUPS,
                    hub: DataFrame | None = None) -> tuple[MetaRun, MultiYearProjects]:
    """Parent-indicator results over a range of fiscal years; ``hub`` is as for
    ``meta_single_year``."""
    stage = meta_multi_year_projects(inputs, from_year, to_year, groups, hub)
    g = MultiYearProjects.GROUP
    projects = (stage.cells.join(stage.attributes.drop("last_row_id"), on=g)
                .select(*PARENT_KEYS, *C.PROJECT_KEYS, "m", "f", "q"))
    pk = PARENT_KEYS + ["ivs_program_code"]
    overlap = (stage.attributes.groupBy(*pk)
               .agg(F.max_by("overlap", F.col("last_row_id")).alias("overlap")))
    return MetaRun(materialize(projects, "meta-project-cells"), overlap,
                   inputs.bracket_weights.children), stage
