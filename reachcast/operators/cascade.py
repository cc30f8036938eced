"""The reach cascade: project -> programme -> overlap zone -> country.

Each level is a table of cells with one row per group (the level's keys): male people ``m``
and female people ``f``, each an array with an entry per age bracket; parent-indicator runs
also carry a thing total ``q``, which is always summed. An entry is null where a group does
not reach a bracket, which equals 0 because people are never negative. A group that reaches
nobody keeps its row, so it still appears.

Rules per bracket, with absent terms skipped:

* project: sum of its rows for the food stream (WFP), otherwise their maximum;
* sponsorship programme (any SPN project): maximum over all its projects;
* zone: max(sum of SPN programmes, sum of PNS projects, max of GNT projects);
* country: max(sum of zones + sum of 'No Overlap' projects, max of GIK projects)
  + sum of WFP projects.

A group whose own keys hold a null keeps its row but has no people.
Each level is one aggregation; the project level is the only one that reads the
spread hub rows, and partial aggregation runs before every shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachcast.functions.rounding import BUCKETS, thing_total, with_reconciled_counts
from reachcast.operators.demographics import EXTREMES, each_bracket
from reachcast.operators.joins import any_null, join_on_keys

PROJECT_KEYS = ["overlap", "funding", "ivs_program_code", "project_code"]
COUNT_COLUMNS = [*BUCKETS, "male", "female", "total"]
NO_OVERLAP = "No Overlap"


@dataclass(frozen=True)
class Streams:
    """Funding-stream codes, each selecting a combining rule; matched exactly."""
    sponsorship: str = "SPN"
    partner: str = "PNS"
    grant: str = "GNT"
    gift_in_kind: str = "GIK"
    food: str = "WFP"


@dataclass(frozen=True)
class Policy:
    """Keys and switches of one cascade.

    ``keys`` are the country-level keys (period, country and any disaggregation), and
    ``children`` tells of each age bracket, by position, whether it counts as children.
    ``things`` carries thing totals (parent-indicator runs, keyed by ``p_np``).
    ``count_once`` stops 'No Overlap' from forming a zone, so such projects count once.
    """
    keys: tuple[str, ...]
    children: tuple[bool, ...]
    things: bool = False
    count_once: bool = False
    streams: Streams = field(default_factory=Streams)

    @property
    def key_list(self) -> list[str]:
        return list(self.keys)

    @property
    def measures(self) -> list[str]:
        return ["m", "f", "q"] if self.things else ["m", "f"]

    def each(self, sql: str) -> Column:
        """An array with the value of ``sql`` for every bracket (see ``each_bracket``)."""
        return each_bracket(len(self.children), sql)

    def people_of(self, cells: str, child: bool) -> Column:
        """People of a group's child brackets, or of its adult brackets."""
        entries = [f"coalesce({cells}[{i}], 0D)" for i, c in enumerate(self.children) if c == child]
        return F.expr(" + ".join(entries or ["0D"]))


def _people(keys: list[str], cells: str) -> Column:
    """The cells of a group, or none for a group whose keys hold a null."""
    return F.when(~any_null(keys), F.col(cells))


def food_stream(policy: Policy) -> Column:
    return F.coalesce(F.col("funding") == policy.streams.food, F.lit(False))


def needed_extremes(extremes: DataFrame, policy: Policy) -> DataFrame:
    """``extremes`` without what their projects' rule leaves unused: maxima of food projects
    and sums of all others become null."""
    food = food_stream(policy)
    return extremes.withColumns({name: F.when(food if rule == "sum" else ~food, F.col(name))
                                 for name, rule in EXTREMES.items()})


def roll_up(extremes: DataFrame, keys: list[str], brackets: int) -> DataFrame:
    """Extremes of groups finer than ``keys`` combined: sums add and maxima take the maximum."""
    return extremes.groupBy(*keys).agg(*[
        each_bracket(brackets, f"{rule}({name}[{{i}}])").alias(name) for name, rule in EXTREMES.items()])


def project_cells(extremes: DataFrame, policy: Policy, also: tuple[str, ...] = ()) -> DataFrame:
    """Per project: sum over rows for WFP, maximum otherwise.

    ``extremes`` hold one row per project (policy keys and ``PROJECT_KEYS``) with the sum and
    maximum of its rows' male (``sm``, ``mm``) and female (``sf``, ``mf``) people (see
    ``spread_people``); parent-indicator runs add summed things ``sq``, which become whole things.
    ``also`` names other columns to keep.
    """
    keys = policy.key_list + PROJECT_KEYS
    food = food_stream(policy)
    out = extremes.withColumns({c: F.when(food, F.col(f"s{c}")).otherwise(F.col(f"m{c}"))
                                for c in ("m", "f")})
    out = out.withColumns({c: _people(keys, c) for c in ("m", "f")})
    if policy.things:
        out = out.withColumn(
            "q", F.when(F.col("p_np") == "non-people", thing_total(F.col("sq")).cast("double"))
            .otherwise(F.lit(0.0)))
    return out.select(*keys, *policy.measures, *also)


def sponsorship_program_cells(projects: DataFrame, policy: Policy, programs: DataFrame) -> DataFrame:
    """Cells of programmes with a sponsorship-funded project: the maximum over all their
    projects (things summed).

    ``programs`` holds the programme keys and what to add to each programme, above all
    ``overlap`` (the zone of its latest row).
    """
    pk = policy.key_list + ["ivs_program_code"]
    aggs = [policy.each(f"max({c}[{{i}}])").alias(c) for c in ("m", "f")]
    if policy.things:
        aggs.append(F.sum("q").alias("q"))
    sponsored = F.max(F.col("funding") == policy.streams.sponsorship)
    cells = (projects.groupBy(*pk).agg(*aggs, sponsored.alias("__sponsored"))
             .where("__sponsored").drop("__sponsored"))
    cells = cells.withColumns({c: _people(pk, c) for c in ("m", "f")})
    return join_on_keys(cells, programs, pk, "left")


def _role_rows(df: DataFrame, keys: list[str], role: str, policy: Policy) -> DataFrame:
    return df.select(*keys, *policy.measures, F.lit(role).alias("role"))


def zone_inputs(projects: DataFrame, sponsorship_cells: DataFrame, policy: Policy) -> DataFrame:
    """Cells entering zones, tagged with their stream role."""
    zk = policy.key_list + ["overlap"]
    s = policy.streams
    role = F.when(F.col("funding") == s.partner, "pns").when(F.col("funding") == s.grant, "gnt")
    parts = _role_rows(sponsorship_cells, zk, "spn", policy).unionByName(
        projects.select(*zk, *policy.measures, role.alias("role")).where(F.col("role").isNotNull()))
    zoned = F.col("overlap").isNotNull()
    if policy.count_once:
        zoned = zoned & (F.col("overlap") != NO_OVERLAP)
    return parts.filter(zoned)


def zone_cells(projects: DataFrame, sponsorship_cells: DataFrame, policy: Policy) -> DataFrame:
    """Per zone, the largest of the three zoned streams in each bracket."""
    zk = policy.key_list + ["overlap"]
    aggs = [policy.each(f"greatest(sum(if(role = 'spn', {c}[{{i}}], null)), "
                        f"sum(if(role = 'pns', {c}[{{i}}], null)), "
                        f"max(if(role = 'gnt', {c}[{{i}}], null)))").alias(c) for c in ("m", "f")]
    if policy.things:
        aggs.append(F.sum("q").alias("q"))
    out = zone_inputs(projects, sponsorship_cells, policy).groupBy(*zk).agg(*aggs)
    return out.withColumns({c: _people(zk, c) for c in ("m", "f")})


def zone_stream_cells(projects: DataFrame, sponsorship_cells: DataFrame, policy: Policy) -> DataFrame:
    """Per zone and stream, the people of each zoned stream before the zone's maximum."""
    zk = policy.key_list + ["overlap"]
    s = policy.streams
    role = F.col("role")
    aggs = [policy.each(f"if(role = 'gnt', max({c}[{{i}}]), sum({c}[{{i}}]))").alias(c)
            for c in ("m", "f")]
    if policy.things:
        aggs.append(F.sum("q").alias("q"))
    out = (zone_inputs(projects, sponsorship_cells, policy)
           .groupBy(*zk, "role").agg(*aggs))
    out = out.withColumns({
        **{c: _people(zk, c) for c in ("m", "f")},
        "funding": (F.when(role == "spn", F.lit(s.sponsorship))
                    .when(role == "pns", F.lit(s.partner)).otherwise(F.lit(s.grant))),
    })
    return out.select(*zk, "funding", *policy.measures)


def country_cells(projects: DataFrame, zones: DataFrame, policy: Policy) -> DataFrame:
    """Per country key and bracket: max(zones + unzoned projects, GIK) + WFP."""
    k = policy.key_list
    s = policy.streams
    funding = F.col("funding")
    unzoned = F.col("overlap") == NO_OVERLAP
    if policy.count_once:
        unzoned = unzoned & ~F.coalesce(funding.isin(s.food, s.gift_in_kind), F.lit(False))
    # A project can have several parts at once, or none: then it only makes its country appear.
    parts = {"in_base": unzoned, "in_gik": funding == s.gift_in_kind, "in_food": funding == s.food}
    rows = projects.select(*k, *policy.measures, *[F.coalesce(has, F.lit(False)).alias(part)
                                                   for part, has in parts.items()])
    rows = rows.unionByName(zones.select(*k, *policy.measures, *[F.lit(part == "in_base").alias(part)
                                                                 for part in parts]))
    rules = {"in_base": "sum", "in_gik": "max", "in_food": "sum"}
    aggs = [policy.each(f"{rule}(if({part}, {c}[{{i}}], null))").alias(f"{part}_{c}")
            for c in ("m", "f") for part, rule in rules.items()]
    if policy.things:
        times = sum((F.col(part).cast("int") for part in parts), F.lit(0))
        aggs.append(F.sum(F.col("q") * times).alias("q"))
    out = rows.groupBy(*k).agg(*aggs).withColumns({
        c: F.expr(f"zip_with(zip_with(in_base_{c}, in_gik_{c}, (x, y) -> coalesce(greatest(x, y), 0D)), "
                  f"in_food_{c}, (x, y) -> x + coalesce(y, 0D))") for c in ("m", "f")})
    return out.select(*k, *[_people(k, c).alias(c) for c in ("m", "f")], *policy.measures[2:])


def level_counts(cells: DataFrame, keys: list[str], policy: Policy,
                 floor_only: bool = False) -> DataFrame:
    """Whole girls, boys, women, men, male, female and total of each group of cells;
    ``keys`` are those of its level.

    People are reconciled to a rounded-up total (or floored bucket by bucket with
    ``floor_only``); thing rows report their summed total and no people.
    """
    raw = [policy.people_of(sex, child) for child in (True, False) for sex in ("f", "m")]
    out = with_reconciled_counts(cells, *raw, floor_only=floor_only)
    if policy.things:
        is_thing = F.col("p_np") == "non-people"
        zero = F.lit(0).cast("long")
        counts = {name: F.when(is_thing, zero).otherwise(F.col(name)) for name in COUNT_COLUMNS}
        counts["total"] = F.when(is_thing, F.coalesce(F.col("q"), F.lit(0.0)).cast("long")) \
            .otherwise(F.col("total"))
        out = out.withColumns(counts)
    return out.select(*keys, *COUNT_COLUMNS)
