"""Household estimate for sponsorship programmes.

A sponsorship programme knows how many registered children it has. With the country's
household size and sex and age shares this gives an estimate of the girls, boys, women
and men living in those households. Where the observed female children (or women) of a
programme fall short of the estimate, the estimate replaces the observed cells of that
age class, spread over brackets by the weights of the 'children' (or 'adults') group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachcast.functions.rounding import STABLE_DECIMALS
from reachcast.operators.cascade import Policy
from reachcast.operators.demographics import ADULTS_GROUP, CHILDREN_GROUP, BracketWeights

ESTIMATES = ["est_girls", "est_boys", "est_women", "est_men"]


def household_weights(weights: BracketWeights) -> DataFrame:
    """One row with the bracket weights of the 'children' and 'adults' groups at shift 0."""
    def of(group: str) -> Column:
        return F.max(F.when(F.col("age_group") == group, F.col("weights")))

    return F.broadcast(weights.table.where(F.col("shift") == 0).agg(
        of(CHILDREN_GROUP).alias("child_weights"), of(ADULTS_GROUP).alias("adult_weights")))


def observed_or_household(spn_cells: DataFrame, policy: Policy) -> DataFrame:
    """Sponsorship programmes with their observed female children and women, and which source
    each age class keeps ('observed' when observed >= estimate, else 'estimate', also when the
    estimate is missing). ``spn_cells`` carry the programmes' ``ESTIMATES``."""
    def source(obs: str, est: str):
        keeps = F.round(F.col(obs), STABLE_DECIMALS) >= F.round(F.col(est), STABLE_DECIMALS)
        return F.when(keeps, F.lit("observed")).otherwise(F.lit("estimate"))

    return spn_cells.withColumns({
        "observed_girls": policy.people_of("f", child=True),
        "observed_women": policy.people_of("f", child=False),
    }).withColumns({
        "children_source": source("observed_girls", "est_girls"),
        "adults_source": source("observed_women", "est_women"),
    })


def household_program_cells(decisions: DataFrame, hh_weights: DataFrame, policy: Policy) -> DataFrame:
    """Sponsorship programme cells after replacing short age classes by the estimate.

    ``decisions`` are those of ``observed_or_household``, with each programme's zone ``overlap``.
    """
    estimated = {f"__{c}_{group}": F.when(F.col(f"{group}_source") == "estimate",
                                          F.coalesce(F.col(f"est_{people}"), F.lit(0.0)))
                 for c, group, people in (("m", "children", "boys"), ("m", "adults", "men"),
                                          ("f", "children", "girls"), ("f", "adults", "women"))}
    is_child = ", ".join(str(child).lower() for child in policy.children)

    def people(c: str) -> Column:
        # Observed people if their class keeps them, and what the estimates bring to a bracket.
        terms = [f"if(if(child, children_source, adults_source) = 'observed', {c}[i], null)",
                 f"__{c}_children * child_weights[i]", f"__{c}_adults * adult_weights[i]"]
        return F.expr(f"transform(cast(array({is_child}) as array<boolean>), (child, i) -> "
                      f"if(coalesce({', '.join(terms)}) is null, null, "
                      + " + ".join(f"coalesce({term}, 0D)" for term in terms) + "))")

    return (decisions.crossJoin(hh_weights).withColumns(estimated)
            .select(*policy.key_list, "ivs_program_code", "overlap",
                    *[people(c).alias(c) for c in ("m", "f")]))
