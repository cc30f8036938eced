"""Column functions that label, clean and classify result rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens of a result-type label and what each adds to the six-digit batch number:
# measure (ten-thousands), level (thousands), disaggregation (hundreds), year mode
# (tens) and manual origin (units). Tokens are matched in the lower-cased label.
BATCH_ID_BASE = 100000
BATCH_ID_TOKENS = (
    ("reach", 10000), ("meta", 20000),
    ("project_", 1000), ("program_", 2000), ("country_", 3000),
    ("sector_", 100), ("programming_type_", 200), ("causeid_", 300), ("indicator_", 400),
    ("single-year_", 10), ("multi-year_", 20),
    ("ghc", 1),
)

# Level-of-change labels, each ranked by its leading digit; anything else ranks 9.
LEVEL_OF_CHANGE_LABELS = (
    "1. Change of State | Status",
    "2.a. Utilization or Uptake of Services",
    "2.b. Individual Behaviour Change",
    "2.c.1. Perceived Agency and Powers",
    "2.c.2. Attitudes and Norms",
    "2.d.1. Enabling Policy Environment",
    "2.d.2. Institutional Sustainability",
    "3.a. Access - Improved infrastructure, availability and quality",
    "3.b. Change in Knowledge, Skills or Capacity",
    "3.c. Monitoring & Accountability",
    "4.a. Direct Provision",
    "4.b. Learning",
    "4.c. Systems Strengthening",
    "5.a. Infrastructure",
    "5.b.c. Training & Capacity Building",
    "6. Distribution of Resources",
)
UNLISTED_LEVEL_RANK = 9

# Priority links that do not count as a real link when ranking indicators
# (the third keeps the spelling used in the source data).
UNLINKED_PRIORITY_LABELS = ("Missing", "Poorly defined", "No PRTority link")

# Programming types folded into one crisis category for response reporting.
RESPONSE_TYPES = {"Crisis Response": "Response",
                  "Chronic emergencies & fragile contexts": "Response"}


def batch_id(result_type: Column) -> Column:
    """Six-digit batch number of a result-type label."""
    lowered = F.lower(result_type)
    total = F.lit(BATCH_ID_BASE).cast("long")
    for token, weight in BATCH_ID_TOKENS:
        total = total + F.when(lowered.contains(token), F.lit(weight)).otherwise(F.lit(0))
    return F.when(result_type.isNotNull(), total.cast("long"))


def result_type_label(mode: str, level: str, measure: str, dimension: str = "") -> str:
    """Label of one result grain, e.g. ``single-year__Project_Reach`` or
    ``multi-year_sector_Country_Reach``.

    The dimension slot is always kept, so an empty one leaves two underscores.
    """
    return f"{mode}-year_{dimension}_{level}_{measure}"


def normalize_period(period: Column) -> Column:
    """A multi-year period label (one containing an underscore) becomes FY_ALL."""
    return F.when(F.instr(period, "_") > 0, F.lit("FY_ALL")).otherwise(period)


def people_flag(p_np: Column) -> Column:
    """True for exactly 'people', false for exactly 'non-people', else null."""
    return F.when(p_np == "people", F.lit(True)).when(p_np == "non-people", F.lit(False))


def parse_bool_text(text: Column) -> Column:
    """True for exactly 'True', false for exactly 'False', else null."""
    return F.when(text == "True", F.lit(True)).when(text == "False", F.lit(False))


def coalesce_sector(sector: Column, meta_sector: Column) -> Column:
    return F.coalesce(sector, meta_sector)


def audit_timestamp(now: dt.datetime) -> Column:
    """``now`` truncated to the second, as a time-zone-free timestamp."""
    return F.date_trunc("second", F.lit(now).cast("timestamp_ntz")).cast("timestamp_ntz")


def level_of_change_rank(level_of_change: Column,
                         labels: tuple[str, ...] = LEVEL_OF_CHANGE_LABELS) -> Column:
    """Rank 1-6 (the label's leading digit) for listed labels, else 9."""
    pairs = []
    for label in labels:
        pairs += [F.lit(label), F.lit(int(label[0]))]
    mapping = F.create_map(*pairs)
    return F.coalesce(F.try_element_at(mapping, level_of_change),
                      F.lit(UNLISTED_LEVEL_RANK)).cast("int")


def people_rank(p_np: Column) -> Column:
    """1 for people rows, 999999 for everything else (null included)."""
    return F.when(p_np == "people", F.lit(1)).otherwise(F.lit(999999)).cast("int")


def priority_rank(priority_link: Column) -> Column:
    """999 when the indicator has no real priority link, else 1."""
    unlinked = priority_link.isNull() | priority_link.isin(*UNLINKED_PRIORITY_LABELS)
    return F.when(unlinked, F.lit(999)).otherwise(F.lit(1)).cast("int")


def merge_categories(value: Column, mapping: dict[str, str] = RESPONSE_TYPES) -> Column:
    """Replace listed values by their category; others stay as they are."""
    out = value
    for source, target in mapping.items():
        out = F.when(value == source, F.lit(target)).otherwise(out)
    return out
