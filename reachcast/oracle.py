"""Independent statements of job results as DuckDB SQL over the input tables.

Each entry states what one job returns, written from the job's rules rather than from
the Spark code, so the two can be compared on the same tables (registered as views
under their table names). The reach cascade is one SQL template
(``plans/reach_cascade.sql``) filled in per run; smaller jobs have their own files.
"""

from __future__ import annotations

from pathlib import Path

_PLANS = Path(__file__).parent / "plans"

COUNTS = "girls, boys, women, men, male, female, total"


def _sql(name: str) -> str:
    return (_PLANS / name).read_text()


def reconcile(source: str, keys: list[str]) -> str:
    """Whole girls, boys, women and men from the unrounded bucket sums in ``source``
    (g_raw, b_raw, w_raw, m_raw): a rounded-up target, half-to-even buckets and the
    remainder on the first non-zero bucket; then male, female and total."""
    k = ", ".join(keys)
    return f"""
      SELECT {k}, girls, boys, women, men, boys + men AS male, girls + women AS female,
             girls + boys + women + men AS total
      FROM (
        SELECT {k},
          CAST(rg + CASE WHEN g <> 0 THEN diff ELSE 0 END AS BIGINT) AS girls,
          CAST(rb + CASE WHEN g = 0 AND b <> 0 THEN diff ELSE 0 END AS BIGINT) AS boys,
          CAST(rw + CASE WHEN g = 0 AND b = 0 AND w <> 0 THEN diff ELSE 0 END AS BIGINT) AS women,
          CAST(rm + CASE WHEN g = 0 AND b = 0 AND w = 0 AND m <> 0 THEN diff ELSE 0 END AS BIGINT) AS men
        FROM (
          SELECT *, target - (rg + rb + rw + rm) AS diff
          FROM (
            SELECT *, round_even(g, 0) AS rg, round_even(b, 0) AS rb, round_even(w, 0) AS rw,
                   round_even(m, 0) AS rm,
                   CASE WHEN round(g + b + w + m, 6) < 1 THEN 1
                        WHEN round(g + b + w + m, 6) - floor(round(g + b + w + m, 6)) < 0.0001
                          THEN floor(round(g + b + w + m, 6))
                        ELSE ceil(round(g + b + w + m, 6)) END AS target
            FROM (
              SELECT {k}, round(coalesce(g_raw, 0), 6) AS g, round(coalesce(b_raw, 0), 6) AS b,
                     round(coalesce(w_raw, 0), 6) AS w, round(coalesce(m_raw, 0), 6) AS m
              FROM {source}))))"""


def _null_safe(keys: list[str], left: str, right: str) -> str:
    return " AND ".join(f"{left}.{k} IS NOT DISTINCT FROM {right}.{k}" for k in keys)


SINGLE_YEAR_ROWS = "SELECT *, 0 AS shift FROM flagged"
MULTI_YEAR_ROWS = """
  SELECT * REPLACE ('FY{a}_{b}' AS period), {b} - CAST(substr(period, 3) AS INT) AS shift
  FROM flagged
  WHERE regexp_full_match(period, 'FY[0-9]+') AND CAST(substr(period, 3) AS INT) BETWEEN {a} AND {b}"""
RESPONSE_ROWS = """
  SELECT * REPLACE (CASE WHEN programming_type IN ('Crisis Response',
                      'Chronic emergencies & fragile contexts') THEN 'Response'
                    ELSE programming_type END AS programming_type), 0 AS shift
  FROM flagged"""
CAUSE_ROWS = """
  SELECT f.*, c.causeid, 0 AS shift
  FROM flagged f JOIN causes c
    ON f.project_code = c.ivs_project_code
   AND (c.objectivecode = 'All' OR c.objectivecode = f.ivs_objective_code)
  WHERE f.period = '{period}' AND c.fy23_data_status = 'Available'
    AND c.ivs_project_code IS NOT NULL"""


def reach_cascade(rows: str = SINGLE_YEAR_ROWS, dims: tuple[str, ...] = (),
                  count_once: bool = False) -> str:
    """The reach cascade over ``rows`` with ``dims`` added to the keys; the caller
    appends a SELECT from one of its levels."""
    keys = ["period", "country", *dims]
    pk = keys + ["ivs_program_code"]
    zoned = "overlap IS NOT NULL"
    unzoned = "overlap = 'No Overlap'"
    if count_once:
        zoned += " AND overlap <> 'No Overlap'"
        unzoned += " AND NOT coalesce(funding IN ('WFP', 'GIK'), false)"
    return _sql("reach_cascade.sql").format(
        rows=rows, K=", ".join(keys), gK=", ".join(f"g.{k}" for k in keys),
        K_null="(" + " OR ".join(f"{k} IS NULL" for k in keys) + ")",
        on_K=_null_safe(keys, "g", "c"), on_PK=_null_safe(pk, "g", "c"),
        on_PK_e=_null_safe(pk, "g", "e"), zoned=zoned, unzoned=unzoned,
        reconcile_proj=reconcile("proj_raw", keys + ["overlap", "funding", "ivs_program_code",
                                                      "project_code"]),
        reconcile_zone=reconcile("zone_raw", keys + ["overlap"]),
        reconcile_country=reconcile("country_raw", keys))


def _multi(a: int = 16, b: int = 23) -> str:
    return MULTI_YEAR_ROWS.format(a=a, b=b)


PROJECT_COLS = "period, country, overlap, funding, ivs_program_code, project_code"
PROGRAM_SELECT = f"""
  SELECT period, country, funding, ivs_program_code, {COUNTS} FROM (
    SELECT period, country, ivs_program_code, funding, girls, boys, women, men,
           boys + men AS male, girls + women AS female, girls + boys + women + men AS total
    FROM spn_counts
    UNION ALL
    SELECT period, country, ivs_program_code, funding, sum(girls), sum(boys), sum(women),
           sum(men), sum(male), sum(female), sum(total)
    FROM proj_counts WHERE funding IS NOT NULL AND funding NOT IN ('SPN', 'GIK')
    GROUP BY period, country, ivs_program_code, funding
    UNION ALL
    SELECT period, country, ivs_program_code, funding, max(girls), max(boys), max(women),
           max(men), max(male), max(female), max(total)
    FROM proj_counts WHERE funding = 'GIK'
    GROUP BY period, country, ivs_program_code, funding)"""

ORACLE_SQL: dict[str, str] = {
    "reach_project": reach_cascade() + f"SELECT {PROJECT_COLS}, {COUNTS} FROM proj_counts",
    "reach_program_spn": reach_cascade() + f"""
      SELECT period, country, ivs_program_code, overlap, funding, girls, boys, women, men,
             boys + men AS male, girls + women AS female, girls + boys + women + men AS total
      FROM spn_counts""",
    "reach_program_additive": reach_cascade() + f"""
      SELECT period, country, funding, ivs_program_code, sum(girls) AS girls, sum(boys) AS boys,
             sum(women) AS women, sum(men) AS men, sum(male) AS male, sum(female) AS female,
             sum(total) AS total
      FROM proj_counts WHERE funding IS NOT NULL AND funding NOT IN ('SPN', 'GIK')
      GROUP BY ALL""",
    "reach_program_gik": reach_cascade() + f"""
      SELECT period, country, funding, ivs_program_code, max(girls) AS girls, max(boys) AS boys,
             max(women) AS women, max(men) AS men, max(male) AS male, max(female) AS female,
             max(total) AS total
      FROM proj_counts WHERE funding = 'GIK' GROUP BY ALL""",
    "reach_program": reach_cascade() + PROGRAM_SELECT,
    "household_estimate": reach_cascade() + """
      SELECT e.period, e.country, e.ivs_program_code, e.est_girls, e.est_boys, e.est_women, e.est_men
      FROM estimates e
      WHERE (e.period, e.country, e.ivs_program_code) IN (
        SELECT (period, country, ivs_program_code) FROM hub WHERE funding = 'SPN')""",
    "observed_or_household": reach_cascade() + """
      SELECT period, country, ivs_program_code, observed_girls, observed_women,
             children_source, adults_source
      FROM choices""",
    "reach_zone": reach_cascade() + f"""
      SELECT period, country, overlap, 'Mixed' AS funding, {COUNTS} FROM zone_counts""",
    "reach_country": reach_cascade() + f"SELECT period, country, {COUNTS} FROM country_counts",
    "reach_country_count_once": reach_cascade(count_once=True)
    + f"SELECT period, country, {COUNTS} FROM country_counts",
    "reach_global": reach_cascade() + """
      SELECT period, sum(girls) AS girls, sum(boys) AS boys, sum(women) AS women,
             sum(men) AS men, sum(male) AS male, sum(female) AS female, sum(total) AS total
      FROM country_counts GROUP BY period""",
    "reach_by_sector": reach_cascade(dims=("sector",))
    + f"SELECT period, country, sector, {COUNTS} FROM country_counts",
    "reach_by_programming_type": reach_cascade(dims=("programming_type",))
    + f"SELECT period, country, programming_type, {COUNTS} FROM country_counts",
    "reach_by_response_type": reach_cascade(RESPONSE_ROWS, dims=("programming_type",))
    + f"SELECT period, country, programming_type, {COUNTS} FROM country_counts",
    "reach_by_cause": reach_cascade(CAUSE_ROWS.format(period="FY23"), dims=("causeid",))
    + f"SELECT period, country, causeid, {COUNTS} FROM country_counts",
    "reach_multi_year": reach_cascade(_multi())
    + f"SELECT period, country, {COUNTS} FROM country_counts",
    "reach_multi_year_by_sector": reach_cascade(_multi(), dims=("sector",))
    + f"SELECT period, country, sector, {COUNTS} FROM country_counts",
    "reach_project_multi_year": reach_cascade(_multi())
    + f"SELECT {PROJECT_COLS}, {COUNTS} FROM proj_counts",
    "reach_program_multi_year": reach_cascade(_multi()) + PROGRAM_SELECT,
}


# ---------------------------------------------------------------- hub-level jobs

HUB_COLUMNS = ("row_id, period, year, country, ivs_program_code, project_code, funding, overlap, "
               "sector_for_reporting_in_fy23, external_programming_type, objective_level, "
               "ivs_objective_code, indicator_code, indicator_statement, unit_of_measure, "
               "unit_of_analysis, p_np, age_group, sex_disaggregation, numerator, denominator, "
               "equivalency, meta_link, meta_sector, meta_statement, level_of_change, multi_year, "
               "priority_link, rc_number, avg_hh_size, male_percentage, female_percentage, "
               "under_18_percentage, over_18_percentage, submitted_at").split(", ")
COPY_COLUMNS = ", ".join(c for c in HUB_COLUMNS if c not in ("row_id", "submitted_at"))

# The sixteen level-of-change labels ranked by their leading digit.
LEVEL_LABELS = (
    "1. Change of State | Status", "2.a. Utilization or Uptake of Services",
    "2.b. Individual Behaviour Change", "2.c.1. Perceived Agency and Powers",
    "2.c.2. Attitudes and Norms", "2.d.1. Enabling Policy Environment",
    "2.d.2. Institutional Sustainability",
    "3.a. Access - Improved infrastructure, availability and quality",
    "3.b. Change in Knowledge, Skills or Capacity", "3.c. Monitoring & Accountability",
    "4.a. Direct Provision", "4.b. Learning", "4.c. Systems Strengthening",
    "5.a. Infrastructure", "5.b.c. Training & Capacity Building",
    "6. Distribution of Resources")
_LEVEL_LIST = ", ".join("'" + label.replace("'", "''") + "'" for label in LEVEL_LABELS)
LOC_RANK = (f"CAST(CASE WHEN level_of_change IN ({_LEVEL_LIST}) "
            "THEN CAST(left(level_of_change, 1) AS INT) ELSE 9 END AS INT)")

# Result-type tokens and their batch-number weights.
BATCH_TOKENS = (("reach", 10000), ("meta", 20000), ("project_", 1000), ("program_", 2000),
                ("country_", 3000), ("sector_", 100), ("programming_type_", 200),
                ("causeid_", 300), ("indicator_", 400), ("single-year_", 10),
                ("multi-year_", 20), ("ghc", 1))
BATCH_ID = "CAST(100000 + " + " + ".join(
    f"CASE WHEN contains(lower(result_type), '{t}') THEN {w} ELSE 0 END"
    for t, w in BATCH_TOKENS) + " AS BIGINT)"

ROW_COUNTS = reach_cascade() + """,
row_raw AS (
  SELECT r.row_id,
         sum(CASE WHEN c.is_child THEN c.f END) AS g_raw, sum(CASE WHEN c.is_child THEN c.m END) AS b_raw,
         sum(CASE WHEN NOT c.is_child THEN c.f END) AS w_raw, sum(CASE WHEN NOT c.is_child THEN c.m END) AS m_raw
  FROM rows r LEFT JOIN cells c ON c.row_id = r.row_id
  WHERE r.is_valid GROUP BY r.row_id),
row_counts AS ({reconcile})
"""

LIVE = "(SELECT * FROM result_archive WHERE archive_date = (SELECT max(archive_date) FROM result_archive))"


def _view(lo: int, hi: int, id_col: str, code_col: str) -> str:
    return (f"SELECT period, country_name, {id_col}, {code_col}, girls, boys, women, men, total, "
            f"insert_date, update_date FROM {LIVE} WHERE batch_id >= {lo} AND batch_id < {hi}")


_TEXT_LIMITS = (("result_type", 100), ("country_name", 50), ("period", 20), ("sector", 100),
                ("ivs_program_code", 50), ("ivs_project_code", 50), ("programming_type", 100),
                ("ivs_indicator_code", 200))

ORACLE_SQL.update({
    "hub_ingest": """
      SELECT * RENAME (sector_for_reporting_in_fy23 AS sector,
                       external_programming_type AS programming_type)
      FROM hub_results
      WHERE coalesce(age_group IN (SELECT age_group FROM agemap), false)
        AND numerator IS NOT NULL AND numerator >= 0 AND equivalency IS NOT NULL
        AND coalesce(p_np IN ('people', 'non-people'), false)""",
    "age_weights": reach_cascade()
    + "SELECT age_group, CAST(shift AS INT) AS shift, bracket, weight FROM weights",
    "cohort_shift": """
      SELECT row_id, period AS original_period, 'FY16_23' AS period,
             CAST(23 - TRY_CAST(substr(period, 3) AS INT) AS INT) AS shift
      FROM hub_results
      WHERE regexp_full_match(period, 'FY[0-9]+')
        AND TRY_CAST(substr(period, 3) AS INT) BETWEEN 16 AND 23""",
    "indicator_cells": reach_cascade() + "SELECT row_id, bracket, m, f FROM cells",
    "demographic_totals": ROW_COUNTS.format(reconcile=reconcile("row_raw", ["row_id"]))
    + f"SELECT row_id, {COUNTS} FROM row_counts",
    "indicator_counts_multi_year": ROW_COUNTS.replace(
        reach_cascade(), reach_cascade(_multi())).format(
        reconcile=reconcile("row_raw", ["row_id"]))
    + f"SELECT row_id, 'FY16_23' AS period, {COUNTS} FROM row_counts",
    "non_people_value": """
      SELECT row_id, numerator AS total, CAST(0 AS BIGINT) AS girls, CAST(0 AS BIGINT) AS boys,
             CAST(0 AS BIGINT) AS women, CAST(0 AS BIGINT) AS men
      FROM hub_results WHERE p_np = 'non-people' AND numerator IS NOT NULL""",
    "level_of_change_rank": f"""
      SELECT level_of_change, {LOC_RANK} AS loc_rank, count(*) AS n_rows
      FROM hub_results GROUP BY level_of_change""",
    "rank_keys": f"""
      SELECT row_id,
             CAST(CASE WHEN p_np = 'people' THEN 1 ELSE 999999 END AS INT) AS uoa_rank,
             CAST(CASE WHEN priority_link IS NULL OR priority_link IN
                  ('Missing', 'Poorly defined', 'No PRTority link') THEN 999 ELSE 1 END AS INT)
               AS indicator_rank,
             {LOC_RANK} AS loc_rank
      FROM hub_results""",
    "statement_frequency": """
      SELECT row_id, CASE WHEN indicator_statement IS NOT NULL
             THEN count(*) OVER (PARTITION BY indicator_statement) END AS statement_count
      FROM hub_results""",
    "submission_lateness": """
      SELECT country, period, count(*) AS n_rows,
             count(*) FILTER (WHERE submitted_at > make_timestamp(
               2000 + TRY_CAST(substr(period, 3) AS INT), 10, 1, 0, 0, 0) + INTERVAL 90 DAY
               AND regexp_full_match(period, 'FY[0-9][0-9]')) AS n_late,
             min(submitted_at) AS first_submitted, max(submitted_at) AS last_submitted
      FROM hub_results GROUP BY country, period""",
    "dedupe_submissions": f"""
      SELECT min(row_id) AS row_id, count(*) AS n_copies, max(row_id) AS last_row_id
      FROM hub_results GROUP BY {COPY_COLUMNS}""",
    "hub_quality_report": f"""
      WITH g AS (
        SELECT *, row_id <> min(row_id) OVER (PARTITION BY {COPY_COLUMNS}) AS is_repeat
        FROM hub_results),
      p AS (
        SELECT period, 'unknown_age_group' AS problem FROM g
          WHERE NOT coalesce(age_group IN (SELECT age_group FROM agemap), false)
        UNION ALL SELECT period, 'bad_sex' FROM g
          WHERE NOT coalesce(sex_disaggregation IN ('Male', 'Female', 'Total'), false)
        UNION ALL SELECT period, 'bad_p_np' FROM g
          WHERE NOT coalesce(p_np IN ('people', 'non-people'), false)
        UNION ALL SELECT period, 'bad_funding' FROM g
          WHERE NOT coalesce(funding IN ('SPN', 'PNS', 'GNT', 'GIK', 'WFP', 'OTH'), false)
        UNION ALL SELECT period, 'null_numerator' FROM g WHERE numerator IS NULL
        UNION ALL SELECT period, 'negative_numerator' FROM g WHERE numerator < 0
        UNION ALL SELECT period, 'null_equivalency' FROM g WHERE equivalency IS NULL
        UNION ALL SELECT period, 'null_overlap' FROM g WHERE overlap IS NULL
        UNION ALL SELECT period, 'repeated' FROM g WHERE is_repeat)
      SELECT problem, period, count(*) AS n_rows FROM p GROUP BY problem, period""",
    "attach_causes": """
      SELECT h.row_id, c.causeid, c.objectivecode, c.descode
      FROM hub_results h JOIN causes c
        ON h.project_code = c.ivs_project_code
       AND (c.objectivecode = 'All' OR c.objectivecode = h.ivs_objective_code)
      WHERE h.period = 'FY23' AND c.fy23_data_status = 'Available'
        AND c.ivs_project_code IS NOT NULL""",
    "lookup_surrogate_ids": """
      SELECT h.row_id, p.id AS project_id, g.id AS program_id
      FROM hub_results h
      LEFT JOIN (SELECT ivs_project_code, max(dim_project_id) AS id FROM dim_project GROUP BY 1) p
        ON p.ivs_project_code = h.project_code
      LEFT JOIN (SELECT ivs_program_code, max(dim_program_id) AS id FROM dim_program GROUP BY 1) g
        ON g.ivs_program_code = h.ivs_program_code""",
    "clean_result_fields": """
      SELECT row_id, CASE WHEN contains(period, '_') THEN 'FY_ALL' ELSE period END AS period_clean,
             CASE p_np WHEN 'people' THEN true WHEN 'non-people' THEN false END AS is_people,
             coalesce(sector_for_reporting_in_fy23, meta_sector) AS sector
      FROM hub_results""",
    "regroup_indicators": """
      SELECT row_id, 'Training' AS meta_link, meta_link AS original_meta_link
      FROM hub_results
      WHERE contains(meta_link, 'IVS')
        AND meta_link IN ('IVS-GIC-062', 'IVS-GIC-063', 'IVS-GIC-244')""",
    "list_snapshots": """
      SELECT CAST(row_number() OVER (ORDER BY archive_date DESC) AS INT) AS snapshot_no,
             archive_date, count(*) AS row_count
      FROM result_archive GROUP BY archive_date""",
    "prune_archive": """
      SELECT * FROM result_archive WHERE archive_date IN (
        SELECT DISTINCT archive_date FROM result_archive ORDER BY archive_date DESC LIMIT 10)""",
    "restore_snapshot": f"SELECT * EXCLUDE (archive_date) FROM {LIVE}",
    "view_project_reach": _view(111000, 111100, "project_id", "ivs_project_code"),
    "view_program_reach": _view(112000, 112100, "program_id", "ivs_program_code"),
    "view_program_meta": _view(122000, 122100, "program_id", "ivs_program_code"),
    "view_project_indicator": """
      SELECT h.row_id, h.indicator_code, h.period, h.project_code, h.numerator,
             r.indicator_statement
      FROM hub_results h JOIN indicator_registry r ON r.indicator_code = h.indicator_code""",
    "view_active_projects": """
      SELECT d.dim_project_id, d.ivs_project_code, d.project_type, d.active_ind,
             t.projecttype_id, t.projecttype_name
      FROM dim_project d JOIN project_type t ON d.project_type = t.projecttype_id
      WHERE d.active_ind = 'Y'""",
    "batch_id": f"""
      SELECT result_type, {BATCH_ID} AS batch_id FROM (
        SELECT result_type FROM staged_results UNION SELECT result_type FROM result_archive)
      WHERE result_type IS NOT NULL""",
    "conform_schema": """
      SELECT unnamed_0, 'null_result_type' AS rule, CAST(NULL AS VARCHAR) AS column_name
        FROM staged_results WHERE result_type IS NULL
      UNION ALL SELECT unnamed_0, 'null_period', NULL FROM staged_results WHERE period IS NULL
      UNION ALL SELECT unnamed_0, 'null_count', NULL FROM staged_results
        WHERE girls IS NULL OR boys IS NULL OR women IS NULL OR men IS NULL
      UNION ALL SELECT unnamed_0, 'bad_is_people', NULL FROM staged_results
        WHERE is_people IS NOT NULL AND is_people NOT IN ('True', 'False')
      """ + "".join(f"""
      UNION ALL SELECT unnamed_0, 'too_long', '{c}' FROM staged_results WHERE length({c}) > {n}"""
                    for c, n in _TEXT_LIMITS),
    "ingest_manual_results": """
      SELECT period, country, ivs_program_code, meta_link, p_np, girls, boys, women, men, total,
             'single-year__Program_Meta_GHC' AS result_type, CAST(122011 AS BIGINT) AS batch_id,
             CASE p_np WHEN 'people' THEN true WHEN 'non-people' THEN false END AS is_people
      FROM manual_results""",
})


# ---------------------------------------------------------------- parent indicators

META_KEYS = ["period", "country", "meta_link", "meta_sector", "meta_statement", "multi_year",
             "p_np", "level_of_change"]
META_COLS = ", ".join(META_KEYS)
TRAINING_CODES = "('IVS-GIC-062', 'IVS-GIC-063', 'IVS-GIC-244')"
TRAINING_ROWS = f"""
  SELECT * REPLACE ('Training' AS meta_link) FROM flagged
  WHERE is_valid AND contains(meta_link, 'IVS') AND meta_link IN {TRAINING_CODES}"""
ALL_LINK_ROWS = "SELECT * FROM flagged WHERE is_valid AND contains(meta_link, 'IVS')"
DISTINCT_CAUSES = """(
  SELECT DISTINCT causeid, ivs_project_code, objectivecode FROM causes
  WHERE fy23_data_status = 'Available' AND ivs_project_code IS NOT NULL)"""
CAUSE_LINKED_ROWS = f"""
  SELECT l.*, c.causeid FROM ({TRAINING_ROWS}) l JOIN {DISTINCT_CAUSES} c
    ON l.project_code = c.ivs_project_code
   AND (c.objectivecode IS NULL OR c.objectivecode = 'All' OR c.objectivecode = l.ivs_objective_code)
  WHERE l.period = 'FY23'"""


def meta_counts(source: str, keys: list[str]) -> str:
    """Counts of a parent-indicator level: people reconciled from the bucket sums,
    things (p_np 'non-people') reporting their summed total ``q`` and no people."""
    k = ", ".join(keys)
    thing = "p_np = 'non-people'"
    return f"""
      SELECT {k}, {", ".join(f"CASE WHEN {thing} THEN 0 ELSE {c} END AS {c}"
                             for c in ("girls", "boys", "women", "men", "male", "female"))},
             CASE WHEN {thing} THEN CAST(coalesce(q, 0) AS BIGINT) ELSE total END AS total
      FROM ({reconcile(source, keys + ["q"])})"""


def meta_cascade(linked: str = TRAINING_ROWS, extra: tuple[str, ...] = (),
                 keys: list[str] | None = None) -> str:
    """The parent-indicator cascade over ``linked`` rows, keyed by the parent keys (or
    ``keys``) plus ``extra``; the caller appends a SELECT from one of its levels."""
    keys = (META_KEYS if keys is None else keys) + list(extra)
    pk = keys + ["ivs_program_code"]
    return _sql("meta_cascade.sql").format(
        linked=linked, MK=", ".join(keys), gMK=", ".join(f"g.{k}" for k in keys),
        MK_null="(" + " OR ".join(f"{k} IS NULL" for k in keys) + ")",
        gMK_null="(" + " OR ".join(f"g.{k} IS NULL" for k in keys) + ")",
        on_MK=_null_safe(keys, "g", "c"), on_MPK=_null_safe(pk, "g", "c"),
        on_MPK_p=_null_safe(pk, "g", "p"), on_MPK_o=_null_safe(pk, "g", "o"),
        reconcile_proj=meta_counts("proj_raw", keys + ["ivs_program_code", "project_code",
                                                        "overlap", "funding"]),
        reconcile_spn=meta_counts("spn_raw", keys + ["ivs_program_code", "funding"]),
        reconcile_class=meta_counts("class_raw", keys + ["ivs_program_code", "funding"]),
        reconcile_zone=meta_counts("zone_raw", keys + ["overlap"]),
        reconcile_country=meta_counts("country_raw", keys))


META_GLOBAL = """
  SELECT period, meta_link, meta_sector, meta_statement, multi_year, p_np, level_of_change,
         sum(girls) AS girls, sum(boys) AS boys, sum(women) AS women, sum(men) AS men,
         sum(male) AS male, sum(female) AS female, sum(total) AS total
  FROM country_counts GROUP BY ALL"""
META_PROJECT_KEYS = f"{META_COLS}, ivs_program_code, project_code, overlap, funding"
META_PROGRAM_KEYS = f"{META_COLS}, ivs_program_code, funding"


def _ranked(level: str, keys: str, groups: str) -> str:
    key_order = ", ".join(f"{k.strip()} ASC NULLS LAST" for k in keys.split(","))
    return f"""
      SELECT {keys}, total, {LOC_RANK} AS loc_rank,
             CAST(row_number() OVER (PARTITION BY {groups} ORDER BY
               CASE WHEN p_np = 'people' THEN 0 ELSE 1 END,
               CASE WHEN p_np = 'people' THEN {LOC_RANK} ELSE 0 END ASC NULLS LAST,
               total DESC NULLS LAST, {key_order}) AS INT) AS rank
      FROM {level} WHERE p_np IN ('people', 'non-people')"""


ORACLE_SQL.update({
    "meta_project": meta_cascade() + f"SELECT {META_PROJECT_KEYS}, {COUNTS} FROM proj_counts",
    "meta_program": meta_cascade() + f"SELECT {META_PROGRAM_KEYS}, {COUNTS} FROM program_counts",
    "meta_zone": meta_cascade()
    + f"SELECT {META_COLS}, overlap, 'Mixed' AS funding, {COUNTS} FROM zone_counts",
    "meta_country": meta_cascade() + f"SELECT {META_COLS}, {COUNTS} FROM country_counts",
    "meta_country_all_links": meta_cascade(ALL_LINK_ROWS)
    + f"SELECT {META_COLS}, {COUNTS} FROM country_counts",
    "meta_global": meta_cascade() + META_GLOBAL,
    "meta_by_cause": meta_cascade(CAUSE_LINKED_ROWS, extra=("causeid",))
    + f"SELECT {META_COLS}, causeid, {COUNTS} FROM country_counts",
    "control_totals": meta_cascade() + f""",
      global_counts AS ({META_GLOBAL}),
      levels AS (
        SELECT 'project' AS level, girls, boys, women, men, total FROM proj_counts
        UNION ALL SELECT 'program', girls, boys, women, men, total FROM program_counts
        UNION ALL SELECT 'country', girls, boys, women, men, total FROM country_counts
        UNION ALL SELECT 'global', girls, boys, women, men, total FROM global_counts)
      SELECT n.level, CAST(coalesce(sum(girls), 0) AS BIGINT) AS girls,
             CAST(coalesce(sum(boys), 0) AS BIGINT) AS boys,
             CAST(coalesce(sum(women), 0) AS BIGINT) AS women,
             CAST(coalesce(sum(men), 0) AS BIGINT) AS men,
             CAST(coalesce(sum(total), 0) AS BIGINT) AS total
      FROM (VALUES ('project'), ('program'), ('country'), ('global')) n(level)
      LEFT JOIN levels USING (level) GROUP BY n.level""",
    "rank_in_project": meta_cascade() + _ranked("proj_counts", META_PROJECT_KEYS,
                                                "country, project_code, period"),
    "rank_in_program": meta_cascade() + _ranked("program_counts", META_PROGRAM_KEYS,
                                                "country, ivs_program_code, period"),
    "rank_in_country": meta_cascade() + _ranked("country_counts", META_COLS, "country, period"),
    "rank_global": meta_cascade() + f""",
      global_counts AS ({META_GLOBAL})"""
    + _ranked("global_counts", META_COLS.replace("country, ", ""), "period"),
})


CAUSE_PROJECT_ROWS = f"""
  SELECT f.*, c.causeid FROM flagged f JOIN {DISTINCT_CAUSES} c
    ON f.project_code = c.ivs_project_code
   AND (c.objectivecode IS NULL OR c.objectivecode = 'All' OR c.objectivecode = f.ivs_objective_code)
  WHERE f.is_valid AND f.period = 'FY23'"""

def _meta_zone_streams() -> str:
    mk = ", ".join(META_KEYS)
    null = "(" + " OR ".join(f"{k} IS NULL" for k in META_KEYS) + ")"
    return meta_cascade() + f""",
      stream_cells AS (
        SELECT {mk}, overlap, role, bracket, is_child,
               CASE WHEN {null} THEN 0 ELSE coalesce(
                 CASE WHEN role = 'gnt' THEN max(m) ELSE sum(m) END, 0) END AS m,
               CASE WHEN {null} THEN 0 ELSE coalesce(
                 CASE WHEN role = 'gnt' THEN max(f) ELSE sum(f) END, 0) END AS f,
               sum(q) AS q
        FROM zone_in WHERE overlap IS NOT NULL
        GROUP BY {mk}, overlap, role, bracket, is_child),
      stream_raw AS (
        SELECT {mk}, overlap, upper(role) AS funding, sum(q) AS q,
               sum(CASE WHEN is_child THEN f END) AS g_raw, sum(CASE WHEN is_child THEN m END) AS b_raw,
               sum(CASE WHEN NOT is_child THEN f END) AS w_raw,
               sum(CASE WHEN NOT is_child THEN m END) AS m_raw
        FROM stream_cells GROUP BY {mk}, overlap, role),
      stream_counts AS ({meta_counts("stream_raw", META_KEYS + ["overlap", "funding"])})
      SELECT {META_COLS}, overlap, funding, {COUNTS} FROM stream_counts"""


ORACLE_SQL["meta_zone_streams"] = _meta_zone_streams()

ORACLE_SQL.update({
    "reach_zone_streams": reach_cascade() + f""",
      stream_cells AS (
        SELECT period, country, overlap, role, bracket, is_child,
               CASE WHEN period IS NULL OR country IS NULL THEN 0 ELSE coalesce(
                 CASE WHEN role = 'gnt' THEN max(m) ELSE sum(m) END, 0) END AS m,
               CASE WHEN period IS NULL OR country IS NULL THEN 0 ELSE coalesce(
                 CASE WHEN role = 'gnt' THEN max(f) ELSE sum(f) END, 0) END AS f
        FROM zone_in WHERE overlap IS NOT NULL
        GROUP BY period, country, overlap, role, bracket, is_child),
      stream_raw AS (
        SELECT period, country, overlap, upper(role) AS funding,
               sum(CASE WHEN is_child THEN f END) AS g_raw, sum(CASE WHEN is_child THEN m END) AS b_raw,
               sum(CASE WHEN NOT is_child THEN f END) AS w_raw,
               sum(CASE WHEN NOT is_child THEN m END) AS m_raw
        FROM stream_cells GROUP BY period, country, overlap, role),
      stream_counts AS ({reconcile("stream_raw", ["period", "country", "overlap", "funding"])})
      SELECT period, country, overlap, funding, {COUNTS} FROM stream_counts""",
    "project_cause_extract": meta_cascade(CAUSE_PROJECT_ROWS,
                                          keys=["period", "country", "causeid", "p_np"])
    + f"""SELECT period, country, causeid, p_np, ivs_program_code, project_code, overlap, funding,
                 {COUNTS} FROM proj_counts""",
    "rank_indicators": ROW_COUNTS.format(reconcile=reconcile("row_raw", ["row_id"])) + f""",
      meta_rows AS (
        SELECT h.* REPLACE ('Training' AS meta_link)
        FROM hub_results h JOIN flagged v USING (row_id)
        WHERE v.is_valid AND contains(h.meta_link, 'IVS') AND h.meta_link IN {TRAINING_CODES}),
      keyed AS (
        SELECT m.row_id, m.country, m.project_code, m.period,
               CAST(CASE WHEN m.p_np = 'people' THEN rc.total ELSE 0 END AS BIGINT) AS totalrank,
               {LOC_RANK} AS loc_rank,
               CASE WHEN m.p_np = 'people' THEN 1 ELSE 999999 END AS uoa_rank,
               CASE WHEN m.priority_link IS NULL OR m.priority_link IN
                    ('Missing', 'Poorly defined', 'No PRTority link') THEN 999 ELSE 1 END
                 AS indicator_rank,
               CASE WHEN m.indicator_statement IS NOT NULL
                    THEN count(*) OVER (PARTITION BY m.indicator_statement) END AS statement_count
        FROM meta_rows m LEFT JOIN row_counts rc USING (row_id))
      SELECT row_id, country, project_code, period, totalrank,
             CAST(row_number() OVER (PARTITION BY country, project_code, period ORDER BY
               loc_rank ASC NULLS LAST, totalrank DESC NULLS LAST, uoa_rank ASC NULLS LAST,
               indicator_rank ASC NULLS LAST, statement_count DESC NULLS LAST, row_id) AS INT) AS rank
      FROM keyed""",
})


# ---------------------------------------------------------------- published tables

VALUE_KEYS = ("result_type, period, ivs_project_code, ivs_objective_code, indicator_code, age_group, "
              "sex_disaggregation")
ORACLE_SQL["snapshot_changes"] = f"""
  WITH numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY archive_date DESC) AS n FROM indicator_archive),
  sums AS (
    SELECT n, {VALUE_KEYS}, coalesce(sum(numerator), 0) AS numerator, coalesce(sum(total), 0) AS total
    FROM numbered WHERE n <= 2 GROUP BY ALL),
  newer AS (SELECT * FROM sums WHERE n = 1), older AS (SELECT * FROM sums WHERE n = 2)
  SELECT {", ".join(f"CASE WHEN a.n IS NULL THEN b.{k} ELSE a.{k} END AS {k}"
                    for k in VALUE_KEYS.split(", "))},
         CASE WHEN b.n IS NULL THEN 'added' WHEN a.n IS NULL THEN 'removed' ELSE 'changed' END AS change,
         CAST(b.numerator AS DECIMAL(38,2)) AS old_numerator,
         CAST(a.numerator AS DECIMAL(38,2)) AS new_numerator,
         CAST(b.total AS DECIMAL(38,2)) AS old_total, CAST(a.total AS DECIMAL(38,2)) AS new_total
  FROM newer a FULL JOIN older b ON {_null_safe(VALUE_KEYS.split(", "), "a", "b")}
  WHERE a.n IS NULL OR b.n IS NULL OR a.numerator <> b.numerator OR a.total <> b.total"""


def with_reach_ages(sql: str) -> str:
    """``sql`` with the age map of the reach runs."""
    return sql.replace("FROM agemap", "FROM agemap_reach")


def _indicator_rows(rows: str, label: str, number: int, period: str) -> str:
    counted = ROW_COUNTS.replace(reach_cascade(), reach_cascade(rows)).format(
        reconcile=reconcile("row_raw", ["row_id"]))
    return with_reach_ages(f"""
      SELECT CAST({number} AS BIGINT) AS batch_id, '{label}' AS result_type,
             CAST(NULL AS VARCHAR) AS country_id, h.country AS country_name, {period} AS period, h.year,
             h.sector_for_reporting_in_fy23 AS sector,
             (SELECT max(dim_program_id) FROM dim_program d
              WHERE d.ivs_program_code = h.ivs_program_code) AS program_id, h.ivs_program_code,
             (SELECT max(dim_project_id) FROM dim_project d
              WHERE d.ivs_project_code = h.project_code) AS project_id,
             h.project_code AS ivs_project_code, h.external_programming_type AS programming_type,
             h.objective_level, h.ivs_objective_code, CAST(NULL AS VARCHAR) AS indicator_id,
             h.indicator_code, CAST(NULL AS BIGINT) AS age_group_id, h.age_group, h.unit_of_measure,
             h.unit_of_analysis, h.p_np = 'people' AS is_people, h.sex_disaggregation,
             CAST(NULL AS BIGINT) AS meta_indicator_id, h.meta_link AS meta_indicator_code,
             h.multi_year, CAST(h.numerator AS DECIMAL(38,2)) AS numerator,
             CAST(h.denominator AS DECIMAL(38,2)) AS denominator, c.girls, c.boys, c.women, c.men,
             CAST(c.total AS DECIMAL(38,2)) AS total,
             TIMESTAMP '2025-07-14 09:00:00' AS insert_date, TIMESTAMP '2025-07-14 09:00:00' AS update_date
      FROM ({counted} SELECT * FROM row_counts) c JOIN hub_results h USING (row_id)""")


ORACLE_SQL["indicator_results_checked"] = (
    _indicator_rows(SINGLE_YEAR_ROWS, "single-year__indicator_Project_Reach", 111410, "h.period")
    + " UNION ALL " + _indicator_rows(_multi(), "multi-year__indicator_Project_Reach", 111420, "'FY_ALL'"))


def reach_levels(rows: str = SINGLE_YEAR_ROWS, dim: str = "") -> str:
    """Project, programme and country rows of one reach run as the aggregate table shows them."""
    keys = ["period", "country"] + ([dim] if dim else [])
    shown = f"period, country, {dim or 'NULL'} AS division, NULL AS parent"
    by = ", ".join(keys + ["funding", "ivs_program_code"])
    folded = lambda rule: ", ".join(f"{rule}({c})" for c in ("girls", "boys", "women", "men", "total"))
    return with_reach_ages(reach_cascade(rows, (dim,) if dim else ())) + f"""
      SELECT 'Project' AS level, {shown}, NULL AS program, project_code AS project,
             girls, boys, women, men, total FROM proj_counts
      UNION ALL SELECT 'Program', {shown}, ivs_program_code, NULL, girls, boys, women, men,
             girls + boys + women + men FROM spn_counts
      UNION ALL SELECT 'Program', {shown}, ivs_program_code, NULL, {folded("sum")} FROM proj_counts
        WHERE funding IS NOT NULL AND funding NOT IN ('SPN', 'GIK') GROUP BY {by}
      UNION ALL SELECT 'Program', {shown}, ivs_program_code, NULL, {folded("max")} FROM proj_counts
        WHERE funding = 'GIK' GROUP BY {by}
      UNION ALL SELECT 'Country', {shown}, NULL, NULL, girls, boys, women, men, total FROM country_counts"""


META_LEVELS = meta_cascade() + " UNION ALL ".join(f"""
  SELECT '{level}' AS level, period, country, meta_sector AS division, meta_link AS parent,
         {program} AS program, {project} AS project, girls, boys, women, men, total FROM {table}"""
    for level, program, project, table in (
        ("Project", "NULL", "project_code", "proj_counts"),
        ("Program", "ivs_program_code", "NULL", "program_counts"),
        ("Country", "NULL", "NULL", "country_counts")))

# Runs of the aggregate table by number; the multi-year parent-indicator run (9) has no statement.
AGG_RUNS = {
    1: reach_levels(dim="sector"), 2: reach_levels(_multi(), "sector"),
    3: reach_levels(dim="programming_type"), 4: reach_levels(_multi(), "programming_type"),
    5: reach_levels(CAUSE_ROWS.format(period="FY23"), "causeid"),
    6: reach_levels(), 7: reach_levels(_multi()), 8: META_LEVELS,
    10: """SELECT 'Program' AS level, period, country, meta_sector AS division, meta_link AS parent,
                  ivs_program_code AS program, NULL AS project, girls, boys, women, men, total
           FROM manual_results""",
}


_CONTENT = ("batch_id, result_type, country_id, country_name, period, year, sector, program_id, "
            "ivs_program_code, project_id, ivs_project_code, programming_type, objective_level, "
            "ivs_objective_code, indicator_id, indicator_code, age_group_id, age_group, unit_of_measure, "
            "unit_of_analysis, is_people, sex_disaggregation, meta_indicator_id, meta_indicator_code, "
            "multi_year, numerator, denominator, girls, boys, women, men, total")
ORACLE_SQL["indicator_history"] = f"""
  WITH snapshots AS (
    SELECT archive_date, row_number() OVER (ORDER BY archive_date) AS n,
           lead(archive_date) OVER (ORDER BY archive_date) AS following
    FROM (SELECT DISTINCT archive_date FROM indicator_archive)),
  counts AS (
    SELECT n, archive_date, following, {_CONTENT}, count(*) AS n_copies
    FROM indicator_archive JOIN snapshots USING (archive_date) GROUP BY ALL),
  runs AS (
    SELECT *, n - row_number() OVER (PARTITION BY {_CONTENT}, n_copies ORDER BY n) AS run FROM counts)
  SELECT min(archive_date) AS valid_from, max_by(coalesce(following, TIMESTAMP '9999-01-01'), n) AS ends,
         n_copies, {_CONTENT}
  FROM runs GROUP BY run, n_copies, {_CONTENT}"""
ORACLE_SQL["indicator_history"] = f"""
  SELECT valid_from, nullif(ends, TIMESTAMP '9999-01-01') AS valid_to, n_copies, {_CONTENT}
  FROM ({ORACLE_SQL["indicator_history"]})"""

ORACLE_SQL["suggest_parent_links"] = (
    Path(__file__).parent / "operators" / "parent_links.sql").read_text()

ORACLE_SQL["reach_growth"] = f"""
  WITH ranges AS ({" UNION ALL ".join(
      f"SELECT country, 'FY{y}' AS period, {COUNTS} FROM ({reach_cascade(_multi(16, y))} SELECT * FROM country_counts)"
      for y in range(16, 24))})
  SELECT country, period, {COUNTS},
         total - coalesce(lag(total) OVER (PARTITION BY country ORDER BY period), 0) AS newly_reached
  FROM ranges"""
