-- People and things per parent indicator at project, programme, zone, country and global
-- level, stated in plain SQL (DuckDB dialect) over the raw input tables, as an
-- independent statement of the parent-indicator rules. A template with named slots:
-- `linked` selects the valid, linked and regrouped rows (from `flagged`), `MK` lists the
-- parent keys, `MK_null` is true when a parent key is null, and the `on_` slots join on
-- those keys null-safely. People follow the reach cascade without the household step;
-- things (non-people rows) are summed at every level and made whole per project.
WITH
hub AS (
  SELECT row_id, period, country, ivs_program_code, project_code, funding, overlap,
         ivs_objective_code, p_np, age_group, sex_disaggregation, numerator, equivalency,
         male_percentage, meta_link, meta_sector, meta_statement, multi_year, level_of_change
  FROM hub_results),
flagged AS (
  SELECT *, coalesce(age_group IN (SELECT age_group FROM agemap), false)
            AND numerator IS NOT NULL AND numerator >= 0 AND equivalency IS NOT NULL
            AND coalesce(p_np IN ('people', 'non-people'), false) AS is_valid
  FROM hub),
rows AS ({linked}),
weights AS (
  SELECT age_group, bracket, is_child,
         covered / sum(covered) OVER (PARTITION BY age_group) AS weight
  FROM (
    SELECT g.age_group, b.bracket, b.start_bracket < 18 AS is_child,
           CASE WHEN b.start_bracket < g.start_group THEN 0
                ELSE greatest(0, least(b.length_bracket, g.end_group - b.start_bracket)) END AS covered
    FROM agemap g, agelist b
    WHERE g.age_group NOT IN ('Not Applicable', 'N/A', 'Non-people'))
  WHERE covered > 0),
cells AS (
  SELECT r.*, w.bracket, w.is_child,
         CASE r.sex_disaggregation
           WHEN 'Male' THEN w.weight * r.numerator * r.equivalency
           WHEN 'Total' THEN w.weight * r.numerator * r.equivalency * coalesce(r.male_percentage, 0)
           ELSE 0 END AS m,
         CASE r.sex_disaggregation
           WHEN 'Female' THEN w.weight * r.numerator * r.equivalency
           WHEN 'Total' THEN w.weight * r.numerator * r.equivalency
                             - w.weight * r.numerator * r.equivalency * coalesce(r.male_percentage, 0)
           ELSE 0 END AS f
  FROM rows r JOIN weights w ON w.age_group = r.age_group
  WHERE r.p_np = 'people'),
proj AS (
  SELECT {MK}, ivs_program_code, project_code, overlap, funding,
         CASE WHEN p_np = 'non-people' THEN
           CASE WHEN sum(numerator) IS NULL OR round(sum(numerator), 6) < 1 THEN 1
                ELSE floor(round(sum(numerator), 6)) END
         ELSE 0 END AS q
  FROM rows GROUP BY {MK}, ivs_program_code, project_code, overlap, funding),
proj_cells AS (
  SELECT {MK}, ivs_program_code, project_code, overlap, funding, bracket, is_child,
         CASE WHEN {MK_null} OR ivs_program_code IS NULL OR project_code IS NULL
                   OR overlap IS NULL OR funding IS NULL THEN 0
              WHEN funding = 'WFP' THEN sum(m) ELSE max(m) END AS m,
         CASE WHEN {MK_null} OR ivs_program_code IS NULL OR project_code IS NULL
                   OR overlap IS NULL OR funding IS NULL THEN 0
              WHEN funding = 'WFP' THEN sum(f) ELSE max(f) END AS f
  FROM cells GROUP BY {MK}, ivs_program_code, project_code, overlap, funding, bracket, is_child),
proj_raw AS (
  SELECT {gMK}, g.ivs_program_code, g.project_code, g.overlap, g.funding, g.q,
         sum(CASE WHEN c.is_child THEN c.f END) AS g_raw, sum(CASE WHEN c.is_child THEN c.m END) AS b_raw,
         sum(CASE WHEN NOT c.is_child THEN c.f END) AS w_raw, sum(CASE WHEN NOT c.is_child THEN c.m END) AS m_raw
  FROM proj g LEFT JOIN proj_cells c
    ON {on_MK} AND g.ivs_program_code IS NOT DISTINCT FROM c.ivs_program_code
       AND g.project_code IS NOT DISTINCT FROM c.project_code
       AND g.overlap IS NOT DISTINCT FROM c.overlap AND g.funding IS NOT DISTINCT FROM c.funding
  GROUP BY ALL),
proj_counts AS ({reconcile_proj}),
prog_overlap AS (
  SELECT * FROM (
    SELECT {MK}, ivs_program_code, overlap,
           row_number() OVER (PARTITION BY {MK}, ivs_program_code ORDER BY row_id DESC) AS rn
    FROM rows)
  WHERE rn = 1),
spn_programs AS (SELECT DISTINCT {MK}, ivs_program_code FROM proj WHERE funding = 'SPN'),
spn_things AS (
  SELECT {gMK}, g.ivs_program_code, o.overlap, sum(p.q) AS q
  FROM spn_programs g
  JOIN proj p ON {on_MPK_p}
  LEFT JOIN prog_overlap o ON {on_MPK_o}
  GROUP BY ALL),
spn_cells AS (
  SELECT {gMK}, g.ivs_program_code, g.overlap, c.bracket, c.is_child,
         CASE WHEN {gMK_null} OR g.ivs_program_code IS NULL THEN 0 ELSE max(c.m) END AS m,
         CASE WHEN {gMK_null} OR g.ivs_program_code IS NULL THEN 0 ELSE max(c.f) END AS f
  FROM spn_things g JOIN proj_cells c ON {on_MPK}
  GROUP BY {gMK}, g.ivs_program_code, g.overlap, c.bracket, c.is_child),
spn_raw AS (
  SELECT {gMK}, g.ivs_program_code, 'SPN' AS funding, g.q,
         sum(CASE WHEN c.is_child THEN c.f END) AS g_raw, sum(CASE WHEN c.is_child THEN c.m END) AS b_raw,
         sum(CASE WHEN NOT c.is_child THEN c.f END) AS w_raw, sum(CASE WHEN NOT c.is_child THEN c.m END) AS m_raw
  FROM spn_things g LEFT JOIN spn_cells c ON {on_MPK}
  GROUP BY ALL),
class_cells AS (
  SELECT {MK}, ivs_program_code, funding, bracket, is_child,
         CASE WHEN funding = 'GIK' THEN max(m) ELSE sum(m) END AS m,
         CASE WHEN funding = 'GIK' THEN max(f) ELSE sum(f) END AS f
  FROM proj_cells WHERE funding IS NOT NULL AND funding <> 'SPN'
  GROUP BY {MK}, ivs_program_code, funding, bracket, is_child),
class_groups AS (
  SELECT {MK}, ivs_program_code, funding, sum(q) AS q
  FROM proj WHERE funding IS NOT NULL AND funding <> 'SPN'
  GROUP BY {MK}, ivs_program_code, funding),
class_raw AS (
  SELECT {gMK}, g.ivs_program_code, g.funding, g.q,
         sum(CASE WHEN c.is_child THEN c.f END) AS g_raw, sum(CASE WHEN c.is_child THEN c.m END) AS b_raw,
         sum(CASE WHEN NOT c.is_child THEN c.f END) AS w_raw, sum(CASE WHEN NOT c.is_child THEN c.m END) AS m_raw
  FROM class_groups g LEFT JOIN class_cells c
    ON {on_MPK} AND g.funding IS NOT DISTINCT FROM c.funding
  GROUP BY ALL),
program_counts AS (
  SELECT * FROM ({reconcile_spn})
  UNION ALL SELECT * FROM ({reconcile_class})),
zone_in AS (
  SELECT {MK}, overlap, 'spn' AS role, bracket, is_child, m, f, 0 AS q FROM spn_cells
  UNION ALL SELECT {MK}, overlap, 'spn', NULL, NULL, 0, 0, q FROM spn_things
  UNION ALL SELECT {MK}, overlap, 'pns', bracket, is_child, m, f, 0 FROM proj_cells WHERE funding = 'PNS'
  UNION ALL SELECT {MK}, overlap, 'pns', NULL, NULL, 0, 0, q FROM proj WHERE funding = 'PNS'
  UNION ALL SELECT {MK}, overlap, 'gnt', bracket, is_child, m, f, 0 FROM proj_cells WHERE funding = 'GNT'
  UNION ALL SELECT {MK}, overlap, 'gnt', NULL, NULL, 0, 0, q FROM proj WHERE funding = 'GNT'),
zone_cells AS (
  SELECT {MK}, overlap, bracket, is_child,
         CASE WHEN {MK_null} THEN 0 ELSE coalesce(greatest(sum(CASE WHEN role = 'spn' THEN m END),
              sum(CASE WHEN role = 'pns' THEN m END), max(CASE WHEN role = 'gnt' THEN m END)), 0) END AS m,
         CASE WHEN {MK_null} THEN 0 ELSE coalesce(greatest(sum(CASE WHEN role = 'spn' THEN f END),
              sum(CASE WHEN role = 'pns' THEN f END), max(CASE WHEN role = 'gnt' THEN f END)), 0) END AS f,
         sum(q) AS q
  FROM zone_in WHERE overlap IS NOT NULL
  GROUP BY {MK}, overlap, bracket, is_child),
zone_raw AS (
  SELECT {MK}, overlap, sum(q) AS q,
         sum(CASE WHEN is_child THEN f END) AS g_raw, sum(CASE WHEN is_child THEN m END) AS b_raw,
         sum(CASE WHEN NOT is_child THEN f END) AS w_raw, sum(CASE WHEN NOT is_child THEN m END) AS m_raw
  FROM zone_cells GROUP BY {MK}, overlap),
zone_counts AS ({reconcile_zone}),
country_in AS (
  SELECT {MK}, 'base' AS role, bracket, is_child, m, f, q FROM zone_cells
  UNION ALL SELECT {MK}, 'base', bracket, is_child, m, f, 0 FROM proj_cells WHERE overlap = 'No Overlap'
  UNION ALL SELECT {MK}, 'base', NULL, NULL, 0, 0, q FROM proj WHERE overlap = 'No Overlap'
  UNION ALL SELECT {MK}, 'gik', bracket, is_child, m, f, 0 FROM proj_cells WHERE funding = 'GIK'
  UNION ALL SELECT {MK}, 'gik', NULL, NULL, 0, 0, q FROM proj WHERE funding = 'GIK'
  UNION ALL SELECT {MK}, 'wfp', bracket, is_child, m, f, 0 FROM proj_cells WHERE funding = 'WFP'
  UNION ALL SELECT {MK}, 'wfp', NULL, NULL, 0, 0, q FROM proj WHERE funding = 'WFP'),
country_cells AS (
  SELECT {MK}, bracket, is_child,
         CASE WHEN {MK_null} THEN 0 ELSE
           coalesce(greatest(sum(CASE WHEN role = 'base' THEN m END), max(CASE WHEN role = 'gik' THEN m END)), 0)
           + coalesce(sum(CASE WHEN role = 'wfp' THEN m END), 0) END AS m,
         CASE WHEN {MK_null} THEN 0 ELSE
           coalesce(greatest(sum(CASE WHEN role = 'base' THEN f END), max(CASE WHEN role = 'gik' THEN f END)), 0)
           + coalesce(sum(CASE WHEN role = 'wfp' THEN f END), 0) END AS f,
         sum(q) AS q
  FROM country_in GROUP BY {MK}, bracket, is_child),
country_groups AS (SELECT DISTINCT {MK} FROM rows),
country_raw AS (
  SELECT {gMK}, coalesce(sum(c.q), 0) AS q,
         sum(CASE WHEN c.is_child THEN c.f END) AS g_raw, sum(CASE WHEN c.is_child THEN c.m END) AS b_raw,
         sum(CASE WHEN NOT c.is_child THEN c.f END) AS w_raw, sum(CASE WHEN NOT c.is_child THEN c.m END) AS m_raw
  FROM country_groups g LEFT JOIN country_cells c ON {on_MK}
  GROUP BY ALL),
country_counts AS ({reconcile_country})
