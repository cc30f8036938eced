-- People reached per project, sponsorship programme, overlap zone and country, stated
-- in plain SQL (DuckDB dialect) over the raw input tables, as an independent statement
-- of the reach rules. It is a template with named slots: `rows` selects the rows of the
-- run (from `flagged`, adding `shift`), `K` lists the country-level keys, `K_null` is true
-- when one of them is null, and `on_K` / `on_PK` join on those keys (or the programme
-- keys) null-safely.
-- The trailing statement of each job selects from one of the named levels.
WITH
hub AS (
  SELECT row_id, period, country, ivs_program_code, project_code, funding, overlap,
         sector_for_reporting_in_fy23 AS sector, external_programming_type AS programming_type,
         ivs_objective_code, p_np, age_group, sex_disaggregation, numerator, equivalency,
         rc_number, avg_hh_size, male_percentage, female_percentage,
         under_18_percentage, over_18_percentage, submitted_at
  FROM hub_results),
flagged AS (
  SELECT *, coalesce(age_group IN (SELECT age_group FROM agemap), false)
            AND numerator IS NOT NULL AND numerator >= 0 AND equivalency IS NOT NULL
            AND coalesce(p_np IN ('people', 'non-people'), false) AS is_valid
  FROM hub),
rows AS ({rows}),
weights AS (
  SELECT age_group, shift, bracket, is_child,
         covered / sum(covered) OVER (PARTITION BY age_group, shift) AS weight
  FROM (
    SELECT g.age_group, s.shift, b.bracket, b.start_bracket < 18 AS is_child,
           CASE WHEN b.start_bracket < g.start_group + s.shift THEN 0
                ELSE greatest(0, least(b.length_bracket, g.end_group + s.shift - b.start_bracket))
           END AS covered
    FROM agemap g, range(0, 8) s(shift), agelist b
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
  FROM rows r JOIN weights w ON w.age_group = r.age_group AND w.shift = r.shift
  WHERE r.is_valid),
proj_groups AS (
  SELECT DISTINCT {K}, overlap, funding, ivs_program_code, project_code
  FROM rows WHERE is_valid),
proj_cells AS (
  SELECT {K}, overlap, funding, ivs_program_code, project_code, bracket, is_child,
         CASE WHEN {K_null} OR overlap IS NULL OR funding IS NULL OR ivs_program_code IS NULL
                   OR project_code IS NULL THEN 0
              WHEN funding = 'WFP' THEN sum(m) ELSE max(m) END AS m,
         CASE WHEN {K_null} OR overlap IS NULL OR funding IS NULL OR ivs_program_code IS NULL
                   OR project_code IS NULL THEN 0
              WHEN funding = 'WFP' THEN sum(f) ELSE max(f) END AS f
  FROM cells
  GROUP BY {K}, overlap, funding, ivs_program_code, project_code, bracket, is_child),
proj_raw AS (
  SELECT {gK}, g.overlap, g.funding, g.ivs_program_code, g.project_code,
         sum(CASE WHEN c.is_child THEN c.f END) AS g_raw, sum(CASE WHEN c.is_child THEN c.m END) AS b_raw,
         sum(CASE WHEN NOT c.is_child THEN c.f END) AS w_raw, sum(CASE WHEN NOT c.is_child THEN c.m END) AS m_raw
  FROM proj_groups g LEFT JOIN proj_cells c
    ON {on_K} AND g.overlap IS NOT DISTINCT FROM c.overlap AND g.funding IS NOT DISTINCT FROM c.funding
       AND g.ivs_program_code IS NOT DISTINCT FROM c.ivs_program_code
       AND g.project_code IS NOT DISTINCT FROM c.project_code
  GROUP BY ALL),
proj_counts AS ({reconcile_proj}),
prog_last AS (
  SELECT * FROM (
    SELECT {K}, ivs_program_code, overlap, rc_number, avg_hh_size, male_percentage,
           female_percentage, under_18_percentage, over_18_percentage,
           row_number() OVER (PARTITION BY {K}, ivs_program_code ORDER BY row_id DESC) AS rn
    FROM rows)
  WHERE rn = 1),
estimates AS (
  SELECT {K}, ivs_program_code, overlap,
         coalesce(avg_hh_size, 0) * rc_number * female_percentage * under_18_percentage AS est_girls,
         coalesce(avg_hh_size, 0) * rc_number * male_percentage * under_18_percentage AS est_boys,
         coalesce(avg_hh_size, 0) * rc_number * female_percentage * over_18_percentage AS est_women,
         coalesce(avg_hh_size, 0) * rc_number * male_percentage * over_18_percentage AS est_men
  FROM prog_last),
spn_programs AS (
  SELECT DISTINCT {K}, ivs_program_code FROM rows WHERE is_valid AND funding = 'SPN'),
spn_max AS (
  SELECT {K}, ivs_program_code, bracket, is_child,
         CASE WHEN {K_null} OR ivs_program_code IS NULL THEN 0 ELSE max(m) END AS m,
         CASE WHEN {K_null} OR ivs_program_code IS NULL THEN 0 ELSE max(f) END AS f
  FROM proj_cells GROUP BY {K}, ivs_program_code, bracket, is_child),
decisions AS (
  SELECT {gK}, g.ivs_program_code, e.overlap, e.est_girls, e.est_boys, e.est_women, e.est_men,
         coalesce(sum(CASE WHEN c.is_child THEN c.f END), 0) AS observed_girls,
         coalesce(sum(CASE WHEN NOT c.is_child THEN c.f END), 0) AS observed_women
  FROM spn_programs g
  LEFT JOIN spn_max c ON {on_PK}
  LEFT JOIN estimates e ON {on_PK_e}
  GROUP BY ALL),
choices AS (
  SELECT *,
         CASE WHEN round(observed_girls, 6) >= round(est_girls, 6) THEN 'observed' ELSE 'estimate' END AS children_source,
         CASE WHEN round(observed_women, 6) >= round(est_women, 6) THEN 'observed' ELSE 'estimate' END AS adults_source
  FROM decisions),
spn_cells AS (
  SELECT {gK}, g.ivs_program_code, g.overlap, c.bracket, c.is_child, c.m, c.f
  FROM choices g JOIN spn_max c ON {on_PK}
  WHERE c.bracket IS NOT NULL
    AND (CASE WHEN c.is_child THEN g.children_source ELSE g.adults_source END) = 'observed'
  UNION ALL
  SELECT {K}, ivs_program_code, overlap, w.bracket, w.is_child,
         coalesce(CASE WHEN w.age_group = 'children' THEN est_boys ELSE est_men END * w.weight, 0),
         coalesce(CASE WHEN w.age_group = 'children' THEN est_girls ELSE est_women END * w.weight, 0)
  FROM choices JOIN weights w ON w.shift = 0
   AND ((w.age_group = 'children' AND children_source = 'estimate')
        OR (w.age_group = 'adults' AND adults_source = 'estimate'))),
spn_counts AS (
  SELECT {gK}, g.ivs_program_code, g.overlap, 'SPN' AS funding,
         CAST(floor(round(coalesce(sum(CASE WHEN c.is_child THEN c.f END), 0), 6)) AS BIGINT) AS girls,
         CAST(floor(round(coalesce(sum(CASE WHEN c.is_child THEN c.m END), 0), 6)) AS BIGINT) AS boys,
         CAST(floor(round(coalesce(sum(CASE WHEN NOT c.is_child THEN c.f END), 0), 6)) AS BIGINT) AS women,
         CAST(floor(round(coalesce(sum(CASE WHEN NOT c.is_child THEN c.m END), 0), 6)) AS BIGINT) AS men
  FROM choices g LEFT JOIN spn_cells c ON {on_PK} AND g.overlap IS NOT DISTINCT FROM c.overlap
  GROUP BY ALL),
zone_in AS (
  SELECT {K}, overlap, 'spn' AS role, bracket, is_child, m, f FROM spn_cells
  UNION ALL SELECT {K}, overlap, 'spn', NULL, NULL, 0, 0 FROM choices
  UNION ALL SELECT {K}, overlap, 'pns', bracket, is_child, m, f FROM proj_cells WHERE funding = 'PNS'
  UNION ALL SELECT {K}, overlap, 'pns', NULL, NULL, 0, 0 FROM proj_groups WHERE funding = 'PNS'
  UNION ALL SELECT {K}, overlap, 'gnt', bracket, is_child, m, f FROM proj_cells WHERE funding = 'GNT'
  UNION ALL SELECT {K}, overlap, 'gnt', NULL, NULL, 0, 0 FROM proj_groups WHERE funding = 'GNT'),
zone_cells AS (
  SELECT {K}, overlap, bracket, is_child,
         CASE WHEN {K_null} THEN 0 ELSE coalesce(greatest(sum(CASE WHEN role = 'spn' THEN m END),
              sum(CASE WHEN role = 'pns' THEN m END), max(CASE WHEN role = 'gnt' THEN m END)), 0) END AS m,
         CASE WHEN {K_null} THEN 0 ELSE coalesce(greatest(sum(CASE WHEN role = 'spn' THEN f END),
              sum(CASE WHEN role = 'pns' THEN f END), max(CASE WHEN role = 'gnt' THEN f END)), 0) END AS f
  FROM zone_in WHERE {zoned}
  GROUP BY {K}, overlap, bracket, is_child),
zone_raw AS (
  SELECT {K}, overlap,
         sum(CASE WHEN is_child THEN f END) AS g_raw, sum(CASE WHEN is_child THEN m END) AS b_raw,
         sum(CASE WHEN NOT is_child THEN f END) AS w_raw, sum(CASE WHEN NOT is_child THEN m END) AS m_raw
  FROM zone_cells GROUP BY {K}, overlap),
zone_counts AS ({reconcile_zone}),
country_in AS (
  SELECT {K}, 'base' AS role, bracket, is_child, m, f FROM zone_cells
  UNION ALL SELECT {K}, 'base', bracket, is_child, m, f FROM proj_cells WHERE {unzoned}
  UNION ALL SELECT {K}, 'gik', bracket, is_child, m, f FROM proj_cells WHERE funding = 'GIK'
  UNION ALL SELECT {K}, 'wfp', bracket, is_child, m, f FROM proj_cells WHERE funding = 'WFP'),
country_cells AS (
  SELECT {K}, bracket, is_child,
         CASE WHEN {K_null} THEN 0 ELSE
           coalesce(greatest(sum(CASE WHEN role = 'base' THEN m END), max(CASE WHEN role = 'gik' THEN m END)), 0)
           + coalesce(sum(CASE WHEN role = 'wfp' THEN m END), 0) END AS m,
         CASE WHEN {K_null} THEN 0 ELSE
           coalesce(greatest(sum(CASE WHEN role = 'base' THEN f END), max(CASE WHEN role = 'gik' THEN f END)), 0)
           + coalesce(sum(CASE WHEN role = 'wfp' THEN f END), 0) END AS f
  FROM country_in GROUP BY {K}, bracket, is_child),
country_groups AS (SELECT DISTINCT {K} FROM rows WHERE is_valid),
country_raw AS (
  SELECT {gK},
         sum(CASE WHEN c.is_child THEN c.f END) AS g_raw, sum(CASE WHEN c.is_child THEN c.m END) AS b_raw,
         sum(CASE WHEN NOT c.is_child THEN c.f END) AS w_raw, sum(CASE WHEN NOT c.is_child THEN c.m END) AS m_raw
  FROM country_groups g LEFT JOIN country_cells c ON {on_K}
  GROUP BY ALL),
country_counts AS ({reconcile_country})
