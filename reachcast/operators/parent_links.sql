-- Every unlinked indicator compared with every linked one that shares a word.
WITH indicators AS (
  SELECT indicator_code, count(*) AS n_rows,
         min(meta_link) FILTER (contains(meta_link, 'IVS')) AS link
  FROM hub_results GROUP BY indicator_code),
words AS (
  SELECT DISTINCT indicator_code, word
  FROM (SELECT indicator_code,
               unnest(regexp_split_to_array(lower(indicator_statement), '[\s\x0b\x{85}\p{Z}]+')) AS word
        FROM hub_results)
  WHERE word <> ''),
sizes AS (SELECT indicator_code, count(*) AS n FROM words GROUP BY indicator_code),
pairs AS (
  SELECT a.indicator_code AS own, b.indicator_code AS other, count(*) AS shared
  FROM words a JOIN words b USING (word)
  WHERE a.indicator_code IN (SELECT indicator_code FROM indicators WHERE link IS NULL)
    AND b.indicator_code IN (SELECT indicator_code FROM indicators WHERE link IS NOT NULL)
  GROUP BY ALL),
best AS (
  SELECT own, other, shared / (s.n + t.n - shared) AS similarity
  FROM pairs JOIN sizes s ON s.indicator_code = own JOIN sizes t ON t.indicator_code = other
  QUALIFY row_number() OVER (PARTITION BY own ORDER BY similarity DESC, other) = 1)
SELECT i.indicator_code, p.link AS suggested_link, other AS similar_indicator, similarity, i.n_rows
FROM indicators i LEFT JOIN best ON own = i.indicator_code
LEFT JOIN indicators p ON p.indicator_code = other
WHERE i.link IS NULL
