-- mo_code_frequencies: the expected rows, as a DuckDB statement over the six source tables as views.
WITH crimes AS (
  SELECT *, 'crimes_2010_2019' AS source_file FROM crimes_2010_2019
  UNION ALL
  SELECT *, 'crimes_2020_2025' AS source_file FROM crimes_2020_2025
),
codes AS (
  SELECT CASE WHEN strpos(value, ' ') > 0 THEN substr(value, 1, strpos(value, ' ') - 1) ELSE value END AS code,
         CASE WHEN strpos(value, ' ') > 0 THEN substr(value, strpos(value, ' ') + 1) END AS description
  FROM mo_codes
),
weapon AS (
  SELECT DISTINCT code FROM codes
  WHERE contains(lower(description), 'weapon') OR contains(lower(description), 'gun')
),
tok AS (
  SELECT row_number() OVER () AS rid, unnest(regexp_extract_all(mocodes, '\S+')) AS code FROM crimes WHERE mocodes IS NOT NULL
),
per AS (SELECT rid, code, COUNT(*) AS k FROM tok GROUP BY ALL)
SELECT code, COUNT(*) AS reports, CAST(SUM(k) AS BIGINT) AS occurrences,
       code IN (SELECT code FROM codes WHERE code IS NOT NULL) AS in_code_list
FROM per GROUP BY code
ORDER BY reports DESC, code
