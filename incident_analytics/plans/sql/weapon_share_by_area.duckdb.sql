-- weapon_share_by_area: the expected rows, as a DuckDB statement over the six source tables as views.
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
)
SELECT area_name, COUNT(*) AS total_incidents,
       CAST(SUM(CAST(coalesce(list_has_any(regexp_extract_all(mocodes, '\S+'), (SELECT list(code) FROM weapon)), false) AS INTEGER)) AS BIGINT) AS weapon_incidents,
       SUM(CAST(coalesce(list_has_any(regexp_extract_all(mocodes, '\S+'), (SELECT list(code) FROM weapon)), false) AS INTEGER)) / COUNT(*)::DOUBLE AS weapon_share
FROM crimes GROUP BY area_name
