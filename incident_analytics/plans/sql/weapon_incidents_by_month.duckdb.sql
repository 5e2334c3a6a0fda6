-- weapon_incidents_by_month: the expected rows, as a DuckDB statement over the six source tables as views.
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
m AS (
  SELECT area AS area_id, CAST(date_trunc('month', CASE WHEN regexp_full_match(date_occ, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)') AND TRY_CAST(substr(date_occ, 12, 2) AS INTEGER) BETWEEN 1 AND 12 THEN try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p') END) AS DATE) AS month
  FROM crimes WHERE coalesce(list_has_any(regexp_extract_all(mocodes, '\S+'), (SELECT list(code) FROM weapon)), false)
)
SELECT area_id, month, COUNT(*) AS weapon_incidents
FROM m WHERE area_id IS NOT NULL AND month IS NOT NULL
GROUP BY ALL
