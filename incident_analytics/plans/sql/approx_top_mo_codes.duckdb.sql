-- approx_top_mo_codes: the expected rows, as a DuckDB statement over the six source tables as views.
WITH crimes AS (
  SELECT *, 'crimes_2010_2019' AS source_file FROM crimes_2010_2019
  UNION ALL
  SELECT *, 'crimes_2020_2025' AS source_file FROM crimes_2020_2025
),
tok AS (
  SELECT DISTINCT rid, code FROM (
    SELECT row_number() OVER () AS rid, unnest(regexp_extract_all(mocodes, '\S+')) AS code FROM crimes WHERE mocodes IS NOT NULL)
)
SELECT code, COUNT(*) AS reports_estimate FROM tok GROUP BY code
ORDER BY reports_estimate DESC, code
LIMIT 20
