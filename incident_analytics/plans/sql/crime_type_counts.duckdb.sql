-- crime_type_counts: the expected rows, as a DuckDB statement over the six source tables as views.
WITH crimes AS (
  SELECT *, 'crimes_2010_2019' AS source_file FROM crimes_2010_2019
  UNION ALL
  SELECT *, 'crimes_2020_2025' AS source_file FROM crimes_2020_2025
)
SELECT crm_cd AS crime_code, crm_cd_desc AS description, COUNT(*) AS n
FROM crimes GROUP BY ALL
ORDER BY n DESC, crime_code NULLS FIRST, description NULLS FIRST
