-- area_incident_counts: the expected rows, as a DuckDB statement over the six source tables as views.
WITH crimes AS (
  SELECT *, 'crimes_2010_2019' AS source_file FROM crimes_2010_2019
  UNION ALL
  SELECT *, 'crimes_2020_2025' AS source_file FROM crimes_2020_2025
)
SELECT area AS area_id, area_name, COUNT(*) AS incidents
FROM crimes GROUP BY ALL
ORDER BY incidents DESC, area_id NULLS FIRST, area_name NULLS FIRST
