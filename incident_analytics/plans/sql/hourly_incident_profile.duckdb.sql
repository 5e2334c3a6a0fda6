-- hourly_incident_profile: the expected rows, as a DuckDB statement over the six source tables as views.
WITH crimes AS (
  SELECT *, 'crimes_2010_2019' AS source_file FROM crimes_2010_2019
  UNION ALL
  SELECT *, 'crimes_2020_2025' AS source_file FROM crimes_2020_2025
)
SELECT area AS area_id, CAST(time_occ // 100 AS INTEGER) AS hour, COUNT(*) AS incidents
FROM crimes
WHERE time_occ BETWEEN 0 AND 2359 AND time_occ % 100 < 60 AND area IS NOT NULL
GROUP BY ALL
