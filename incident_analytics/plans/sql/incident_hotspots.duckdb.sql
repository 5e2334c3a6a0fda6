-- incident_hotspots: the expected rows, as a DuckDB statement over the six source tables as views.
WITH crimes AS (
  SELECT *, 'crimes_2010_2019' AS source_file FROM crimes_2010_2019
  UNION ALL
  SELECT *, 'crimes_2020_2025' AS source_file FROM crimes_2020_2025
)
SELECT CAST(floor(lat * 100) AS BIGINT) AS lat_cell, CAST(floor(lon * 100) AS BIGINT) AS lon_cell,
       COUNT(*) AS incidents
FROM crimes WHERE lat > 10 AND lon < -100
GROUP BY ALL
ORDER BY incidents DESC, lat_cell, lon_cell
LIMIT 10
