-- repeat_incident_locations: the expected rows, as a DuckDB statement over the six source tables as views.
WITH crimes AS (
  SELECT *, 'crimes_2010_2019' AS source_file FROM crimes_2010_2019
  UNION ALL
  SELECT *, 'crimes_2020_2025' AS source_file FROM crimes_2020_2025
),
b AS (SELECT trim(regexp_replace(location, '\s+', ' ', 'g')) AS location, crm_cd FROM crimes)
SELECT location, COUNT(*) AS incidents, COUNT(DISTINCT crm_cd) AS crime_types
FROM b WHERE location IS NOT NULL AND location <> ''
GROUP BY location
ORDER BY incidents DESC, location
LIMIT 20
