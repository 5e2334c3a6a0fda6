-- station_coverage: the expected rows, as a DuckDB statement over the six source tables as views.
WITH crimes AS (
  SELECT *, 'crimes_2010_2019' AS source_file FROM crimes_2010_2019
  UNION ALL
  SELECT *, 'crimes_2020_2025' AS source_file FROM crimes_2020_2025
),
inc AS (SELECT area AS area_id, COUNT(*) AS incidents FROM crimes WHERE area IS NOT NULL GROUP BY 1),
st AS (SELECT prec AS area_id, COUNT(*) AS stations FROM police_stations WHERE prec IS NOT NULL GROUP BY 1)
SELECT coalesce(inc.area_id, st.area_id) AS area_id, coalesce(incidents, 0) AS incidents,
       coalesce(stations, 0) AS stations
FROM inc FULL OUTER JOIN st ON inc.area_id = st.area_id
ORDER BY area_id
