-- nearest_station_distance: the expected rows, as a DuckDB statement over the six source tables as views.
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
inc AS (
  SELECT row_number() OVER () AS rid, area_name, lat, lon FROM crimes
  WHERE coalesce(list_has_any(regexp_extract_all(mocodes, '\S+'), (SELECT list(code) FROM weapon)), false) AND lat > 10 AND lon < -100
),
nearest AS (
  SELECT i.rid, any_value(i.area_name) AS area_name, min((12742.0::DOUBLE * atan2(sqrt((CASE WHEN (pow(sin(radians(s.y - i.lat) / 2), 2) + cos(radians(i.lat)) * cos(radians(s.y)) * pow(sin(radians(s.x - i.lon) / 2), 2)) > 1 THEN 1.0::DOUBLE ELSE (pow(sin(radians(s.y - i.lat) / 2), 2) + cos(radians(i.lat)) * cos(radians(s.y)) * pow(sin(radians(s.x - i.lon) / 2), 2)) END)), sqrt(1.0::DOUBLE - (CASE WHEN (pow(sin(radians(s.y - i.lat) / 2), 2) + cos(radians(i.lat)) * cos(radians(s.y)) * pow(sin(radians(s.x - i.lon) / 2), 2)) > 1 THEN 1.0::DOUBLE ELSE (pow(sin(radians(s.y - i.lat) / 2), 2) + cos(radians(i.lat)) * cos(radians(s.y)) * pow(sin(radians(s.x - i.lon) / 2), 2)) END))))) AS nearest_km
  FROM inc i CROSS JOIN (SELECT * FROM police_stations WHERE y > 10 AND x < -100) s
  GROUP BY i.rid
)
SELECT area_name, avg(nearest_km) AS avg_nearest_km, COUNT(*) AS incidents
FROM nearest GROUP BY area_name
