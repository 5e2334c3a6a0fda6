-- median_weapon_distance_by_area: the expected rows, as a DuckDB statement over the six source tables as views.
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
pairs AS (
  SELECT c.area_name, (12742.0::DOUBLE * atan2(sqrt((CASE WHEN (pow(sin(radians(s.y - c.lat) / 2), 2) + cos(radians(c.lat)) * cos(radians(s.y)) * pow(sin(radians(s.x - c.lon) / 2), 2)) > 1 THEN 1.0::DOUBLE ELSE (pow(sin(radians(s.y - c.lat) / 2), 2) + cos(radians(c.lat)) * cos(radians(s.y)) * pow(sin(radians(s.x - c.lon) / 2), 2)) END)), sqrt(1.0::DOUBLE - (CASE WHEN (pow(sin(radians(s.y - c.lat) / 2), 2) + cos(radians(c.lat)) * cos(radians(s.y)) * pow(sin(radians(s.x - c.lon) / 2), 2)) > 1 THEN 1.0::DOUBLE ELSE (pow(sin(radians(s.y - c.lat) / 2), 2) + cos(radians(c.lat)) * cos(radians(s.y)) * pow(sin(radians(s.x - c.lon) / 2), 2)) END)))) AS distance_km
  FROM crimes c JOIN police_stations s ON c.area = s.prec
  WHERE coalesce(list_has_any(regexp_extract_all(c.mocodes, '\S+'), (SELECT list(code) FROM weapon)), false)
    AND c.lat > 10 AND c.lon < -100 AND s.y > 10 AND s.x < -100
)
SELECT area_name, median(distance_km) AS median_km, COUNT(*) AS incidents
FROM pairs GROUP BY area_name
