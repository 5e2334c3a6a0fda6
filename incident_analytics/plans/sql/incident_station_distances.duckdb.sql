-- incident_station_distances: the expected rows, as a DuckDB statement over the six source tables as views.
WITH crimes AS (
  SELECT *, 'crimes_2010_2019' AS source_file FROM crimes_2010_2019
  UNION ALL
  SELECT *, 'crimes_2020_2025' AS source_file FROM crimes_2020_2025
)
SELECT c.dr_no, c.area AS area_id, c.area_name, c.lat, c.lon, s.y AS station_lat, s.x AS station_lon,
       (12742.0::DOUBLE * atan2(sqrt((CASE WHEN (pow(sin(radians(s.y - c.lat) / 2), 2) + cos(radians(c.lat)) * cos(radians(s.y)) * pow(sin(radians(s.x - c.lon) / 2), 2)) > 1 THEN 1.0::DOUBLE ELSE (pow(sin(radians(s.y - c.lat) / 2), 2) + cos(radians(c.lat)) * cos(radians(s.y)) * pow(sin(radians(s.x - c.lon) / 2), 2)) END)), sqrt(1.0::DOUBLE - (CASE WHEN (pow(sin(radians(s.y - c.lat) / 2), 2) + cos(radians(c.lat)) * cos(radians(s.y)) * pow(sin(radians(s.x - c.lon) / 2), 2)) > 1 THEN 1.0::DOUBLE ELSE (pow(sin(radians(s.y - c.lat) / 2), 2) + cos(radians(c.lat)) * cos(radians(s.y)) * pow(sin(radians(s.x - c.lon) / 2), 2)) END)))) AS distance_km
FROM crimes c JOIN police_stations s ON c.area = s.prec
