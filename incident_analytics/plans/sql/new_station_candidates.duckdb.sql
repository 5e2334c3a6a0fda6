-- What a police station at each public site would save weapon-related incidents.
WITH codes AS (
  SELECT split_part(value, ' ', 1) AS code FROM mo_codes
  WHERE strpos(value, ' ') > 0 AND regexp_matches(lower(substr(value, strpos(value, ' ') + 1)), 'weapon|gun')
),
inc AS (
  SELECT row_number() OVER () AS id, lat, lon
  FROM (SELECT mocodes, lat, lon FROM crimes_2010_2019 UNION ALL SELECT mocodes, lat, lon FROM crimes_2020_2025)
  WHERE lat > 10 AND lon < -100 AND list_has_any(regexp_extract_all(mocodes, '\S+'), (SELECT list(code) FROM codes))
),
places AS (
  SELECT NULL AS site_id, y AS lat, x AS lon FROM police_stations WHERE y > 10 AND x < -100
  UNION ALL SELECT site_id, lat, lon FROM public_sites WHERE lat > 10 AND lon < -100
),
distances AS (
  SELECT i.id, p.site_id, 12742 * asin(least(1, sqrt(pow(sin(radians(p.lat - i.lat) / 2), 2)
         + cos(radians(i.lat)) * cos(radians(p.lat)) * pow(sin(radians(p.lon - i.lon) / 2), 2)))) AS km
  FROM inc i CROSS JOIN places p
),
present AS (SELECT id, MIN(km) AS km FROM distances WHERE site_id IS NULL GROUP BY id),
gains AS (
  SELECT d.site_id, COUNT(*) AS n, SUM(p.km - d.km) AS km
  FROM distances d JOIN present p ON p.id = d.id AND d.km < p.km WHERE d.site_id IS NOT NULL GROUP BY d.site_id
)
SELECT s.site_id, s.site_name, coalesce(g.n, 0) AS incidents_nearer, coalesce(g.km, 0) AS km_saved
FROM public_sites s LEFT JOIN gains g ON g.site_id = s.site_id WHERE s.lat > 10 AND s.lon < -100
