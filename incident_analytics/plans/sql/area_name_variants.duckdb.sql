-- area_name_variants: the expected rows, as a DuckDB statement over the six source tables as views.
WITH crimes AS (
  SELECT *, 'crimes_2010_2019' AS source_file FROM crimes_2010_2019
  UNION ALL
  SELECT *, 'crimes_2020_2025' AS source_file FROM crimes_2020_2025
),
p AS (SELECT area AS area_id, area_name, COUNT(*) AS n FROM crimes WHERE area IS NOT NULL GROUP BY ALL)
SELECT area_id, area_name, n FROM p
WHERE area_id IN (SELECT area_id FROM p GROUP BY area_id HAVING COUNT(*) >= 2)
