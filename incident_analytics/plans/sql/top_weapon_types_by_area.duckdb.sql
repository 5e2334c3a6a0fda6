-- top_weapon_types_by_area: the expected rows, as a DuckDB statement over the six source tables as views.
WITH crimes AS (
  SELECT *, 'crimes_2010_2019' AS source_file FROM crimes_2010_2019
  UNION ALL
  SELECT *, 'crimes_2020_2025' AS source_file FROM crimes_2020_2025
),
c AS (SELECT area_name, weapon_desc, COUNT(*) AS incidents FROM crimes
  WHERE weapon_desc IS NOT NULL GROUP BY ALL)
SELECT * FROM (
  SELECT area_name, weapon_desc, incidents,
         CAST(row_number() OVER (PARTITION BY area_name ORDER BY incidents DESC, weapon_desc) AS INTEGER) AS "rank"
  FROM c)
WHERE "rank" <= 3
