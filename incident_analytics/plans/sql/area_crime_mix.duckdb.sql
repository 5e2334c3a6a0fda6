-- area_crime_mix: the expected rows, as a DuckDB statement over the six source tables as views.
WITH crimes AS (
  SELECT *, 'crimes_2010_2019' AS source_file FROM crimes_2010_2019
  UNION ALL
  SELECT *, 'crimes_2020_2025' AS source_file FROM crimes_2020_2025
),
c AS (SELECT area_name, crm_cd_desc AS description, COUNT(*) AS incidents FROM crimes GROUP BY ALL),
s AS (
  SELECT area_name, description, incidents,
         incidents / (sum(incidents) OVER (PARTITION BY area_name))::DOUBLE AS area_share
  FROM c
)
SELECT * FROM (
  SELECT area_name, description, incidents, area_share,
         CAST(row_number() OVER (PARTITION BY area_name ORDER BY incidents DESC, description) AS INTEGER) AS "rank"
  FROM s WHERE description IS NOT NULL)
WHERE "rank" <= 5
