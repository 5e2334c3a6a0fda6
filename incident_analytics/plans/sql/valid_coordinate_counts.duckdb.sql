-- valid_coordinate_counts: the expected rows, as a DuckDB statement over the six source tables as views.
WITH crimes AS (
  SELECT *, 'crimes_2010_2019' AS source_file FROM crimes_2010_2019
  UNION ALL
  SELECT *, 'crimes_2020_2025' AS source_file FROM crimes_2020_2025
)
SELECT area AS area_id, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE lat > 10 AND lon < -100) AS valid_rows
FROM crimes GROUP BY area
