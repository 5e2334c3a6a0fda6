-- top_closure_areas_lenient: the expected rows, as a DuckDB statement over the six source tables as views.
WITH crimes AS (
  SELECT *, 'crimes_2010_2019' AS source_file FROM crimes_2010_2019
  UNION ALL
  SELECT *, 'crimes_2020_2025' AS source_file FROM crimes_2020_2025
),
base AS (
  SELECT CASE WHEN regexp_full_match(split_part(split_part(regexp_replace(trim(date_rptd, ' 	
'), '\s.*$', ''), ' ', 1), '/', 3), '[0-9]+') THEN TRY_CAST(split_part(regexp_replace(trim(date_rptd, ' 	
'), '\s.*$', ''), '/', 3) AS INTEGER) END AS year,
         regexp_replace(area_name, '^\s+|\s+$', '', 'g') AS area_name,
         CASE WHEN status IS NULL OR status NOT IN ('UNK', 'IC') THEN 1 ELSE 0 END AS closed
  FROM crimes
),
rates AS (
  SELECT year, area_name, CAST(round(TRY_CAST(CAST(SUM(closed) / COUNT(*)::DOUBLE AS VARCHAR) AS DECIMAL(38, 18)), 5) AS DOUBLE) AS closed_rate
  FROM base GROUP BY ALL
)
SELECT * FROM (
  SELECT year, area_name, closed_rate,
         CAST(row_number() OVER (PARTITION BY year ORDER BY closed_rate DESC,
                                 area_name ASC NULLS FIRST) AS INTEGER) AS "rank"
  FROM rates)
WHERE "rank" <= 3
ORDER BY year ASC NULLS FIRST, "rank"
