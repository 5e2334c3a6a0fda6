-- closure_rank_all_areas: the expected rows, as a DuckDB statement over the six source tables as views.
WITH crimes AS (
  SELECT *, 'crimes_2010_2019' AS source_file FROM crimes_2010_2019
  UNION ALL
  SELECT *, 'crimes_2020_2025' AS source_file FROM crimes_2020_2025
),
rates AS (
  SELECT CAST(year(CASE WHEN regexp_full_match(date_rptd, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)') AND TRY_CAST(substr(date_rptd, 12, 2) AS INTEGER) BETWEEN 1 AND 12 THEN try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p') END) AS INTEGER) AS year, area_name,
         COUNT(*) AS total_cases, CAST(SUM(CASE WHEN status IS NOT NULL AND status NOT IN ('UNK', 'IC') THEN 1 ELSE 0 END) AS BIGINT) AS closed_cases
  FROM crimes GROUP BY ALL
)
SELECT year, area_name, closed_cases / total_cases::DOUBLE AS closed_rate,
       CAST(row_number() OVER (PARTITION BY year ORDER BY closed_cases / total_cases::DOUBLE DESC,
                               area_name ASC NULLS FIRST) AS INTEGER) AS "rank"
FROM rates
