-- closure_rate_by_crime_type: the expected rows, as a DuckDB statement over the six source tables as views.
WITH crimes AS (
  SELECT *, 'crimes_2010_2019' AS source_file FROM crimes_2010_2019
  UNION ALL
  SELECT *, 'crimes_2020_2025' AS source_file FROM crimes_2020_2025
)
SELECT crm_cd AS crime_code, crm_cd_desc AS description, COUNT(*) AS total_cases,
       CAST(SUM(CASE WHEN status IS NOT NULL AND status NOT IN ('UNK', 'IC') THEN 1 ELSE 0 END) AS BIGINT) AS closed_cases,
       SUM(CASE WHEN status IS NOT NULL AND status NOT IN ('UNK', 'IC') THEN 1 ELSE 0 END) / COUNT(*)::DOUBLE AS closed_rate
FROM crimes GROUP BY 1, 2
