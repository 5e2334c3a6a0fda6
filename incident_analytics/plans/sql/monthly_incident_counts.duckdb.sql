-- monthly_incident_counts: the expected rows, as a DuckDB statement over the six source tables as views.
WITH crimes AS (
  SELECT *, 'crimes_2010_2019' AS source_file FROM crimes_2010_2019
  UNION ALL
  SELECT *, 'crimes_2020_2025' AS source_file FROM crimes_2020_2025
)
SELECT area AS area_id, CAST(date_trunc('month', CASE WHEN regexp_full_match(date_occ, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)') AND TRY_CAST(substr(date_occ, 12, 2) AS INTEGER) BETWEEN 1 AND 12 THEN try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p') END) AS DATE) AS month, COUNT(*) AS incidents
FROM crimes WHERE area IS NOT NULL AND CASE WHEN regexp_full_match(date_occ, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)') AND TRY_CAST(substr(date_occ, 12, 2) AS INTEGER) BETWEEN 1 AND 12 THEN try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p') END IS NOT NULL
GROUP BY ALL
