-- report_delay_by_area: the expected rows, as a DuckDB statement over the six source tables as views.
WITH crimes AS (
  SELECT *, 'crimes_2010_2019' AS source_file FROM crimes_2010_2019
  UNION ALL
  SELECT *, 'crimes_2020_2025' AS source_file FROM crimes_2020_2025
),
d AS (
  SELECT area AS area_id,
         CAST(date_diff('day', CAST(CASE WHEN regexp_full_match(date_occ, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)') AND TRY_CAST(substr(date_occ, 12, 2) AS INTEGER) BETWEEN 1 AND 12 THEN try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p') END AS DATE), CAST(CASE WHEN regexp_full_match(date_rptd, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)') AND TRY_CAST(substr(date_rptd, 12, 2) AS INTEGER) BETWEEN 1 AND 12 THEN try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p') END AS DATE)) AS INTEGER) AS delay
  FROM crimes
)
SELECT area_id, COUNT(*) AS reports, avg(delay) AS avg_delay_days, max(delay) AS max_delay_days,
       COUNT(*) FILTER (WHERE delay > 365) AS late_reports
FROM d WHERE area_id IS NOT NULL AND delay IS NOT NULL
GROUP BY area_id
