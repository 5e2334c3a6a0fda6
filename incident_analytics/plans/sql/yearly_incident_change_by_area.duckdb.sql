-- yearly_incident_change_by_area: the expected rows, as a DuckDB statement over the six source tables as views.
WITH crimes AS (
  SELECT *, 'crimes_2010_2019' AS source_file FROM crimes_2010_2019
  UNION ALL
  SELECT *, 'crimes_2020_2025' AS source_file FROM crimes_2020_2025
),
c AS (
  SELECT area AS area_id, CAST(year(CASE WHEN regexp_full_match(date_rptd, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)') AND TRY_CAST(substr(date_rptd, 12, 2) AS INTEGER) BETWEEN 1 AND 12 THEN try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p') END) AS INTEGER) AS year, COUNT(*) AS incidents
  FROM crimes WHERE area IS NOT NULL AND CAST(year(CASE WHEN regexp_full_match(date_rptd, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)') AND TRY_CAST(substr(date_rptd, 12, 2) AS INTEGER) BETWEEN 1 AND 12 THEN try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p') END) AS INTEGER) IS NOT NULL GROUP BY ALL
)
SELECT c.area_id, c.year, c.incidents, p.incidents AS prev_incidents, c.incidents - p.incidents AS change
FROM c LEFT JOIN c p ON p.area_id = c.area_id AND p.year = c.year - 1
