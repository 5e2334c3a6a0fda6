-- incident_validation_summary: the expected rows, as a DuckDB statement over the six source tables as views.
WITH crimes AS (
  SELECT *, 'crimes_2010_2019' AS source_file FROM crimes_2010_2019
  UNION ALL
  SELECT *, 'crimes_2020_2025' AS source_file FROM crimes_2020_2025
),
t AS (SELECT COUNT(*) AS total_rows,
    (SELECT COUNT(*) FROM (SELECT DISTINCT dr_no, date_rptd, date_occ, time_occ, area, area_name, rpt_dist_no, crm_cd, crm_cd_desc, mocodes, vict_age, vict_sex, vict_descent, premis_cd, premis_desc, weapon_used_cd, weapon_desc, status, status_desc, location, cross_street, lat, lon FROM crimes)) AS distinct_rows,
    COUNT(*) FILTER (WHERE CASE WHEN regexp_full_match(date_rptd, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)') AND TRY_CAST(substr(date_rptd, 12, 2) AS INTEGER) BETWEEN 1 AND 12 THEN try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p') END IS NULL) AS bad_report_date,
    COUNT(*) FILTER (WHERE NOT coalesce(lat > 10 AND lon < -100, false)) AS invalid_coordinates,
    COUNT(*) FILTER (WHERE vict_age IS NULL OR vict_age < 0) AS invalid_age,
    COUNT(*) FILTER (WHERE status IS NULL) AS missing_status,
    COUNT(*) FILTER (WHERE mocodes IS NULL OR NOT regexp_matches(mocodes, '\S')) AS missing_mo_codes
  FROM crimes)
SELECT 'bad_report_date' AS check_name, bad_report_date AS failing_rows, total_rows FROM t
UNION ALL SELECT 'invalid_coordinates', invalid_coordinates, total_rows FROM t
UNION ALL SELECT 'invalid_age', invalid_age, total_rows FROM t
UNION ALL SELECT 'missing_status', missing_status, total_rows FROM t
UNION ALL SELECT 'missing_mo_codes', missing_mo_codes, total_rows FROM t
UNION ALL SELECT 'repeated_row', total_rows - distinct_rows, total_rows FROM t
