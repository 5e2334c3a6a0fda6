-- duplicate_report_numbers: the expected rows, as a DuckDB statement over the six source tables as views.
WITH crimes AS (
  SELECT *, 'crimes_2010_2019' AS source_file FROM crimes_2010_2019
  UNION ALL
  SELECT *, 'crimes_2020_2025' AS source_file FROM crimes_2020_2025
),
v AS (
  SELECT dr_no, date_rptd, date_occ, time_occ, area, area_name, rpt_dist_no, crm_cd, crm_cd_desc, mocodes, vict_age, vict_sex, vict_descent, premis_cd, premis_desc, weapon_used_cd, weapon_desc, status, status_desc, location, cross_street, lat, lon, COUNT(*) AS copies,
         bool_or(source_file = 'crimes_2010_2019') AS in_old, bool_or(source_file = 'crimes_2020_2025') AS in_new
  FROM crimes GROUP BY ALL
)
SELECT dr_no, CAST(SUM(copies) AS BIGINT) AS copies, COUNT(*) AS versions,
       bool_or(in_old) AND bool_or(in_new) AS in_both_files
FROM v GROUP BY dr_no HAVING SUM(copies) >= 2
