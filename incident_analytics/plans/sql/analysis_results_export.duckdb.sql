-- analysis_results_export: the expected rows, as a DuckDB statement over the six source tables as views.
WITH crimes AS (
  SELECT *, 'crimes_2010_2019' AS source_file FROM crimes_2010_2019
  UNION ALL
  SELECT *, 'crimes_2020_2025' AS source_file FROM crimes_2020_2025
),
rates AS (
  SELECT CAST(year(CASE WHEN regexp_full_match(date_rptd, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)') AND TRY_CAST(substr(date_rptd, 12, 2) AS INTEGER) BETWEEN 1 AND 12 THEN try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p') END) AS INTEGER) AS year, area_name,
         COUNT(*) AS total_cases, CAST(SUM(CASE WHEN status IS NOT NULL AND status NOT IN ('UNK', 'IC') THEN 1 ELSE 0 END) AS BIGINT) AS closed_cases
  FROM crimes GROUP BY ALL
),
codes AS (
  SELECT CASE WHEN strpos(value, ' ') > 0 THEN substr(value, 1, strpos(value, ' ') - 1) ELSE value END AS code,
         CASE WHEN strpos(value, ' ') > 0 THEN substr(value, strpos(value, ' ') + 1) END AS description
  FROM mo_codes
),
weapon AS (
  SELECT DISTINCT code FROM codes
  WHERE contains(lower(description), 'weapon') OR contains(lower(description), 'gun')
),
pairs AS (
  SELECT c.area_name, (12742.0::DOUBLE * atan2(sqrt((CASE WHEN (pow(sin(radians(s.y - c.lat) / 2), 2) + cos(radians(c.lat)) * cos(radians(s.y)) * pow(sin(radians(s.x - c.lon) / 2), 2)) > 1 THEN 1.0::DOUBLE ELSE (pow(sin(radians(s.y - c.lat) / 2), 2) + cos(radians(c.lat)) * cos(radians(s.y)) * pow(sin(radians(s.x - c.lon) / 2), 2)) END)), sqrt(1.0::DOUBLE - (CASE WHEN (pow(sin(radians(s.y - c.lat) / 2), 2) + cos(radians(c.lat)) * cos(radians(s.y)) * pow(sin(radians(s.x - c.lon) / 2), 2)) > 1 THEN 1.0::DOUBLE ELSE (pow(sin(radians(s.y - c.lat) / 2), 2) + cos(radians(c.lat)) * cos(radians(s.y)) * pow(sin(radians(s.x - c.lon) / 2), 2)) END)))) AS distance_km
  FROM crimes c JOIN police_stations s ON c.area = s.prec
  WHERE coalesce(list_has_any(regexp_extract_all(c.mocodes, '\S+'), (SELECT list(code) FROM weapon)), false)
    AND c.lat > 10 AND c.lon < -100 AND s.y > 10 AND s.x < -100
),
ipp AS (
  SELECT c.zip_code, c.average_household_size AS avg_household_size,
         CASE WHEN regexp_full_match(trim(regexp_replace(i.estimated_median_income, '[$,]', '', 'g')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(regexp_replace(i.estimated_median_income, '[$,]', '', 'g')) AS DOUBLE) END AS median_income
  FROM census_2010_zip c JOIN income_2015 i ON c.zip_code = i.zip_code
),
ipp_result AS (
  SELECT zip_code, avg_household_size, median_income,
         CASE WHEN avg_household_size <> 0 THEN median_income / avg_household_size END AS income_per_person
  FROM ipp
)
SELECT 'assault_age_groups' AS analysis, COUNT(DISTINCT CASE WHEN vict_age < 18 THEN 'Children' WHEN vict_age < 25 THEN 'Youngsters' WHEN vict_age < 65 THEN 'Adults' WHEN vict_age IS NOT NULL THEN 'Elderly' END) AS rows_written
FROM crimes WHERE contains(crm_cd_desc, 'AGGRAVATED ASSAULT') AND vict_age IS NOT NULL AND vict_age >= 0
UNION ALL SELECT 'top_closure_areas', CAST(SUM(least(n, 3)) AS BIGINT) FROM (SELECT year, COUNT(*) AS n FROM rates GROUP BY year)
UNION ALL SELECT 'income_per_person', COUNT(*) FROM ipp_result
UNION ALL SELECT 'weapon_station_distance', COUNT(*) FROM (SELECT area_name FROM pairs GROUP BY area_name)
