-- victim_profile_by_crime_type: the expected rows, as a DuckDB statement over the six source tables as views.
WITH crimes AS (
  SELECT *, 'crimes_2010_2019' AS source_file FROM crimes_2010_2019
  UNION ALL
  SELECT *, 'crimes_2020_2025' AS source_file FROM crimes_2020_2025
)
SELECT crm_cd AS crime_code, crm_cd_desc AS description, COUNT(*) AS incidents,
       COUNT(*) FILTER (WHERE vict_sex = 'F') AS female_victims,
       COUNT(*) FILTER (WHERE vict_sex = 'M') AS male_victims,
       avg(CASE WHEN vict_age > 0 THEN vict_age END) AS avg_victim_age
FROM crimes GROUP BY 1, 2
