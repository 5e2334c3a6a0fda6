-- assault_age_groups: the expected rows, as a DuckDB statement over the six source tables as views.
WITH crimes AS (
  SELECT *, 'crimes_2010_2019' AS source_file FROM crimes_2010_2019
  UNION ALL
  SELECT *, 'crimes_2020_2025' AS source_file FROM crimes_2020_2025
)
SELECT CASE WHEN vict_age < 18 THEN 'Children' WHEN vict_age < 25 THEN 'Youngsters' WHEN vict_age < 65 THEN 'Adults' WHEN vict_age IS NOT NULL THEN 'Elderly' END AS age_group, COUNT(*) AS incidents
FROM crimes
WHERE contains(crm_cd_desc, 'AGGRAVATED ASSAULT') AND vict_age IS NOT NULL AND vict_age >= 0
GROUP BY 1
ORDER BY incidents DESC, age_group
