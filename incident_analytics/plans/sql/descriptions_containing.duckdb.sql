-- descriptions_containing: the expected rows, as a DuckDB statement over the six source tables as views.
WITH crimes AS (
  SELECT *, 'crimes_2010_2019' AS source_file FROM crimes_2010_2019
  UNION ALL
  SELECT *, 'crimes_2020_2025' AS source_file FROM crimes_2020_2025
)
SELECT crm_cd_desc AS description, COUNT(*) AS n
FROM crimes WHERE contains(crm_cd_desc, 'AGGRAVATED ASSAULT')
GROUP BY ALL
