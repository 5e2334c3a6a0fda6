-- mo_code_tokens: the expected rows, as a DuckDB statement over the six source tables as views.
WITH crimes AS (
  SELECT *, 'crimes_2010_2019' AS source_file FROM crimes_2010_2019
  UNION ALL
  SELECT *, 'crimes_2020_2025' AS source_file FROM crimes_2020_2025
)
SELECT dr_no, mocodes AS mo_codes, regexp_extract_all(mocodes, '\S+') AS tokens FROM crimes
