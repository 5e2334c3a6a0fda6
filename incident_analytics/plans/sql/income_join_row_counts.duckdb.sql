-- income_join_row_counts: the expected rows, as a DuckDB statement over the six source tables as views.
WITH ipp AS (
  SELECT c.zip_code, c.average_household_size AS avg_household_size,
         CASE WHEN regexp_full_match(trim(regexp_replace(i.estimated_median_income, '[$,]', '', 'g')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(regexp_replace(i.estimated_median_income, '[$,]', '', 'g')) AS DOUBLE) END AS median_income
  FROM census_2010_zip c JOIN income_2015 i ON c.zip_code = i.zip_code
),
result AS (
  SELECT zip_code, avg_household_size, median_income,
         CASE WHEN avg_household_size <> 0 THEN median_income / avg_household_size END AS income_per_person
  FROM ipp
)
SELECT COUNT(*) AS total_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM result)) AS distinct_rows
FROM result
