-- Reports per 1,000 residents of each ZIP code beside its income per person.
WITH reports AS (SELECT dr_no FROM crimes_2010_2019 UNION SELECT dr_no FROM crimes_2020_2025),
incidents AS (
  SELECT zip_code, COUNT(DISTINCT dr_no) AS n FROM report_zip_codes
  WHERE dr_no IN (SELECT dr_no FROM reports) GROUP BY zip_code
),
amounts AS (
  SELECT zip_code, regexp_replace(replace(replace(estimated_median_income, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS t
  FROM income_2015
),
incomes AS (
  SELECT zip_code, AVG(CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(t AS DOUBLE) END) AS income
  FROM amounts GROUP BY zip_code
)
SELECT c.zip_code, coalesce(i.n, 0) AS incidents, c.total_population AS residents,
       1000 * coalesce(i.n, 0) / nullif(c.total_population, 0) AS incidents_per_1000,
       m.income / nullif(c.average_household_size, 0) AS income_per_person
FROM census_2010_zip c LEFT JOIN incidents i ON i.zip_code = c.zip_code LEFT JOIN incomes m ON m.zip_code = c.zip_code
