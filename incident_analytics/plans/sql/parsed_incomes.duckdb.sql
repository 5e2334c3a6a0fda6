-- parsed_incomes: the expected rows, as a DuckDB statement over the six source tables as views.
SELECT zip_code, community, estimated_median_income AS income_raw,
       CASE WHEN regexp_full_match(trim(regexp_replace(estimated_median_income, '[$,]', '', 'g')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(regexp_replace(estimated_median_income, '[$,]', '', 'g')) AS DOUBLE) END AS median_income
FROM income_2015
