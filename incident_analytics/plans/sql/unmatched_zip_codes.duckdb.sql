-- unmatched_zip_codes: the expected rows, as a DuckDB statement over the six source tables as views.
WITH c AS (SELECT DISTINCT zip_code FROM census_2010_zip WHERE zip_code IS NOT NULL),
i AS (SELECT DISTINCT zip_code FROM income_2015 WHERE zip_code IS NOT NULL)
SELECT zip_code, 'census_only' AS side FROM c WHERE zip_code NOT IN (SELECT zip_code FROM i)
UNION ALL
SELECT zip_code, 'income_only' AS side FROM i WHERE zip_code NOT IN (SELECT zip_code FROM c)
ORDER BY zip_code
