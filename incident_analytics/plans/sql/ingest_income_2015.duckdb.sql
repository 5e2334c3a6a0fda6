-- ingest_income_2015: the expected rows, as a DuckDB statement over the six source tables as views.
SELECT zip_code, community, estimated_median_income AS income_raw FROM income_2015
