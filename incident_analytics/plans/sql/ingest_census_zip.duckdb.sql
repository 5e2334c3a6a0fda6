-- ingest_census_zip: the expected rows, as a DuckDB statement over the six source tables as views.
SELECT zip_code, total_population, median_age, total_males, total_females, total_households,
       average_household_size AS avg_household_size
FROM census_2010_zip
