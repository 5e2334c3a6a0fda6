-- ingest_all_datasets: the expected rows, as a DuckDB statement over the six source tables as views.
SELECT 'incidents' AS dataset, (SELECT COUNT(*) FROM crimes_2010_2019) + (SELECT COUNT(*) FROM crimes_2020_2025) AS rows_written
UNION ALL SELECT 'police_stations', COUNT(*) FROM police_stations
UNION ALL SELECT 'mo_codes', COUNT(*) FROM mo_codes
UNION ALL SELECT 'census', COUNT(*) FROM census_2010_zip
UNION ALL SELECT 'income', COUNT(*) FROM income_2015
