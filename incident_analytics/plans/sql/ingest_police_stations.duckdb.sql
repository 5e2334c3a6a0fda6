-- ingest_police_stations: the expected rows, as a DuckDB statement over the six source tables as views.
SELECT fid, division, location, prec AS precinct, x AS station_lon, y AS station_lat FROM police_stations
