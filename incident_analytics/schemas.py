"""Declared schemas of the source datasets and their canonical column names.

Sources are read with these schemas, never inferred ones: inference turns
zero-padded codes such as ``0344`` into integers and costs an extra scan.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The two crime report files share these 23 columns in this order.
CRIME_SCHEMA = T.StructType([
    T.StructField("dr_no", T.LongType()),
    T.StructField("date_rptd", T.StringType()),
    T.StructField("date_occ", T.StringType()),
    T.StructField("time_occ", T.IntegerType()),
    T.StructField("area", T.IntegerType()),
    T.StructField("area_name", T.StringType()),
    T.StructField("rpt_dist_no", T.IntegerType()),
    T.StructField("crm_cd", T.IntegerType()),
    T.StructField("crm_cd_desc", T.StringType()),
    T.StructField("mocodes", T.StringType()),
    T.StructField("vict_age", T.IntegerType()),
    T.StructField("vict_sex", T.StringType()),
    T.StructField("vict_descent", T.StringType()),
    T.StructField("premis_cd", T.IntegerType()),
    T.StructField("premis_desc", T.StringType()),
    T.StructField("weapon_used_cd", T.IntegerType()),
    T.StructField("weapon_desc", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("status_desc", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("cross_street", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])
CRIME_COLUMNS = [f.name for f in CRIME_SCHEMA.fields]

# Raw crime column -> canonical name in the ingested incidents table.
# Columns not listed keep their names.
CRIME_RENAMES = {
    "date_rptd": "reported_raw",
    "date_occ": "occurred_raw",
    "area": "area_id",
    "crm_cd": "crime_code",
    "crm_cd_desc": "description",
    "mocodes": "mo_codes",
    "vict_age": "victim_age",
}

STATION_SCHEMA = T.StructType([
    T.StructField("fid", T.IntegerType()),
    T.StructField("division", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("prec", T.IntegerType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
])
STATION_RENAMES = {"prec": "precinct", "x": "station_lon", "y": "station_lat"}

CODE_LINE_SCHEMA = T.StructType([T.StructField("value", T.StringType())])

CENSUS_SCHEMA = T.StructType([
    T.StructField("zip_code", T.IntegerType()),
    T.StructField("total_population", T.IntegerType()),
    T.StructField("median_age", T.DoubleType()),
    T.StructField("total_males", T.IntegerType()),
    T.StructField("total_females", T.IntegerType()),
    T.StructField("total_households", T.IntegerType()),
    T.StructField("average_household_size", T.DoubleType()),
])
CENSUS_RENAMES = {"average_household_size": "avg_household_size"}

INCOME_SCHEMA = T.StructType([
    T.StructField("zip_code", T.IntegerType()),
    T.StructField("community", T.StringType()),
    T.StructField("estimated_median_income", T.StringType()),
])
INCOME_RENAMES = {"estimated_median_income": "income_raw"}

REPORT_ZIP_SCHEMA = T.StructType([
    T.StructField("dr_no", T.LongType()),
    T.StructField("zip_code", T.IntegerType()),
])

SITE_SCHEMA = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("site_name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

# Table names of the sources inside a data root.
CRIMES_OLD = "crimes_2010_2019"
CRIMES_NEW = "crimes_2020_2025"
STATIONS = "police_stations"
MO_CODES = "mo_codes"
CENSUS = "census_2010_zip"
INCOME = "income_2015"
REPORT_ZIPS = "report_zip_codes"
SITES = "public_sites"

SOURCE_SCHEMAS = {
    CRIMES_OLD: CRIME_SCHEMA,
    CRIMES_NEW: CRIME_SCHEMA,
    STATIONS: STATION_SCHEMA,
    MO_CODES: CODE_LINE_SCHEMA,
    CENSUS: CENSUS_SCHEMA,
    INCOME: INCOME_SCHEMA,
    REPORT_ZIPS: REPORT_ZIP_SCHEMA,
    SITES: SITE_SCHEMA,
}

# Headers as they appear in the original CSV exports, mapped to the column
# names above.  Names are compared after trimming, so ``AREA `` (with its
# trailing space) and ``AREA`` both map to ``area``.
CSV_HEADER_NAMES = {
    "DR_NO": "dr_no", "Date Rptd": "date_rptd", "DATE OCC": "date_occ",
    "TIME OCC": "time_occ", "AREA": "area", "AREA NAME": "area_name",
    "Rpt Dist No": "rpt_dist_no", "Crm Cd": "crm_cd", "Crm Cd Desc": "crm_cd_desc",
    "Mocodes": "mocodes", "Vict Age": "vict_age", "Vict Sex": "vict_sex",
    "Vict Descent": "vict_descent", "Premis Cd": "premis_cd",
    "Premis Desc": "premis_desc", "Weapon Used Cd": "weapon_used_cd",
    "Weapon Desc": "weapon_desc", "Status": "status", "Status Desc": "status_desc",
    "LOCATION": "location", "Cross Street": "cross_street", "LAT": "lat", "LON": "lon",
    "FID": "fid", "DIVISION": "division", "PREC": "prec", "X": "x", "Y": "y",
    "Zip Code": "zip_code", "Total Population": "total_population",
    "Median Age": "median_age", "Total Males": "total_males",
    "Total Females": "total_females", "Total Households": "total_households",
    "Average Household Size": "average_household_size",
    "Community": "community", "Estimated Median Income": "estimated_median_income",
}
