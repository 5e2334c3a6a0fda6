"""Incident profiles: time of day, victims, weapon types, crime mix, hotspots
and repeat locations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incident_analytics.functions import point_filter
from incident_analytics.operators import count_by, top_k, top_k_per_group
from incident_analytics.sources.tables import crime_reports


def hourly_incident_profile(crimes: DataFrame) -> DataFrame:
    """Incidents per area number and hour of occurrence (0-23).

    ``time_occ`` is HHMM; rows whose value is not a valid time of day, or
    whose area is missing, are left out.
    """
    t = F.col("time_occ")
    valid = (t >= 0) & (t <= 2359) & (t % 100 < 60)
    base = (crimes.where(valid & F.col("area").isNotNull())
            .select(F.col("area").alias("area_id"), (t / 100).cast("int").alias("hour")))
    return count_by(base, "area_id", "hour", name="incidents")


def victim_profile_by_crime_type(crimes: DataFrame) -> DataFrame:
    """Per (crime code, description): reports, victims by recorded sex, and
    the mean age of victims with a positive age (0 usually means no person)."""
    sex = F.col("vict_sex")
    age = F.col("vict_age")
    return crimes.groupBy(F.col("crm_cd").alias("crime_code"),
                          F.col("crm_cd_desc").alias("description")).agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count(F.when(sex == "F", 1)).alias("female_victims"),
        F.count(F.when(sex == "M", 1)).alias("male_victims"),
        F.avg(F.when(age > 0, age)).alias("avg_victim_age"))


def top_weapon_types_by_area(crimes: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most recorded weapon descriptions per area name, ranked
    (ties by description).  Rows without a weapon description are left out."""
    counts = count_by(crimes.where(F.col("weapon_desc").isNotNull()), "area_name",
                      "weapon_desc", name="incidents")
    return top_k_per_group(counts, ["area_name"],
                           [F.col("incidents").desc(), F.col("weapon_desc").asc()], k) \
        .select("area_name", "weapon_desc", "incidents", "rank")


def incident_hotspots(crimes: DataFrame, cells_per_degree: int = 100, k: int = 10) -> DataFrame:
    """The ``k`` grid cells (1/100 degree, about 1 km, by default) with the
    most incidents of valid coordinates; cells are numbered by
    ``floor(lat * cells_per_degree)`` and ``floor(lon * cells_per_degree)``."""
    n = F.lit(cells_per_degree)
    cells = (crimes.where(point_filter("lat", "lon"))
             .select(F.floor(F.col("lat") * n).alias("lat_cell"),
                     F.floor(F.col("lon") * n).alias("lon_cell")))
    counts = count_by(cells, "lat_cell", "lon_cell", name="incidents")
    return top_k(counts, [F.col("incidents").desc(), F.col("lat_cell"), F.col("lon_cell")], k)


def area_crime_mix(crimes: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent crime descriptions per area name, with each
    one's share of all the area's reports, ranked (ties by description).

    The share's denominator counts every row of the area, also rows without
    a description.  Counts aggregate map-side first; the area totals and the
    ranking are windows over that aggregate and share one shuffle.
    """
    counts = count_by(crimes, "area_name", F.col("crm_cd_desc").alias("description"),
                      name="incidents")
    total = F.sum("incidents").over(Window.partitionBy("area_name"))
    shares = (counts.withColumn("area_share", F.col("incidents") / total)
              .where(F.col("description").isNotNull()))
    return top_k_per_group(shares, ["area_name"],
                           [F.col("incidents").desc(), F.col("description").asc()], k) \
        .select("area_name", "description", "incidents", "area_share", "rank")


def normalized_location(c: str) -> Column:
    """Street address with every run of white space made one space and the
    ends trimmed, so padded and unpadded spellings of one address agree."""
    return F.trim(F.regexp_replace(F.col(c), r"\s+", " "))


def repeat_incident_locations(crimes: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` street addresses with the most incident reports (ties by
    address), with the number of distinct crime codes reported there.

    Addresses are compared after white-space normalisation; missing or blank
    addresses are left out.  Counts combine map-side, so one address holding
    a large share of reports never gathers raw rows in one task.
    """
    base = (crimes.select(normalized_location("location").alias("location"), "crm_cd")
            .where(F.col("location").isNotNull() & (F.col("location") != "")))
    counts = base.groupBy("location").agg(F.count(F.lit(1)).alias("incidents"),
                                          F.countDistinct("crm_cd").alias("crime_types"))
    return top_k(counts, [F.col("incidents").desc(), F.col("location")], k)


def run_hourly_incident_profile(spark: SparkSession, root: str) -> DataFrame:
    return hourly_incident_profile(crime_reports(spark, root))


def run_victim_profile_by_crime_type(spark: SparkSession, root: str) -> DataFrame:
    return victim_profile_by_crime_type(crime_reports(spark, root))


def run_top_weapon_types_by_area(spark: SparkSession, root: str) -> DataFrame:
    return top_weapon_types_by_area(crime_reports(spark, root))


def run_incident_hotspots(spark: SparkSession, root: str) -> DataFrame:
    return incident_hotspots(crime_reports(spark, root))


def run_area_crime_mix(spark: SparkSession, root: str) -> DataFrame:
    return area_crime_mix(crime_reports(spark, root))


def run_repeat_incident_locations(spark: SparkSession, root: str) -> DataFrame:
    return repeat_incident_locations(crime_reports(spark, root))
