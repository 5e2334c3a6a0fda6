"""Incidents against the police station of their own area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_analytics.functions import haversine_km, point_filter
from incident_analytics.operators import join_dimension, mean_and_count_by
from incident_analytics.sources.tables import crime_reports, stations_table


def incident_station_distances(crimes: DataFrame, stations: DataFrame) -> DataFrame:
    """Every incident paired with its own area's station(s), with distance.

    The station list is size-checked and broadcast, so the incident scan is
    joined in place without a shuffle.  No coordinate filter: (0, 0) points
    give their real distance.
    """
    st = stations.select("prec", F.col("y").alias("station_lat"), F.col("x").alias("station_lon"))
    pairs = join_dimension(crimes.select("dr_no", "area", "area_name", "lat", "lon"), st,
                           F.col("area") == F.col("prec"))
    return pairs.select("dr_no", F.col("area").alias("area_id"), "area_name", "lat", "lon",
                        "station_lat", "station_lon",
                        haversine_km("lat", "lon", "station_lat", "station_lon")
                        .alias("distance_km"))


def station_distance_by_area(crimes: DataFrame, stations: DataFrame) -> DataFrame:
    """Per area name: mean own-station distance over valid points, and count."""
    st = (stations.select("prec", F.col("y").alias("station_lat"), F.col("x").alias("station_lon"))
          .where(point_filter("station_lat", "station_lon")))
    incidents = crimes.select("area", "area_name", "lat", "lon").where(point_filter("lat", "lon"))
    pairs = join_dimension(incidents, st, F.col("area") == F.col("prec"))
    return mean_and_count_by(pairs, ["area_name"],
                             haversine_km("lat", "lon", "station_lat", "station_lon"),
                             mean="avg_distance_km", n="incidents")


def station_coverage(crimes: DataFrame, stations: DataFrame) -> DataFrame:
    """Area numbers of incidents against station precincts (full outer join
    of two per-area aggregates), showing areas without a station and
    stations without incidents."""
    inc = (crimes.where(F.col("area").isNotNull())
           .groupBy(F.col("area").alias("area_id")).agg(F.count(F.lit(1)).alias("incidents")))
    st = (stations.where(F.col("prec").isNotNull())
          .groupBy(F.col("prec").alias("area_id")).agg(F.count(F.lit(1)).alias("stations")))
    return (inc.join(st, "area_id", "full_outer")
            .select("area_id", F.coalesce("incidents", F.lit(0)).alias("incidents"),
                    F.coalesce("stations", F.lit(0)).alias("stations"))
            .orderBy("area_id"))


def run_incident_station_distances(spark: SparkSession, root: str) -> DataFrame:
    return incident_station_distances(crime_reports(spark, root), stations_table(spark, root))


def run_station_distance_by_area(spark: SparkSession, root: str) -> DataFrame:
    return station_distance_by_area(crime_reports(spark, root), stations_table(spark, root))


def run_station_coverage(spark: SparkSession, root: str) -> DataFrame:
    return station_coverage(crime_reports(spark, root), stations_table(spark, root))
