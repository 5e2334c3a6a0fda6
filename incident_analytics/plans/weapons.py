"""Weapon-related incidents and their distance to police stations.

A weapon code is an MO code whose description, lower-cased, contains
``weapon`` or ``gun`` (so ``Handgun`` matches, and so does ``begun``).  An
incident is weapon-related when a whole token of its MO code list equals a
weapon code; it counts once however many of its codes match.

Plan shape: the code list and the station list are small dimension tables.
Both are size-checked before being inlined or broadcast, so the large crime
scan is never shuffled to attach them; only the final per-area aggregate
shuffles, after map-side combining.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_analytics.functions import (
    haversine_km, matched_keywords, parse_report_date, point_filter, report_year, split_code_line,
    tokenize,
)
from incident_analytics.operators import (
    approx_quantiles_by, distinct_values, exact_median_by, filter_keywords,
    filter_valid_coords, flag_any_token, join_dimension, mean_and_count_by, semi_join_tokens,
    top_k,
)
from incident_analytics.operators.nearby import cube_of, cubes_within, may_be_within, space_point
from incident_analytics.operators.nearest import nearest_by_cells, nearest_inline
from incident_analytics.sources.tables import code_lines, crime_reports, public_sites, stations_table

WEAPON_KEYWORDS = ("weapon", "gun")


def code_table(lines: DataFrame) -> DataFrame:
    """(code, description) for every line of the MO code list."""
    code, description = split_code_line("value")
    return lines.select(code.alias("code"), description.alias("description"))


def weapon_codes(lines: DataFrame, keywords: Sequence[str] = WEAPON_KEYWORDS) -> DataFrame:
    """Distinct codes whose description mentions any keyword, ignoring case."""
    return distinct_values(filter_keywords(code_table(lines), "description", keywords), "code")


def keyword_code_matches(lines: DataFrame, keywords: Sequence[str] = WEAPON_KEYWORDS) -> DataFrame:
    """Code lines whose description contains any keyword, with the keywords
    that matched in the given order; repeated lines kept."""
    codes = code_table(lines)
    return (codes.withColumn("matched_keywords", matched_keywords("description", keywords))
            .where(F.size("matched_keywords") > 0))


def weapon_incident_flags(crimes: DataFrame, lines: DataFrame,
                          keywords: Sequence[str] = WEAPON_KEYWORDS) -> DataFrame:
    """Every incident flagged 1 when any of its MO codes is a weapon code."""
    flagged = flag_any_token(crimes, tokenize("mocodes"), weapon_codes(lines, keywords),
                             "code", "weapon_involved")
    return flagged.select("dr_no", F.col("mocodes").alias("mo_codes"), "weapon_involved")


def weapon_incidents(crimes: DataFrame, lines: DataFrame,
                     keywords: Sequence[str] = WEAPON_KEYWORDS) -> DataFrame:
    """The weapon-related incidents, each once."""
    return semi_join_tokens(crimes.where(F.col("mocodes").isNotNull()), tokenize("mocodes"),
                            weapon_codes(lines, keywords), "code")


def station_points(stations: DataFrame) -> DataFrame:
    return stations.select("prec", F.col("y").alias("station_lat"),
                           F.col("x").alias("station_lon"))


def weapon_station_pairs(crimes: DataFrame, stations: DataFrame, lines: DataFrame,
                         valid_coords_only: bool = True) -> DataFrame:
    """Weapon incidents paired with the station(s) of their own area, with
    ``distance_km``.  Areas without a station drop out.

    With ``valid_coords_only`` both points must satisfy the validity rule;
    the filters run before the join and reach the Parquet scans.
    """
    incidents = crimes.select("area", "area_name", "mocodes", "lat", "lon")
    st = station_points(stations)
    if valid_coords_only:
        incidents = filter_valid_coords(incidents, ("lat", "lon"))
        st = filter_valid_coords(st, ("station_lat", "station_lon"))
    weapon = weapon_incidents(incidents, lines)
    pairs = join_dimension(weapon, st, F.col("area") == F.col("prec"))
    return pairs.select("area", "area_name",
                        haversine_km("lat", "lon", "station_lat", "station_lon")
                        .alias("distance_km"))


def weapon_station_distance(crimes: DataFrame, stations: DataFrame, lines: DataFrame,
                            valid_coords_only: bool = True) -> DataFrame:
    """Per area name: mean distance of weapon incidents to the area's own
    station (NULL distances skipped) and the number of pairs, most first."""
    pairs = weapon_station_pairs(crimes, stations, lines, valid_coords_only)
    return (mean_and_count_by(pairs, ["area_name"], "distance_km", mean="avg_distance_km",
                              n="incidents")
            .orderBy(F.col("incidents").desc(), F.col("area_name").asc_nulls_first()))


def top_weapon_areas(crimes: DataFrame, stations: DataFrame, lines: DataFrame,
                     k: int = 30) -> DataFrame:
    """The first ``k`` rows of ``weapon_station_distance`` (a sort with limit,
    which Spark runs as a per-partition top-k)."""
    return top_k(weapon_station_distance(crimes, stations, lines),
                 [F.col("incidents").desc(), F.col("area_name").asc_nulls_first()], k)


def weapon_share_by_area(crimes: DataFrame, lines: DataFrame) -> DataFrame:
    """Per area name: all incidents, weapon incidents and their share."""
    flagged = flag_any_token(crimes.select("area_name", "mocodes"), tokenize("mocodes"),
                             weapon_codes(lines), "code", "_weapon")
    return (flagged.groupBy("area_name")
            .agg(F.count(F.lit(1)).alias("total_incidents"),
                 F.sum("_weapon").cast("long").alias("weapon_incidents"))
            .withColumn("weapon_share",
                        F.try_divide(F.col("weapon_incidents").cast("double"),
                                     F.col("total_incidents").cast("double"))))


def weapon_incidents_by_year(crimes: DataFrame, lines: DataFrame) -> DataFrame:
    """Weapon incidents per (report year, area name as written)."""
    weapon = weapon_incidents(crimes.select("date_rptd", "area_name", "mocodes"), lines)
    return (weapon.groupBy(report_year("date_rptd").alias("year"), "area_name")
            .agg(F.count(F.lit(1)).alias("weapon_incidents")))


def weapon_incidents_by_month(crimes: DataFrame, lines: DataFrame) -> DataFrame:
    """Monthly series of weapon-related incidents per area number, by the
    month the incident occurred (first day of the month).

    Rows whose occurrence date does not parse strictly, or without an area,
    are left out; months without weapon incidents are absent, not zero.
    """
    weapon = weapon_incidents(crimes.select("area", "date_occ", "mocodes"), lines)
    month = F.trunc(parse_report_date("date_occ"), "month")
    base = (weapon.select(F.col("area").alias("area_id"), month.alias("month"))
            .where(F.col("area_id").isNotNull() & F.col("month").isNotNull()))
    return base.groupBy("area_id", "month").agg(F.count(F.lit(1)).alias("weapon_incidents"))


def median_weapon_distance_by_area(crimes: DataFrame, stations: DataFrame,
                                   lines: DataFrame) -> DataFrame:
    """Exact median own-station distance of weapon incidents per area name."""
    pairs = weapon_station_pairs(crimes, stations, lines)
    return exact_median_by(pairs, ["area_name"], "distance_km", median="median_km",
                           count_name="incidents")


def approx_distance_quantiles_by_area(crimes: DataFrame, stations: DataFrame,
                                      lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of own-station distance."""
    pairs = weapon_station_pairs(crimes, stations, lines)
    return approx_quantiles_by(pairs, ["area_name"], "distance_km", [0.5, 0.9],
                               ["p50_km", "p90_km"], accuracy, count_name="incidents")


# Largest station list inlined into one per-incident minimum; above it the
# exact cell search takes over.
NEAREST_INLINE_LIMIT = 512

# Cubes in which incidents look for sites: sides from 2^-3 km to 2^16 km, more
# than the Earth's girth.
SMALLEST_CUBE, LARGEST_CUBE = -3, 16


def with_nearest_station(points: DataFrame, stations: DataFrame,
                         max_inline: int = NEAREST_INLINE_LIMIT) -> DataFrame:
    """``points`` with ``nearest_km``, the distance of ``lat, lon`` to the
    nearest station with valid coordinates."""
    st = station_points(stations).where(point_filter("station_lat", "station_lon"))
    fetched = st.select("station_lat", "station_lon").limit(max_inline + 1).collect()
    if len(fetched) > max_inline:
        return nearest_by_cells(points, st, "lat", "lon", "station_lat", "station_lon", "nearest_km")
    sites = [(r["station_lat"], r["station_lon"]) for r in fetched]
    return points.withColumn("nearest_km", nearest_inline(F.col("lat"), F.col("lon"), sites))


def nearest_station_distance(crimes: DataFrame, stations: DataFrame, lines: DataFrame,
                             max_inline: int = NEAREST_INLINE_LIMIT) -> DataFrame:
    """Per area name: mean distance of weapon incidents to the nearest valid
    station of any area, and the number of such incidents.

    A station list of at most ``max_inline`` rows (checked with a bounded
    fetch) is inlined, so each incident takes the minimum over it in one
    expression and nothing is shuffled but the final aggregate.  A longer
    list is searched exactly by spatial cells (``operators.nearest``), never
    by pairing every incident with every station.
    """
    incidents = crimes.select("area_name", "mocodes", "lat", "lon") \
        .where(point_filter("lat", "lon"))
    weapon = weapon_incidents(incidents, lines).select("area_name", "lat", "lon")
    with_nearest = with_nearest_station(weapon, stations, max_inline)
    return (with_nearest.groupBy("area_name")
            .agg(F.avg("nearest_km").alias("avg_nearest_km"),
                 F.count(F.lit(1)).alias("incidents")))


def new_station_candidates(crimes: DataFrame, stations: DataFrame, lines: DataFrame,
                           sites: DataFrame) -> DataFrame:
    """For each public site with valid coordinates: weapon incidents nearer to
    it than to any station, and the kilometres a station there would save them.

    An incident can only gain from sites closer than its nearest station.  So
    incidents look for sites in a cube of about that size, and distant pairs
    never meet.  Incidents and sites at the same point are compared once.
    """
    incidents = weapon_incidents(
        crimes.where(point_filter("lat", "lon")).select("mocodes", "lat", "lon"), lines)
    # An aggregate keeps the long distance expression from being repeated in
    # every later step that uses it.
    reached = with_nearest_station(incidents, stations).groupBy("lat", "lon").agg(
        F.count(F.lit(1)).alias("n"), F.min("nearest_km").alias("nearest_km"))
    # Cube sides are powers of two, at least twice the distance to the station.
    level = F.ceil(F.log2(F.greatest(2 * F.col("nearest_km"), F.lit(2.0 ** SMALLEST_CUBE)))).cast("int")
    reached = reached.withColumn("level", level).withColumn(
        "cube", cube_of(F.col("lat"), F.col("lon"), F.pow(F.lit(2.0), F.col("level")))).withColumn(
        "point", space_point(F.col("lat"), F.col("lon")))
    places = sites.where(point_filter("lat", "lon")).select(
        F.col("lat").alias("site_lat"), F.col("lon").alias("site_lon")).distinct().withColumn(
        "site_point", space_point(F.col("site_lat"), F.col("site_lon")))
    side = F.pow(F.lit(2.0), F.col("level"))
    offered = places.select("*", F.explode(F.sequence(F.lit(SMALLEST_CUBE), F.lit(LARGEST_CUBE))).alias(
        "level")).select("*", F.explode(cubes_within(F.col("site_lat"), F.col("site_lon"), side / 2, side))
                         .alias("cube"))
    saved = F.col("nearest_km") - F.col("site_km")
    gains = (reached.join(offered, ["level", "cube"])
             .where(may_be_within(F.col("point"), F.col("site_point"), F.col("nearest_km")))
             .withColumn("site_km", haversine_km("lat", "lon", "site_lat", "site_lon"))
             .where(F.col("site_km") < F.col("nearest_km"))
             .groupBy("site_lat", "site_lon").agg(F.sum("n").alias("incidents_nearer"),
                                                  F.sum(F.col("n") * saved).alias("km_saved")))
    return sites.where(point_filter("lat", "lon")).join(
        gains, (F.col("lat") == F.col("site_lat")) & (F.col("lon") == F.col("site_lon")), "left").select(
        "site_id", "site_name", F.coalesce("incidents_nearer", F.lit(0)).alias("incidents_nearer"),
        F.coalesce("km_saved", F.lit(0.0)).alias("km_saved"))


def run_weapon_codes(spark: SparkSession, root: str) -> DataFrame:
    return weapon_codes(code_lines(spark, root))


def run_keyword_code_matches(spark: SparkSession, root: str,
                             keywords: Sequence[str] = WEAPON_KEYWORDS) -> DataFrame:
    return keyword_code_matches(code_lines(spark, root), keywords)


def run_weapon_incident_flags(spark: SparkSession, root: str) -> DataFrame:
    return weapon_incident_flags(crime_reports(spark, root), code_lines(spark, root))


def run_weapon_station_distance(spark: SparkSession, root: str) -> DataFrame:
    return weapon_station_distance(crime_reports(spark, root), stations_table(spark, root),
                                   code_lines(spark, root))


def run_weapon_station_distance_unfiltered(spark: SparkSession, root: str) -> DataFrame:
    return weapon_station_distance(crime_reports(spark, root), stations_table(spark, root),
                                   code_lines(spark, root), valid_coords_only=False)


def run_top_weapon_areas(spark: SparkSession, root: str, k: int = 30) -> DataFrame:
    return top_weapon_areas(crime_reports(spark, root), stations_table(spark, root),
                            code_lines(spark, root), k)


def run_weapon_share_by_area(spark: SparkSession, root: str) -> DataFrame:
    return weapon_share_by_area(crime_reports(spark, root), code_lines(spark, root))


def run_weapon_incidents_by_year(spark: SparkSession, root: str) -> DataFrame:
    return weapon_incidents_by_year(crime_reports(spark, root), code_lines(spark, root))


def run_median_weapon_distance_by_area(spark: SparkSession, root: str) -> DataFrame:
    return median_weapon_distance_by_area(crime_reports(spark, root),
                                          stations_table(spark, root), code_lines(spark, root))


def run_approx_distance_quantiles_by_area(spark: SparkSession, root: str) -> DataFrame:
    return approx_distance_quantiles_by_area(crime_reports(spark, root),
                                             stations_table(spark, root),
                                             code_lines(spark, root))


def run_nearest_station_distance(spark: SparkSession, root: str) -> DataFrame:
    return nearest_station_distance(crime_reports(spark, root), stations_table(spark, root),
                                    code_lines(spark, root))


def run_weapon_incidents_by_month(spark: SparkSession, root: str) -> DataFrame:
    return weapon_incidents_by_month(crime_reports(spark, root), code_lines(spark, root))


def run_new_station_candidates(spark: SparkSession, root: str) -> DataFrame:
    return new_station_candidates(crime_reports(spark, root), stations_table(spark, root),
                                  code_lines(spark, root), public_sites(spark, root))
