"""Great-circle distance and the coordinate validity rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from incident_analytics.functions._col import ColumnOrName, as_col

EARTH_RADIUS_KM = 6371.0
# A point is usable when it lies north of latitude 10 and west of longitude
# -100; (0, 0) and NULL mean "not geocoded".
MIN_VALID_LAT = 10.0
MAX_VALID_LON = -100.0


def haversine_km(lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName,
                 lon2: ColumnOrName, radius: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance in km between two points given in degrees.

    ``h = sin²(Δlat/2) + cos(lat1)·cos(lat2)·sin²(Δlon/2)`` is capped at 1 so
    rounding can never produce NaN; the distance is ``2·R·atan2(√h, √(1-h))``.
    Any NULL input gives NULL.
    """
    la1, lo1, la2, lo2 = (as_col(x) for x in (lat1, lon1, lat2, lon2))
    dlat = F.radians(la2 - la1)
    dlon = F.radians(lo2 - lo1)
    h = (F.pow(F.sin(dlat / 2), 2)
         + F.cos(F.radians(la1)) * F.cos(F.radians(la2)) * F.pow(F.sin(dlon / 2), 2))
    h = F.when(h > 1, F.lit(1.0)).otherwise(h)
    return F.lit(2 * radius) * F.atan2(F.sqrt(h), F.sqrt(F.lit(1.0) - h))


def point_filter(lat: ColumnOrName, lon: ColumnOrName,
                 min_lat: float = MIN_VALID_LAT, max_lon: float = MAX_VALID_LON) -> Column:
    """``lat > min_lat AND lon < max_lon`` as a plain predicate for ``where``.

    Kept free of wrappers so Spark pushes both comparisons (and the implied
    NOT NULL checks) into the Parquet scan; NULL rows are dropped.
    """
    return (as_col(lat) > min_lat) & (as_col(lon) < max_lon)


def valid_point(lat: ColumnOrName, lon: ColumnOrName,
                min_lat: float = MIN_VALID_LAT, max_lon: float = MAX_VALID_LON) -> Column:
    """True when ``lat > min_lat`` and ``lon < max_lon``; NULLs give False."""
    return F.coalesce(point_filter(lat, lon, min_lat, max_lon), F.lit(False))
