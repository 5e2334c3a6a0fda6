"""Finding points within a distance of each other by a join on equality.

Points are put in cubes in space.  One side of the join has the cube of each
point, the other all cubes within the distance, so every near pair meets in
exactly one cube.  The pairs that meet may lie farther apart: compare their
distance afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from incident_analytics.functions.geo import EARTH_RADIUS_KM
from incident_analytics.operators.nearest import unit_vector

# Added to distances so that rounding never loses a pair at the very limit.
_SLACK_KM = 1e-6


def space_point(lat: Column, lon: Column) -> Column:
    """A point given in degrees as ``x, y, z`` in km from the Earth's centre."""
    return F.struct(*[(c * EARTH_RADIUS_KM).alias(name) for name, c in zip("xyz", unit_vector(lat, lon))])


def may_be_within(a: Column, b: Column, distance_km: Column) -> Column:
    """False only for ``space_point``s farther apart than the distance: a cheap
    test before the distance along the surface is computed."""
    apart = sum((a[axis] - b[axis]) * (a[axis] - b[axis]) for axis in "xyz")
    return apart <= (distance_km + _SLACK_KM) * (distance_km + _SLACK_KM)


def cube_of(lat: Column, lon: Column, side_km: Column) -> Column:
    """The cube that holds a point given in degrees."""
    return F.struct(*[F.floor(c * EARTH_RADIUS_KM / side_km).alias(name)
                      for name, c in zip("xyz", unit_vector(lat, lon))])


def cubes_within(lat: Column, lon: Column, distance_km: Column, side_km: Column) -> Column:
    """All cubes with a point at most ``distance_km`` away, as an array.  With
    a side of twice the distance there are one to eight."""
    reach = distance_km + _SLACK_KM
    xs, ys, zs = (F.sequence(F.floor((c * EARTH_RADIUS_KM - reach) / side_km),
                             F.floor((c * EARTH_RADIUS_KM + reach) / side_km))
                  for c in unit_vector(lat, lon))
    return F.flatten(F.transform(xs, lambda x: F.flatten(F.transform(ys, lambda y: F.transform(
        zs, lambda z: F.struct(x.alias("x"), y.alias("y"), z.alias("z")))))))
