"""Nearest point of a set of sites, for every row of a large table.

Small site lists (a city's police stations) are inlined into one
expression that takes the minimum distance over all of them.  Large ones are
searched exactly, never pairing every row with every site:

* points become unit vectors on the sphere, where the chord between two
  points grows with their great-circle distance, so the nearest by chord is
  the nearest by haversine;
* space is cut into cubes.  The finest side ``s`` is read off the sites
  themselves: the largest side, on a ladder of halvings, at which no cube
  holds more than a few distinct sites.  Sites cluster (a city's stations
  fill one small patch of the sphere), so a side derived from the site count
  alone would put them all in one cube;
* first pass: each site is copied into its own finest cube and the 26 around
  it, and rows join the copies of their own cube on equality (a hash join,
  split by adaptive execution when one cube is crowded).  A site outside
  that 3x3x3 block is more than ``s`` away by chord, so a row whose best
  candidate is within ``s`` is final;
* the remaining rows, far from every site, descend a hierarchy of cubes,
  each level twice the side of the one below, starting from cubes that
  together span the sphere.  Every cube carries one of its sites.  At each
  level a row keeps only the cubes whose box is no farther away than the
  nearest such site (the cube holding the true nearest site always stays)
  and moves on to their occupied children; at the finest level it compares
  the few sites of the cubes left.  So a far row never meets a whole dense
  cluster, only the part of it that can hold its nearest site.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incident_analytics.functions.geo import haversine_km
from incident_analytics.operators.joins import join_dimension
from incident_analytics.operators.lineage import materialize

_OFFSETS = [(i, j, k) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)]

# Most distinct sites that one cube of the finest level may hold.
MAX_SITES_PER_CUBE = 32
# Cube sides (chord lengths on the unit sphere) tried for the finest level:
# 2, which spans the whole sphere, halved 30 times down to about 2e-9 (about
# a centimetre on the Earth).
_SIDE_LADDER = [2.0 / 2 ** level for level in range(31)]
# Slack when comparing a cube's distance with a site's, so that rounding
# never drops the cube holding the nearest site (about 6e-9 m on the Earth).
_PRUNE_SLACK = 1e-12

_POINT = ["_la", "_lo", "_r0", "_r1", "_r2"]
_CUBE = ["_k0", "_k1", "_k2"]
_REP = ["_c0", "_c1", "_c2"]


def unit_vector(lat: Column, lon: Column) -> list[Column]:
    la, lo = F.radians(lat), F.radians(lon)
    return [F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)]


def _cells(coords: list[Column], side: float | Column) -> list[Column]:
    side_col = side if isinstance(side, Column) else F.lit(side)
    return [F.floor((c + F.lit(1.0)) / side_col).cast("long") for c in coords]


def _start_side(sites: DataFrame, max_per_cube: int) -> float:
    """The largest side on the ladder at which no cube holds more than
    ``max_per_cube`` of the (distinct) sites; the smallest side if none does.

    One aggregation over the sites (each counted once per ladder step,
    combined map-side) and a one-row answer.
    """
    side = F.explode(F.array(*[F.lit(v) for v in _SIDE_LADDER])).alias("_side")
    per_cube = (sites.select("_s0", "_s1", "_s2", side)
                .select("_side", *[c.alias(f"_c{i}") for i, c in enumerate(
                    _cells([F.col(f"_s{i}") for i in range(3)], F.col("_side")))])
                .groupBy("_side", "_c0", "_c1", "_c2").agg(F.count(F.lit(1)).alias("_n")))
    row = (per_cube.groupBy("_side").agg(F.max("_n").alias("_busiest"))
           .where(F.col("_busiest") <= max_per_cube)
           .agg(F.max("_side").alias("_side")).first())
    return row["_side"] if row is not None and row["_side"] is not None else _SIDE_LADDER[-1]


# Site lists up to this size are unrolled into one ``least`` of plain
# distance expressions, which stays inside whole-stage code generation
# (measured 1.7x faster than ``transform`` over 21 sites).  Longer lists use
# ``transform``/``array_min`` so the generated code stays small.
UNROLL_LIMIT = 64


def nearest_inline(lat: Column, lon: Column, points: list[tuple[float, float]]) -> Column:
    """Smallest haversine distance (km) from (lat, lon) to a literal point
    list; NULL when the list is empty or the row has no coordinates."""
    if not points:
        return F.lit(None).cast("double")
    if len(points) <= UNROLL_LIMIT:
        distances = [haversine_km(lat, lon, F.lit(float(a)), F.lit(float(b))) for a, b in points]
        return distances[0] if len(distances) == 1 else F.least(*distances)
    arr = F.array(*[F.struct(F.lit(float(a)).alias("lat"), F.lit(float(b)).alias("lon"))
                    for a, b in points])
    return F.array_min(F.transform(arr, lambda p: haversine_km(lat, lon, p["lat"], p["lon"])))


def _chord(a: list[str], b: list[str]) -> Column:
    return F.sqrt(sum((F.col(x) - F.col(y)) ** 2 for x, y in zip(a, b)))


def _block_pairs(points: DataFrame, items: DataFrame, item_vec: list[str],
                 side: float) -> DataFrame:
    """Rows of ``points`` paired with the ``items`` whose cube (of ``side``)
    is the row's own or one of the 26 around it: items are copied into those
    27 cubes and joined to the rows on equality."""
    offs = F.explode(F.array(*[F.array(F.lit(i), F.lit(j), F.lit(k)) for i, j, k in _OFFSETS]))
    item_cubes = _cells([F.col(v) for v in item_vec], side)
    copies = (items.select("*", offs.alias("_off"))
              .select(*items.columns,
                      *[(c + F.col("_off")[i]).alias(f"_q{i}") for i, c in enumerate(item_cubes)]))
    probe = points.select("*", *[c.alias(f"_q{i}") for i, c in enumerate(
        _cells([F.col(f"_r{i}") for i in range(3)], side))])
    return probe.join(copies, ["_q0", "_q1", "_q2"], "inner").drop("_q0", "_q1", "_q2")


def _occupied_cubes(refs: DataFrame, side: float) -> DataFrame:
    """(cube, one of its sites) for every cube of ``side`` holding a site."""
    cube = _cells([F.col(f"_s{i}") for i in range(3)], side)
    return (refs.select(*[c.alias(k) for c, k in zip(cube, _CUBE)],
                        F.struct(*[F.col(f"_s{i}").alias(r) for i, r in enumerate(_REP)])
                        .alias("_site"))
            .groupBy(*_CUBE).agg(F.min("_site").alias("_site"))
            .select(*_CUBE, "_site.*"))


def _prune(cand: DataFrame, side: float) -> DataFrame:
    """Keep the (row, cube) candidates whose cube box is no farther from the
    row than the nearest of the row's candidate sites."""
    gaps = []
    for i in range(3):
        lo = F.col(f"_k{i}") * F.lit(side) - F.lit(1.0)
        r = F.col(f"_r{i}")
        gaps.append(F.greatest(lo - r, r - (lo + F.lit(side)), F.lit(0.0)))
    box = F.sqrt(sum(g * g for g in gaps))
    bound = F.min(_chord([f"_r{i}" for i in range(3)], _REP)).over(
        Window.partitionBy("_la", "_lo"))
    return (cand.withColumn("_bound", bound)
            .where(box <= F.col("_bound") + F.lit(_PRUNE_SLACK)).drop("_bound"))


def _descend(pending: DataFrame, refs: DataFrame, finest: float) -> DataFrame:
    """(_la, _lo, _km) for rows with no site within ``finest``; see module doc."""
    sides = [finest]
    while sides[-1] < 2.0:
        sides.append(sides[-1] * 2.0)
    # Cubes of the top level span the sphere, so the 27 around any row hold them all.
    top = _occupied_cubes(refs, sides[-1])
    cand = materialize(_block_pairs(pending, top, _REP, sides[-1]))
    for level in range(len(sides) - 1, 0, -1):
        kept = _prune(cand, sides[level]).select(
            *_POINT, *[F.col(k).alias(f"_p{i}") for i, k in enumerate(_CUBE)])
        children = _occupied_cubes(refs, sides[level - 1]).select(
            *[F.floor(F.col(k) / F.lit(2)).cast("long").alias(f"_p{i}")
              for i, k in enumerate(_CUBE)], *_CUBE, *_REP)
        cand = materialize(kept.join(children, ["_p0", "_p1", "_p2"], "inner")
                           .drop("_p0", "_p1", "_p2"))
    finest_cubes = _cells([F.col(f"_s{i}") for i in range(3)], finest)
    sites = refs.select("_sla", "_slo", *[c.alias(k) for c, k in zip(finest_cubes, _CUBE)])
    pairs = _prune(cand, finest).select(*_POINT, *_CUBE).join(sites, _CUBE, "inner")
    return materialize(pairs.groupBy("_la", "_lo").agg(
        F.min(haversine_km("_la", "_lo", "_sla", "_slo")).alias("_km")))


def nearest_by_cells(rows: DataFrame, ref: DataFrame, lat: str, lon: str, ref_lat: str,
                     ref_lon: str, out_col: str,
                     max_per_cube: int = MAX_SITES_PER_CUBE) -> DataFrame:
    """``rows`` plus ``out_col``: km to the nearest point of ``ref`` (NULL when
    ``ref`` is empty or the row has no coordinates).  Exact; see module doc.

    The search runs once per distinct (lat, lon), deduplicated map-side, and
    the answers are joined back on the coordinates, so repeated locations
    cost nothing extra and a recomputed partition gives the same result.
    Sites are deduplicated by coordinates too: only distinct positions can
    be nearest.
    """
    points = (rows.select(F.col(lat).alias("_la"), F.col(lon).alias("_lo"))
              .where(F.col("_la").isNotNull() & F.col("_lo").isNotNull()).distinct())
    points = points.select("_la", "_lo", *[c.alias(f"_r{i}") for i, c in enumerate(
        unit_vector(F.col("_la"), F.col("_lo")))])
    sites = (ref.where(F.col(ref_lat).isNotNull() & F.col(ref_lon).isNotNull())
             .select(F.col(ref_lat).alias("_sla"), F.col(ref_lon).alias("_slo")).distinct())
    # Both passes and the choice of the finest cube side read the sites.
    refs = materialize(sites.select("_sla", "_slo", *[c.alias(f"_s{i}") for i, c in enumerate(
        unit_vector(F.col("_sla"), F.col("_slo")))]))
    if refs.limit(1).count() == 0:
        return rows.withColumn(out_col, F.lit(None).cast("double"))
    finest = _start_side(refs, max_per_cube)

    # First pass: the sites of the 27 finest cubes around each row.
    site_vec = [f"_s{i}" for i in range(3)]
    best = (_block_pairs(points, refs, site_vec, finest)
            .groupBy("_la", "_lo")
            .agg(F.min(haversine_km("_la", "_lo", "_sla", "_slo")).alias("_km"),
                 F.min(_chord([f"_r{i}" for i in range(3)], site_vec)).alias("_near")))
    spans_sphere = finest >= 2.0
    close = best if spans_sphere else best.where(F.col("_near") <= F.lit(finest))
    found = [materialize(close.select("_la", "_lo", "_km"))]
    if not spans_sphere:
        pending = materialize(points.join(found[0], ["_la", "_lo"], "left_anti"))
        if pending.limit(1).count() > 0:
            found.append(_descend(pending, refs, finest))
    distances = found[0]
    for d in found[1:]:
        distances = distances.unionByName(d)
    distances = distances.select(F.col("_la").alias(lat), F.col("_lo").alias(lon),
                                 F.col("_km").alias(out_col))
    return join_dimension(rows, distances, [lat, lon], how="left").select(*rows.columns, out_col)


__all__ = ["nearest_by_cells", "nearest_inline"]
