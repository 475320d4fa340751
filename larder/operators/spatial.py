"""Exact spatial search on a sphere without pairing every point with every site.

Points are bucketed into latitude/longitude grid cells at several resolutions.
All searches are equi-joins on ``(level, cell)`` keys, so Spark shuffles (or
broadcasts, when its runtime statistics allow) by cell and never forms a
Cartesian product:

* ``nearest_sites`` - for every query point, all sites at the smallest distance
  (ties kept).  Phase 1 finds an upper bound for each query from one or two
  representative sites of its own cell at every level; phase 2 searches only
  the cells that can hold a site within that bound, at the coarsest level still
  finer than the bound.  The result is exact: every site closer than the bound
  lies in a searched cell.
* ``pairs_within`` - every (query, site) pair within a fixed radius, by
  searching the cells that cover each query's radius circle.
* ``sites_nearer`` - the same with a radius for each query.

Cell coverage uses the haversine inequality
``hav(d) >= cos(lat1) cos(lat2) hav(dlon)``, so the longitude span of the search
widens towards the poles and becomes the whole circle when needed.  Grid sizes
divide 180 and 360, so cells wrap cleanly at the antimeridian.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from larder.functions.geo import EARTH_RADIUS_M, haversine_m
from larder.operators.joins import checked_broadcast

# Cell edge lengths in degrees, finest first; each divides 180 and 360.  The
# last level is a single cell that contains the whole sphere.
LEVELS = (0.25, 1.0, 5.0, 20.0, 60.0, 360.0)
# Relative slack on search radii so rounding at cell edges cannot drop a site.
_PAD = 1e-9


def _size_of(level: Column) -> Column:
    return F.element_at(F.array(*[F.lit(s) for s in LEVELS]), level + 1)


def _ilat(lat: Column, size: Column) -> Column:
    nlat = F.ceil(F.lit(180.0) / size)
    return F.least(F.floor((lat + 90.0) / size), nlat - 1).cast("int")


def _ilon(lon: Column, size: Column) -> Column:
    nlon = F.ceil(F.lit(360.0) / size)
    return F.pmod(F.floor((lon + 180.0) / size), nlon).cast("int")


def _site_cells(sites: DataFrame) -> DataFrame:
    """One row per site and level with its cell."""
    cells = [
        F.struct(F.lit(i).alias("level"),
                 _ilat(F.col("lat"), F.lit(s)).alias("ilat"),
                 _ilon(F.col("lon"), F.lit(s)).alias("ilon"))
        for i, s in enumerate(LEVELS)
    ]
    return sites.select("*", F.inline(F.array(*cells)))


def _covering_cells(lat: Column, lon: Column, radius_deg: Column, level: Column) -> Column:
    """Array of (ilat, ilon) cells at ``level`` that cover every point within
    ``radius_deg`` degrees of arc of (lat, lon)."""
    size = _size_of(level)
    nlat = F.ceil(F.lit(180.0) / size).cast("int")
    nlon = F.ceil(F.lit(360.0) / size).cast("int")
    r = radius_deg * (1 + _PAD) + _PAD
    lat_lo = F.greatest(lat - r, F.lit(-90.0))
    lat_hi = F.least(lat + r, F.lit(90.0))
    ilat_lo = _ilat(lat_lo, size)
    ilat_hi = _ilat(lat_hi, size)
    phimax = F.greatest(F.abs(lat_lo), F.abs(lat_hi))
    hav_r = F.pow(F.sin(F.radians(r) / 2), 2)
    denom = F.cos(F.radians(lat)) * F.cos(F.radians(phimax))
    ratio = hav_r / denom
    full = (phimax >= 90.0 - 1e-9) | (denom <= 0) | (ratio >= 1.0)
    dlon = F.degrees(2 * F.asin(F.sqrt(F.when(full, F.lit(1.0)).otherwise(ratio)))) * (1 + _PAD) + _PAD
    lon_lo = F.floor((lon - dlon + 180.0) / size).cast("int")
    lon_hi = F.floor((lon + dlon + 180.0) / size).cast("int")
    all_lon = full | (lon_hi - lon_lo + 1 >= nlon)
    lons = F.when(all_lon, F.sequence(F.lit(0), nlon - 1)).otherwise(
        F.transform(F.sequence(lon_lo, lon_hi), lambda x: F.pmod(x, nlon)))
    lats = F.sequence(ilat_lo, ilat_hi)
    return F.flatten(F.transform(
        lats, lambda a: F.transform(F.array_distinct(lons),
                                    lambda b: F.struct(a.alias("ilat"), b.alias("ilon")))))


def _level_for(radius_deg: Column) -> Column:
    """Finest level whose cells are at least as wide as the radius."""
    expr = F.lit(len(LEVELS) - 1)
    for i in reversed(range(len(LEVELS) - 1)):
        expr = F.when(radius_deg <= LEVELS[i], F.lit(i)).otherwise(expr)
    return expr


def nearest_sites(queries: DataFrame, sites: DataFrame, *, positive_only: bool = False,
                  small_sites: bool = False, other_owner: bool = False) -> DataFrame:
    """All sites at the minimum great-circle distance from each query point.

    ``queries``: columns ``qid, lat, lon``; ``sites``: ``sid, lat, lon``.  Both
    must have non-null coordinates; ids should be unique per frame (callers
    pass distinct points).  With ``positive_only`` a site at distance 0 from
    the query is ignored.  With ``other_owner`` both frames have a column ``owner``
    and a site with the query's own (not null) is ignored.  Returns ``qid, sid,
    distance_m``; several rows per query when sites tie.  Queries without any eligible
    site are absent.

    With ``small_sites`` the per-cell site tables are broadcast after a row
    count check (see ``checked_broadcast``), so the query side is never
    shuffled for the search.
    """
    if not other_owner:
        queries, sites = (x.withColumn("owner", F.lit(None).cast("long")) for x in (queries, sites))
    site_cells = _site_cells(sites.select("sid", "lat", "lon", "owner"))
    if small_sites:
        site_cells = checked_broadcast(site_cells)

    # Phase 1: an upper bound from two representatives of the query's own cell
    # at each level; the single world cell guarantees one exists.
    reps = (site_cells.groupBy("level", "ilat", "ilon")
            .agg(F.min(F.struct("lat", "lon", "sid", "owner")).alias("r1"),
                 F.max(F.struct("lat", "lon", "sid", "owner")).alias("r2")))
    if small_sites:
        reps = checked_broadcast(reps)
    q_cells = _site_cells(queries.select("qid", "lat", "lon", "owner"))
    probe = q_cells.join(reps, ["level", "ilat", "ilon"])
    d1 = haversine_m("lat", "lon", "r1.lat", "r1.lon")
    d2 = haversine_m("lat", "lon", "r2.lat", "r2.lon")
    if positive_only:
        d1 = F.when(d1 > 0, d1)
        d2 = F.when(d2 > 0, d2)
    bound = F.min("d")
    if other_owner:
        d1, d2 = (F.when(~F.equal_null("owner", f"{r}.owner") | F.col("owner").isNull(), d)
                  for d, r in ((d1, "r1"), (d2, "r2")))
        # Where all representatives are the query's own, the whole sphere is searched.
        bound = F.coalesce(bound, F.lit(math.pi * EARTH_RADIUS_M))
    bounds = (probe.select("qid", "lat", "lon", "owner", F.least(d1, d2).alias("d"))
              .groupBy("qid", "lat", "lon", "owner").agg(bound.alias("bound_m"))
              .where(F.col("bound_m").isNotNull()))

    # Phase 2: search every cell that may hold a site within the bound.
    radius_deg = F.degrees(F.col("bound_m") / EARTH_RADIUS_M)
    search = (bounds.withColumn("level", _level_for(radius_deg))
              .select("qid", "lat", "lon", "owner", "bound_m", "level",
                      F.inline(_covering_cells(F.col("lat"), F.col("lon"), radius_deg, F.col("level")))))
    s = site_cells.select("sid", F.col("lat").alias("s_lat"), F.col("lon").alias("s_lon"),
                          F.col("owner").alias("s_owner"), "level", "ilat", "ilon")
    own = F.coalesce(F.col("owner") == F.col("s_owner"), F.lit(False))
    cand = (search.join(s, ["level", "ilat", "ilon"]).where(~own)
            .select("qid", "sid", "bound_m",
                    haversine_m("lat", "lon", "s_lat", "s_lon").alias("distance_m")))
    cand = cand.where(F.col("distance_m") <= F.col("bound_m") * (1 + _PAD) + _PAD)
    if positive_only:
        cand = cand.where(F.col("distance_m") > 0)
    # Candidates per query are bounded by the site density of a few cells, so
    # a per-query window keeps the ties without re-running the search.
    best = F.min("distance_m").over(Window.partitionBy("qid"))
    return (cand.withColumn("best_m", best)
            .where(F.col("distance_m") == F.col("best_m"))
            .select("qid", "sid", "distance_m"))


def pairs_within(queries: DataFrame, sites: DataFrame, radius_m: float) -> DataFrame:
    """Every (query, site) pair at most ``radius_m`` metres apart.

    ``queries``: ``qid, lat, lon``; ``sites``: ``sid, lat, lon``; non-null
    coordinates.  Returns ``qid, sid, distance_m``.
    """
    radius_deg = math.degrees(radius_m / EARTH_RADIUS_M)
    level = next(i for i, s in enumerate(LEVELS) if radius_deg <= s)
    size = F.lit(LEVELS[level])
    search = queries.select(
        "qid", "lat", "lon",
        F.inline(_covering_cells(F.col("lat"), F.col("lon"), F.lit(radius_deg), F.lit(level))))
    s = sites.select("sid", F.col("lat").alias("s_lat"), F.col("lon").alias("s_lon"),
                     _ilat(F.col("lat"), size).alias("ilat"), _ilon(F.col("lon"), size).alias("ilon"))
    return (search.join(s, ["ilat", "ilon"])
            .select("qid", "sid", haversine_m("lat", "lon", "s_lat", "s_lon").alias("distance_m"))
            .where(F.col("distance_m") <= F.lit(radius_m)))


def sites_nearer(queries: DataFrame, sites: DataFrame) -> DataFrame:
    """Every site that is nearer to a query point than the point's own ``bound_m``.

    ``queries``: ``qid, lat, lon, bound_m``; ``sites``: ``sid, lat, lon``; nothing null.
    Returns ``qid, sid, distance_m``.
    """
    radius = F.degrees(F.col("bound_m") / EARTH_RADIUS_M)
    search = queries.withColumn("level", _level_for(radius)).select(
        "qid", "lat", "lon", "bound_m", "level",
        F.inline(_covering_cells(F.col("lat"), F.col("lon"), radius, F.col("level"))))
    cells = _site_cells(sites.select("sid", F.col("lat"), F.col("lon"))).select(
        "sid", F.col("lat").alias("s_lat"), F.col("lon").alias("s_lon"), "level", "ilat", "ilon")
    return (search.join(cells, ["level", "ilat", "ilon"])
            .withColumn("distance_m", haversine_m("lat", "lon", "s_lat", "s_lon"))
            .where(F.col("distance_m") < F.col("bound_m")).select("qid", "sid", "distance_m"))


__all__ = ["LEVELS", "nearest_sites", "pairs_within", "sites_nearer"]
