"""Great-circle distance and unit conversions.

Distances use the haversine form on a sphere of mean radius 6,371,008.8 m.  The
haversine term is clamped to at most 1 (rounding can push it above) while nulls
stay null, and equal points give exactly 0, which the backup-supplier rule
"distance > 0" depends on.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6371008.8
# Miles are computed by dividing metres by 1609, the divisor the company's
# reports use (not the exact 1609.344).
METRES_PER_MILE = 1609.0


def _c(col: "str | Column") -> Column:
    return F.col(col) if isinstance(col, str) else col


def haversine_m(lat1: "str | Column", lon1: "str | Column",
                lat2: "str | Column", lon2: "str | Column") -> Column:
    """Great-circle distance in metres between two points given in degrees."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_c(lon2) - _c(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * EARTH_RADIUS_M) * F.asin(F.sqrt(a))


def to_miles(metres: "str | Column") -> Column:
    return _c(metres) / F.lit(METRES_PER_MILE)


def round_half_away(x: "str | Column") -> Column:
    """Round to a whole number, halves away from zero, as a long."""
    return F.round(_c(x), 0).cast("long")


def metres_to_degrees(metres: float) -> float:
    """Central angle in degrees for an arc length in metres."""
    return math.degrees(metres / EARTH_RADIUS_M)
