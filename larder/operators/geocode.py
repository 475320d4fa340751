"""Attach gazetteer points to typed addresses.

The gazetteer (``us_cities``) is a fixed lookup table, so its joins are
planned by Spark's size statistics: it is broadcast while small, and the same
plan falls back to a shuffled join if it ever outgrows the threshold.  Typed
city keys are heavily skewed (customers cluster in a few cities), which a
broadcast join absorbs and adaptive skew handling covers otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.text import normalize_key


def gazetteer(cities: DataFrame, clean: bool = False) -> DataFrame:
    """``city_key, state_key, city_id, lat, lon`` per gazetteer row.

    With ``clean`` the keys are ``upper(trim())`` of the stored text; otherwise
    they are the stored text, which is how most jobs compare.
    """
    city = normalize_key("city_name") if clean else F.col("city_name")
    state = normalize_key("state_abbr") if clean else F.col("state_abbr")
    return cities.select(city.alias("city_key"), state.alias("state_key"), "city_id",
                         F.col("geo_location.lat").alias("lat"),
                         F.col("geo_location.lon").alias("lon"))


def typed_key(col: str, trim: bool = True):
    """Key of a typed value: ``upper(trim(x))``, or ``upper(x)`` when ``trim`` is off."""
    return normalize_key(col) if trim else F.upper(F.col(col))


def geocode(df: DataFrame, cities: DataFrame, city_col: str, state_col: str, *,
            trim_typed: bool = True, clean_gazetteer: bool = False,
            how: str = "inner") -> DataFrame:
    """Join ``df`` to every gazetteer row with the same city and state key.

    Adds ``city_id, lat, lon``.  Repeated gazetteer entries fan out, as a plain
    SQL join does; use ``unique_city_points`` first to collapse them.
    """
    g = gazetteer(cities, clean=clean_gazetteer)
    keyed = df.withColumns({"city_key": typed_key(city_col, trim_typed),
                            "state_key": typed_key(state_col, trim_typed)})
    return keyed.join(g, ["city_key", "state_key"], how).drop("city_key", "state_key")


def unique_city_points(cities: DataFrame, clean: bool = True) -> DataFrame:
    """One gazetteer entry per (cleaned) name and state: the smallest city_id
    and its point.  ``city_key, state_key, city_id, lat, lon, copies``."""
    g = gazetteer(cities, clean=clean)
    return (g.groupBy("city_key", "state_key")
            .agg(F.min(F.struct("city_id", "lat", "lon")).alias("first"),
                 F.count(F.lit(1)).alias("copies"))
            .select("city_key", "state_key", "first.city_id", "first.lat", "first.lon", "copies"))
