"""Approximate answers and samples for dashboards over very large tables.

Distinct counts use one pass of theta sketches, which are exact for small groups.
Quantiles use Spark's Greenwald-Khanna style
``percentile_approx``, which returns actual values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.events import epoch_seconds
from larder.plans.activity import parsed_events
from larder.sources.tables import as_tables

# Theta sketches keep up to 2**14 hashed values a group: smaller groups are counted
# exactly, larger ones within about 1%.
LOG_ENTRIES = 14


def _approx_distinct(df: DataFrame, keys: list[str], col: str, out: str) -> DataFrame:
    return (df.groupBy(*keys).agg(F.theta_sketch_agg(col, LOG_ENTRIES).alias("_sketch"))
            .select(*keys, F.theta_sketch_estimate("_sketch").cast("long").alias(out)))


def approx_daily_sessions(spark: SparkSession, source) -> DataFrame:
    """Estimated distinct sessions active on each date (a session counts on every date it touches)."""
    t = as_tables(spark, source)
    ev = (t.website_activity.where(F.col("session_id").isNotNull())
          .select(F.to_date("event_timestamp").alias("activity_date"), "session_id"))
    return _approx_distinct(ev, ["activity_date"], "session_id", "active_sessions")


def approx_session_length_quantiles(spark: SparkSession, source, accuracy: int = 10000) -> DataFrame:
    """Exact session count and approximate median / 90th percentile length per start date."""
    t = as_tables(spark, source)
    s = (t.website_activity.groupBy("session_id")
         .agg(F.min("event_timestamp").alias("s"), F.max("event_timestamp").alias("e"))
         .select(F.to_date("s").alias("activity_date"),
                 (epoch_seconds("e") - epoch_seconds("s")).alias("length")))
    q = F.percentile_approx("length", [0.5, 0.9], accuracy)
    return (s.groupBy("activity_date").agg(F.count(F.lit(1)).alias("sessions"), q.alias("q"))
            .select("activity_date", "sessions", F.col("q")[0].cast("long").alias("p50_seconds"),
                    F.col("q")[1].cast("long").alias("p90_seconds")))


def approx_top_recipes(spark: SparkSession, source, share: float = 0.01) -> DataFrame:
    """Recipes with at least ``share`` of a day's views.

    Per-(day, recipe) counts are combined map-side before the shuffle, so the
    exact heavy hitters cost one pass - the same as a sketch - and carry no
    estimation error.
    """
    t = as_tables(spark, source)
    v = parsed_events(t).where(F.col("event") == "view_recipe")
    per = v.groupBy(F.col("event_date").alias("activity_date"), "recipe_id").agg(
        F.count(F.lit(1)).alias("estimated_views"))
    totals = per.groupBy("activity_date").agg(F.sum("estimated_views").alias("_total"))
    return (per.join(totals, "activity_date")
            .where(F.col("estimated_views") >= F.col("_total") * share)
            .select("activity_date", "recipe_id", "estimated_views"))


def approx_tag_reach(spark: SparkSession, source) -> DataFrame:
    """Estimated distinct customers liking each tag (is_active ignored)."""
    t = as_tables(spark, source)
    reach = _approx_distinct(t.customer_survey, ["tag_id"], "customer_id", "customers")
    return t.recipe_tags.join(reach, "tag_id").select("tag_id", "tag_property", "customers")


def sample_sessions(spark: SparkSession, source, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """All rows of a reproducible sample of whole sessions.

    A session is kept when a 64-bit hash of (session_id, seed) falls in the
    lowest ``fraction`` of its range, so the choice depends only on the id and
    the seed and is the same on every rerun and every executor.
    """
    t = as_tables(spark, source)
    ev = t.website_activity.where(F.col("session_id").isNotNull())
    bucket = F.pmod(F.xxhash64(F.col("session_id"), F.lit(seed)), F.lit(1_000_000))
    return ev.where(bucket < F.lit(int(round(fraction * 1_000_000)))).select(
        "event_id", "session_id", "event_timestamp", "event_details", "received_at")
