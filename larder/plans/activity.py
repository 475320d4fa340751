"""Click-stream analytics: sessions, search-to-view funnel and recipe views.

Rules shared by every report:

* An event is a row of ``website_activity``; exact repeats count unless a job
  says rows with the same ``event_id`` count once.  A null session_id is one
  session of its own.
* ``event`` is the JSON field of ``event_details`` compared exactly
  (``search``, ``view_recipe``); invalid or null JSON has no event.
* Events of a session are ordered by ``(event_timestamp, event_id)``.
* A session belongs to the date of its first event; its length is the whole
  seconds between first and last event after truncating both to the second.

Scale: the stream has one crawler session holding about a tenth of all rows,
so nothing here partitions whole sessions into one task.  Per-session facts
come from partial (map-side) aggregation; the only per-row positions needed by
the daily report - the first search and first view - are turned into counts
("rows before the first view") that are again partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from larder.functions.events import (KNOWN_EVENTS, details_variant, epoch_micros, epoch_seconds,
                                     field_is_text, hour_start, week_start, with_event_fields)
from larder.operators.sequence import hour_slot, number_within, steps_within
from larder.plans.nutrition import recipe_nutrition_all
from larder.session import work_root
from larder.sources.tables import Tables, as_tables


def parsed_events(t: Tables, *, distinct: bool = False, query: bool = False) -> DataFrame:
    """Click-stream rows with parsed JSON fields; with ``distinct`` one row per event_id.

    Rows with the same event_id are exact copies, so parsing before the
    de-duplication gives the same rows while the shuffle by event_id carries
    only the parsed fields a job uses, not the raw JSON text.
    """
    ev = with_event_fields(t.website_activity, query=query)
    if distinct:
        ev = ev.dropDuplicates(["event_id"])
    return ev


def _key(ts: str = "event_timestamp", eid: str = "event_id") -> Column:
    return F.struct(F.col(ts).alias("ts"), F.col(eid).alias("id"))


def session_facts(events: DataFrame) -> DataFrame:
    """One row per session_id with bounds, size, flags and first search / view keys."""
    is_search = F.col("event") == "search"
    is_view = F.col("event") == "view_recipe"
    return events.groupBy("session_id").agg(
        F.min("event_timestamp").alias("session_start"),
        F.max("event_timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.min(F.when(is_search, _key())).alias("first_search"),
        F.min(F.when(is_view, _key())).alias("first_view"),
        F.max(is_search).alias("has_search"),
        F.max(is_view).alias("has_view"),
        F.max(F.col("event") == "add_to_cart").alias("has_cart"),
        F.max(F.col("event") == "checkout").alias("has_checkout"),
    ).withColumns({
        "start_date": F.to_date("session_start"),
        "length_seconds": epoch_seconds("session_end") - epoch_seconds("session_start"),
    })


def search_steps(events: DataFrame, facts: DataFrame) -> DataFrame:
    """session_id, activity_date (of the first view), search_count.

    Position of a row = 1 + rows of its session ordered before it, so
    ``pos(first view) - pos(first search)`` is, up to sign, the number of rows
    ordered from the earlier of the two up to (not including) the later one.
    That range always holds the earlier event itself, so every session with
    both events keeps a row through the aggregation and the per-session table
    is read only once.
    """
    both = facts.where(F.col("first_search").isNotNull() & F.col("first_view").isNotNull()) \
        .select(F.col("session_id").alias("sid"), "first_search", "first_view")
    rows = events.select("session_id", _key().alias("k"))
    joined = rows.join(both, rows["session_id"].eqNullSafe(both["sid"]))
    lo = F.least("first_search", "first_view")
    hi = F.greatest("first_search", "first_view")
    between = joined.where((F.col("k") >= lo) & (F.col("k") < hi))
    sign = F.when(F.col("first_view") > F.col("first_search"), 1).otherwise(-1)
    return (between.groupBy("sid")
            .agg(F.count(F.lit(1)).alias("gap"), F.first(F.col("first_view.ts")).alias("view_ts"),
                 F.first(sign).alias("sign"))
            .select(F.col("sid").alias("session_id"), F.to_date("view_ts").alias("activity_date"),
                    (F.col("gap") * F.col("sign")).cast("int").alias("search_count")))


def recipe_views(events: DataFrame, period: Column) -> DataFrame:
    """period, recipe_id, recipe_views over view events (repeats count)."""
    return (events.where(F.col("event") == "view_recipe")
            .groupBy(period.alias("period"), "recipe_id").agg(F.count(F.lit(1)).alias("recipe_views")))


def top_recipe(views: DataFrame) -> DataFrame:
    """Most viewed recipe per period; ties to the smallest text, null recipe last."""
    order = F.struct((-F.col("recipe_views")).alias("v"), F.col("recipe_id").isNull().alias("n"),
                     F.col("recipe_id").alias("r"), F.col("recipe_views").alias("c"))
    return (views.groupBy("period").agg(F.min(order).alias("w"))
            .select("period", F.col("w.r").alias("recipe_id"), F.col("w.c").alias("recipe_views")))


def _report(events: DataFrame, period_of) -> DataFrame:
    """Sessions, lengths, search steps and top recipe per period.

    JSON parsing dominates the cost of the report, and its three branches
    (session facts, row positions, views) would each parse the raw details.
    The narrow parsed events are therefore written once as a reliable
    checkpoint in ``spark.checkpoint.dir`` and every branch reads that.
    """
    work_root(events.sparkSession)
    events = events.select("session_id", "event_timestamp", "event_id", "event", "recipe_id") \
        .checkpoint(eager=True)
    facts = session_facts(events)
    sessions = (facts.groupBy(period_of("session_start").alias("period"))
                .agg(F.count(F.lit(1)).alias("total_unique_sessions"),
                     F.avg("length_seconds").alias("avg_session_length_seconds")))
    step_rows = search_steps(events, facts).withColumn("period", period_of("activity_date"))
    step_avg = step_rows.groupBy("period").agg(F.avg("search_count").alias("avg_search_count"))
    top = top_recipe(recipe_views(events, period_of("event_timestamp")))
    return (sessions.join(step_avg, "period", "left")
            .join(top.select("period", F.col("recipe_id").alias("most_viewed_recipe_id")), "period", "left"))


def daily_activity(spark: SparkSession, source) -> DataFrame:
    """Daily web report: sessions started, mean length, mean search-to-view steps, top recipe."""
    t = as_tables(spark, source)
    rep = _report(parsed_events(t), lambda c: F.to_date(c))
    return rep.select(F.col("period").alias("activity_date"), "total_unique_sessions",
                      "avg_session_length_seconds", "avg_search_count", "most_viewed_recipe_id")


def weekly_activity(spark: SparkSession, source) -> DataFrame:
    """The daily report rolled up to ISO weeks (week_start is a Monday)."""
    t = as_tables(spark, source)
    rep = _report(parsed_events(t), week_start)
    return rep.select(F.col("period").alias("week_start"), "total_unique_sessions",
                      "avg_session_length_seconds", "avg_search_count", "most_viewed_recipe_id")


def invalid_json_rows(spark: SparkSession, source) -> int:
    """Number of click-stream rows whose details are present but not valid JSON."""
    t = as_tables(spark, source)
    ev = t.website_activity
    return ev.where(F.col("event_details").isNotNull() & details_variant().isNull()).count()


def session_bounds(spark: SparkSession, source) -> DataFrame:
    """First and last event time and row count of every session."""
    t = as_tables(spark, source)
    return (t.website_activity.groupBy("session_id")
            .agg(F.min("event_timestamp").alias("session_start"),
                 F.max("event_timestamp").alias("session_end"),
                 F.count(F.lit(1)).alias("events")))


def daily_sessions(spark: SparkSession, source) -> DataFrame:
    """Sessions started per day."""
    t = as_tables(spark, source)
    return (t.website_activity.groupBy("session_id").agg(F.min("event_timestamp").alias("s"))
            .groupBy(F.to_date("s").alias("activity_date"))
            .agg(F.count(F.lit(1)).alias("total_unique_sessions")))


def _lengths(t: Tables) -> DataFrame:
    return (t.website_activity.groupBy("session_id")
            .agg(F.min("event_timestamp").alias("s"), F.max("event_timestamp").alias("e"))
            .select("session_id", F.to_date("s").alias("activity_date"),
                    (epoch_seconds("e") - epoch_seconds("s")).alias("length_seconds")))


def daily_session_length(spark: SparkSession, source) -> DataFrame:
    """Mean session length in whole seconds by start date."""
    t = as_tables(spark, source)
    return (_lengths(t).groupBy("activity_date")
            .agg(F.avg("length_seconds").alias("avg_session_length_seconds")))


# Session-length buckets in seconds: [0,1), [1,60), [60,300), [300,1800), [1800,3600), [3600,inf).
LENGTH_BUCKETS = (0, 1, 60, 300, 1800, 3600)


def session_length_histogram(spark: SparkSession, source) -> DataFrame:
    """Sessions per length bucket and their share of all sessions."""
    t = as_tables(spark, source)
    lb = F.lit(LENGTH_BUCKETS[0])
    for b in LENGTH_BUCKETS[1:]:
        lb = F.when(F.col("length_seconds") >= b, F.lit(b)).otherwise(lb)
    counts = (_lengths(t).groupBy(lb.cast("long").alias("bucket_start_seconds"))
              .agg(F.count(F.lit(1)).alias("sessions")))
    total = counts.agg(F.sum("sessions")).scalar()
    return counts.withColumn("share", F.col("sessions") / total)


def search_to_view_steps(spark: SparkSession, source) -> DataFrame:
    """Per session with a search and a view: positions from first search to first view."""
    t = as_tables(spark, source)
    ev = parsed_events(t)
    return search_steps(ev, session_facts(ev))


def daily_search_steps(spark: SparkSession, source) -> DataFrame:
    """Mean search-to-view gap per date of the first view, with session counts."""
    steps = search_to_view_steps(spark, source)
    return steps.groupBy("activity_date").agg(F.avg("search_count").alias("avg_search_count"),
                                              F.count(F.lit(1)).alias("sessions"))


def daily_recipe_views(spark: SparkSession, source) -> DataFrame:
    """Views per recipe per day (repeats count; null recipe_id is its own group)."""
    t = as_tables(spark, source)
    v = recipe_views(parsed_events(t), F.to_date("event_timestamp"))
    return v.select(F.col("period").alias("activity_date"), "recipe_id", "recipe_views")


def daily_top_recipe(spark: SparkSession, source) -> DataFrame:
    """Most viewed recipe of each day with its view count."""
    t = as_tables(spark, source)
    top = top_recipe(recipe_views(parsed_events(t), F.to_date("event_timestamp")))
    return top.select(F.col("period").alias("activity_date"), "recipe_id", "recipe_views")


def daily_event_type_counts(spark: SparkSession, source) -> DataFrame:
    """Rows, distinct events and distinct sessions per day and event name."""
    t = as_tables(spark, source)
    ev = parsed_events(t)
    return (ev.groupBy(F.col("event_date").alias("activity_date"), F.col("event").alias("event_name"))
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("event_id").alias("distinct_events"),
                 F.count_distinct("session_id").alias("sessions")))


def hourly_event_counts(spark: SparkSession, source) -> DataFrame:
    """Distinct events, sessions, searches and views per clock hour."""
    t = as_tables(spark, source)
    return hourly_counts(parsed_events(t, distinct=True))


def hourly_counts(ev: DataFrame) -> DataFrame:
    return (ev.groupBy(hour_start("event_timestamp").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_distinct("session_id").alias("sessions"),
                 F.count(F.when(F.col("event") == "search", True)).alias("searches"),
                 F.count(F.when(F.col("event") == "view_recipe", True)).alias("views")))


def daily_funnel(spark: SparkSession, source) -> DataFrame:
    """Per start day: sessions with a search, a view, both, a cart add, a checkout."""
    t = as_tables(spark, source)
    facts = session_facts(parsed_events(t)).where(F.col("session_id").isNotNull())

    def n(c):
        return F.count(F.when(c, True))
    return (facts.groupBy(F.col("start_date").alias("activity_date"))
            .agg(F.count(F.lit(1)).alias("sessions"), n(F.col("has_search")).alias("with_search"),
                 n(F.col("has_view")).alias("with_view"),
                 n(F.col("has_search") & F.col("has_view")).alias("with_search_and_view"),
                 n(F.col("has_cart")).alias("with_cart"), n(F.col("has_checkout")).alias("with_checkout"))
            .withColumn("view_rate", F.col("with_view") / F.col("sessions")))


def first_viewed_recipe(spark: SparkSession, source) -> DataFrame:
    """Each session's first viewed recipe, when it was viewed, and its view count."""
    t = as_tables(spark, source)
    views = parsed_events(t).where((F.col("event") == "view_recipe") & F.col("session_id").isNotNull())
    first = F.min(F.struct("event_timestamp", "event_id", "recipe_id"))
    return (views.groupBy("session_id").agg(first.alias("f"), F.count(F.lit(1)).alias("views"))
            .select("session_id", F.col("f.recipe_id").alias("recipe_id"),
                    F.col("f.event_timestamp").alias("viewed_at"), "views"))


def _views_by_recipe(t: Tables) -> DataFrame:
    """Distinct-event views per recipe text: recipe_id, views, sessions."""
    # Copies of an event are alike, so only the views need de-duplicating.
    v = (parsed_events(t).where((F.col("event") == "view_recipe") & F.col("recipe_id").isNotNull())
         .dropDuplicates(["event_id"]))
    return v.groupBy("recipe_id").agg(F.count(F.lit(1)).alias("views"),
                                      F.count_distinct("session_id").alias("sessions"))


def _recipe_by_text(t: Tables) -> DataFrame:
    return t.recipe.select(F.col("recipe_id").cast("string").alias("recipe_id"),
                           F.col("recipe_id").alias("recipe_key"), "recipe_name", "tag_list")


def recipe_view_totals(spark: SparkSession, source) -> DataFrame:
    """All-time views and sessions per recipe, named from the recipe table when it exists."""
    t = as_tables(spark, source)
    return (_views_by_recipe(t).join(_recipe_by_text(t), "recipe_id", "left")
            .select("recipe_id", "views", "sessions", "recipe_name"))


def top_recipes_with_nutrition(spark: SparkSession, source) -> DataFrame:
    """Each day's most viewed recipe with its name and nutrition totals."""
    t = as_tables(spark, source)
    top = daily_top_recipe(spark, t)
    nut = recipe_nutrition_all(spark, t).select("recipe_name", "total_calories", "total_fat")
    return (top.join(_recipe_by_text(t).select("recipe_id", "recipe_name"), "recipe_id", "left")
            .join(nut, "recipe_name", "left")
            .select("activity_date", "recipe_id", "recipe_views", "recipe_name", "total_calories", "total_fat"))


def cross_midnight_sessions(spark: SparkSession, source) -> DataFrame:
    """Sessions whose first and last events fall on different dates."""
    b = session_bounds(spark, source).where(F.col("session_id").isNotNull())
    return (b.select("session_id", F.to_date("session_start").alias("start_date"),
                     F.to_date("session_end").alias("end_date"), "events")
            .where(F.col("start_date") != F.col("end_date"))
            .select("session_id", "start_date", "end_date",
                    (F.datediff("end_date", "start_date") + 1).cast("int").alias("days"), "events"))


def recipe_session_reach(spark: SparkSession, source) -> DataFrame:
    """Per day and recipe: distinct viewing sessions and view rows."""
    t = as_tables(spark, source)
    v = parsed_events(t).where((F.col("event") == "view_recipe") & F.col("recipe_id").isNotNull()
                               & F.col("session_id").isNotNull())
    return (v.groupBy(F.col("event_date").alias("activity_date"), "recipe_id")
            .agg(F.count_distinct("session_id").alias("sessions"), F.count(F.lit(1)).alias("views")))


def duplicate_event_report(spark: SparkSession, source) -> DataFrame:
    """Per day: rows, distinct event ids, repeated rows, ids whose rows disagree."""
    t = as_tables(spark, source)
    ev = t.website_activity.withColumn("activity_date", F.to_date("event_timestamp"))
    per_id = ev.groupBy("activity_date", "event_id").agg(F.count(F.lit(1)).alias("n"))
    # Only ids delivered more than once can disagree; their rows alone are
    # compared in full (null equals null), so the rest of the table is never
    # shuffled with all its columns.
    repeated = per_id.where(F.col("n") > 1).select("activity_date", "event_id")
    variants = (ev.join(repeated, ["activity_date", "event_id"], "left_semi").distinct()
                .groupBy("activity_date", "event_id").agg(F.count(F.lit(1)).alias("variants")))
    return (per_id.join(variants, ["activity_date", "event_id"], "left")
            .groupBy("activity_date")
            .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_events"),
                 F.count(F.when(F.col("variants") > 1, True)).alias("conflicting_ids"))
            .select("activity_date", "rows", "distinct_events",
                    (F.col("rows") - F.col("distinct_events")).alias("repeated_rows"), "conflicting_ids"))


def late_event_report(spark: SparkSession, source, allowed_delay: int = 3600) -> DataFrame:
    """Per day: distinct events, those received more than ``allowed_delay`` seconds late, worst delay."""
    t = as_tables(spark, source)
    ev = t.website_activity.dropDuplicates(["event_id"])
    delay_us = epoch_micros("received_at") - epoch_micros("event_timestamp")
    return (ev.withColumn("delay_us", delay_us)
            .groupBy(F.to_date("event_timestamp").alias("activity_date"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count(F.when(F.col("delay_us") > allowed_delay * 1_000_000, True)).alias("late_events"),
                 F.floor(F.max("delay_us") / 1_000_000).alias("max_delay_seconds")))


def invalid_event_details(spark: SparkSession, source) -> DataFrame:
    """Distinct events whose details are null, not JSON, lack a text event, or name an unknown event."""
    t = as_tables(spark, source)
    ev = t.website_activity.withColumns({"_v": details_variant()})
    event = F.try_variant_get(F.col("_v"), "$.event", "string")
    reason = (F.when(F.col("event_details").isNull(), "null")
              .when(F.col("_v").isNull(), "invalid")
              .when(~F.coalesce(field_is_text(F.col("_v"), "event"), F.lit(False)), "no_event")
              .when(~event.isin(list(KNOWN_EVENTS)), "unknown_event"))
    # Copies of an event are identical, so filtering before de-duplicating
    # gives the same rows while only the few bad rows are shuffled.
    return (ev.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("event_id", "session_id", "event_timestamp", "event_details", "reason")
            .dropDuplicates(["event_id"]))


def search_terms_daily(spark: SparkSession, source, k: int = 10) -> DataFrame:
    """The k most searched query texts per day (ties by term)."""
    t = as_tables(spark, source)
    ev = parsed_events(t, query=True)
    s = ev.where((F.col("event") == "search") & F.col("query_is_text")).dropDuplicates(["event_id"])
    counts = (s.groupBy(F.col("event_date").alias("activity_date"),
                        F.lower(F.trim("search_query")).alias("term"))
              .agg(F.count(F.lit(1)).alias("searches")))
    # row_number <= k lets Spark keep only k rows per day in each task before
    # the shuffle (window group limit), so big days stay cheap.
    w = Window.partitionBy("activity_date").orderBy(F.desc("searches"), F.asc("term"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("activity_date", "term", "searches", "rank"))


def cart_conversion_by_recipe(spark: SparkSession, source) -> DataFrame:
    """Per recipe: sessions viewing it, adding it to the cart, and both."""
    t = as_tables(spark, source)
    ev = parsed_events(t).where(F.col("event").isin("view_recipe", "add_to_cart")
                                & F.col("recipe_id").isNotNull() & F.col("session_id").isNotNull())
    per = (ev.groupBy("recipe_id", "session_id")
           .agg(F.max(F.col("event") == "view_recipe").alias("viewed"),
                F.max(F.col("event") == "add_to_cart").alias("added")))
    return (per.groupBy("recipe_id")
            .agg(F.count(F.when(F.col("viewed"), True)).alias("viewing_sessions"),
                 F.count(F.when(F.col("added"), True)).alias("adding_sessions"),
                 F.count(F.when(F.col("viewed") & F.col("added"), True)).alias("converted_sessions"))
            .withColumn("conversion", F.when(F.col("viewing_sessions") > 0,
                                             F.col("converted_sessions") / F.col("viewing_sessions"))))


def daily_tag_views(spark: SparkSession, source) -> DataFrame:
    """Recipe views per day rolled up to the recipes' distinct tag texts."""
    t = as_tables(spark, source)
    # Copies of an event are alike, so only the views need de-duplicating.
    v = (parsed_events(t).where((F.col("event") == "view_recipe") & F.col("recipe_id").isNotNull())
         .dropDuplicates(["event_id"]))
    # Pre-aggregate views per (day, recipe) before touching the recipe table.
    per = v.groupBy(F.col("event_date").alias("activity_date"), "recipe_id").agg(F.count(F.lit(1)).alias("views"))
    # One row for each recipe and tag, so that the recipes of a day and tag need no set to be counted.
    tags = (_recipe_by_text(t).select("recipe_id", F.explode(F.array_distinct("tag_list")).alias("tag"))
            .where(F.col("tag").isNotNull()).groupBy("recipe_id", "tag").agg(F.count("*").alias("n")))
    # Spark takes tags to be as small as the compressed recipe columns and would broadcast them.
    return (per.join(tags.hint("merge"), "recipe_id")
            .groupBy("activity_date", "tag")
            .agg(F.sum(F.col("views") * F.col("n")).alias("views"), F.count("*").alias("recipes")))


def top_recipes_per_tag(spark: SparkSession, source) -> DataFrame:
    """Most viewed recipe (ties to the smallest id) for each distinct tag text."""
    t = as_tables(spark, source)
    per = _views_by_recipe(t).select("recipe_id", "views")
    tags = (_recipe_by_text(t).select("recipe_id", "recipe_key", "recipe_name",
                                      F.explode(F.array_distinct("tag_list")).alias("tag"))
            .where(F.col("tag").isNotNull()))
    best = F.min(F.struct((-F.col("views")).alias("v"), F.col("recipe_key").alias("id"),
                          F.col("recipe_name").alias("name"), F.col("views").alias("views")))
    return (per.join(tags, "recipe_id").groupBy("tag").agg(best.alias("b"))
            .select("tag", F.col("b.id").alias("recipe_id"), F.col("b.name").alias("recipe_name"),
                    F.col("b.views").alias("views")))


def session_event_sequence(spark: SparkSession, source) -> DataFrame:
    """Every event numbered within its session in (timestamp, event_id) order."""
    t = as_tables(spark, source)
    ev = t.website_activity.select("session_id", "event_id", "event_timestamp")
    numbered = number_within(ev, "session_id", ["event_timestamp", "event_id"], hour_slot("event_timestamp"),
                             out="event_order")
    return numbered.select("session_id", "event_id", "event_timestamp",
                           F.col("event_order").cast("int").alias("event_order"),
                           F.to_date("event_timestamp").alias("event_date"))


def recipe_view_transitions(spark: SparkSession, source) -> DataFrame:
    """Counts of consecutive recipe views (from one recipe straight to another) within sessions."""
    t = as_tables(spark, source)
    # Copies of an event are alike, so only the views need de-duplicating.
    v = (parsed_events(t)
         .where((F.col("event") == "view_recipe") & F.col("recipe_id").isNotNull() & F.col("session_id").isNotNull())
         .select("session_id", "event_timestamp", "event_id", "recipe_id").dropDuplicates(["event_id"]))
    steps = (steps_within(v, "session_id", ["event_timestamp", "event_id"], hour_slot("event_timestamp"), "recipe_id")
             .withColumnsRenamed({"previous": "from_recipe", "next": "to_recipe"})
             .where(F.col("from_recipe") != F.col("to_recipe")))
    return (steps.groupBy("from_recipe", "to_recipe")
            .agg(F.count(F.lit(1)).alias("transitions"), F.count_distinct("session_id").alias("sessions")))
