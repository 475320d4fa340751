"""The customers behind the click stream: who sent an event, who shares browsers, who orders again.

``event_visitor`` names an event's browser and, once signed in, its customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from larder.functions.events import week_start, with_event_fields
from larder.operators.graph import connected_components
from larder.operators.sequence import hour_slot, nearest_within
from larder.session import default_location
from larder.sources.snapshots import write_snapshot
from larder.sources.tables import as_tables


def event_customers(spark: SparkSession, source, output: str | None = None) -> DataFrame:
    """Every event with its customer, also from before sign-in, written as a table to ``output``.

    ``source`` says how the customer is known: the event's own, the next one signed in on
    its session or else the last one before, or the only one ever signed in on its browser.
    """
    t = as_tables(spark, source)
    visits = t.event_visitor.select("event_id", "visitor_id", F.col("customer_id").alias("own"))
    events = (t.website_activity.select("event_id", "session_id", "event_timestamp").dropDuplicates(["event_id"])
              .join(visits, "event_id", "left"))
    known = nearest_within(events, "session_id", ["event_timestamp", "event_id"], hour_slot("event_timestamp"), "own")
    browsers = (visits.where("visitor_id is not null and own is not null").groupBy("visitor_id")
                .agg(F.min("own").alias("only"), F.max("own").alias("other")).where("only = other").drop("other"))
    of_session = F.coalesce("after", "before")
    found = known.join(browsers, "visitor_id", "left").select(
        "event_id", "visitor_id", F.coalesce("own", of_session, "only").alias("customer_id"),
        F.when(F.col("own").isNotNull(), "own").when(of_session.isNotNull(), "session")
        .when(F.col("only").isNotNull(), "browser").otherwise("none").alias("source"))
    return write_snapshot(found, output or default_location(spark, "tables", "event_customers", source))


def customer_households(spark: SparkSession, source) -> DataFrame:
    """Customers connected by shared browsers, with the household's size and number of browsers.

    ``household_id`` is the household's smallest customer_id.
    """
    t = as_tables(spark, source)
    signed_in = t.event_visitor.where("customer_id is not null").select("visitor_id", "customer_id").distinct()
    # Linking a browser's customers to one of them connects all, without pairing them.
    browsers = signed_in.where("visitor_id is not null").groupBy("visitor_id").agg(F.min("customer_id").alias("first"))
    links = signed_in.join(browsers, "visitor_id").where("customer_id != first").select(
        F.col("customer_id").alias("src"), F.col("first").alias("dst")).distinct()
    members = connected_components(signed_in.select(F.col("customer_id").alias("node")), links).select(
        F.col("node").alias("customer_id"), F.col("component").alias("household_id"))
    sizes = members.groupBy("household_id").agg(F.count("*").alias("customers"))
    used = (browsers.join(members, F.col("first") == F.col("customer_id")).groupBy("household_id")
            .agg(F.count("*").alias("browsers")))
    return (members.join(sizes, "household_id").join(used, "household_id", "left")
            .select("customer_id", "household_id", "customers", F.coalesce("browsers", F.lit(0)).alias("browsers")))


def order_retention(spark: SparkSession, source) -> DataFrame:
    """Of the customers who first ordered in a week, how many ordered in each week up to the last order."""
    t = as_tables(spark, source)
    customers = t.event_visitor.where("customer_id is not null").select("event_id", "customer_id")
    weeks = (with_event_fields(t.website_activity).where("event = 'checkout'")
             .select("event_id", week_start("event_timestamp").alias("week")).dropDuplicates(["event_id"])
             .join(customers, "event_id").groupBy("customer_id", "week").agg(F.count("*").alias("orders"))
             .withColumn("first_week", F.min("week").over(Window.partitionBy("customer_id"))))
    found = weeks.groupBy("first_week", "week").agg(F.count("*").alias("ordering_customers"), F.sum("orders").alias("orders"))
    # All customers of a week order in it.  There is one row for each two weeks at most.
    last = F.max("week").over(Window.partitionBy(F.lit(1)))
    grid = (found.withColumn("last", last).where("week = first_week").select(
        "first_week", F.col("ordering_customers").alias("customers"),
        F.explode(F.expr("sequence(first_week, last, interval 7 days)")).alias("week")))
    return grid.join(found, ["first_week", "week"], "left").fillna(0, ["ordering_customers", "orders"]).select(
        "first_week", (F.date_diff("week", "first_week") / 7).cast("int").alias("weeks_later"), "customers",
        "ordering_customers", "orders", (F.col("ordering_customers") / F.col("customers")).alias("share"))
