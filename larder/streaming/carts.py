"""Abandoned carts: remind customers whose cart was left without checkout.

What the job knows of a session only ever grows: its last event, its last checkout and
the last time each recipe was added.  A recipe is open if it was added after the last
checkout, and the cart is abandoned once the session has been idle long enough by the
stream's own clock, the latest event seen.  These are maxima, so repeated and replayed
events change nothing and late ones count in their own place.

Each batch appends the maxima of its own events to a log.  It then decides anew only
about sessions that had events, and about those whose time ran out since the batch
before: their last event lies between the two clocks less the idle time.  Decisions are
appended too, with the batch's number.  A reminder is withdrawn by a later decision that
its recipe isn't open any more.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larder.functions.events import with_event_fields
from larder.sources.tables import Tables, as_tables
from larder.streaming.jobs import event_stream, parquet_or_none, start, stream_places

_KEY = "struct<at: timestamp_ntz, event_id: bigint>"
_SESSIONS = (f"session_id string, last_event timestamp_ntz, last_checkout {_KEY}, "
             f"customer struct<at: {_KEY}, customer_id: bigint>, batch long")
_CARTS = f"session_id string, recipe_id string, added {_KEY}, batch long"
_REMINDERS = ("session_id string, recipe_id string, added_at timestamp_ntz, customer_id bigint, email string, "
              "is_open boolean, batch long")


def _read(spark: SparkSession, schema: str, path: str) -> DataFrame:
    """The log at ``path``; empty if nothing was written yet."""
    found = parquet_or_none(spark, path)
    return spark.createDataFrame([], schema) if found is None else found


def log_events(events: DataFrame, visitors: DataFrame, output: str, batch: int) -> None:
    """Append what a batch's events say about their sessions and carts."""
    events = with_event_fields(events).select(
        "session_id", "event_id", "event", "recipe_id",
        F.struct(F.col("event_timestamp").alias("at"), "event_id").alias("key"))
    signed_in = visitors.where("customer_id is not null").select(F.col("event_id").alias("_event"), "customer_id")
    sessions = events.join(signed_in, F.col("event_id") == F.col("_event"), "left").groupBy("session_id").agg(
        F.max("key.at").alias("last_event"),
        F.max(F.when(F.col("event") == "checkout", F.col("key"))).alias("last_checkout"),
        F.max(F.when(F.col("customer_id").isNotNull(), F.struct(F.col("key").alias("at"), "customer_id"))).alias("customer"))
    carts = events.where("event = 'add_to_cart' and recipe_id is not null and session_id is not null").groupBy(
        "session_id", "recipe_id").agg(F.max("key").alias("added"))
    for name, rows in (("carts", carts), ("sessions", sessions)):
        rows.withColumn("batch", F.lit(batch).cast("long")).write.mode("append").parquet(f"{output}/{name}")


def decide(spark: SparkSession, customers: DataFrame, output: str, batch: int, idle: timedelta) -> None:
    """Append reminders for carts that this batch's events or its clock abandoned, and withdraw others."""
    sessions = _read(spark, _SESSIONS, f"{output}/sessions")
    carts = _read(spark, _CARTS, f"{output}/carts")
    now, before = sessions.agg(
        F.max("last_event"), F.max(F.when(F.col("batch") < batch, F.col("last_event")))).first()
    if now is None:
        return
    timed_out = F.col("last_event") <= F.lit(now - idle)
    if before is not None:
        timed_out &= F.col("last_event") > F.lit(before - idle)
    touched = sessions.where((F.col("batch") == batch) | timed_out).select("session_id").distinct()
    known = sessions.join(touched, "session_id", "left_semi").groupBy("session_id").agg(
        *(F.max(c).alias(c) for c in ("last_event", "last_checkout", "customer")))
    added = carts.join(touched, "session_id", "left_semi").groupBy("session_id", "recipe_id").agg(
        F.max("added").alias("added"))
    is_open = (F.col("last_event") <= F.lit(now - idle)) & (
        F.col("last_checkout").isNull() | (F.col("added") > F.col("last_checkout")))
    decided = added.join(known, "session_id").select(
        "session_id", "recipe_id", F.col("added.at").alias("added_at"), F.col("customer.customer_id").alias("customer_id"),
        is_open.alias("is_open"))
    # Only what was reminded of can be withdrawn.
    sent = _read(spark, _REMINDERS, f"{output}/reminders").select("session_id", "recipe_id").distinct() \
        .withColumn("sent", F.lit(True))
    emails = customers.groupBy("customer_id").agg(F.first("email").alias("email"))
    (decided.join(sent, ["session_id", "recipe_id"], "left").where("is_open or sent").drop("sent")
     .join(emails, "customer_id", "left").withColumn("batch", F.lit(batch).cast("long"))
     .select("session_id", "recipe_id", "added_at", "customer_id", "email", "is_open", "batch")
     .write.mode("append").parquet(f"{output}/reminders"))


def open_reminders(spark: SparkSession, output: str) -> DataFrame:
    """Reminders that stand: the last decision on each session and recipe."""
    row: Column = F.struct("is_open", "added_at", "customer_id", "email")
    return (_read(spark, _REMINDERS, f"{output}/reminders").groupBy("session_id", "recipe_id")
            .agg(F.max_by(row, "batch").alias("last")).where("last.is_open")
            .select("session_id", "recipe_id", "last.added_at", "last.customer_id", "last.email"))


def stream_abandoned_carts(spark: SparkSession, source, idle: timedelta = timedelta(hours=1),
                           output: str | None = None, checkpoint: str | None = None,
                           max_files_per_trigger: int | None = None, available_now: bool = True,
                           static: Tables | None = None) -> DataFrame | StreamingQuery:
    """Recipes left in the carts of sessions that have been ``idle``, with the customer to remind.

    Visitors and customers are read from ``static`` (by default from the folder of the
    stream) in every batch.  With ``available_now`` off the running query is returned.
    """
    folder, out, place = stream_places(spark, f"abandoned_carts_{int(idle.total_seconds())}", source, output, checkpoint)
    static = static or as_tables(spark, source)

    def batch(events: DataFrame, number: int) -> None:
        log_events(events, static.event_visitor, out, number)
        decide(events.sparkSession, static.customer_data, out, number, idle)

    query = start(event_stream(spark, folder, max_files_per_trigger=max_files_per_trigger)
                  .writeStream.foreachBatch(batch), place, available_now)
    return open_reminders(spark, out) if available_now else query
