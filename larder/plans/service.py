"""Serving customers: supplier capacities and addresses that match no city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.text import normalize_key
from larder.operators.sequence import number_within
from larder.operators.spatial import nearest_sites
from larder.plans.supply import nearest_supplier, supplier_places
from larder.session import default_location, work_root
from larder.sources.snapshots import write_snapshot
from larder.sources.tables import Tables, as_tables


def backups(t: Tables) -> DataFrame:
    """``supplier_id, backup_id``: the nearest other supplier at a distance above 0.

    Ties go to the smallest supplier_id.
    """
    places = supplier_places(t).select("supplier_id", F.struct("lat", "lon").alias("point")).distinct()
    # A point's two smallest ids: one of them is another supplier's.
    first = places.groupBy("point").agg(F.min("supplier_id").alias("first"), F.count("*").alias("n"))
    second = (places.join(first, "point").where(F.col("supplier_id") > F.col("first"))
              .groupBy("point").agg(F.min("supplier_id").alias("second")))
    points = first.join(second, "point", "left").select(
        "point", "first", "second", "point.lat", "point.lon", F.when(F.col("n") == 1, F.col("first")).alias("owner"))
    # A city listed twice gives its supplier two points; it can't be its own backup.
    near = nearest_sites(points.withColumnRenamed("point", "qid"), points.withColumnRenamed("point", "sid"),
                         positive_only=True, small_sites=True, other_owner=True)
    options = (places.withColumnRenamed("point", "qid").join(near, "qid")
               .join(points.select(F.col("point").alias("sid"), "first", "second"), "sid"))
    other = F.when(F.col("first") != F.col("supplier_id"), F.col("first")).otherwise(F.col("second"))
    return (options.groupBy("supplier_id").agg(F.min(F.struct("distance_m", other.alias("id"))).alias("best"))
            .select("supplier_id", F.col("best.id").alias("backup_id")))


def _places_in_line(customers: DataFrame, supplier: str) -> DataFrame:
    """Number a supplier's customers from the nearest on, as ``place``.

    Most customers of a supplier live in few cities, so equal distances are also cut by
    customer_id: no supplier's customers are numbered in one task.
    """
    distance = F.struct(F.col("distance_in_miles").isNull(), F.col("distance_in_miles"))
    slot = F.struct(distance.alias("distance"), F.floor(F.col("customer_id") / 65_536).alias("ids"))
    return number_within(customers, supplier, [distance, "customer_id"], slot, out="place")


def supplier_capacity_plan(spark: SparkSession, source, output: str | None = None) -> DataFrame:
    """Assign every customer to the nearest supplier, or to its backup where that one is full.

    A supplier keeps its nearest customers up to its capacity (none given: all of them), then
    takes others' overflow into places left free.  Nobody moves twice.  Also writes a table of
    suppliers to ``output``: capacity, nearest customers, kept, received and unserved ones.
    """
    t = as_tables(spark, source)
    work_root(spark)
    customers = nearest_supplier(spark, t).select(
        "customer_id", F.col("supplier_id").alias("nearest_supplier_id"), "distance_in_miles").checkpoint()
    load = customers.groupBy(F.col("nearest_supplier_id").alias("supplier_id")).agg(F.count("*").alias("nearest_customers"))
    limits = t.supplier_capacity.where("max_customers is not null").select(
        "supplier_id", F.greatest("max_customers", F.lit(0)).alias("capacity"))
    suppliers = (t.supplier_info.select("supplier_id").join(limits, "supplier_id", "left")
                 .join(load, "supplier_id", "left").fillna(0, ["nearest_customers"])
                 .join(backups(t), "supplier_id", "left")).checkpoint()
    full = suppliers.where(F.col("nearest_customers") > F.col("capacity")).select(
        F.col("supplier_id").alias("nearest_supplier_id"), "capacity", "backup_id")
    free = suppliers.select(F.col("supplier_id").alias("backup_id"), F.when(F.col("capacity").isNotNull(), F.greatest(
        F.col("capacity") - F.col("nearest_customers"), F.lit(0))).alias("free"))

    # Only customers of overfull suppliers stand in line.
    lined = _places_in_line(customers.join(full, "nearest_supplier_id"), "nearest_supplier_id")
    moving = lined.where(F.col("place") > F.col("capacity")).drop("place").checkpoint()
    limited = moving.join(free, "backup_id")
    moved = _places_in_line(limited, "backup_id").select("customer_id", F.when(
        F.col("free").isNull() | (F.col("place") <= F.col("free")), F.col("backup_id")).alias("new_id"))
    moved = moving.select("customer_id").join(moved, "customer_id", "left").withColumn("moves", F.lit(True))
    plan = customers.join(moved, "customer_id", "left").select(
        "customer_id", "nearest_supplier_id",
        F.when(F.col("moves"), F.col("new_id")).otherwise(F.col("nearest_supplier_id")).alias("assigned_supplier_id"),
        F.when(F.col("moves").isNull(), "nearest").when(F.col("new_id").isNotNull(), "backup")
        .otherwise("unserved").alias("status")).checkpoint()

    def count(status: str, supplier: str, name: str) -> DataFrame:
        return plan.where(F.col("status") == status).groupBy(F.col(supplier).alias("supplier_id")).agg(
            F.count("*").alias(name))

    report = suppliers.select("supplier_id", "capacity", "nearest_customers")
    for part in (count("nearest", "nearest_supplier_id", "kept"), count("backup", "assigned_supplier_id", "received"),
                 count("unserved", "nearest_supplier_id", "unserved")):
        report = report.join(part, "supplier_id", "left")
    write_snapshot(report.fillna(0, ["kept", "received", "unserved"]),
                   output or default_location(spark, "tables", "supplier_capacity_plan", source))
    return plan


#: Edits up to which a round of the search looks; the last one has no limit.
EDIT_ROUNDS = (1, 3, 8, None)


def address_corrections(spark: SparkSession, source) -> DataFrame:
    """The most similar gazetteer city of the same state for every typed city that matches none.

    Similar names are searched in rounds.  In each, a name only meets names whose length
    differs by no more than the round's edits, and comparing stops beyond them.  Names
    that found a city leave, so few of them meet all cities of their state.
    """
    t = as_tables(spark, source)
    work_root(spark)
    cities = t.us_cities.groupBy(normalize_key("city_name").alias("city"), normalize_key("state_abbr").alias("state")) \
        .agg(F.min("city_id").alias("city_id")).where("city is not null and state is not null")
    typed = (t.customer_address.groupBy(normalize_key("customer_city").alias("cleaned_city"),
                                        normalize_key("customer_state").alias("cleaned_state"))
             .agg(F.count_distinct("customer_id").alias("customers"))
             .where("cleaned_city is not null and cleaned_state is not null"))
    known = cities.select(F.col("city").alias("cleaned_city"), F.col("state").alias("cleaned_state"))
    typed = typed.join(known, ["cleaned_city", "cleaned_state"], "left_anti").checkpoint()

    open_names, found = typed.select("cleaned_city", "cleaned_state"), []
    for most in EDIT_ROUNDS:
        near = (F.col("cleaned_state") == F.col("state"))
        edits = F.levenshtein("cleaned_city", "city")
        if most is not None:
            near &= F.abs(F.length("cleaned_city") - F.length("city")) <= most
            edits = F.levenshtein("cleaned_city", "city", most)
        best = (open_names.join(cities, near).withColumn("edits", edits).where("edits >= 0")
                .groupBy("cleaned_city", "cleaned_state").agg(F.min(F.struct("edits", "city", "city_id")).alias("best"))
                .checkpoint())
        found.append(best)
        open_names = open_names.join(best, ["cleaned_city", "cleaned_state"], "left_anti").checkpoint()
    best = found[0]
    for more in found[1:]:
        best = best.unionByName(more)
    return typed.join(best, ["cleaned_city", "cleaned_state"], "left").select(
        "cleaned_city", "cleaned_state", "customers", F.col("best.city").alias("suggested_city"),
        F.col("best.edits").alias("edits"), F.col("best.city_id").alias("city_id"))
