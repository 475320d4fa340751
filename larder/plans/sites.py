"""New supplier sites: the cities that would shorten customers' distances most."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.geo import METRES_PER_MILE, to_miles
from larder.operators.spatial import sites_nearer
from larder.plans.supply import geocode_customers, nearest_supplier
from larder.session import work_root
from larder.sources.tables import Tables, as_tables

#: Savings in miles that differ by less are equal.
SAME = 1e-9


def customer_groups(t: Tables) -> DataFrame:
    """``group_id, customers, miles, points``: customers at the same points, and how far their supplier is.

    There are about as many groups as cities with customers, however many customers there are.
    """
    points = (geocode_customers(t.spark, t).where("lat is not null and lon is not null")
              .groupBy("customer_id").agg(F.array_sort(F.collect_set(F.struct("lat", "lon"))).alias("points")))
    miles = nearest_supplier(t.spark, t).where("distance_in_miles is not null").select("customer_id", "distance_in_miles")
    return points.join(miles, "customer_id").groupBy("points").agg(
        F.min("customer_id").alias("group_id"), F.count("*").alias("customers"), F.min("distance_in_miles").alias("miles"))


def supplier_site_plan(spark: SparkSession, source, k: int = 5) -> DataFrame:
    """Up to ``k`` cities for new suppliers, each the one that saves most miles after those before it.

    Ties go to the smallest city_id.  A city only meets groups of customers for whom it is
    nearer than their supplier, so pairs of both get fewer with every supplier and site.
    """
    t = as_tables(spark, source)
    work_root(spark)
    groups = customer_groups(t).checkpoint()
    cities = t.us_cities.select("city_id", "city_name", "state_abbr", "geo_location.lat", "geo_location.lon") \
        .where("lat is not null and lon is not null")
    near = sites_nearer(
        groups.select(F.col("group_id").alias("qid"), (F.col("miles") * METRES_PER_MILE).alias("bound_m"), F.inline("points")),
        cities.withColumnRenamed("city_id", "sid"))
    # A group's distance to a city is that of its nearest point.
    options = (near.groupBy(F.col("qid").alias("group_id"), F.col("sid").alias("city_id"))
               .agg(to_miles(F.min("distance_m")).alias("new_miles"))
               .join(groups.select("group_id", "customers", "miles"), "group_id")
               .where("new_miles < miles").checkpoint())
    plan = []
    while len(plan) < k:
        # Decimals add up to the same sum in any order.
        saved = F.sum(((F.col("miles") - F.col("new_miles")) * F.col("customers")).cast("decimal(28,12)"))
        savings = options.groupBy("city_id").agg(saved.cast("double").alias("saved"), F.sum("customers").alias("closer")).checkpoint()
        most = savings.agg(F.max("saved")).first()[0]
        if not most:
            break
        site = savings.where(F.col("saved") > most - SAME).orderBy("city_id").first()
        plan.append((len(plan) + 1, site.city_id, site.saved, site.closer))
        chosen = options.where(F.col("city_id") == site.city_id).select("group_id", F.col("new_miles").alias("now"))
        options = (options.join(chosen, "group_id", "left").withColumn("miles", F.coalesce("now", "miles")).drop("now")
                   .where("new_miles < miles").checkpoint())
    plan = spark.createDataFrame(plan, "site_rank int, city_id long, saved_miles double, customers_closer long")
    return plan.join(cities, "city_id").select(
        "site_rank", "city_id", "city_name", "state_abbr", "saved_miles", "customers_closer")
