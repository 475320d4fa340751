"""Ingredient orders: what suppliers must deliver for checked-out carts, and will have to next week.

A recipe added to a cart is a kit once its session checks out.  The kit is for the
customer of that checkout and comes from the customer's nearest supplier.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.events import epoch_micros, with_event_fields
from larder.functions.text import clean_ingredient
from larder.operators.sequence import hour_slot, latest_within
from larder.plans.supply import nearest_supplier
from larder.session import default_location, work_root
from larder.sources.snapshots import write_snapshot
from larder.sources.tables import Tables, as_tables

#: Days that a forecast covers, and that are held back from history to weigh its parts.
WEEK = 7


def checked_out_kits(t: Tables) -> DataFrame:
    """``order_date, checkout_id, recipe, customer_id, supplier_id, known_recipe, kits``.

    A row stands for all kits of one recipe text in one checkout.
    """
    events = (with_event_fields(t.website_activity)
              .where(F.col("event").isin("add_to_cart", "checkout") & F.col("session_id").isNotNull())
              .select("event_id", "session_id", "event_timestamp", "event", F.col("recipe_id").alias("recipe"))
              .dropDuplicates(["event_id"])
              .withColumns({"back": -epoch_micros("event_timestamp"), "back_id": -F.col("event_id"),
                            "checkout": F.when(F.col("event") == "checkout", F.struct(
                                F.col("event_id").alias("id"), F.to_date("event_timestamp").alias("date")))}))
    # Going back in time, the last checkout seen is the next one.
    ordered = latest_within(events, "session_id", ["back", "back_id"], -hour_slot("event_timestamp"), "checkout", "next")
    kits = (ordered.where("event = 'add_to_cart' and next is not null")
            .groupBy(F.col("next.date").alias("order_date"), F.col("next.id").alias("checkout_id"), "recipe")
            .agg(F.count("*").alias("kits")))
    customers = t.event_visitor.where("customer_id is not null").select(F.col("event_id").alias("checkout_id"), "customer_id")
    suppliers = nearest_supplier(t.spark, t).select("customer_id", "supplier_id")
    recipes = t.recipe.select(F.col("recipe_id").cast("string").alias("recipe"), F.lit(True).alias("known_recipe"))
    return (kits.join(customers, "checkout_id", "left").join(suppliers, "customer_id", "left")
            .join(recipes, "recipe", "left")
            .select("order_date", "checkout_id", "recipe", "customer_id", "supplier_id",
                    F.coalesce("known_recipe", F.lit(False)).alias("known_recipe"), "kits"))


def ingredient_orders(t: Tables, kits: DataFrame) -> DataFrame:
    """``order_date, supplier_id, ingredient, kits, customers`` of the complete ``kits``."""
    ingredients = (t.recipe.select(F.col("recipe_id").cast("string").alias("recipe"), F.explode("ingredients").alias("raw"))
                   .where("raw is not null").select("recipe", clean_ingredient("raw").alias("ingredient")).distinct())
    # Summed up before ingredients multiply the rows, and by customer before customers are counted.
    return (kits.where("supplier_id is not null and known_recipe")
            .groupBy("order_date", "supplier_id", "customer_id", "recipe").agg(F.sum("kits").alias("kits"))
            .join(ingredients, "recipe")
            .groupBy("order_date", "supplier_id", "ingredient", "customer_id").agg(F.sum("kits").alias("kits"))
            .groupBy("order_date", "supplier_id", "ingredient")
            .agg(F.sum("kits").alias("kits"), F.count("*").alias("customers")))


def supplier_ingredient_orders(spark: SparkSession, source, output: str | None = None) -> DataFrame:
    """Kits and customers per day, supplier and ingredient.

    Written to ``output``/orders by date; a rerun replaces the table's content.  Kits without
    customer, supplier or recipe go to ``output``/set_aside with all reasons that apply.
    """
    t = as_tables(spark, source)
    work_root(spark)
    output = output or default_location(spark, "tables", "supplier_ingredient_orders", source)
    kits = checked_out_kits(t).checkpoint()
    lacks = F.concat_ws(", ", F.when(F.col("customer_id").isNull(), "no customer"),
                        F.when(F.col("customer_id").isNotNull() & F.col("supplier_id").isNull(), "no supplier"),
                        F.when(~F.col("known_recipe"), "no recipe"))
    write_snapshot(kits.select("order_date", "checkout_id", "recipe", "customer_id", "kits", lacks.alias("reason"))
                   .where("reason != ''"), f"{output}/set_aside")
    orders = ingredient_orders(t, kits)
    return write_snapshot(orders, f"{output}/orders", partition_by=["order_date"]).select(orders.columns)


def daily_rates(history: DataFrame, days: int) -> DataFrame:
    """``supplier_id, ingredient, own, usual``: kits a day of every pair in ``history``.

    ``own`` is the pair's mean.  ``usual`` is what it would be if all suppliers' orders
    were made up alike: most pairs have too few orders for a good mean of their own.
    """
    pairs = history.groupBy("supplier_id", "ingredient").agg(F.sum("kits").alias("n"))
    suppliers = pairs.groupBy("supplier_id").agg(F.sum("n").alias("of_supplier"))
    ingredients = pairs.groupBy("ingredient").agg(F.sum("n").alias("of_ingredient"))
    total = history.agg(F.sum("kits")).first()[0] or 1
    return pairs.join(suppliers, "supplier_id").join(ingredients, "ingredient").select(
        "supplier_id", "ingredient", (F.col("n") / days).alias("own"),
        (F.col("of_supplier") / total * F.col("of_ingredient") / days).alias("usual"))


def weight_of_own(history: DataFrame, first: date, end: date) -> float:
    """The weight of ``own`` against ``usual`` that would have forecast the last week before ``end`` best."""
    cut = end - timedelta(days=WEEK)
    if (cut - first).days < WEEK:
        return 1.0
    last = history.where(F.col("order_date") >= cut).groupBy("supplier_id", "ingredient").agg(
        (F.sum("kits") / WEEK).alias("actual"))
    gap = F.col("own") - F.col("usual")
    tried = (daily_rates(history.where(F.col("order_date") < cut), (cut - first).days)
             .join(last, ["supplier_id", "ingredient"], "left")
             .agg(F.sum(gap * (F.coalesce("actual", F.lit(0.0)) - F.col("usual"))).alias("fit"), F.sum(gap * gap).alias("gap"))
             .first())
    return min(1.0, max(0.0, tried.fit / tried.gap)) if tried.gap else 1.0


def forecast(orders: DataFrame, first_day: date | None = None) -> DataFrame:
    """``order_date, supplier_id, ingredient, expected_kits`` for the week from ``first_day`` on.

    Covers every pair in the ``orders`` before that day and learns from nothing else.
    Without earlier orders there is no forecast.
    """
    first, last = orders.agg(F.min("order_date"), F.max("order_date")).first()
    if first is not None and first_day is None:
        first_day = last - timedelta(days=WEEK - 1)
    if first is None or first_day <= first:
        return orders.sparkSession.createDataFrame(
            [], "order_date date, supplier_id long, ingredient string, expected_kits double")
    history = orders.where(F.col("order_date") < first_day)
    own = weight_of_own(history, first, first_day)
    dates = F.sequence(F.lit(first_day), F.lit(first_day + timedelta(days=WEEK - 1)))
    return daily_rates(history, (first_day - first).days).select(
        F.explode(dates).alias("order_date"), "supplier_id", "ingredient",
        (own * F.col("own") + (1 - own) * F.col("usual")).alias("expected_kits"))


def ingredient_demand_forecast(spark: SparkSession, source, first_day: date | str | None = None) -> DataFrame:
    """Expected kits of each supplier's ingredients on ``first_day`` and six days after.

    ``first_day`` is by default six days before the last order.
    """
    t = as_tables(spark, source)
    work_root(spark)
    orders = ingredient_orders(t, checked_out_kits(t)).checkpoint()
    return forecast(orders, date.fromisoformat(first_day) if isinstance(first_day, str) else first_day)
