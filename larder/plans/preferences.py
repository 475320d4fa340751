"""Taste-survey jobs: ranked preferences, recipe suggestions and tag reach.

Tags are compared exactly (case and spaces matter) and ordered by code point,
as the company's suggestion report does; ``is_active`` is ignored unless a job
says otherwise.  Ranking runs on distinct (customer, tag) pairs weighted by how
many joined rows carry them (see ``larder.operators.ranking``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.text import normalize_key
from larder.operators.cooccurrence import itemset_counts
from larder.operators.geocode import geocode
from larder.operators.ranking import pivot_ranks, weighted_ranks
from larder.sources.tables import Tables, as_tables


def _survey_tags(t: Tables, active_only: bool = False) -> DataFrame:
    """customer_id, tag_property, n = survey rows carrying that tag text."""
    survey = t.customer_survey.where(F.col("is_active")) if active_only else t.customer_survey
    return (survey.join(t.recipe_tags, "tag_id")
            .groupBy("customer_id", "tag_property").agg(F.count(F.lit(1)).alias("n")))


def _ranked(t: Tables, k: int, weights: DataFrame | None = None, active_only: bool = False) -> DataFrame:
    counts = _survey_tags(t, active_only)
    if weights is not None:
        counts = counts.join(weights, "customer_id").withColumn("n", F.col("n") * F.col("m"))
    return weighted_ranks(counts, "customer_id", "tag_property", "n", k)


def customer_tag_ranking(spark: SparkSession, source, k: int = 3) -> DataFrame:
    """Each surveyed customer's liked tags numbered alphabetically, ranks 1..k."""
    t = as_tables(spark, source)
    return _ranked(t, k).select("customer_id", "rank", "tag_property")


def customer_preference_pivot(spark: SparkSession, source) -> DataFrame:
    """First three liked tags alphabetically as preference_1..3 (null when fewer)."""
    t = as_tables(spark, source)
    return pivot_ranks(_ranked(t, 3), "customer_id", "tag_property", 3, "preference_")


def recipe_tag_pairs(recipes: DataFrame) -> DataFrame:
    """Distinct (recipe_id, recipe_name, tag) with the tag text exactly as listed."""
    return (recipes.select("recipe_id", "recipe_name", F.explode(F.array_distinct("tag_list")).alias("tag"))
            .where(F.col("tag").isNotNull()))


def _recipe_per_tag(t: Tables) -> DataFrame:
    return (recipe_tag_pairs(t.recipe).groupBy("tag")
            .agg(F.min("recipe_name").alias("suggested_recipe"),
                 F.count_distinct("recipe_id").alias("recipes")))


def recipe_per_tag(spark: SparkSession, source) -> DataFrame:
    """Alphabetically first recipe name and recipe count for every listed tag text."""
    return _recipe_per_tag(as_tables(spark, source))


def recipe_suggestions(spark: SparkSession, source, dedupe_cities: bool = False,
                       active_only: bool = False) -> DataFrame:
    """First three liked tags of each located, surveyed customer and a recipe for the first.

    Every matching (address, gazetteer, customer_data, survey) combination
    counts, so one tag may fill several slots.  Sorted by email.
    ``dedupe_cities`` stops repeated gazetteer entries from multiplying rows;
    ``active_only`` ranks only answers whose is_active is true.
    """
    from larder.plans.supply import _cities

    t = as_tables(spark, source)
    located = geocode(t.customer_address.select("customer_id", "customer_city", "customer_state"),
                      _cities(t, dedupe_cities), "customer_city", "customer_state", trim_typed=True)
    combos = located.join(t.customer_data, "customer_id")
    weights = combos.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("m"), F.first("first_name").alias("first_name"),
        F.first("email").alias("email"))
    prefs = pivot_ranks(_ranked(t, 3, weights.select("customer_id", "m"), active_only),
                        "customer_id", "tag_property", 3, "preference_")
    per_tag = _recipe_per_tag(t).select(F.col("tag").alias("preference_1"), "suggested_recipe")
    return (prefs.join(weights, "customer_id")
            .join(per_tag, "preference_1", "left")
            .select("customer_id", "first_name", "email", "preference_1", "preference_2",
                    "preference_3", "suggested_recipe")
            .orderBy(F.asc_nulls_last("email")))


def recipe_tag_index(spark: SparkSession, source) -> DataFrame:
    """One row per recipe tag-list element with its position and matching tag id."""
    t = as_tables(spark, source)
    ids = t.recipe_tags.groupBy(F.col("tag_property").alias("tag")).agg(F.min("tag_id").alias("tag_id"))
    el = t.recipe.select("recipe_id", F.posexplode("tag_list").alias("position", "tag"))
    return (el.join(ids, "tag", "left")
            .select("recipe_id", F.col("position").cast("int").alias("position"), "tag",
                    F.lower(F.trim("tag")).alias("tag_clean"), "tag_id"))


def active_preference_count(spark: SparkSession, source) -> DataFrame:
    """Number of active liked-tag rows per customer (customers with none absent)."""
    t = as_tables(spark, source)
    return (t.customer_survey.where(F.col("is_active"))
            .groupBy("customer_id").agg(F.count(F.lit(1)).alias("food_pref_count")))


def _tag_reach(t: Tables) -> DataFrame:
    s = t.customer_survey
    per = (s.groupBy("tag_id")
           .agg(F.count_distinct("customer_id").alias("customers"),
                F.count_distinct(F.when(F.col("is_active"), F.col("customer_id"))).alias("active_customers")))
    recipes = (recipe_tag_pairs(t.recipe).groupBy(F.col("tag").alias("tag_property"))
               .agg(F.count_distinct("recipe_id").alias("recipes")))
    return (t.recipe_tags.join(per, "tag_id", "left").join(recipes, "tag_property", "left")
            .select("tag_id", "tag_property",
                    F.coalesce("customers", F.lit(0)).alias("customers"),
                    F.coalesce("active_customers", F.lit(0)).alias("active_customers"),
                    F.coalesce("recipes", F.lit(0)).alias("recipes")))


def tag_popularity(spark: SparkSession, source) -> DataFrame:
    """Per tag: customers liking it, actively liking it, and recipes listing it exactly."""
    return _tag_reach(as_tables(spark, source))


def tags_without_recipes(spark: SparkSession, source) -> DataFrame:
    """Liked tags that no recipe lists exactly, so suggestions for them are empty."""
    r = _tag_reach(as_tables(spark, source))
    return r.where((F.col("customers") > 0) & (F.col("recipes") == 0)).select(
        "tag_id", "tag_property", "customers")


def recipe_matches_per_customer(spark: SparkSession, source) -> DataFrame:
    """Distinct recipes carrying at least one of each customer's three preferred tags.

    By inclusion-exclusion, ``|R(a) u R(b) u R(c)| = sum of single counts -
    sum of pair counts + triple count``, where ``R(t)`` is the set of recipes
    listing tag text ``t``.  Those counts come from ``itemset_counts`` over the
    recipes' tags restricted to the tag vocabulary, so the work follows the
    recipe table once plus a small join per distinct preference set; no
    customer is ever paired with recipes.
    """
    t = as_tables(spark, source)
    prefs = customer_preference_pivot(spark, t).withColumn(
        "prefs", F.array_sort(F.array_distinct(F.array_compact(
            F.array("preference_1", "preference_2", "preference_3")))))
    vocab = t.recipe_tags.select(F.col("tag_property").alias("tag")).distinct()
    recipe_sets = (recipe_tag_pairs(t.recipe).join(vocab, "tag", "left_semi")
                   .groupBy("recipe_id").agg(F.collect_set("tag").alias("items")))
    counts = itemset_counts(recipe_sets)
    sets = prefs.select("prefs").distinct()
    def term(positions, sign):
        cols = [F.get(F.col("prefs"), i) for i in positions]
        cols += [F.lit(None).cast("string")] * (3 - len(cols))
        return F.struct(cols[0].alias("a"), cols[1].alias("b"), cols[2].alias("c"),
                        F.lit(sign).alias("sign"), F.lit(max(positions) + 1).alias("need"))

    combos = [((0,), 1), ((1,), 1), ((2,), 1), ((0, 1), -1), ((0, 2), -1), ((1, 2), -1), ((0, 1, 2), 1)]
    terms = (sets.select("prefs", F.explode(F.array(*[term(c, s) for c, s in combos])).alias("t"))
             .select("prefs", "t.*")
             .where(F.size("prefs") >= F.col("need")))
    keyed = terms.join(counts, terms["a"].eqNullSafe(counts["a"]) & terms["b"].eqNullSafe(counts["b"])
                       & terms["c"].eqNullSafe(counts["c"]), "left")
    per_set = keyed.groupBy("prefs").agg(
        F.sum(F.col("sign") * F.coalesce(counts["n"], F.lit(0))).alias("matching_recipes"))
    return (prefs.join(per_set, "prefs", "left")
            .select("customer_id", F.coalesce("matching_recipes", F.lit(0)).cast("long").alias("matching_recipes")))


def customer_survey_coverage(spark: SparkSession, source) -> DataFrame:
    """Per cleaned state: customers, customers who answered, customers with an active answer."""
    t = as_tables(spark, source)
    customers = t.customer_data.select("customer_id").distinct()
    state = (t.customer_address.groupBy("customer_id")
             .agg(F.min(normalize_key("customer_state")).alias("state")))
    answered = (t.customer_survey.groupBy("customer_id")
                .agg(F.lit(True).alias("surveyed"), F.max(F.coalesce("is_active", F.lit(False))).alias("active")))
    return (customers.join(state, "customer_id", "left").join(answered, "customer_id", "left")
            .groupBy("state")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count(F.when(F.col("surveyed"), True)).alias("surveyed"),
                 F.count(F.when(F.col("active"), True)).alias("active")))
