"""Menus: the recipes that carry most of what a customer likes.

Customers and recipes meet in sets of tags.  A recipe stands under every set of its own
tags, and under each set only the first few names are kept.  A customer looks under
every set of liked tags: the larger the set, the better the match.  So work follows the
number of customers and of recipes, never their product.  Customers with equal likes are
looked up once.  Rows are moved by the first two tags of a set and all sets that start
with them are made there: a customer with 12 likes moves 78 rows for 4,095 sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from larder.plans.supply import geocode_customers
from larder.session import work_root
from larder.sources.tables import Tables, as_tables

#: Tags up to which all subsets are made.  Longer lists are compared tag by tag.
WIDEST = 16
#: Sets of tags compared in one task.
SETS_PER_TASK = 1_000_000


def subsets(tags: Column) -> Column:
    """All subsets of an array, each in the array's order."""
    none = F.array(F.array().cast("array<bigint>"))
    return F.aggregate(tags, none, lambda sets, tag: F.concat(sets, F.transform(sets, lambda s: F.array_append(s, tag))))


def starts(tags: Column) -> Column:
    """``lead, rest``: the first one or two tags of every subset, and the tags that may follow two."""
    after = lambda n: F.slice(tags, n + 1, F.size(tags))
    one = F.transform(tags, lambda a: F.struct(F.array(a).alias("lead"), F.slice(tags, 1, 0).alias("rest")))
    two = F.transform(tags, lambda a, i: F.transform(
        after(i + 1), lambda b, j: F.struct(F.array(a, b).alias("lead"), after(i + j + 2).alias("rest"))))
    return F.concat(one, F.flatten(two))


def _matches_by_set(likes: DataFrame, recipes: DataFrame, k: int) -> DataFrame:
    """``asker, meal, place, recipe_id, matched_tags``: the ``k`` best names for each asker, by way of common sets of tags."""
    spark = likes.sparkSession
    made = likes.select("likes").union(recipes.select("tags")).agg(F.sum(F.pow(F.lit(2), F.size("likes")))).first()[0] or 0
    # Sets take far more room than the rows they are made from, so these are dealt out by the number of sets.
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), int(made) // SETS_PER_TASK)

    def sets(rows: DataFrame, tags: str, *kept: str) -> DataFrame:
        return (rows.select(*kept, F.inline(starts(F.col(tags)))).repartition(parts, "lead")
                .select(*kept, "lead", F.explode(subsets(F.col("rest"))).alias("more")))

    line = Window.partitionBy("lead", "more").orderBy("place")
    index = (sets(recipes, "tags", "place", "recipe_id")
             .groupBy("lead", "more", "place").agg(F.min("recipe_id").alias("recipe_id"))
             .withColumn("n", F.row_number().over(line)).where(F.col("n") <= k)
             .groupBy("lead", "more").agg(F.collect_list(F.struct("place", "recipe_id")).alias("found")))
    found = (sets(likes, "likes", "asker").join(index.hint("shuffle_hash"), ["lead", "more"])
             .select("asker", "found", (F.size("lead") + F.size("more")).alias("matched_tags")).repartition(parts, "asker"))
    # k names that match so many tags leave no place for recipes that match fewer.
    enough = F.max(F.when(F.size("found") == k, F.col("matched_tags"))).over(Window.partitionBy("asker"))
    found = found.withColumn("enough", enough).where("enough is null or matched_tags >= enough")
    whole_keys = "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(whole_keys)
    # Both sides of the join lie by ``lead`` already; they needn't be moved again by the whole set.
    spark.conf.set(whole_keys, "false")
    try:
        return _first_names(found.select("asker", "matched_tags", F.inline("found")), k).checkpoint()
    finally:
        spark.conf.set(whole_keys, before)


def _first_names(rows: DataFrame, k: int) -> DataFrame:
    """Number the first ``k`` recipes of each asker as ``meal``; of equal names only the best match counts."""
    names = rows.groupBy("asker", "place").agg(
        F.max("matched_tags").alias("matched_tags"),
        F.min_by("recipe_id", F.struct(-F.col("matched_tags"), "recipe_id")).alias("recipe_id"))
    line = Window.partitionBy("asker").orderBy(F.desc("matched_tags"), "place")
    return names.withColumn("meal", F.row_number().over(line)).where(F.col("meal") <= k)


def best_matches(likes: DataFrame, recipes: DataFrame, k: int, widest: int = WIDEST) -> DataFrame:
    """``likes, meal, recipe_id, recipe_name, matched_tags``: the ``k`` best recipes for each array of tags.

    ``likes(likes)`` and ``recipes(recipe_id, recipe_name, tags)`` hold sorted arrays of
    distinct tag ids.
    """
    # Numbers stand for names, in the same order, and for arrays of likes.
    names = (recipes.select("recipe_name").distinct().orderBy("recipe_name")
             .withColumn("place", F.monotonically_increasing_id()).checkpoint())
    askers = likes.withColumn("asker", F.monotonically_increasing_id()).checkpoint()
    recipes = recipes.join(names, "recipe_name").select("place", "recipe_id", "tags").checkpoint()
    narrow, few = recipes.where(F.size("tags") <= widest), askers.where(F.size("likes") <= widest)

    def by_tag(likes: DataFrame, recipes: DataFrame) -> DataFrame:
        return (likes.select("asker", F.explode("likes").alias("tag"))
                .join(recipes.select("place", "recipe_id", F.explode("tags").alias("tag")), "tag")
                .groupBy("asker", "place", "recipe_id").agg(F.count("*").cast("int").alias("matched_tags")))

    found = _matches_by_set(few, narrow, k)
    wide = recipes.where(F.size("tags") > widest), askers.where(F.size("likes") > widest)
    if not all(x.isEmpty() for x in wide):
        found = _first_names(found.drop("meal").unionByName(by_tag(askers, wide[0])).unionByName(by_tag(wide[1], narrow)), k)
    return (found.join(names, "place").join(askers, "asker")
            .select("likes", "meal", "recipe_id", "recipe_name", "matched_tags"))


def _likes_and_recipes(t: Tables) -> tuple[DataFrame, DataFrame]:
    """``customer_id, likes`` of customers with a known city and ``recipe_id, recipe_name, tags``.

    Both hold sorted tag ids.  Recipes without a name are left out.
    """
    # A tag text may have several ids; the smallest stands for all.
    texts = t.recipe_tags.where("tag_property is not null")
    ids = texts.groupBy("tag_property").agg(F.min("tag_id").alias("tag"))
    customers = (t.customer_survey.join(texts.join(ids, "tag_property").select("tag_id", "tag"), "tag_id")
                 .groupBy("customer_id").agg(F.array_sort(F.collect_set("tag")).alias("likes"))
                 .join(geocode_customers(t.spark, t), "customer_id", "left_semi").checkpoint())
    recipes = (t.recipe.where("recipe_name is not null")
               .select("recipe_id", "recipe_name", F.explode(F.array_distinct("tag_list")).alias("tag_property"))
               .join(ids, "tag_property").groupBy("recipe_id", "recipe_name")
               .agg(F.array_sort(F.collect_set("tag")).alias("tags")).checkpoint())
    return customers, recipes


def customer_menu_plan(spark: SparkSession, source, k: int = 5) -> DataFrame:
    """The ``k`` recipes with most of each customer's liked tags, for customers with a known city.

    Ties go by recipe name, then recipe_id.  Of recipes with the same name only the first
    is planned; those without a name or a liked tag never are.
    """
    t = as_tables(spark, source)
    work_root(spark)
    customers, recipes = _likes_and_recipes(t)
    return customers.join(best_matches(customers.select("likes").distinct(), recipes, k), "likes").select(
        "customer_id", "meal", "recipe_id", "recipe_name", "matched_tags")


def weekly_menu_selection(spark: SparkSession, source, k: int = 20) -> DataFrame:
    """Up to ``k`` recipes, each the one that serves most likes that those before it don't.

    A like is a customer's liked tag.  Ties go to the smallest recipe_id.
    """
    t = as_tables(spark, source)
    work_root(spark)
    customers, recipes = _likes_and_recipes(t)
    likes = customers.select("customer_id", F.explode("likes").alias("tag")).checkpoint()
    # There are no more tags than recipe_tags names, a short list that doesn't grow with customers.
    # A recipe serves a tag's likes all at once, and equal lists of tags serve the same ones.
    open_likes = {r.tag: r.n for r in likes.groupBy("tag").agg(F.count("*").alias("n")).collect()}
    lists = recipes.groupBy("tags").agg(F.min("recipe_id").alias("recipe_id")).checkpoint()
    served, plan = [], []
    while len(plan) < k and open_likes:
        weights = F.create_map(*(F.lit(x) for pair in open_likes.items() for x in pair))
        new = F.aggregate("tags", F.lit(0).cast("long"), lambda n, tag: n + F.coalesce(F.try_element_at(weights, tag), F.lit(0)))
        best = lists.select("recipe_id", "tags", new.alias("new")).orderBy(F.desc("new"), "recipe_id").first()
        if best is None or not best.new:
            break
        plan.append((len(plan) + 1, best.recipe_id, best.new))
        served += [(tag, len(plan)) for tag in best.tags if open_likes.pop(tag, None)]
    plan = spark.createDataFrame(plan, "menu_rank int, recipe_id long, likes_served long")
    first = (likes.join(spark.createDataFrame(served, "tag long, menu_rank int"), "tag")
             .groupBy("customer_id").agg(F.min("menu_rank").alias("menu_rank")))
    reached = first.groupBy("menu_rank").agg(F.count("*").alias("customers_reached"))
    return (plan.join(t.recipe.select("recipe_id", "recipe_name"), "recipe_id").join(reached, "menu_rank", "left")
            .select("menu_rank", "recipe_id", "recipe_name", "likes_served",
                    F.coalesce("customers_reached", F.lit(0)).alias("customers_reached")))
