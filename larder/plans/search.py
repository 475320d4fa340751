"""Recipe search: rank recipes by text relevance for what visitors typed.

A recipe's score for a search is the sum of its words' weights (BM25: rare words weigh
more, repeats less and less, long recipes less).

Common words match a large part of all recipes, so matches are never rows of a table.
Recipes are dealt into parts of bounded size and every search visits each part, where
its words' weights are added up and only the part's ``k`` best recipes are returned.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from larder.functions.events import with_event_fields
from larder.sources.tables import as_tables

#: Words of recipes, and searches, that meet in one task.
WORDS_PER_PART = 500_000
SEARCHES_PER_PART = 20_000


def words_of(text: Column) -> Column:
    """Runs of letters, combining marks and digits of the lower-cased text."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{M}\p{Nd}]+)"), F.lit(1))


def word_weights(recipes: DataFrame) -> DataFrame:
    """``word, recipe_id, weight`` of every word in a recipe's name, description, tags and ingredients."""
    texts = F.concat(F.array("recipe_name", "description"), *(F.coalesce(c, F.array().cast("array<string>"))
                                                              for c in (F.col("tag_list"), F.col("ingredients"))))
    words = recipes.select("recipe_id", F.flatten(F.transform(
        F.filter(texts, lambda x: x.isNotNull()), words_of)).alias("words"))
    size = words.agg(F.count("*").alias("recipes"), F.avg(F.size("words")).alias("mean")).first()
    counts = (words.select("recipe_id", F.size("words").alias("length"), F.explode("words").alias("word"))
              .groupBy("recipe_id", "length", "word").agg(F.count("*").alias("f")))
    rarity = counts.groupBy("word").agg(F.count("*").alias("n")).select(
        "word", F.log(1 + (size.recipes - F.col("n") + 0.5) / (F.col("n") + 0.5)).alias("rarity"))
    return counts.join(rarity, "word").select("word", "recipe_id", (
        F.col("rarity") * 2.2 * F.col("f") / (F.col("f") + 0.3 + 0.9 * F.col("length") / (size.mean or 1))
    ).alias("weight"))


def best_recipes(searches: DataFrame, weights: DataFrame, k: int) -> DataFrame:
    """``search, rank, recipe_id, score`` of the ``k`` best recipes for ``searches(search)``.

    A search is its distinct words with a space between each two.
    """
    weights = weights.where("recipe_id is not null").checkpoint()
    parts = -(-weights.count() // WORDS_PER_PART) or 1
    groups = -(-searches.count() // SEARCHES_PER_PART) or 1

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def best(words: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        ids, recipe = np.unique(words["recipe_id"].to_numpy(), return_inverse=True)
        weight, places = words["weight"].to_numpy(), words.groupby("word").indices
        found = []
        for search in asked["search"]:
            at = [places[word] for word in search.split(" ") if word in places]
            if not at:
                continue
            at = np.concatenate(at)
            scores = np.bincount(recipe[at], weight[at], len(ids)).round(6)
            least = np.partition(scores, -k)[-k] if len(ids) > k else 0
            # Recipes stand in the order of their ids, so of equal scores the smallest id comes first.
            top = np.nonzero((scores >= least) & (scores > 0))[0]
            top = top[np.argsort(-scores[top], kind="stable")[:k]]
            found.append(pd.DataFrame({"search": search, "recipe_id": ids[top], "score": scores[top]}))
        return pd.concat(found) if found else pd.DataFrame({"search": [], "recipe_id": [], "score": []})

    dealt = weights.select("word", "recipe_id", "weight", F.pmod(F.xxhash64("recipe_id"), F.lit(parts)).cast("int").alias("part"),
                           every(groups).alias("group"))
    asked = searches.select("search", F.pmod(F.xxhash64("search"), F.lit(groups)).cast("int").alias("group"),
                            every(parts).alias("part"))
    scores = (dealt.groupBy("part", "group").cogroup(asked.groupBy("part", "group"))
              .applyInPandas(best, "search string, recipe_id long, score double"))
    order = Window.partitionBy("search").orderBy(F.desc("score"), "recipe_id")
    return (scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("search", "rank", "recipe_id", "score"))


def recipe_search_ranking(spark: SparkSession, source, k: int = 10) -> DataFrame:
    """The ``k`` most relevant recipes for every distinct search text.

    Searches with the same words are ranked once.
    """
    t = as_tables(spark, source)
    terms = (with_event_fields(t.website_activity, query=True)
             .where((F.col("event") == "search") & F.col("query_is_text"))
             .select(F.lower(F.trim("search_query")).alias("term")).distinct()
             .withColumn("search", F.array_join(F.array_sort(F.array_distinct(words_of(F.col("term")))), " ")).checkpoint())
    searches = terms.select("search").distinct()
    return (terms.join(best_recipes(searches, word_weights(t.recipe), k), "search")
            .select("term", "rank", "recipe_id", "score"))
