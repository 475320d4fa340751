"""Nutrition roll-ups from recipe ingredient lists.

Ingredient elements are cleaned (double quotes removed, trimmed, upper-cased)
and matched to the nutrition food key (name up to its first comma).  Per key
the smallest id, largest calories and largest fat *text* are taken
independently, so ``'9g'`` beats ``'10g'`` as in the company's report.  Each
matched element's fat is read as a number and rounded half away from zero
before summing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.text import clean_ingredient, food_key, food_qualifier, parse_grams
from larder.sources.snapshots import write_snapshot
from larder.sources.tables import Tables, as_tables
from larder.session import default_location

# Recipes of the cookie nutrition report.
COOKIE_RECIPES = (
    "birthday cookie",
    "a perfect sugar cookie",
    "honey oatmeal raisin cookies",
    "frosted lemon cookies",
    "snickerdoodles cinnamon cookies",
)


def _ingredient_nutrition(t: Tables) -> DataFrame:
    return (t.nutrition.groupBy(food_key("ingredient_name").alias("ingredient_name"))
            .agg(F.min("id").alias("first_record"), F.max("calories").alias("calories"),
                 F.max("total_fat").alias("total_fat")))


def ingredient_nutrition(spark: SparkSession, source) -> DataFrame:
    """Per food key: first record id, largest calories, largest fat text."""
    return _ingredient_nutrition(as_tables(spark, source))


def recipe_elements(recipes: DataFrame) -> DataFrame:
    """One row per ingredient-list element: recipe_id, recipe_name, position, raw, ingredient."""
    return recipes.select("recipe_id", "recipe_name",
                          F.posexplode("ingredients").alias("position", "raw")) \
        .select("recipe_id", "recipe_name", F.col("position").cast("int").alias("position"), "raw",
                clean_ingredient("raw").alias("ingredient"))


def _rollup(t: Tables, recipes: DataFrame) -> DataFrame:
    n = _ingredient_nutrition(t)
    el = recipe_elements(recipes).where(F.col("ingredient").isNotNull())
    matched = el.join(n, el["ingredient"] == n["ingredient_name"])
    return (matched.groupBy("recipe_name")
            .agg(F.sum("calories").alias("total_calories"),
                 F.sum(F.round(_fat_value("total_fat"), 0)).cast("long").alias("total_fat"),
                 F.count(F.lit(1)).alias("matched")))


def _fat_value(col: str):
    """Fat text with every ``g`` removed, read as an exact decimal (null if unreadable)."""
    return F.replace(F.col(col), F.lit("g"), F.lit("")).try_cast("decimal(38,10)")


def recipe_nutrition(spark: SparkSession, source, names=COOKIE_RECIPES) -> DataFrame:
    """Calories and fat of the named recipes (same names merge), sorted by name."""
    t = as_tables(spark, source)
    chosen = t.recipe.where(F.col("recipe_name").isin(list(names)))
    return (_rollup(t, chosen).select("recipe_name", "total_calories", "total_fat")
            .orderBy(F.asc_nulls_last("recipe_name")))


def recipe_nutrition_all(spark: SparkSession, source) -> DataFrame:
    """Calories, fat and matched-element count for every recipe name."""
    t = as_tables(spark, source)
    return _rollup(t, t.recipe).select("recipe_name", "total_calories", "total_fat", "matched")


def unmatched_ingredients(spark: SparkSession, source) -> DataFrame:
    """Cleaned ingredient texts with no nutrition food key, with use and recipe counts."""
    t = as_tables(spark, source)
    keys = _ingredient_nutrition(t).select(F.col("ingredient_name").alias("ingredient"))
    el = recipe_elements(t.recipe).where(F.col("ingredient").isNotNull())
    return (el.join(keys, "ingredient", "left_anti")
            .groupBy("ingredient")
            .agg(F.count(F.lit(1)).alias("uses"), F.count_distinct("recipe_id").alias("recipes")))


def load_recipe_ingredients(spark: SparkSession, source, output: str | None = None) -> DataFrame:
    """Flattened, cleaned ingredient table (one row per list element), written as a snapshot."""
    t = as_tables(spark, source)
    out = output or default_location(spark, "tables", "recipe_ingredients", source)
    return write_snapshot(recipe_elements(t.recipe), out)


def parsed_nutrition(nutrition: DataFrame) -> DataFrame:
    """id, food_key, qualifier, calories, fat_grams, readable (fat text parses or is null)."""
    grams = parse_grams("total_fat")
    return nutrition.select(
        "id", food_key("ingredient_name").alias("food_key"),
        food_qualifier("ingredient_name").alias("qualifier"), "calories",
        grams.alias("fat_grams"),
        (F.col("total_fat").isNull() | grams.isNotNull()).alias("readable"), "total_fat")


def load_nutrition(spark: SparkSession, source, output: str | None = None) -> DataFrame:
    """Parsed nutrition table; rows whose fat text is unreadable go to a quarantine table."""
    t = as_tables(spark, source)
    out = output or default_location(spark, "tables", "nutrition", source)
    parsed = parsed_nutrition(t.nutrition)
    write_snapshot(parsed.where(~F.col("readable")).drop("readable"), f"{out}_quarantine")
    return write_snapshot(parsed.where(F.col("readable")).drop("readable", "total_fat"), out)
