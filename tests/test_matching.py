"""Jobs that match typed texts with the gazetteer and the nutrition table, worked out by hand."""

from datetime import date, datetime

import pytest

from larder.plans import activity, nutrition, supply
from larder.sources.tables import SCHEMAS, Tables


def tables(spark, **rows):
    return Tables(spark, frames={k: spark.createDataFrame(v, SCHEMAS[k]) for k, v in rows.items()})


def rows_of(frame):
    return sorted((tuple(r) for r in frame.collect()), key=repr)


@pytest.fixture(scope="module")
def places(spark):
    return tables(
        spark,
        us_cities=[(1, "AMES", "IA", 42.0, -93.6, (42.0, -93.6)), (2, "AMES", "IA", 42.1, -93.6, (42.1, -93.6)),
                   (3, "Boone ", "IA", 42.0, -93.9, (42.0, -93.9)), (4, "CLIO", "MI", None, None, None),
                   (5, "DELL", "AR", 35.8, -90.0, (35.8, -90.0))],
        customer_address=[(10, " ames", "ia "), (10, " ames", "ia "), (11, "clio", "MI"), (12, "boone", "IA"),
                          (12, "Adel", None), (13, None, "IA"), (14, "ames", "MI"), (14, "AMES", "IA")],
        customer_data=[(10, "Ann", None, "a@x"), (11, "Cy", "Lee", None), (12, "Bo", "Ray", "b@x"), (14, "Di", "Fox", "d@x")],
        supplier_info=[(7, "Seven", "Ames", "ia"), (8, "Eight", "ames ", "IA"), (9, "Nine", "dell", "AR"),
                       (6, "Six", "Boone", "IA"), (5, "Five", "Nowhere", None), (4, "Four", "Clio", "mi")])


def test_customers_get_every_entry_of_their_city(spark, places):
    ames = [(1, 42.0, -93.6), (2, 42.1, -93.6)]
    want = [(10, "Ann", None, "a@x", *p) for p in ames] * 2 + [(14, "Di", "Fox", "d@x", *p) for p in ames]
    assert rows_of(supply.geocode_customers(spark, places)) == sorted(
        [*want, (11, "Cy", "Lee", None, 4, None, None)], key=repr)


def test_customers_without_a_known_city(spark, places):
    assert rows_of(supply.unlocated_customers(spark, places)) == [(12, 2, "ADEL"), (13, 1, None)]


def test_suppliers_match_without_trimming(spark, places):
    assert rows_of(supply.geocode_suppliers(spark, places)) == [
        (4, "Four", 4, None, None), (7, "Seven", 1, 42.0, -93.6), (7, "Seven", 2, 42.1, -93.6),
        (9, "Nine", 5, 35.8, -90.0)]
    # Trimming would place two of the others.
    assert rows_of(supply.unlocated_suppliers(spark, places)) == [
        (5, "Five", "Nowhere", None, False), (6, "Six", "Boone", "IA", True), (8, "Eight", "ames ", "IA", True)]


def test_cities_get_their_nearest_supplier(spark, places):
    found = {r.city_id: (r.supplier_id, round(r.miles, 2)) for r in supply.nearest_supplier_by_city(spark, places).collect()}
    # 0.3 degrees of longitude at 42 degrees north: 24.79 km.
    assert found == {1: (7, 0.0), 2: (7, 0.0), 3: (7, 15.41), 5: (9, 0.0)}


@pytest.fixture(scope="module")
def kitchen(spark):
    def viewed(number, day, recipe):
        at = datetime(2024, 3, day, 12, number)
        return number, "s", at, f'{{"event": "view_recipe", "recipe_id": "{recipe}"}}', at

    return tables(
        spark,
        nutrition=[(3, "Egg, raw", 70, "9g"), (2, "EGG, fried", 90, "10g"), (5, "Oats, rolled", None, "2.5g"),
                   (6, "salt", 0, None), (7, "Ham, smoked, thin", 120, None)],
        recipe=[(1, "pie", None, None, None, ['"egg"', " EGG ", "flour", None], None),
                (2, "pie", None, None, None, ["oats"], None), (3, "soup", None, None, None, ["salt", "flour"], None),
                (4, "none", None, None, None, None, None), (5, None, None, None, None, ["ham"], None)],
        website_activity=[viewed(1, 1, 2), viewed(2, 1, 2), viewed(3, 1, 3), viewed(4, 2, 3), viewed(5, 3, 99)])


def test_foods_take_each_largest_value_by_itself(spark, kitchen):
    assert rows_of(nutrition.ingredient_nutrition(spark, kitchen)) == [
        ("", 6, 0, None), ("EGG", 2, 90, "9g"), ("HAM", 7, 120, None), ("OATS", 5, None, "2.5g")]


def test_recipes_of_one_name_are_summed(spark, kitchen):
    # Two eggs of 90 calories and 9 g; oats add 2.5 g, rounded up to 3.
    assert rows_of(nutrition.recipe_nutrition_all(spark, kitchen)) == [("pie", 180, 21, 3), (None, 120, None, 1)]


def test_ingredients_without_a_food(spark, kitchen):
    assert rows_of(nutrition.unmatched_ingredients(spark, kitchen)) == [("FLOUR", 2, 2), ("SALT", 1, 1)]


def test_top_recipes_may_lack_name_and_nutrition(spark, kitchen):
    assert rows_of(activity.top_recipes_with_nutrition(spark, kitchen)) == sorted([
        (date(2024, 3, 1), "2", 2, "pie", 180, 21), (date(2024, 3, 2), "3", 1, "soup", None, None),
        (date(2024, 3, 3), "99", 1, None, None, None)], key=repr)
