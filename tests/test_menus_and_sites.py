"""Menus and supplier sites against plain calculations over all pairs."""

import os
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.plans import menus, preferences, sites, supply
from larder.sources.tables import SCHEMAS, Tables


def plain_menu(likes, recipes, k):
    """``recipes``: (recipe_id, name, set of tags)."""
    menu, names = [], set()
    for m, name, i in sorted((-len(likes & tags), name, i) for i, name, tags in recipes if likes & tags):
        if name not in names:
            names.add(name)
            menu.append((i, name, -m))
    return menu[:k]


def likes_and_recipes(spark, t):
    texts = {r.tag_id: r.tag_property for r in t.recipe_tags.collect()}
    likes = {r.customer_id: set() for r in preferences.recipe_suggestions(spark, t).collect()}
    for r in t.customer_survey.collect():
        if r.customer_id in likes and texts.get(r.tag_id) is not None:
            likes[r.customer_id].add(texts[r.tag_id])
    recipes = [(r.recipe_id, r.recipe_name, set(r.tag_list or ())) for r in t.recipe.collect() if r.recipe_name is not None]
    return likes, recipes


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_menus_on_whole_tables(spark, data_root, name):
    t = Tables(spark, os.path.join(data_root, name))
    likes, recipes = likes_and_recipes(spark, t)
    want = {(c, n, *meal) for c, tags in likes.items() for n, meal in enumerate(plain_menu(tags, recipes, 5), 1)}
    found = menus.customer_menu_plan(spark, t).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_weekly_menu_on_whole_tables(spark, data_root, name):
    t = Tables(spark, os.path.join(data_root, name))
    likes, recipes = likes_and_recipes(spark, t)
    likes = {c: tags for c, tags in likes.items() if tags}
    unserved, reached, want = {c: set(tags) for c, tags in likes.items()}, set(), []
    for rank in range(1, 21):
        fans = Counter(tag for tags in unserved.values() for tag in tags)
        served, i, name, tags = min((-sum(fans[x] for x in tags), i, name, tags) for i, name, tags in recipes)
        if not served:
            break
        now = {c for c in unserved if unserved[c] & tags}
        want.append((rank, i, name, -served, len(now - reached)))
        reached |= now
        for c in now:
            unserved[c] -= tags
    assert sorted(tuple(r) for r in menus.weekly_menu_selection(spark, t).collect()) == want


@pytest.mark.parametrize("widest", [0, 3, 16])
def test_long_tag_lists_give_the_same_menus(spark, widest):
    dice = random.Random(4)
    recipes = [(i, dice.choice("abcdefgh"), sorted(dice.sample(range(9), dice.randint(1, 6)))) for i in range(60)]
    likes = {tuple(sorted(dice.sample(range(12), dice.randint(1, 7)))) for _ in range(40)}
    found = menus.best_matches(spark.createDataFrame([(list(x),) for x in likes], "likes array<bigint>"),
                               spark.createDataFrame(recipes, "recipe_id long, recipe_name string, tags array<bigint>"),
                               3, widest).collect()
    plain = [(i, name, set(tags)) for i, name, tags in recipes]
    assert {(tuple(r.likes), r.meal, r.recipe_id, r.recipe_name, r.matched_tags) for r in found} == {
        (x, n, *meal) for x in likes for n, meal in enumerate(plain_menu(set(x), plain, 3), 1)}


def test_sets_are_made_from_few_rows(spark):
    tags = list(range(1, 13))
    rows = spark.createDataFrame([(tags,)], "tags array<bigint>").select(F.inline(menus.starts(F.col("tags"))))
    made = [tuple(r.lead + r.more) for r in rows.select("lead", F.explode(menus.subsets(F.col("rest"))).alias("more")).collect()]
    assert rows.count() == 78 and len(made) == 4095
    assert set(made) == {x for n in tags for x in combinations(tags, n)}


def miles(points, places):
    a, b = np.radians(np.array(points))[:, None], np.radians(np.array(places))[None]
    h = np.sin((b - a)[..., 0] / 2) ** 2 + np.cos(a[..., 0]) * np.cos(b[..., 0]) * np.sin((b - a)[..., 1] / 2) ** 2
    return 2 * 6371008.8 / 1609 * np.arcsin(np.sqrt(np.minimum(1, h)))


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_sites_on_whole_tables(spark, data_root, name):
    t = Tables(spark, os.path.join(data_root, name))
    placed = [(r.lat, r.lon) for r in supply.geocode_suppliers(spark, t).where("lat is not null and lon is not null").collect()]
    rows = supply.geocode_customers(spark, t).where("lat is not null and lon is not null").collect()
    cities = sorted((r.city_id, *r.geo_location) for r in t.us_cities.where(
        "geo_location.lat is not null and geo_location.lon is not null").collect())
    ids = sorted({r.customer_id for r in rows})
    place = {c: i for i, c in enumerate(ids)}
    now, new = np.full(len(ids), np.inf), np.full((len(ids), len(cities)), np.inf)
    at = [place[r.customer_id] for r in rows]
    points = [(r.lat, r.lon) for r in rows]
    np.minimum.at(now, at, miles(points, placed).min(axis=1))
    np.minimum.at(new, at, miles(points, [c[1:] for c in cities]))
    found = sites.supplier_site_plan(spark, t, k=7).orderBy("site_rank").collect()
    assert [r.site_rank for r in found] == list(range(1, 8))
    for r in found:
        saved = np.maximum(0, now[:, None] - new).sum(axis=0)
        best = int(np.argmax(saved > saved.max() - 1e-7))
        assert (r.city_id, r.saved_miles) == (cities[best][0], pytest.approx(saved[best]))
        assert r.customers_closer == (new[:, best] < now - 1e-9).sum()
        now = np.minimum(now, new[:, best])


def test_sites_stop_when_no_city_saves_miles(spark):
    cities = [(i, c, "XX", 0.0, x, (0.0, x)) for i, c, x in ((1, "A", 0.0), (3, "B", 5.0), (2, "C", 5.0), (4, "D", 9.0))]
    rows = {"us_cities": cities + [(5, "E", "XX", None, None, None)], "supplier_info": [(1, "s", "A", "XX")],
            "customer_address": [(1, "A", "XX"), (2, "B", "XX"), (2, "B", "XX"), (3, "E", "XX")],
            "customer_data": [(i, "f", "l", "e") for i in (1, 2, 2, 3)]}

    def plan(**changed):
        frames = {k: spark.createDataFrame(v, SCHEMAS[k]) for k, v in (rows | changed).items()}
        return [tuple(r)[:3] + (r.customers_closer,) for r in sites.supplier_site_plan(spark, Tables(spark, frames=frames)).collect()]
    # B and C are at the same point; the smaller city_id wins and nothing is left to save.
    assert plan() == [(1, 2, "C", 1)]
    assert plan(customer_address=[]) == [] and plan(supplier_info=[]) == []
