"""Jobs without a single SQL form: checked against brute force, exact counts,
round trips and held-out accuracy."""

import datetime as dt
import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from larder.functions.text import food_key
from larder.plans import activity, nutrition, samples, supply
from larder.sources.tables import SCHEMAS, Tables


def test_approx_daily_sessions_within_bounds(spark, sf001):
    got = {r.activity_date: r.active_sessions for r in samples.approx_daily_sessions(spark, sf001).collect()}
    ev = spark.read.parquet(f"{sf001}/website_activity.parquet").where("session_id is not null")
    exact = {r[0]: r[1] for r in ev.groupBy(F.to_date("event_timestamp")).agg(F.count_distinct("session_id")).collect()}
    assert got.keys() == exact.keys()
    for d, n in exact.items():
        assert got[d] == n if n < 100 else abs(got[d] - n) <= 0.05 * n


def test_approx_quantiles_are_real_lengths_near_exact_rank(spark, sf001):
    got = samples.approx_session_length_quantiles(spark, sf001).collect()
    lengths = defaultdict(list)
    for r in activity._lengths(Tables(spark, sf001)).collect():
        lengths[r.activity_date].append(r.length_seconds)
    for r in got:
        vals = sorted(lengths[r.activity_date])
        assert r.sessions == len(vals)
        for q, v in ((0.5, r.p50_seconds), (0.9, r.p90_seconds)):
            want = math.ceil(q * len(vals))
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - want) for k in ranks) <= max(1, 0.01 * len(vals))


def test_approx_top_recipes_bounds(spark, sf001):
    got = {(r.activity_date, r.recipe_id): r.estimated_views for r in samples.approx_top_recipes(spark, sf001).collect()}
    views = activity.daily_recipe_views(spark, sf001).collect()
    totals = Counter()
    for r in views:
        totals[r.activity_date] += r.recipe_views
    for r in views:
        share = r.recipe_views / totals[r.activity_date]
        if share >= 0.01:
            assert got[(r.activity_date, r.recipe_id)] == r.recipe_views
        if share < 0.005:
            assert (r.activity_date, r.recipe_id) not in got


def test_sample_sessions_keeps_whole_sessions_reproducibly(spark, sf001):
    a = samples.sample_sessions(spark, sf001, fraction=0.2, seed=3)
    b = samples.sample_sessions(spark, sf001, fraction=0.2, seed=3)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    kept = {r.session_id for r in a.select("session_id").distinct().collect()}
    ev = spark.read.parquet(f"{sf001}/website_activity.parquet")
    per = Counter(r.session_id for r in ev.collect() if r.session_id in kept)
    assert a.count() == sum(per.values())
    total = ev.where("session_id is not null").select("session_id").distinct().count()
    assert 0.12 < len(kept) / total < 0.28


def test_load_nutrition_quarantines_unreadable_fat(spark, tmp_path):
    # Made-up nutrition rows for the test.
    rows = [(1, "Sugar, brown", 10, "2.5g"), (2, "salt", None, None), (3, "Oil, olive, extra", 5, "abc"), (4, "Egg,", 1, "9g")]
    t = Tables(spark, frames={"nutrition": spark.createDataFrame(rows, SCHEMAS["nutrition"])})
    got = {r.id: r for r in nutrition.load_nutrition(spark, t, output=str(tmp_path / "n")).collect()}
    assert set(got) == {1, 2, 4}
    assert (got[1].food_key, got[1].qualifier, got[1].fat_grams) == ("SUGAR", "brown", 2.5)
    assert (got[2].food_key, got[2].qualifier, got[2].fat_grams) == ("", None, None)
    assert got[4].qualifier == ""
    bad = spark.read.parquet(str(tmp_path / "n_quarantine") + "/snapshot=*").collect()
    assert [r.id for r in bad] == [3]


def test_food_key_without_comma_is_empty(spark):
    df = spark.createDataFrame([("salt",), ("Sugar, brown",), (" a , b, c",)], "n string")
    assert [r[0] for r in df.select(food_key("n")).collect()] == ["", "SUGAR", "A"]


def test_tag_reach_is_exact_for_small_and_close_for_large_groups(spark):
    rows = [(c, 1, True) for c in range(9000)] + [(c, 2, True) for c in range(60_000)]
    t = Tables(spark, frames={"customer_survey": spark.createDataFrame(rows * 2, SCHEMAS["customer_survey"]),
                              "recipe_tags": spark.createDataFrame([(1, "a"), (2, "b")], SCHEMAS["recipe_tags"])})
    small, large = sorted(r[-1] for r in samples.approx_tag_reach(spark, t).collect())
    assert small == 9000 and abs(large - 60_000) <= 0.04 * 60_000


def test_far_customers_and_load_are_consistent(spark, sf001):
    ns = supply.nearest_supplier(spark, sf001).collect()
    far = {r.customer_id for r in supply.far_customers(spark, sf001, 50).collect()}
    assert far == {r.customer_id for r in ns if r.distance_in_miles is None or r.distance_in_miles > 50}
    load = supply.supplier_customer_load(spark, sf001).collect()
    assert sum(r.customers for r in load) == len(ns)


def test_session_lengths_ignore_session_time_zone(spark, sf001):
    utc = sorted(map(tuple, activity.daily_session_length(spark, sf001).collect()))
    hours = sorted(map(tuple, activity.hourly_event_counts(spark, sf001).collect()))
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        assert sorted(map(tuple, activity.daily_session_length(spark, sf001).collect())) == utc
        assert sorted(map(tuple, activity.hourly_event_counts(spark, sf001).collect())) == hours
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
