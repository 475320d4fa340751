"""Small hand-computed cases for the rules that change answers.

All rows here are made up for the tests."""

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from larder.plans import activity, nutrition, preferences, supply
from larder.sources.tables import SCHEMAS, Tables


def tables(spark, **rows):
    return Tables(spark, frames={k: spark.createDataFrame(v, SCHEMAS[k]) for k, v in rows.items()})


CITIES = [
    (1, "CHICAGO", "IL", 41.88, -87.63, (41.88, -87.63)),
    (2, "GARY", "IN", 41.59, -87.35, (41.59, -87.35)),
    (3, "CONCORD", "KY", 38.6, -83.5, (38.6, -83.5)),
    (4, "CONCORD", "KY", 38.6, -83.5, (38.6, -83.5)),       # listed twice
    (5, "PLEASANT HILL", "CA", 37.9, -122.06, (37.9, -122.06)),
    (6, "OAKLAND", "CA", None, None, None),                 # no point
]


def test_repeated_city_fills_several_preference_slots(spark):
    t = tables(spark, us_cities=CITIES,
               customer_address=[(1, "concord ", "ky")],
               customer_data=[(1, "Ann", "Lee", "a@x")],
               customer_survey=[(1, 10, False), (1, 11, True)],
               recipe_tags=[(10, "a"), (11, "b")],
               recipe=[(100, "zeta", None, None, ["a"], [], None), (101, "alpha", None, None, ["a", "b"], [], None),
                       (102, "beta", None, None, ["A"], [], None)])
    r = preferences.recipe_suggestions(spark, t).collect()
    assert [(x.preference_1, x.preference_2, x.preference_3, x.suggested_recipe) for x in r] == [("a", "a", "b", "alpha")]


def test_inactive_tags_rank_but_do_not_count(spark):
    t = tables(spark, customer_survey=[(1, 10, False), (1, 11, True), (1, 11, None)],
               recipe_tags=[(10, "a"), (11, "b")])
    pivot = preferences.customer_preference_pivot(spark, t).first()
    assert (pivot.preference_1, pivot.preference_2, pivot.preference_3) == ("a", "b", "b")
    assert preferences.active_preference_count(spark, t).first().food_pref_count == 1


def test_service_areas_match_exactly_and_depots_multiply(spark):
    base = dict(us_cities=CITIES,
                customer_address=[(1, "Pleasant Hill", "CA"), (2, "Concord", "KY"), (3, "Oakland", "CA")],
                customer_data=[(1, "A", "B", "e"), (2, "C", None, "f")],
                customer_survey=[(2, 1, True), (2, 2, True)])
    rows = supply.affected_customers(spark, tables(spark, **base)).collect()
    # PLEASANT HILL is not the listed PLEASANT_HILL; CONCORD is listed twice in the gazetteer.
    assert sorted((r.cleaned_city, r.customer_name, r.food_pref_count) for r in rows) == [
        ("CONCORD", None, 2), ("CONCORD", None, 2), ("OAKLAND", None, None)]
    oakland = [r for r in rows if r.cleaned_city == "OAKLAND"][0]
    assert oakland.chicago_distance_miles is None
    no_gary = dict(base, us_cities=[c for c in CITIES if c[1] != "GARY"])
    assert supply.affected_customers(spark, tables(spark, **no_gary)).count() == 0


def test_padded_supplier_dropped_by_nearest_but_matched_by_backup(spark):
    t = tables(spark, us_cities=CITIES,
               supplier_info=[(1, "s1", " gary ", "IN"), (2, "s2", "Chicago", "IL")],
               customer_address=[(7, "Gary", "IN")], customer_data=[(7, "X", "Y", "z")])
    ns = supply.nearest_supplier(spark, t).collect()
    assert [(r.customer_id, r.supplier_id) for r in ns] == [(7, 2)]
    bk = {r.supplier_id for r in supply.backup_supplier(spark, t).collect()}
    assert bk == {1, 2}


def test_whole_miles_round_half_away_from_zero(spark):
    # 0.0225 degrees of latitude is about 2.5 km; choose a point at exactly 2.5 * 1609 m.
    import math
    lat = math.degrees(2.5 * 1609 / 6371008.8)
    cities = [(1, "CHICAGO", "IL", 0.0, 0.0, (0.0, 0.0)), (2, "GARY", "IN", 0.0, 0.0, (0.0, 0.0)),
              (3, "CONCORD", "KY", lat, 0.0, (lat, 0.0))]
    t = tables(spark, us_cities=cities, customer_address=[(1, "CONCORD", "KY")], customer_data=[],
               customer_survey=[])
    r = supply.affected_customers(spark, t).first()
    assert (r.chicago_distance_miles, r.gary_distance_miles) == (3, 3)


def test_nutrition_text_max_and_rounding(spark):
    t = tables(spark,
               nutrition=[(1, "Butter, salted", 100, "9g"), (2, "butter, unsalted", 90, "10g"),
                          (3, "Sugar, brown", 50, "2.5g"), (4, "salt", 0, "0g")],
               recipe=[(1, "cookie", None, None, [], ['"butter"', " Sugar", "salt", None, "butter"], None),
                       (2, "cookie", None, None, [], ["sugar"], None),
                       (3, "plain", None, None, [], ["water"], None)])
    got = {r.recipe_name: (r.total_calories, r.total_fat) for r in nutrition.recipe_nutrition(spark, t, names=["cookie", "plain"]).collect()}
    # butter: calories 100, fat text max '9g' -> 9 each (twice); sugar 2.5g -> 3 (twice, same name merges).
    assert got == {"cookie": (100 + 100 + 50 + 50, 9 + 9 + 3 + 3)}


def _events(spark, rows):
    return tables(spark, website_activity=[
        (i, s, ts, d, ts) for i, s, ts, d in rows])


T0 = dt.datetime(2024, 3, 1, 12, 0, 0)


def test_search_to_view_positions(spark):
    s = '{"event": "search"}'
    v = '{"event": "view_recipe", "recipe_id": "1"}'
    o = '{"event": "login"}'
    rows = [
        (1, "a", T0, s), (2, "a", T0 + dt.timedelta(seconds=1), o), (3, "a", T0 + dt.timedelta(seconds=2), v),
        (5, "b", T0 + dt.timedelta(seconds=1), s), (4, "b", T0, v),
        (6, "c", T0, v),
        (8, "d", T0 + dt.timedelta(seconds=5), v), (7, "d", T0 + dt.timedelta(seconds=5), s),   # tie broken by id
    ]
    got = {r.session_id: r.search_count for r in activity.search_to_view_steps(spark, _events(spark, rows)).collect()}
    assert got == {"a": 2, "b": -1, "d": 1}


def test_session_length_truncates_to_seconds_and_keeps_start_day(spark):
    rows = [(1, "x", dt.datetime(2024, 3, 1, 23, 59, 59, 900000), '{"event": "login"}'),
            (2, "x", dt.datetime(2024, 3, 2, 0, 0, 0, 100000), '{"event": "login"}')]
    got = activity.daily_session_length(spark, _events(spark, rows)).collect()
    assert [(r.activity_date, r.avg_session_length_seconds) for r in got] == [(dt.date(2024, 3, 1), 1.0)]


def test_top_recipe_ties_go_to_smallest_text(spark):
    rows = [(1, "a", T0, '{"event": "view_recipe", "recipe_id": "9"}'),
            (2, "a", T0, '{"event": "view_recipe", "recipe_id": 10}'),
            (3, "b", T0, '{"event": "view_recipe"}'),
            (4, "b", T0, '{bad'), (5, None, T0, None)]
    r = activity.daily_activity(spark, _events(spark, rows)).first()
    assert r.most_viewed_recipe_id == "10"
    assert r.total_unique_sessions == 3   # a, b and the null session


def test_events_numbered_in_time_order_not_storage_order(spark):
    rows = [(3, "s", T0 + dt.timedelta(seconds=3), None), (1, "s", T0 + dt.timedelta(seconds=1), None),
            (2, "s", T0 + dt.timedelta(seconds=1), None), (9, None, T0, None)]
    got = sorted((r.session_id or "", r.event_id, r.event_order)
                 for r in activity.session_event_sequence(spark, _events(spark, rows)).collect())
    assert got == [("", 9, 1), ("s", 1, 1), ("s", 2, 2), ("s", 3, 3)]


def test_invalid_details_reasons(spark):
    rows = [(1, "a", T0, None), (2, "a", T0, "{bad"), (3, "a", T0, '{"x": 1}'), (4, "a", T0, '{"event": 5}'),
            (5, "a", T0, '{"event": "Search"}'), (6, "a", T0, '{"event": "search"}'), (6, "a", T0, '{"event": "search"}')]
    got = {r.event_id: r.reason for r in activity.invalid_event_details(spark, _events(spark, rows)).collect()}
    assert got == {1: "null", 2: "invalid", 3: "no_event", 4: "no_event", 5: "unknown_event"}


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_results_survive_repartitioning(spark, sf001, parts):
    raw = spark.read.schema(SCHEMAS["website_activity"]).parquet(f"{sf001}/website_activity.parquet")
    t = Tables(spark, frames={"website_activity": raw.repartition(parts)})
    got = sorted(map(tuple, activity.daily_activity(spark, t).collect()))
    assert got == sorted(map(tuple, activity.daily_activity(spark, sf001).collect()))


def test_daily_session_counts_sum_to_sessions(spark, sf001):
    total = activity.daily_sessions(spark, sf001).agg(F.sum("total_unique_sessions")).first()[0]
    raw = spark.read.parquet(f"{sf001}/website_activity.parquet")
    assert total == raw.select("session_id").distinct().count()


def test_core_plans_stay_in_the_jvm_without_pair_products(spark, sf001):
    jobs = [supply.nearest_supplier, supply.backup_supplier, supply.affected_customers,
            preferences.recipe_suggestions, nutrition.recipe_nutrition, activity.daily_activity]
    for job in jobs:
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            job(spark, sf001).explain("formatted")
        plan = buf.getvalue()
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, (job.__name__, bad)


def test_opt_in_corrections(spark):
    t = tables(spark, us_cities=CITIES,
               customer_address=[(1, "concord ", "ky")],
               customer_data=[(1, "Ann", "Lee", "a@x")],
               customer_survey=[(1, 10, False), (1, 11, True)],
               recipe_tags=[(10, "a"), (11, "b")],
               recipe=[(101, "alpha", None, None, ["a", "b"], [], None)],
               supplier_info=[(5, "s", "GARY", "IN")])
    r = preferences.recipe_suggestions(spark, t, dedupe_cities=True).first()
    assert (r.preference_1, r.preference_2, r.preference_3) == ("a", "b", None)
    r = preferences.recipe_suggestions(spark, t, active_only=True).first()
    assert (r.preference_1, r.preference_2, r.preference_3) == ("b", "b", None)
    assert supply.nearest_supplier(spark, t, dedupe_cities=True).count() == 1


@pytest.mark.parametrize("text, valid", [
    ('{"event": "search"}', True), (' {"event":"search"} ', True), ('{"event": "x", "event": "search"}', True),
    ('{"event": "search", "more": {"a": {}}}', True), ('{"event": "search"} trailing', False),
    ('{"event": "search"}}', False), ('{"event": "search"}]', False), ('{"event": "search"}, {"a": 1}', False),
    ('{"event": "search"', False), ('{"event": "search"}} x', False), ("", False), (" ", False), ('1, "event": 2', False),
    ('{"event":"search"},"x":1', False)])
def test_only_a_whole_json_text_is_valid(spark, text, valid):
    at = dt.datetime(2024, 3, 1)
    t = tables(spark, website_activity=[(1, "s", at, text, at)])
    assert [r.reason for r in activity.invalid_event_details(spark, t).collect()] == ([] if valid else ["invalid"])


def test_supply_reports_by_hand(spark):
    # Two customers in Chicago and one in Gary, where one supplier is; the other is far away.
    t = tables(spark, us_cities=CITIES,
               supplier_info=[(7, "north", "GARY", "IN"), (8, "south", "CONCORD", "KY")],
               customer_address=[(1, "chicago", "il"), (2, "Chicago ", "IL"), (3, "Gary", "IN")],
               customer_data=[(i, "f", "l", "e") for i in (1, 2, 3)])
    miles = 24.70  # Chicago to Gary
    load, = supply.supplier_customer_load(spark, t).collect()
    assert (load.supplier_id, load.customers) == (7, 3)
    assert (load.avg_miles, load.max_miles) == pytest.approx((miles * 2 / 3, miles), abs=0.01)
    plan = {r.customer_id: r for r in supply.customer_supply_plan(spark, t).collect()}
    assert {i: r.supplier_id for i, r in plan.items()} == {1: 7, 2: 7, 3: 7}
    assert "CONCORD" in plan[1].backup_location and plan[1].backup_travel_miles == pytest.approx(290, abs=1)
    states = {r.state_abbr: (r.customers, round(r.avg_miles, 1), r.over_100)
              for r in supply.state_service_summary(spark, t).collect()}
    assert states == {"IL": (2, 24.7, 0), "IN": (1, 0.0, 0)}


def test_area_summary_by_hand(spark):
    t = tables(spark, us_cities=CITIES, customer_address=[(1, "Concord", "KY"), (2, "Concord", "KY")],
               customer_data=[(1, "A", "B", "e"), (2, "C", "D", "f")],
               customer_survey=[(2, 1, True), (2, 2, True), (1, 3, False)])
    row, = supply.area_customer_summary(spark, t).collect()
    # The gazetteer lists CONCORD twice, so every customer has two rows.
    assert (row.cleaned_city, row.rows, row.with_prefs, row.avg_pref_count) == ("CONCORD", 4, 2, 2.0)
