"""What must hold however large the tables are: which rows are shuffled, broadcast or read again."""

from pyspark.sql import functions as F

from larder.operators.sequence import nearest_within
from larder.plans import activity, search
from tests.conftest import plan_of


def test_tags_of_daily_views_are_not_broadcast_nor_recipes_kept_in_sets(spark, sf001):
    plan = plan_of(activity.daily_tag_views(spark, sf001))
    assert "SortMergeJoin [recipe_id" in plan and "count(distinct" not in plan


def test_nearest_values_need_one_sort_of_the_rows(spark):
    rows = [("a", 1, None), ("a", 2, 7), ("a", 11, None), ("a", 12, 8), ("a", 25, None), ("b", 3, None), (None, 4, 9), (None, 5, None)]
    found = nearest_within(spark.createDataFrame(rows, "g string, at int, v int"), "g", ["at"], F.floor(F.col("at") / 10), "v")
    plan = plan_of(found)
    assert sorted((r["at"], r.before, r.after) for r in found.collect()) == [
        (1, None, 7), (2, 7, 7), (3, None, None), (4, None, None), (5, None, None), (11, 7, 8), (12, 8, 8), (25, 8, None)]
    assert sum("Sort [" in line and " at#" in line for line in plan.splitlines()) == 1


def test_matches_of_a_search_are_not_rows_of_a_table(spark, monkeypatch):
    monkeypatch.setattr(search, "WORDS_PER_PART", 10)
    weights = [(word, i, w) for i in range(40) for word, w in (("pie", 1.0 + i % 3), ("apple", 0.5 * (i % 2)))]
    found = search.best_recipes(spark.createDataFrame([("apple pie",), ("pie",), ("soup",)], "search string"),
                                spark.createDataFrame(weights, "word string, recipe_id long, weight double"), 2)
    assert "Join" not in plan_of(found)
    assert sorted(map(tuple, found.collect())) == [
        ("apple pie", 1, 5, 3.5), ("apple pie", 2, 11, 3.5), ("pie", 1, 2, 3.0), ("pie", 2, 5, 3.0)]
