"""Ingredient orders against SQL and by hand; forecasts against a pair's plain mean."""

import json
import os
from datetime import date, datetime, timedelta

import duckdb
import pytest
from pyspark.sql import functions as F

from larder.plans import orders, supply
from larder.sources.tables import SCHEMAS, Tables
from tests.conftest import assert_same_rows

ORDERS = """
with e as (select distinct on (event_id) event_id, session_id s, event_timestamp ts,
             case when json_valid(event_details) then event_details end d from website_activity where session_id is not null),
k as (select *, json_extract_string(d, '$.event') event, json_extract_string(d, '$.recipe_id') recipe from e),
n as (select *, min(case when event = 'checkout' then (ts, event_id) end)
        over (partition by s order by ts, event_id rows between 1 following and unbounded following) paid from k),
i as (select distinct recipe_id, upper(trim(replace(x, '"', ''))) ingredient
      from (select recipe_id, unnest(ingredients) x from recipe) where x is not null)
select paid[1]::date, supplier_id, ingredient, count(*), count(distinct customer_id)
from n join event_visitor v on v.event_id = paid[2] join nearest using (customer_id) join i on i.recipe_id::text = n.recipe
where event = 'add_to_cart' group by all
"""


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def found(spark, folder, tmp_path_factory):
    return orders.supplier_ingredient_orders(spark, folder, output=str(tmp_path_factory.mktemp("orders")))


def test_orders_match_sql(spark, folder, found):
    con = duckdb.connect()
    for name in ("website_activity", "event_visitor", "recipe"):
        con.execute(f"create view {name} as select * from read_parquet('{folder}/{name}.parquet')")
    con.register("nearest", supply.nearest_supplier(spark, folder).select("customer_id", "supplier_id").toPandas())
    assert_same_rows(found, con.execute(ORDERS).fetchall())


def test_forecast_keeps_its_error_bound(found):
    table = {(r.order_date, r.supplier_id, r.ingredient): r.kits for r in found.collect()}
    first, last = min(table)[0], max(table)[0]
    for day in (None, last - timedelta(days=10), last - timedelta(days=20)):
        start = day or last - timedelta(days=6)
        total = {}
        for (when, *pair), kits in table.items():
            if when < start:
                total[tuple(pair)] = total.get(tuple(pair), 0) + kits
        rows = orders.forecast(found, day).collect()
        assert {(r.order_date, r.supplier_id, r.ingredient) for r in rows} == {
            (start + timedelta(days=i), *pair) for pair in total for i in range(7)} and len(rows) == 7 * len(total)
        assert all(r.expected_kits >= 0 for r in rows)
        ours = means = 0.0
        for r in rows:
            if r.order_date <= last:
                kits = table.get((r.order_date, r.supplier_id, r.ingredient), 0)
                ours += (r.expected_kits - kits) ** 2
                means += (total[r.supplier_id, r.ingredient] / (start - first).days - kits) ** 2
        assert ours <= 1.05 * means


def test_later_orders_change_no_forecast(found):
    day = date(2024, 3, 20)
    changed = found.withColumn("kits", F.when(F.col("order_date") < day, F.col("kits")).otherwise(F.col("kits") * 50)) \
        .where("order_date < date'2024-03-20' or supplier_id % 2 = 0")

    def expected(table):
        return {(r.order_date, r.supplier_id, r.ingredient): r.expected_kits for r in orders.forecast(table, day).collect()}
    assert expected(changed) == pytest.approx(expected(found)) and expected(found)


def tables(spark, events, visitors):
    """Made-up events ``(event_id, session, minute, event, recipe)`` of customers near supplier 1."""
    at = datetime(2024, 3, 1, 23)
    rows = {
        "website_activity": [(i, s, at + timedelta(minutes=m), json.dumps({"event": e, "recipe_id": r}), at)
                             for i, s, m, e, r in events],
        "event_visitor": [(i, 1, c) for i, c in visitors.items()],
        "recipe": [(5, "soup", 1, None, [], ['"salt"', " Salt", None, "leek"], None), (6, "tea", 1, None, [], None, None)],
        "us_cities": [(1, "A", "XX", 0.0, 0.0, (0.0, 0.0))], "supplier_info": [(1, "s", "A", "XX")],
        "customer_address": [(10, "A", "XX"), (11, "a", "xx"), (12, "nowhere", "XX")],
        "customer_data": [(i, "f", "l", "e") for i in (10, 11, 12)],
    }
    return Tables(spark, frames={k: spark.createDataFrame(v, SCHEMAS[k]) for k, v in rows.items()})


def test_no_orders(spark, tmp_path):
    t = tables(spark, [(1, "a", 0, "add_to_cart", "5")], {1: 10})
    empty = orders.supplier_ingredient_orders(spark, t, output=str(tmp_path / "o"))
    assert empty.collect() == [] and orders.forecast(empty).collect() == []
