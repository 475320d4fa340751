"""Supplier coverage jobs against brute-force SQL and hand-built edge cases."""


from larder.plans import supply
from larder.plans.sql import statement
from larder.sources.tables import SCHEMAS, Tables
from tests.conftest import assert_same_rows


def test_nearest_supplier_is_sorted_by_name(spark, sf001):
    rows = supply.nearest_supplier(spark, sf001).select("last_name", "first_name").collect()
    keys = [((r[0] is None, r[0] or ""), (r[1] is None, r[1] or "")) for r in rows]
    assert keys == sorted(keys)


def test_backup_supplier_matches_all_pairs(spark, sf001, duck):
    got = supply.backup_supplier(spark, sf001)
    assert_same_rows(got, duck.execute(statement("backup_supplier")).fetchall())


def _tables(spark, **rows):
    return Tables(spark, frames={k: spark.createDataFrame(v, SCHEMAS[k]) for k, v in rows.items()})


CITIES = [
    (1, "A", "XX", 0.0, 0.0, (0.0, 0.0)),
    (2, "B", "XX", 0.0, 1.0, (0.0, 1.0)),
    (3, "C", "XX", 10.0, 10.0, (10.0, 10.0)),
    (4, "B", "XX", 0.0, 1.0, (0.0, 1.0)),       # listed twice, same point
    (5, "NOPOINT", "XX", None, None, None),
]


def test_nearest_ties_go_to_smallest_supplier_and_one_degree(spark):
    t = _tables(
        spark,
        us_cities=CITIES,
        supplier_info=[(20, "s20", "B", "XX"), (10, "s10", "B", "xx"), (30, "far", "C", "XX"),
                       (40, "padded", "A ", "XX")],
        customer_address=[(1, " a ", "xx"), (2, "nopoint", "XX"), (3, "Nowhere", "XX")],
        customer_data=[(1, "F", "L", "e1"), (1, "F", "L", "e1"), (2, "G", None, "e2"), (3, "H", "M", "e3")],
    )
    rows = {r.customer_id: r for r in supply.nearest_supplier(spark, t).collect()}
    assert set(rows) == {1, 2}
    assert rows[1].supplier_id == 10
    assert abs(rows[1].distance_in_miles * 1609 - 111195.08) < 0.01
    # Only a point-less candidate: every distance is null, smallest placed supplier wins.
    assert rows[2].distance_in_miles is None and rows[2].supplier_id == 10
    order = [r.customer_id for r in supply.nearest_supplier(spark, t).collect()]
    assert order == [1, 2]  # null last_name sorts last


def test_backup_excludes_colocated_and_keeps_ties(spark):
    t = _tables(
        spark,
        us_cities=CITIES,
        supplier_info=[(1, "a1", "A", "XX"), (2, "a2", "a ", "XX"), (3, "c", "C", "XX")],
    )
    rows = sorted((r.supplier_id, r.location_backup) for r in supply.backup_supplier(spark, t).collect())
    # A's two suppliers are co-located, so both back up to C; C ties between them.
    assert rows == [(1, "C, XX"), (2, "C, XX"), (3, "A, XX"), (3, "a , XX")]


def test_clusters_follow_chains(spark):
    cities = [(i, f"P{i}", "XX", 0.0, 0.2 * i, (0.0, 0.2 * i)) for i in range(5)] + \
             [(9, "FAR", "XX", 40.0, 40.0, (40.0, 40.0))]
    t = _tables(spark, us_cities=cities,
                supplier_info=[(100 + i, f"s{i}", f"P{i}", "XX") for i in range(5)]
                + [(99, "same", "P4", "XX"), (200, "far", "FAR", "XX"), (300, "lost", "NONE", "XX")])
    got = {r.supplier_id: (r.cluster_id, r.cluster_size) for r in supply.supplier_clusters(spark, t).collect()}
    # 0.2 degrees of longitude at the equator is about 13.8 miles: one chain.
    assert got == {**{100 + i: (99, 6) for i in range(5)}, 99: (99, 6), 200: (200, 1)}


def test_radius_pairs_match_brute_force(spark, sf001):
    t = Tables(spark, sf001)
    got = {(r.supplier_a, r.supplier_b) for r in supply.suppliers_within_radius(spark, t, 200).collect()}
    pts = supply._supplier_points(t).collect()
    from math import asin, cos, radians, sin, sqrt
    want = set()
    for a in pts:
        for b in pts:
            if a.supplier_id == b.supplier_id:
                continue
            h = sin(radians(b.lat - a.lat) / 2) ** 2 + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2
            if 2 * 6371008.8 * asin(sqrt(min(1.0, h))) / 1609 <= 200:
                want.add((a.supplier_id, b.supplier_id))
    assert got == want and len(want) > 0
