"""Operators against brute force on small made-up inputs."""

import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from larder.operators.cooccurrence import itemset_counts
from larder.operators.sequence import number_within, steps_within
from larder.operators.spatial import nearest_sites, pairs_within


def test_itemset_counts_match_brute_force(spark):
    rng = random.Random(4)
    vocab = [f"t{i}" for i in range(12)]
    rows = [[rng.choice(vocab) for _ in range(rng.randint(0, 7))] for _ in range(300)] + [vocab, [], ["t1", "t1"]]
    df = spark.createDataFrame([(r,) for r in rows], "items array<string>").repartition(4)
    got = {(r.a, r.b, r.c): r.n for r in itemset_counts(df).collect()}
    want = Counter()
    for r in rows:
        s = sorted(set(r))
        for k in (1, 2, 3):
            for combo in combinations(s, k):
                want[tuple(combo) + (None,) * (3 - k)] += 1
    assert got == dict(want)


def test_nearest_sites_matches_brute_force(spark):
    import math
    rng = random.Random(9)
    sites = [(i, rng.uniform(-60, 70), rng.uniform(-180, 180)) for i in range(60)]
    sites += [(100, 10.0, 179.9), (101, 89.9, 0.0), (102, 10.0, -179.95)]   # antimeridian and pole
    queries = [(i, rng.uniform(-80, 89), rng.uniform(-180, 180)) for i in range(80)] + [(500, 10.0, -179.99), (501, 89.95, 120.0)]

    def dist(a, b):
        h = math.sin(math.radians(b[0] - a[0]) / 2) ** 2 + math.cos(math.radians(a[0])) * math.cos(math.radians(b[0])) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
        return 2 * 6371008.8 * math.asin(math.sqrt(min(1.0, h)))
    q = spark.createDataFrame(queries, "qid long, lat double, lon double")
    s = spark.createDataFrame(sites, "sid long, lat double, lon double")
    got = {}
    for r in nearest_sites(q, s).collect():
        got.setdefault(r.qid, set()).add(r.sid)
    for qid, la, lo in queries:
        ds = {sid: dist((la, lo), (sla, slo)) for sid, sla, slo in sites}
        best = min(ds.values())
        assert got[qid] == {sid for sid, d in ds.items() if abs(d - best) < 1e-6}
    radius = 800_000.0
    pairs = {(r.qid, r.sid) for r in pairs_within(q, s, radius).collect()}
    want = {(qid, sid) for qid, la, lo in queries for sid, sla, slo in sites if dist((la, lo), (sla, slo)) <= radius}
    assert pairs == want


def test_numbers_within_groups_run_on_from_slot_to_slot(spark):
    rows = [("hot", i % 97, i) for i in range(3000)] + [(None, 1, 1), (None, 0, 2)] + [(f"s{i}", 0, i) for i in range(50)]
    df = spark.createDataFrame(rows, "g string, t long, id long").repartition(5)
    got = number_within(df, "g", ["t", "id"], F.floor(F.col("t") / 5)).collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r.g, []).append((r.t, r.id, r.seq))
    for g, items in by_group.items():
        items.sort()
        assert [seq for _, _, seq in items] == list(range(1, len(items) + 1)), g
    assert len(got) == len(rows)
    assert df.where(F.col("g") == "hot").count() == 3000


def test_steps_cross_slots(spark):
    rng = random.Random(6)
    rows = [(g, rng.randint(0, 99), i, rng.choice("abc")) for g in "xyz" for i in range(rng.choice([1, 40]))]
    df = spark.createDataFrame(rows, "g string, t long, id long, v string")
    got = Counter(tuple(r) for r in steps_within(df, "g", ["t", "id"], F.floor(F.col("t") / 7), "v").collect())
    ordered = sorted(rows)
    assert got == Counter((a[0], a[3], b[3]) for a, b in zip(ordered, ordered[1:]) if a[0] == b[0])


def test_components_of_long_chains_and_random_graphs(spark):
    from larder.operators.graph import connected_components

    rng = random.Random(2)
    nodes = list(range(1, 400))
    chain = [(i, i + 1) for i in range(1, 150)]                 # one long chain
    rand = [(rng.randint(200, 399), rng.randint(200, 399)) for _ in range(150)]
    edges = chain + rand
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node long"),
        spark.createDataFrame(edges, "src long, dst long")).collect()}
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    want = {n: min(group) for group in members.values() for n in group}
    assert got == want
