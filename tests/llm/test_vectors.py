"""Vector searches against brute force."""

import numpy as np
from pyspark.sql import functions as F

from larder.llm import top_k
from larder.llm.neighbours import hadamard, nearest
from larder.llm.top_k import highest_products
from tests.conftest import plan_of

SCHEMA = "vec_id long, embedding array<float>, score string"


def vectors(n=700, width=16, seed=3):
    """Made-up unit vectors with exact copies, plus rows that take no part."""
    x = np.random.default_rng(seed).normal(size=(n, width))
    x[100:400] = x[100]
    x = (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32)
    rows = [(i, v.tolist(), "extra") for i, v in enumerate(x)]
    odd = [(9000, None, None), (9050, [None] * width, ""), (9100, [float("nan")] * width, ""),
           (None, [1.0] * width, ""), rows[5]]
    return rows + odd, x.astype(float)


def expected(scores, k):
    out = {}
    for q, row in scores.items():
        order = sorted((i for i in range(len(row)) if i != q), key=lambda i: (-row[i], i))[:k]
        out[q] = [(r + 1, i, row[i]) for r, i in enumerate(order)]
    return out


def got(frame):
    out = {}
    for r in sorted(frame.collect(), key=lambda r: (r.query_id, r["rank"])):
        out.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    return out


def test_highest_products_equal_brute_force(spark):
    rows, x = vectors()
    whole = np.floor(256 * x).astype(np.int64)
    found = got(highest_products(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0))
    assert found == expected({q: (whole @ whole[q]).tolist() for q in range(0, len(x), 50)}, 5)


def test_highest_products_never_broadcast_queries_copied_for_every_block(spark, monkeypatch):
    monkeypatch.setattr(top_k, "PER_BLOCK", 64)
    rows, x = vectors()
    whole = np.floor(256 * x).astype(np.int64)
    found = highest_products(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0)
    assert got(found) == expected({q: (whole @ whole[q]).tolist() for q in range(0, len(x), 5)}, 5)
    plan = plan_of(found)
    assert "SortMergeJoin [block" in plan and "Broadcast" not in plan


def test_few_or_no_candidates(spark):
    rows = [(0, [1.0, 0.0], ""), (1, [0.5, 0.5], ""), (50, [0.0, -1.0], "")]
    frame = spark.createDataFrame(rows, SCHEMA)
    assert got(highest_products(frame, F.col("vec_id") % 50 == 0)) == {
        0: [(1, 1, 256 * 128), (2, 50, 0)], 50: [(1, 0, 0), (2, 1, -256 * 128)]}
    assert got(nearest(frame, F.col("vec_id") % 50 == 0)) == {
        0: [(1, 1, 0.5), (2, 50, 0.0)], 50: [(1, 0, 0.0), (2, 1, -0.5)]}
    for search in (highest_products, nearest):
        assert search(frame.limit(0), F.lit(True)).collect() == []


def test_nearest_neighbours_reach_their_recall(spark):
    rows, x = vectors(n=2000, width=24)
    found = got(nearest(spark.createDataFrame([*rows, (8000, [0.0] * 24, "")], SCHEMA),
                        F.col("vec_id") % 20 == 0))
    want = expected({q: x @ x[q] for q in range(0, len(x), 20)}, 20)
    assert found.keys() == want.keys()
    hits = sum(len({i for _, i, _ in found[q]} & {i for _, i, _ in want[q]}) for q in want)
    assert hits >= 0.9 * 20 * len(want)
    # Copies tie exactly, so the smallest ids win.
    assert [i for _, i, _ in found[100]] == list(range(101, 121))
    for q, nearby in found.items():
        assert len(nearby) == 20
        assert np.allclose([s for *_, s in nearby], [x[q] @ x[i] for _, i, _ in nearby], atol=1e-12)


def test_fast_hadamard_keeps_lengths_and_equals_the_matrix():
    x = np.random.default_rng(0).normal(size=(5, 8))
    matrix = np.array([[1.0]])
    while len(matrix) < 8:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    assert np.allclose(hadamard(x), x @ matrix / np.sqrt(8))
