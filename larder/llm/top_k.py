"""Exact search for the highest integer inner products, by score histograms.

No score is stored.  A first pass counts every query's scores in wide bins; the
counts of all tasks, added up, show the bin that holds the k-th highest score.
Further passes count within that bin until it is one score wide.  A last pass
returns only scores that reach this bound, and equal ones are cut by vec_id.

Queries and vectors meet block by block.  A block only reports bins from its own
k-th highest score on: fewer than k scores lie above the bin that is sought, so no
block's report can end before it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.storage import materialize
from larder.llm.vectors import (as_bytes, as_matrix, best, dealt, from_bytes, search_blocks,
                                struct_pairs, usable)

BINS = 1024
#: Each block is copied once for every block it meets, so small ones would cost many copies.
PER_BLOCK = 8192
#: Queries of a block that are scored at once, which bounds the scores in memory.
AT_ONCE = 256


def whole_numbers(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id, vector, norm2``: components as floor(scale * x), in 64-bit floats."""
    def run(batches):
        for batch in batches:
            values = np.floor(scale * as_matrix(batch["embedding"]))
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], as_bytes(values), pa.array((values ** 2).sum(axis=1))],
                ["vec_id", "vector", "norm2"])

    return vectors.mapInArrow(run, "vec_id long, vector binary, norm2 double")


def _scores(queries: dict, vectors: dict) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Query ids, their low bounds, vector ids and all scores, for some queries at a time.

    A query's own score is the least number.
    """
    a, b = from_bytes(queries["vector"]), from_bytes(vectors["vector"])
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    # Sums of products below 2**53 are exact in floating point.
    exact = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * width < 2 ** 53
    if not exact:
        a, b = a.astype(np.int64), b.astype(np.int64)
    query, low, vec = queries["id"].to_numpy(), queries["low"].to_numpy(), vectors["id"].to_numpy()
    for i in range(0, len(a), AT_ONCE):
        some = slice(i, i + AT_ONCE)
        scores = (a[some] @ b.T).astype(np.int64)
        scores[query[some, None] == vec] = np.iinfo(np.int64).min
        yield query[some], low[some], vec, scores


def highest_products(embeddings: DataFrame, is_query, k: int = 5, scale: int = 256) -> DataFrame:
    """``query_id, rank, vec_id, score`` of each query's ``k`` highest products.

    ``is_query`` is a condition on ``vec_id``.  Every usable vector but the query's
    own is a candidate.  Scores must fit into 64 bits.
    """
    vectors = materialize(whole_numbers(usable(embeddings), scale), "whole-vectors")
    queries = vectors.where(is_query)
    rows, longest = vectors.agg(F.count("*"), F.max("norm2")).first()
    n_queries = queries.count()
    blocks = max(1, -(-rows // PER_BLOCK))
    candidates = materialize(
        vectors.groupBy(dealt("vec_id", rows, PER_BLOCK).alias("block"))
        .agg(F.collect_list(F.struct(F.col("vec_id").alias("id"), "vector")).alias("vectors")),
        "vector-blocks")

    def meet(state: DataFrame) -> DataFrame:
        grouped = (state.groupBy(dealt("query_id", n_queries, PER_BLOCK).alias("_part"))
                   .agg(F.collect_list(F.struct(F.col("query_id").alias("id"), "vector", "low", "above"))
                        .alias("queries")))
        each = grouped.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        # Spark takes the queries to be as small as before they were copied for every block
        # and would gather all copies to broadcast them.
        return each.hint("merge").join(candidates, "block").select("queries", "vectors").repartition(
            blocks * max(1, -(-n_queries // PER_BLOCK)))

    bound = int(longest or 0) + 1  # no product exceeds the longest vector's own
    low, width = -bound, 2 * bound + 1
    state = queries.select(F.col("vec_id").alias("query_id"), "vector",
                           F.lit(low).cast("long").alias("low"), F.lit(0).cast("long").alias("above"))
    while width > 1:
        before, width = width, -(-width // BINS)

        def count(batches, before=before, width=width):
            for query, low, _, scores in chain.from_iterable(starmap(_scores, struct_pairs(batches))):
                own = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] > k else scores.min(axis=1)
                # One column for scores below the sought range, one for those above.
                at = (scores - low[:, None]) // width
                keep = (scores >= low[:, None]) & (scores < (low + before)[:, None])
                keep &= at >= ((own - low) // width)[:, None]
                row, _ = np.nonzero(keep)
                pair, n = np.unique(np.stack([row, at[keep]]), axis=1, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query[pair[0]]), pa.array(pair[1]), pa.array(n)], ["query_id", "bin", "n"])

        counts = (meet(state).mapInArrow(count, "query_id long, bin long, n long")
                  .groupBy("query_id", "bin").agg(F.sum("n").alias("n")))
        down = Window.partitionBy("query_id").orderBy(F.desc("bin"))
        sums = counts.withColumn("up_to", F.sum("n").over(down))
        found = (sums.join(state.select("query_id", "above"), "query_id")
                 .where(F.col("up_to") + F.col("above") >= k)
                 .groupBy("query_id").agg(F.max_by(F.struct("bin", (F.col("up_to") - F.col("n")).alias("n")),
                                                   "bin").alias("at")))
        # A query with fewer than k candidates keeps its low bound, below all scores.
        state = materialize(state.join(found, "query_id", "left").select(
            "query_id", "vector",
            (F.col("low") + F.coalesce(F.col("at.bin"), F.lit(0)) * width).alias("low"),
            (F.col("above") + F.coalesce(F.col("at.n"), F.lit(0))).alias("above")), "score-bounds")

    def reaching(queries: dict, vectors: dict):
        kept = []
        for query, low, vec, scores in _scores(queries, vectors):
            row, column = np.nonzero((scores >= low[:, None]) & (scores > np.iinfo(np.int64).min))
            found = query[row], vec[column], scores[row, column]
            keep = best(*found, k)
            kept.append([c[keep] for c in found])
        return tuple(np.concatenate(c) for c in zip(*kept))

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (search_blocks(meet(state), reaching, k, "long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
