"""Approximate nearest neighbours by cross-polytope hashing.

A few rounds of random signs and a fast Hadamard transform turn each unit vector
nearly at random; its hash is the signed axis it then lies closest to.  A vector
stands in one bucket of each table.  A query probes, in each table, the buckets of
the axes closest to it, and everything found there is ranked by the exact inner
product of the original vectors.

Buckets are searched in blocks of bounded size, so a bucket with very many vectors
is spread over tasks.  A query that finds fewer than k vectors is compared with
all.  For inner products of vectors of unequal length the direction alone decides
the bucket, so recall is best for unit vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.storage import materialize
from larder.llm.vectors import as_bytes, as_matrix, best, from_bytes, search_blocks, usable

TABLES = 5
#: Share of all signed axes that a query probes in each table.
PROBED = 0.25
BLOCK = 2048
ROUNDS = 3


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the width is a power of two."""
    width, step = x.shape[1], 1
    while step < width:
        x = x.reshape(len(x), -1, 2, step)
        x = np.concatenate([x[:, :, :1] + x[:, :, 1:], x[:, :, :1] - x[:, :, 1:]], axis=2)
        x = x.reshape(len(x), width)
        step *= 2
    return x / np.sqrt(width)


def rotated(x: np.ndarray, table: int, width: int) -> np.ndarray:
    """The pseudo-random rotation of one table, after filling up to ``width``."""
    x = np.pad(x, ((0, 0), (0, width - x.shape[1])))
    signs = np.random.default_rng(table).choice([-1.0, 1.0], (ROUNDS, width))
    for flip in signs:
        x = hadamard(x * flip)
    return x


def signed_axes(x: np.ndarray) -> np.ndarray:
    """Closeness to each signed axis; the axes' negatives follow."""
    return np.concatenate([x, -x], axis=1)


def nearest(embeddings: DataFrame, is_query, k: int = 20, tables: int = TABLES,
            probed: float = PROBED) -> DataFrame:
    """``query_id, rank, vec_id, score`` of each query's ``k`` nearest found.

    ``is_query`` is a condition on ``vec_id``.  Zero vectors take no part.
    """
    vectors = usable(embeddings).where(F.exists("embedding", lambda x: x != 0))
    longest = vectors.agg(F.max(F.size("embedding"))).first()[0] or 1
    width = 1 << (longest - 1).bit_length()
    probes = max(1, round(2 * width * probed))

    def hashed(batches):
        for batch in batches:
            x = as_matrix(batch["embedding"])
            axis = [signed_axes(rotated(x, t, width)).argmax(axis=1) for t in range(tables)]
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], as_bytes(x), pa.array(list(np.stack(axis, 1).astype(np.int32)))],
                ["vec_id", "vector", "axes"])

    index = materialize(vectors.mapInArrow(hashed, "vec_id long, vector binary, axes array<int>"), "hashed")
    queries = index.where(is_query)
    stored = index.select(F.posexplode("axes").alias("table", "axis"), F.col("vec_id").alias("id"), "vector")
    # One row for each table and axis: bounded by the width of the vectors.
    sizes = stored.groupBy("table", "axis").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    stored = (stored.join(F.broadcast(sizes), ["table", "axis"])
              .groupBy("table", "axis", F.pmod(F.xxhash64("id"), "parts").cast("int").alias("part"))
              .agg(F.collect_list(F.struct("id", "vector")).alias("vectors")))
    stored = materialize(stored, "buckets")

    def search(probing: DataFrame, n_queries: int) -> DataFrame:
        """Compare ``probing(query_id, vector, table, axis)`` with those buckets."""
        asked = (probing.join(F.broadcast(sizes), ["table", "axis"])
                 .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
                 .groupBy("table", "axis", "part",
                          F.pmod(F.xxhash64("query_id"), F.lit(-(-n_queries // BLOCK) or 1)))
                 .agg(F.collect_list(F.struct(F.col("query_id").alias("id"), "vector")).alias("queries")))
        return search_blocks(asked.join(stored, ["table", "axis", "part"]).select("queries", "vectors"),
                             products, k, "double")

    def products(queries: dict, vectors: dict):
        a = from_bytes(queries["vector"], width)
        b = from_bytes(vectors["vector"], width)
        query, vec = queries["id"].to_numpy(), vectors["id"].to_numpy()
        scores = a @ b.T
        scores[query[:, None] == vec] = -np.inf
        bound = (np.partition(scores, -k, axis=1)[:, -k:].min(axis=1) if scores.shape[1] > k
                 else np.full(len(a), -np.finfo(float).max))
        # A matrix product may round equal vectors differently; sum the few left alike.
        slack = 1e-9 * np.maximum(1, np.abs(bound))
        row, column = np.nonzero((scores >= (bound - np.minimum(slack, 1e300))[:, None]) & (scores > -np.inf))
        found = query[row], vec[column], (a[row] * b[column]).sum(axis=1)
        keep = best(*found, k)
        return tuple(c[keep] for c in found)

    def probe(batches):
        for batch in batches:
            x = from_bytes(batch["vector"], width)
            near = [np.argpartition(-signed_axes(rotated(x, t, width)), probes - 1, axis=1)[:, :probes]
                    for t in range(tables)]
            count = len(x) * probes
            for t, axes in enumerate(near):
                of = pa.array(np.repeat(np.arange(len(x)), probes))
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"].take(of), batch["vector"].take(of),
                     pa.array(np.full(count, t, np.int32)), pa.array(axes.reshape(-1).astype(np.int32))],
                    ["query_id", "vector", "table", "axis"])

    n_queries = queries.count()
    found = materialize(search(queries.mapInArrow(
        probe, "query_id long, vector binary, table int, axis int"), n_queries), "found").distinct()
    enough = found.groupBy("query_id").count().where(F.col("count") >= k)
    short = materialize(queries.withColumnRenamed("vec_id", "query_id")
                        .join(enough, "query_id", "left_anti").select("query_id", "vector"), "short-queries")
    everywhere = short.withColumns({"table": F.lit(0), "axis": F.explode(
        F.sequence(F.lit(0), F.lit(2 * width - 1)))})
    found = found.unionByName(search(everywhere, max(1, short.count()))).distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
