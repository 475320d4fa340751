"""Blocks of vectors for searches that compare many pairs at once.

Spark deals vectors into blocks of bounded size and joins blocks; numpy then scores
all pairs of two blocks in one matrix product inside a task.  Shorter vectors count
as filled up with zeros.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most rows that a task gathers before it keeps only the best of each query.
GATHERED = 2_000_000
FOUND = "query_id long, vec_id long, score {}"


def usable(embeddings: DataFrame) -> DataFrame:
    """``vec_id, embedding`` of vectors whose components are all finite.

    Rows without vec_id are left out; repeated rows of a vec_id count once.
    """
    value = F.col("embedding").cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (embeddings.select(F.col("vec_id").cast("long"), value.alias("embedding"))
            .where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)))
            .dropDuplicates(["vec_id"]))


def as_matrix(lists: pa.Array) -> np.ndarray:
    """A list column as rows of 64-bit floats, filled up with zeros."""
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), lengths.max(initial=0)))
    out[np.arange(out.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def as_bytes(matrix: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in np.ascontiguousarray(matrix)], pa.binary())


def from_bytes(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """The rows that ``as_bytes`` wrote, all ``width`` long if that is given."""
    rows = [np.frombuffer(v, np.float64) for v in vectors.to_pylist()]
    width = max(map(len, rows), default=0) if width is None else width
    out = np.zeros((len(rows), width))
    for i, row in enumerate(rows):
        out[i, : len(row)] = row[:width]
    return out


def dealt(key: str, rows: int, most: int) -> Column:
    """A block number for each row so that blocks hold about ``most`` rows."""
    return F.pmod(F.xxhash64(key), F.lit(max(1, -(-rows // most)))).cast("int")


def best(query: np.ndarray, vec: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of each query's ``k`` highest scores, equal ones by smaller vec_id."""
    order = np.lexsort((vec, -score, query))
    sorted_query = query[order]
    start = np.searchsorted(sorted_query, sorted_query)
    return order[np.arange(len(order)) - start < k]


def search_blocks(pairs: DataFrame, score: Callable[[dict, dict], tuple], k: int, kind: str) -> DataFrame:
    """Score joined blocks and keep each task's ``k`` best of each query.

    ``pairs(queries, vectors)`` holds two lists of structs a row.  ``score`` gets
    both as dicts of columns and returns arrays (query_id, vec_id, score).
    """
    def run(batches) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def kept():
            # Copies found through several blocks count once.
            columns = [np.concatenate(c) for c in zip(*held)]
            first = np.unique(np.stack(columns[:2]), axis=1, return_index=True)[1]
            columns = [c[first] for c in columns]
            keep = best(*columns, k)
            return tuple(c[keep] for c in columns)

        for queries, vectors in struct_pairs(batches):
            held.append(score(queries, vectors))
            size += len(held[-1][0])
            if size > GATHERED:
                held = [kept()]
                size = len(held[0][0])
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in kept()], ["query_id", "vec_id", "score"])

    return pairs.mapInArrow(run, FOUND.format(kind))


def struct_pairs(batches) -> Iterator[tuple[dict, dict]]:
    """The lists ``queries`` and ``vectors`` of every row, as dicts of columns."""
    for batch in batches:
        for i in range(batch.num_rows):
            rows = [batch[c][i].values for c in ("queries", "vectors")]
            yield tuple({f.name: r.field(f.name) for f in r.type} for r in rows)
