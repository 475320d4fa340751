"""Exact co-occurrence counts of a small vocabulary over many sets.

Given rows that each hold a set of items from a bounded vocabulary (recipe
tags, liked tags), count for every item, pair and triple of items how many
rows contain all of them.  Each partition turns its rows into a 0/1 matrix
``X`` (rows x items) and accumulates ``X^T X`` and, per item ``a``,
``X_a^T X_a`` over the rows holding ``a``; only the non-zero partial counts
leave the task and are summed by a normal aggregation.  No per-row pair or
triple list is ever materialised, so a row with many items, or an item held by
most rows, costs matrix arithmetic rather than shuffled rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

COUNT_SCHEMA = T.StructType([
    T.StructField("a", T.StringType()), T.StructField("b", T.StringType()),
    T.StructField("c", T.StringType()), T.StructField("n", T.LongType())])


def _counter(max_order: int, chunk: int = 50_000):
    def count(batches):
        acc1, acc2, acc3 = {}, {}, {}
        for pdf in batches:
            for s in range(0, len(pdf), chunk):
                sets = pdf["items"].iloc[s:s + chunk]
                vocab = np.unique(np.concatenate([np.asarray(x, dtype=object) for x in sets] or [np.array([], dtype=object)]))
                if len(vocab) == 0:
                    continue
                index = {v: i for i, v in enumerate(vocab)}
                x = np.zeros((len(sets), len(vocab)), dtype=np.float32)
                for r, items in enumerate(sets):
                    x[r, [index[v] for v in items]] = 1.0
                ones = x.sum(axis=0)
                for i in np.nonzero(ones)[0]:
                    acc1[vocab[i]] = acc1.get(vocab[i], 0) + int(ones[i])
                if max_order >= 2:
                    pair = x.T @ x
                    ia, ib = np.nonzero(np.triu(pair, 1))
                    for i, j in zip(ia, ib):
                        key = (vocab[i], vocab[j])
                        acc2[key] = acc2.get(key, 0) + int(round(pair[i, j]))
                if max_order >= 3:
                    for i in range(len(vocab)):
                        y = x[x[:, i] > 0]
                        if len(y) == 0:
                            continue
                        m = np.triu(y.T @ y, 1)
                        m[: i + 1, :] = 0
                        jb, jc = np.nonzero(m)
                        for j, k in zip(jb, jc):
                            key = (vocab[i], vocab[j], vocab[k])
                            acc3[key] = acc3.get(key, 0) + int(round(m[j, k]))
        rows = [(a, None, None, n) for a, n in acc1.items()]
        rows += [(a, b, None, n) for (a, b), n in acc2.items()]
        rows += [(a, b, c, n) for (a, b, c), n in acc3.items()]
        if rows:
            yield pd.DataFrame(rows, columns=["a", "b", "c", "n"])
    return count


def itemset_counts(sets: DataFrame, items: str = "items", max_order: int = 3) -> DataFrame:
    """``a, b, c, n``: rows of ``sets`` containing every listed item.

    ``items`` holds distinct strings per row; keys are in ascending order
    (``a < b < c``), with ``b``/``c`` null for singles and pairs.
    """
    sorted_sets = sets.select(F.array_sort(F.array_distinct(F.col(items))).alias("items"))
    partial = sorted_sets.mapInPandas(_counter(max_order), COUNT_SCHEMA)
    return partial.groupBy("a", "b", "c").agg(F.sum("n").alias("n"))
