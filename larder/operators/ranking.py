"""Per-group ranking over weighted values without numbering every row.

Ranking a customer's liked tags alphabetically is done on *distinct* values
with their multiplicities: rank ``k`` belongs to the value whose cumulative
count first reaches ``k``.  A customer with a million identical survey rows
therefore costs one row, and the window only ever sees a group's distinct
values (bounded by the tag vocabulary), never its raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def weighted_ranks(counts: DataFrame, key: str, value: str, weight: str, k: int) -> DataFrame:
    """Expand ``(key, value, weight)`` into ``(key, rank, value)`` for ranks 1..k.

    Values are ordered ascending (code-point order for strings); a value of
    weight ``w`` fills ``w`` consecutive ranks.
    """
    w = Window.partitionBy(key).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.withColumn("cum", F.sum(weight).over(w)).withColumn("prev", F.col("cum") - F.col(weight))
    head = cum.where(F.col("prev") < k)
    return head.select(
        key, F.explode(F.sequence(F.col("prev") + 1, F.least(F.col("cum"), F.lit(k)))).alias("rank"),
        value).withColumn("rank", F.col("rank").cast("int"))


def pivot_ranks(ranked: DataFrame, key: str, value: str, k: int, prefix: str) -> DataFrame:
    """One row per key with columns ``<prefix>1..k`` holding the ranked values."""
    return ranked.groupBy(key).agg(*[
        F.max(F.when(F.col("rank") == i, F.col(value))).alias(f"{prefix}{i}") for i in range(1, k + 1)
    ])
