"""Text quality by a sparse ensemble of rules.

Each text is described by a few statistics.  Shallow trees are grown on labelled
texts, every path from a root becomes a rule (a conjunction of comparisons), and a
lasso logistic regression gives most rules no weight.  The rest is compiled into one
Spark column expression, so scoring runs as part of any plan.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most labelled texts that a classifier is fitted on.
TRAINING_ROWS = 20_000
TREES, DEPTH, LASSO = 20, 3, 0.002
STEPS = 500

Rule = tuple[tuple[int, str, float], ...]


def statistics(text: str = "text") -> dict[str, Column]:
    """Numbers that describe a whole text; a null text counts as empty."""
    value = F.coalesce(F.col(text), F.lit(""))
    size = F.length(value) + 1
    words = F.split(F.trim(value), r"\s+")
    lines = F.split(value, "\n")

    def share(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / size

    return {
        "capitals": share(r"\p{Lu}"),
        "digits": share(r"\p{N}"),
        "marks": share(r"[^\p{L}\p{N}\s]"),
        "mark_runs": share(r"[^\p{L}\p{N}\s]{2,}"),
        "lone_marks": share(r"(?<!\S)[^\p{L}\p{N}\s]+(?!\S)"),
        "word_length": size / F.size(words),
        "new_words": F.log1p(F.size(F.array_distinct(words))) / F.log1p(F.size(words)),
        "new_lines": F.size(F.array_distinct(lines)) / F.size(lines),
        "line_length": F.log(size / F.size(lines)),
        "length": F.log(size),
    }


def paths(trees: str) -> list[Rule]:
    """All rules in the printed form of a tree ensemble."""
    rules, path = {}, []
    step = re.compile(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)")
    for line in trees.splitlines():
        if found := step.match(line):
            depth, feature, sign, bound = len(found[1]), int(found[2]), found[3], float(found[4])
            path = [p for p in path if p[0] < depth] + [(depth, (feature, sign, bound))]
            rules[tuple(p[1] for p in path)] = None
        elif "Tree" in line:
            path = []
    return list(rules)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` as one expression that works out ``value`` once, wherever the planner moves it."""
    return F.transform(F.array(value), use)[0]


def holds(rule: Rule, described: Column, names: list[str]) -> Column:
    """1.0 where all comparisons of a rule hold for the struct ``described``, else 0.0."""
    out = F.lit(True)
    for feature, sign, bound in rule:
        value = described[names[feature]]
        out = out & ((value <= bound) if sign == "<=" else (value > bound))
    return out.cast("double")


def lasso(x: np.ndarray, y: np.ndarray, penalty: float) -> tuple[float, np.ndarray]:
    """Intercept and weights of a logistic regression whose weights cost ``penalty`` each.

    Accelerated proximal gradient steps over a bounded sample; the intercept is free.
    """
    x = np.hstack([np.ones((len(x), 1)), x])
    pace = 4 / np.linalg.eigvalsh(x.T @ x / len(x))[-1]
    weights = ahead = np.zeros(x.shape[1])
    momentum = 1.0
    for _ in range(STEPS):
        error = 1 / (1 + np.exp(-np.clip(x @ ahead, -500, 500))) - y
        new = ahead - pace * (x.T @ error) / len(x)
        new[1:] = np.sign(new[1:]) * np.maximum(np.abs(new[1:]) - pace * penalty, 0)
        faster = (1 + (1 + 4 * momentum ** 2) ** 0.5) / 2
        ahead = new + (momentum - 1) / faster * (new - weights)
        weights, momentum = new, faster
    return float(weights[0]), weights[1:]


def fit(labelled: DataFrame, label: str = "quality", rows: int = TRAINING_ROWS):
    """Learn from ``labelled(text, label)``; returns a function that adds ``score``.

    The rows are those given: choose a bounded sample with ``training_sample``.
    With labels of one kind only, or none, every text gets that label, or 0.5.
    """
    spark = labelled.sparkSession
    names = list(statistics())
    known = labelled.select(F.col(label).cast("double").alias("label"), *(
        c.alias(n) for n, c in statistics().items())).where("label in (0, 1)").limit(rows).toPandas()
    kinds = known["label"].unique()
    if len(kinds) < 2:
        constant = float(kinds[0]) if len(kinds) else 0.5
        return lambda documents, column="score": documents.withColumn(column, F.lit(constant))

    train = spark.createDataFrame(known).select(
        "label", *names, array_to_vector(F.array(*names)).alias("statistics"))
    forest = RandomForestClassifier(featuresCol="statistics", numTrees=TREES, maxDepth=DEPTH,
                                    featureSubsetStrategy="0.5", minInstancesPerNode=5, seed=1).fit(train)
    rules = paths(forest.toDebugString)
    if not rules:  # no statistic tells the labels apart
        constant = float(known["label"].mean())
        return lambda documents, column="score": documents.withColumn(column, F.lit(constant))
    values = known[names].to_numpy()
    applied = np.stack([np.all([values[:, f] <= bound if sign == "<=" else values[:, f] > bound
                                for f, sign, bound in rule], axis=0) for rule in rules], axis=1)
    intercept, weights = lasso(applied.astype(float), known["label"].to_numpy(float), LASSO)
    kept = [(float(weight), rule) for rule, weight in zip(rules, weights) if weight]

    def probability(described: Column) -> Column:
        total = sum((weight * holds(rule, described, names) for weight, rule in kept), F.lit(intercept))
        return 1 / (1 + F.exp(-total))

    def score(documents: DataFrame, column: str = "score") -> DataFrame:
        """``documents`` with the probability of label 1 in ``column``."""
        described = F.struct(*(c.alias(n) for n, c in statistics().items()))
        return documents.withColumn(column, once(described, probability))

    return score


def training_sample(documents: DataFrame, labels: DataFrame, usable: Column,
                    rows: int = TRAINING_ROWS) -> DataFrame:
    """Texts of at most ``rows`` labelled documents, chosen by a hash of doc_id."""
    chosen = (labels.where(usable & F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
              .select("doc_id", "quality").orderBy(F.xxhash64("doc_id")).limit(rows))
    return documents.select("doc_id", "text").join(chosen, "doc_id")
