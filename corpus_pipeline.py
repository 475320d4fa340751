"""Turn raw documents into packed training windows.

Low-quality documents go first, then boilerplate lines, then near copies; what is
left is packed.  Every stage takes ``(spark, docs, source)``, where ``source`` is the
folder of the raw tables, and works on all rows that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import lines, quality, shingle_join
from larder.llm.queries import WORD_VOCABULARY, held_out, pack_documents, table
from larder.llm.storage import materialize
from larder.llm.tokens import default_tokenizer

#: Lowest probability of good quality that keeps a document.
LEAST_QUALITY = 0.3


def keep_good_documents(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    score = quality.fit(quality.training_sample(docs, table(spark, source, "labels"), ~held_out()))
    return score(docs, "_quality").where(F.col("_quality") >= LEAST_QUALITY).drop("_quality")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents without their source's boilerplate lines.

    Documents that had nothing else go.
    """
    cut = lines.without_boilerplate(docs)
    cut = cut.where((F.col("dropped_lines") == 0) | F.col("text").rlike(r"\S"))
    changed = {"n_chars": F.length("text").cast("long")} if "n_chars" in docs.columns else {}
    return cut.withColumns(changed).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near copies.

    Repeated rows of a doc_id count as copies; rows without doc_id stay.
    """
    groups = shingle_join.near_copies(docs)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_id")).distinct()
    return (docs.join(kept, docs["doc_id"] == kept["_id"]).drop("_id").dropDuplicates(["doc_id"])
            .unionByName(docs.where("doc_id is null")))


def pack_windows(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """All documents as pieces of windows of 4096 tokens."""
    return pack_documents(docs, default_tokenizer(WORD_VOCABULARY), end_id=2)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_boilerplate),
    ("n-gram Jaccard join", drop_near_copies),
    ("packing", pack_windows),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again."""
    docs = table(spark, source, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, source), name.replace(" ", "-"))
    return docs
