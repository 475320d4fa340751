"""Runnable jobs: each applies one operator to a whole table of a data folder."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import (byte_bpe, licenses, lines, manifest, neighbours, packing, quality, shingle_join, token_files,
                        top_k, urls, variants, warc)
from larder.llm.storage import materialize
from larder.llm.tokens import default_tokenizer, encode_documents, text_slices

WINDOW = 4096
WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def archive_pages(spark: SparkSession, source: str) -> DataFrame:
    """Archive all pages as WARC files and list what the archives hold."""
    records = warc.read_archives(warc.write_archives(table(spark, source, "pages")), payloads=False)

    def page(c: str):
        return F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")

    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest",
                          "record_type", page("refers_to_id").alias("refers_to"), "target_uri")


def token_id_files(spark: SparkSession, source: str) -> DataFrame:
    """Write all documents as token-id files and describe what the files hold."""
    files = token_files.write_token_files(
        table(spark, source, "documents"), default_tokenizer(WORD_VOCABULARY), end_id=1)
    return token_files.read_token_files(files).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, source: str) -> DataFrame:
    """Pack all documents into windows of 4096 tokens."""
    return pack_documents(table(spark, source, "documents"), default_tokenizer(WORD_VOCABULARY), end_id=2)


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int, capacity: int = WINDOW) -> DataFrame:
    """Tokenize ``documents(doc_id, text)``, pack them and checksum every piece.

    Null and empty texts have only the end id.  Returns ``doc_id, start, length,
    ids_crc32, doc_tokens, sequence_id, offset``.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))
    fields = "doc_id long, text_key long, doc_tokens long, piece_start long, length int, whole_crc32 long"

    def cut(batches):
        for part, encoded in encode_documents(batches, tokenizer, end_id):
            rows = [(i, len(ids), a, min(capacity, len(ids) - a), zlib.crc32(ids[a:a + capacity]))
                    for i, ids in enumerate(encoded) for a in range(0, len(ids), capacity)]
            of, *columns = (np.array(c, np.int64) for c in zip(*rows))
            columns[2] = columns[2].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"].take(pa.array(of)), part["text_key"].take(pa.array(of)), *map(pa.array, columns)],
                ["doc_id", "text_key", "doc_tokens", "piece_start", "length", "whole_crc32"])

    pieces = materialize(documents.mapInArrow(cut, fields), "pieces")
    packed = materialize(packing.pack(pieces, capacity).withColumn(
        "start", F.col("piece_start") + F.col("cut")), "packed")
    result = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    whole = packed.where("length = whole_length").withColumnRenamed("whole_crc32", "ids_crc32")

    # The few pieces that were cut to fill a window are encoded again.  Written by
    # themselves, they are as small to Spark's planner as they are.
    again = materialize(packed.where("length < whole_length").select(
        F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "start", "length", "doc_tokens",
        "sequence_id", "offset"), "cut-pieces")
    texts = (documents.join(again, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")))
             .dropDuplicates(["sequence_id", "offset"]))

    def checksum(batches):
        for part, encoded in encode_documents(batches, tokenizer, end_id):
            crc = [zlib.crc32(ids[a:a + n]) for ids, a, n in
                   zip(encoded, part["start"].to_pylist(), part["length"].to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(crc, pa.int64()) if c == "ids_crc32" else part[c] for c in result], result)

    return whole.select(result).unionByName(texts.mapInArrow(
        checksum, "doc_id long, start long, length int, ids_crc32 long, doc_tokens long, "
                  "sequence_id long, offset int")).withColumns(
        {"length": F.col("length").cast("long"), "offset": F.col("offset").cast("long")})


def highest_scores(spark: SparkSession, source: str) -> DataFrame:
    """The 5 highest integer products of every fiftieth vector with all others."""
    return top_k.highest_products(table(spark, source, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth vector."""
    return neighbours.nearest(table(spark, source, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def byte_token_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Encode all documents with byte-level BPE, decode the ids and digest both.

    Every row gives one; null and empty texts have no ids.
    """
    path = default_tokenizer(BYTE_VOCABULARY)

    def run(batches):
        look_up = byte_bpe.vocabulary(path).described.__getitem__
        for batch in batches:
            for part in text_slices(batch, "text"):
                rows = []
                for text in part["text"].to_pylist():
                    counts, ids, decoded = zip(*map(look_up, byte_bpe.words_of(text))) if text else ((), (), ())
                    rows.append((sum(counts), hashlib.sha256(b",".join(ids)).hexdigest(),
                                 hashlib.sha256(b"".join(decoded)).hexdigest()))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], *(pa.array(c) for c in zip(*rows))],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return table(spark, source, "documents").select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def similar_documents(spark: SparkSession, source: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return shingle_join.near_copies(table(spark, source, "documents"), words=3, percent=90)


def held_out() -> Column:
    """The fifth of all documents that no classifier learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Score the quality of all documents, learning from four fifths of the labels."""
    documents = table(spark, source, "documents")
    score = quality.fit(quality.training_sample(documents, table(spark, source, "labels"), ~held_out()))
    return score(documents.select("doc_id", "text")).select(
        "doc_id", held_out().alias("held_out"), "score",
        F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))


#: Sites whose pages are wanted or not, whatever the models say.
URL_RULES = [urls.UrlRule("block", "net", "/"), urls.UrlRule("allow", "example.net", "/en/"),
             urls.UrlRule("block", "example.com", "/de/"), urls.UrlRule("allow", "org", "/fr/")]


def judged_pages(spark: SparkSession, source: str) -> DataFrame:
    """Allow or block every page by its url."""
    return urls.judge_urls(table(spark, source, "pages"), URL_RULES)


def documents_without_boilerplate(spark: SparkSession, source: str) -> DataFrame:
    """All documents without the lines that their source repeats on many pages."""
    return lines.without_boilerplate(table(spark, source, "documents").select("doc_id", "source", "text"))


def spelling_variants(spark: SparkSession, source: str) -> DataFrame:
    """Forms of all words of five letters and more that the documents have three times.

    One of 97 words of a document loses a letter first, so that there are typing errors to find.
    """
    counts = variants.word_counts(table(spark, source, "documents"), damage=97)
    return variants.group_variants(counts.where((F.length("word") >= 5) & (F.col("n") >= 3)))


#: Phrases that name a license, by label.
LICENSE_PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}


def licensed_documents(spark: SparkSession, source: str) -> DataFrame:
    """License wording in all documents; the score is its share of a document's words."""
    found = licenses.find_licenses(table(spark, source, "documents"), LICENSE_PHRASES)

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(places["label"])), ",")

    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"), F.array_max("phrases.start").alias("last_word"),
        labels(F.col("phrases")).alias("base_labels"),
        labels(F.concat("phrases", "licenses")).alias("labels"),
        (F.col("covered") / F.greatest("n_words", F.lit(1))).alias("score"))


def proven_documents(spark: SparkSession, source: str) -> DataFrame:
    """Prove every document against the Merkle root of all, one in seven with a changed length."""
    documents = table(spark, source, "documents")
    changed = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, F.lit(False))

    def leaf(n_chars: Column) -> Column:
        return manifest.digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    records = documents.select(F.col("lang").alias("group"), F.col("doc_id").alias("key"),
                               leaf(F.col("n_chars")).alias("leaf"),
                               F.when(changed, leaf(F.col("n_chars") + 1)).alias("now"))
    return manifest.verify(records.withColumn("now", F.coalesce("now", "leaf"))).withColumnRenamed("key", "doc_id")
