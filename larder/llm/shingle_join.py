"""Near copies: documents whose word-shingle sets have a high Jaccard similarity.

No link is lost, and no group of copies is expanded into all its pairs:

1. Documents with equal sets are one class; only one of them is compared further.
2. Two sets can only be similar enough if they share one of their first shingles in
   a common order (prefix filter).  The order is that of the shingles' hashes, but
   shingles that several documents have come last, so common passages seldom bring
   documents together.  Documents are counted for the low hashes only, where the first
   shingles lie.  Counts affect the speed, never the result.
3. In each group that shares a shingle, all sets are compared with the smallest id.
   This joins most copies.  The rest meets in tiles of one shingle and one size band
   (similar sets have similar sizes), but only across groups not yet joined.  All
   shingles of a shared passage bring the same sets together; one of them is enough.
4. Each set has a bitmap of the parities of its hashed shingles.  Every differing bit
   needs a differing shingle, so bit counts bound the overlap from above.  Large sets
   have a second, wider bitmap.  Only pairs within these bounds have their sorted sets
   intersected.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.storage import materialize
from larder.llm.tokens import text_slices
from larder.operators.graph import connected_components

#: How many documents must have a shingle for it to count as frequent, and most frequent
#: shingles that tasks are told of (8 bytes each); of more, the most frequent ones.
FREQUENT = 8
MOST_FREQUENT = 1 << 23
#: Bits of a set's bitmap, and of a second one for sets too large for the first:
#: from about 1000 shingles on, 512 bits no longer tell unlike sets apart.
BITS, WIDE_BITS = 512, 8192
LARGE = 1000
LAST = np.uint64(1 << 63)


def _mixed(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


def shingle_sets(texts: pa.Array, words: int, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted shingle sets of all texts in one array, and where each one starts.

    Words are runs of characters other than ASCII white space, A-Z lower-cased.  A
    text with fewer than ``words`` words has its whole sequence as one shingle.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
    flat = lists.flatten()
    real = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
    bounds = np.append(0, np.cumsum(real))[lists.offsets.to_numpy() - lists.offsets[0].as_py()]
    coded = flat.filter(pa.array(real)).dictionary_encode()
    # Lower-cased here and not before: Arrow misreads slices of arrays in ascii_lower.
    values = pd.util.hash_array(pc.ascii_lower(coded.dictionary).to_numpy(zero_copy_only=False), categorize=False)
    own = values[coded.indices.to_numpy()] if len(coded) else np.empty(0, np.uint64)

    size = np.diff(bounds)
    count = np.where(size < words, np.minimum(size, 1), size - words + 1)
    starts = np.append(0, np.cumsum(count))
    first = np.repeat(bounds[:-1] - starts[:-1], count) + np.arange(starts[-1])
    length = np.repeat(np.minimum(size, words), count)
    hashed = length.astype(np.uint64)
    for i in range(words):
        rest = length > i
        if rest.all():
            hashed = _mixed(hashed + own[first + i]) if len(first) else hashed
        else:
            hashed[rest] = _mixed(hashed[rest] + own[first[rest] + i])
    hashed >>= np.uint64(1)
    if len(frequent):
        at = np.searchsorted(frequent, hashed)
        hashed[frequent[np.minimum(at, len(frequent) - 1)] == hashed] |= LAST
    for a, b in zip(starts[:-1], starts[1:]):
        hashed[a:b].sort()
    new = np.ones(len(hashed), bool)
    new[1:] = hashed[1:] != hashed[:-1]
    new[starts[:-1][count > 0]] = True
    return hashed[new], np.append(0, np.cumsum(new))[starts]


def parity_bitmap(sets: np.ndarray, bits: int) -> np.ndarray:
    """The parities of how many shingles of a set fall on each of ``bits`` bits."""
    odd = np.bincount((sets & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def frequent_shingles(documents: DataFrame, words: int, percent: int) -> np.ndarray:
    """Frequent shingles among those with low hashes.

    Twice as many are counted as the prefix filter needs of a set.
    """
    lowest = np.uint64(min(2 * (100 - percent), 100) * (int(LAST) // 100))

    def count(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                sets, _ = shingle_sets(part["text"], words, np.empty(0))
                value, n = np.unique(sets[sets < lowest], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(value.astype(np.int64)), pa.array(n)], ["shingle", "n"])

    found = materialize(documents.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle")
                        .agg(F.sum("n").alias("n")).where(F.col("n") >= FREQUENT), "frequent-shingles")
    # How many shingles there are of each frequency up to 1000, from the highest on.
    spread = (found.groupBy(F.least("n", F.lit(1000)).alias("n")).agg(F.count("*").alias("shingles"))
              .orderBy(F.desc("n")).toPandas())
    fits = spread["n"][spread["shingles"].cumsum() <= MOST_FREQUENT]
    rows = found.where(F.col("n") >= int(fits.min())).select("shingle").toPandas() if len(fits) else None
    return np.empty(0, np.uint64) if rows is None else np.sort(rows["shingle"].to_numpy(np.uint64))


def _list(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(values))


def near_copies(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row of ``documents(doc_id, text)``.

    Two documents are linked if 100 * intersection >= percent * union of their sets
    of ``words``-word shingles.  ``component_id`` is the smallest doc_id that links
    lead to.  Documents without words stand alone; a null doc_id has no component.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    frequent = documents.sparkSession.sparkContext.broadcast(
        frequent_shingles(documents, words, percent))

    def describe(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                sets, starts = shingle_sets(part["text"], words, frequent.value)
                size = np.diff(starts)
                keys = np.where(size > 0, size - -(-percent * size // 100) + 1, 0)
                ends = np.cumsum(keys)
                first = np.repeat(starts[:-1] - (ends - keys), keys) + np.arange(ends[-1])
                one = [sets[a:b] for a, b in zip(starts[:-1], starts[1:])]
                names = [hashlib.blake2b(x, digest_size=16).digest() if len(x) else None for x in one]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(size), pa.array(names, pa.binary()),
                     pa.array([parity_bitmap(x, BITS) for x in one], pa.list_(pa.int64())),
                     pa.array([parity_bitmap(x, WIDE_BITS) if len(x) > LARGE else None for x in one],
                              pa.list_(pa.int64())),
                     _list(sets[first].view(np.int64), ends)],
                    ["doc_id", "n_shingles", "set", "bits", "wide", "keys"])

    described = materialize(documents.mapInArrow(
        describe, "doc_id long, n_shingles long, set binary, bits array<long>, "
                  "wide array<long>, keys array<long>"), "shingles")
    classes = materialize(
        described.where("set is not null and doc_id is not null")
        .groupBy("set").agg(F.min(F.struct("doc_id", "n_shingles", "bits", "wide", "keys")).alias("one"))
        .select("set", F.col("one.doc_id").alias("id"), F.col("one.n_shingles").alias("n"),
                "one.bits", "one.wide", "one.keys"), "shingle-classes")
    sizes = classes.select("id", "n", "bits")
    large = classes.where("wide is not null").select("id", "n", "wide")
    keys = classes.select("id", F.explode("keys").alias("key"))

    def within(differing: Column, n: Column) -> Column:
        """Whether sets of ``n`` shingles together may differ in so many."""
        return (100 + percent) * differing <= (100 - percent) * n

    def may_link(a: str, b: str) -> Column:
        differing = sum((F.bit_count(F.col(f"{a}.bits")[i].bitwiseXOR(F.col(f"{b}.bits")[i]))
                         for i in range(BITS // 64)), F.lit(0))
        return ((100 * F.least(f"{a}.n", f"{b}.n") >= percent * F.greatest(f"{a}.n", f"{b}.n"))
                & within(differing, F.col(f"{a}.n") + F.col(f"{b}.n")))

    def wide_may_link(a: str, b: str) -> Column:
        """The same by the wide bitmaps, which only large sets have."""
        differing = F.aggregate(F.zip_with(f"{a}.wide", f"{b}.wide", lambda p, q: F.bit_count(p.bitwiseXOR(q))),
                                F.lit(0), lambda total, bits: total + bits)
        return F.coalesce(within(differing, F.col(f"{a}.n") + F.col(f"{b}.n")), F.lit(True))

    def closer(pairs: DataFrame) -> DataFrame:
        """The pairs that the wide bitmaps of large sets don't rule out."""
        x, y = (large.select(F.col("id").alias(c), F.struct("n", "wide").alias(w)) for c, w in zip("ab", "xy"))
        return pairs.join(x, "a", "left").join(y, "b", "left").where(wide_may_link("x", "y")).select("a", "b")

    def sets_of(ids: DataFrame) -> DataFrame:
        def cut(batches):
            for batch in batches:
                for part in text_slices(batch, "text"):
                    sets, starts = shingle_sets(part["text"], words, frequent.value)
                    yield pa.RecordBatch.from_arrays(
                        [part["doc_id"], pa.array([sets[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:])],
                                                  pa.binary())], ["id", "set"])

        return (documents.join(ids.withColumnRenamed("id", "doc_id"), "doc_id", "left_semi")
                .mapInArrow(cut, "id long, set binary"))

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs ``a, b`` whose sets are similar enough."""
        pairs = materialize(pairs, "close-pairs")
        ids = materialize(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "compared")
        sets = materialize(sets_of(ids), "shingle-sets")

        def intersect(batches):
            for batch in batches:
                keep = []
                for x, y in zip(batch["x"].to_pylist(), batch["y"].to_pylist()):
                    x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                    both = np.sort(np.concatenate([x, y]), kind="stable")
                    common = int((both[1:] == both[:-1]).sum())
                    keep.append(100 * common >= percent * (len(both) - common))
                yield batch.filter(pa.array(keep, pa.bool_())).select(["a", "b"])

        x = sets.select(F.col("id").alias("a"), F.col("set").alias("x"))
        y = sets.select(F.col("id").alias("b"), F.col("set").alias("y"))
        # Repeated rows of a document give a link more than once.
        return materialize(pairs.join(x, "a").join(y, "b").mapInArrow(intersect, "a long, b long").distinct(),
                           "links")

    # Compare every set with the smallest id of each group that shares a shingle.
    leaders = (keys.groupBy("key").agg(F.min("id").alias("leader"), F.max("id").alias("last"))
               .where("leader < last").drop("last"))
    members = materialize(keys.join(leaders, "key").where("id > leader"), "shared-shingles")
    stars = (members.select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct()
             .join(sizes.alias("x"), F.col("a") == F.col("x.id"))
             .join(sizes.alias("y"), F.col("b") == F.col("y.id"))
             .where(may_link("x", "y")).select("a", "b"))
    links = linked(closer(materialize(stars, "shingle-pairs")))

    def components(links: DataFrame) -> DataFrame:
        nodes = links.select(F.explode(F.array("a", "b")).alias("node"))
        return connected_components(nodes, links.select(F.col("a").alias("src"), F.col("b").alias("dst")))

    # What is still apart meets in tiles of one shingle and one size band.
    joined = materialize(components(links), "joined")
    apart = (members.join(joined, F.col("id") == F.col("node"), "left")
             .select("key", "id", F.coalesce("component", "id").alias("component")))
    # Shingles with the same sets, known by their number and two hashes, need one tile.
    open_keys = (apart.groupBy("key").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("sets"),
        F.bit_xor(F.xxhash64("id")).alias("hash"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("hash2"))
        .where("low < high").groupBy("sets", "hash", "hash2").agg(F.min("key").alias("key")).select("key"))
    # Slightly wider than the ratio, so that rounding can't part a pair by two bands.
    band = F.floor(F.log("n") / (math.log(100 / min(percent, 99)) * 1.0001)).cast("int")
    tiles = materialize(apart.join(open_keys, "key").join(sizes, "id")
                        .withColumn("band", band), "tiles")
    # The larger set of a similar pair lies in the same band or the next one.
    larger = tiles.withColumn("band", F.explode(F.array(F.col("band") - 1, F.col("band"))))
    rest = (tiles.alias("x").join(larger.alias("y"), ["key", "band"])
            .where((F.col("x.component") != F.col("y.component"))
                   & (F.struct("x.n", "x.id") < F.struct("y.n", "y.id")) & may_link("x", "y"))
            .select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct())
    all_links = links.unionByName(linked(closer(materialize(rest, "tile-pairs"))))
    joined = components(all_links)
    classes = (classes.select("set", "id").join(joined, F.col("id") == F.col("node"), "left")
               .select("set", F.coalesce("component", "id").alias("component_id")))
    return (described.select("doc_id", "n_shingles", "set").join(classes, "set", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce(
                "component_id", "doc_id")).alias("component_id")))
