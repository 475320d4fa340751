"""Group spelling variants: words that one edit turns into a more frequent word.

The vocabulary's words are put into blocked Bloom filters, one for each word length,
which are broadcast in slices of bounded size.  Tasks generate the edits of their words
and probe the filters.  Only edits that may be words are shuffled; an exact join with
the vocabulary and a comparison of both words remove the false ones.

An inserted character is a deleted one seen from the other word, and of two words that
differ in one character only the one with the smaller character asks for the other.  So
each pair of words is found once.  An edited word's hash is computed from the hash of
the word, not from its text: words may be very long.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.storage import materialize
from larder.llm.tokens import text_slices

#: Most words in the filters that are broadcast at a time, about 2 bytes each.
FILTER_WORDS = 1 << 24
WORDS_A_BLOCK = 4
#: Bits that each word sets in its block of 64.
BITS = 4
#: Edits that a task holds at a time, and words that it should get.
PROBES = 1 << 20
TASK_WORDS = 4096
#: Counts that a task gathers before it passes them on.
GATHERED = 500_000
_RUN = re.compile("[a-zÀ-ÿ]+")
_POWER = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(_POWER, -1, 1 << 64))


def _mixed(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _values(codes: np.ndarray) -> np.ndarray:
    return _mixed(codes.astype(np.uint64) + np.uint64(1))


def _powers(length: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(length - 1, _POWER, np.uint64)), dtype=np.uint64)


def _codes(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)


def _by_length(words: list[str]):
    """Positions and code points of the words of each length."""
    size = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(size):
        at = np.flatnonzero(size == length)
        yield int(length), at, _codes([words[i] for i in at])


def word_keys(words: list[str]) -> np.ndarray:
    keys = np.zeros(len(words), np.uint64)
    for length, at, codes in _by_length(words):
        keys[at] = (_values(codes) * _powers(length)).sum(axis=1, dtype=np.uint64)
    return keys


def word_counts(documents: DataFrame, damage: int | None = None) -> DataFrame:
    """``word, n`` of all runs of letters in ``documents(doc_id, text)``, A-Z lower-cased.

    With ``damage`` a run of a document loses one character if ``damage`` divides the
    crc32 of ``<doc_id>:<run>``, at that hash modulo its length: typing errors that are
    the same in every run of the job.  Null texts have no words; a null doc_id is an
    empty text in the hash.
    """
    def count(batches):
        total: Counter[str] = Counter()
        for batch in batches:
            for part in text_slices(batch, "text"):
                for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].cast(pa.binary()).to_pylist()):
                    runs = Counter(_RUN.findall((text or b"").lower().decode()))
                    if damage:
                        seed = zlib.crc32(b"%s:" % ("" if doc_id is None else str(doc_id)).encode())
                        for run in list(runs):
                            h = zlib.crc32(run.encode(), seed)
                            if h % damage == 0:
                                at, n = h % len(run), runs.pop(run)
                                total[run[:at] + run[at + 1:]] += n
                    total.update(runs)
                if len(total) >= GATHERED:
                    yield _counted(total)
                    total.clear()
        yield _counted(total)

    return (documents.select("doc_id", "text").mapInArrow(count, "word string, n long")
            .where("word != ''").groupBy("word").agg(F.sum("n").alias("n")))


def _counted(total: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())],
                                      ["word", "n"])


class Filters:
    """Blocked Bloom filters of words by length, for the words of one slice."""

    def __init__(self, lengths: dict[int, int], part: int, parts: int):
        self.part, self.parts = np.uint64(part), np.uint64(parts)
        self.size = {n: count // (WORDS_A_BLOCK * parts) + 1 for n, count in lengths.items()}
        ends = np.cumsum([*self.size.values()], dtype=np.int64)
        self.first = dict(zip(self.size, (ends - [*self.size.values()]).tolist()))
        self.blocks = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint64)

    def place(self, keys: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether keys belong to this slice; the block and the bits of each that does."""
        mixed = _mixed(keys)
        here = mixed % self.parts == self.part
        mixed = mixed[here] // self.parts
        bits = np.zeros(len(mixed), np.uint64)
        for i in range(BITS):
            bits |= np.uint64(1) << (mixed >> np.uint64(6 * i) & np.uint64(63))
        block = _mixed(mixed) % np.uint64(self.size[length])
        return here, block.astype(np.int64) + self.first[length], bits

    def may_have(self, keys: np.ndarray, length: int) -> np.ndarray:
        here, block, bits = self.place(keys, length)
        here[here] = self.blocks[block] & bits == bits
        return here


def edits(codes: np.ndarray, alphabet: np.ndarray):
    """Edits of words of one length: (row of the word, key, length of the edit), in parts.

    Every character is deleted, but only one of equal neighbours, and replaced by every
    greater one of ``alphabet``.
    """
    rows, length = codes.shape
    values, powers, letters = _values(codes), _powers(length), _values(alphabet)
    terms = values * powers
    upto = np.cumsum(terms, axis=1, dtype=np.uint64)
    whole = upto[:, -1]
    once = np.ones(codes.shape, bool)
    once[:, 1:] = codes[:, 1:] != codes[:, :-1]
    row, at = np.nonzero(once)
    if length > 1:
        yield row, upto[row, at] - terms[row, at] + (whole[row] - upto[row, at]) * _INVERSE, length - 1
    row, at = np.divmod(np.arange(rows * length), length)
    for start in range(0, len(row), max(1, PROBES // max(1, len(letters)))):
        r, a = (x[start:start + max(1, PROBES // max(1, len(letters)))] for x in (row, at))
        of, letter = np.nonzero(codes[r, a][:, None] < alphabet)
        r, a = r[of], a[of]
        yield r, whole[r] + (letters[letter] - values[r, a]) * powers[a], length


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of ``vocabulary(word, n)`` one edit apart, with their counts, once each."""
    def keyed(batches):
        for batch in batches:
            words = batch["word"].to_pylist()
            yield pa.RecordBatch.from_arrays([batch["word"], batch["n"], pa.array(word_keys(words).view(np.int64))],
                                             ["word", "n", "key"])

    vocabulary = materialize(vocabulary.mapInArrow(keyed, "word string, n long, key long"), "vocabulary")
    lengths = {r[0]: r[1] for r in vocabulary.groupBy(F.length("word")).count().collect()}
    total = sum(lengths.values())
    letters = vocabulary.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).distinct()
    alphabet = np.array(sorted(ord(r[0]) for r in letters.collect() if r[0]), np.uint32)
    # One task for so many words, whatever the size of the table's files.
    words = vocabulary.select("word").repartition(-(-total // TASK_WORDS) or 1)
    parts = -(-total // FILTER_WORDS) or 1
    found = []
    for part in range(parts):
        filters = Filters(lengths, part, parts)
        found.append(materialize(_probe(words, _filled(vocabulary, filters), alphabet), "likely-words"))
    likely = found[0]
    for more in found[1:]:
        likely = likely.unionByName(more)

    def side(name: str) -> DataFrame:
        return vocabulary.select(*(F.col(c).alias(f"{name}_{c}") for c in ("key", "word", "n")))

    return (likely.join(side("b"), "b_key").join(side("a"), "a_key")
            .where(F.levenshtein("a_word", "b_word", 1) == 1)
            .select(F.col("a_word").alias("a"), F.col("a_n"), F.col("b_word").alias("b"), F.col("b_n")).distinct())


def _filled(vocabulary: DataFrame, filters: Filters) -> Filters:
    """Put the words of the filters' slice into them."""
    def place(batches):
        for batch in batches:
            keys = batch["key"].to_numpy().view(np.uint64)
            size = batch["length"].to_numpy()
            for length in np.unique(size):
                _, block, bits = filters.place(keys[size == length], int(length))
                yield pa.RecordBatch.from_arrays([pa.array(block), pa.array(bits.view(np.int64))], ["block", "bits"])

    # At most one row for each block: bounded by FILTER_WORDS.
    blocks = (vocabulary.select("key", F.length("word").alias("length")).mapInArrow(place, "block long, bits long")
              .groupBy("block").agg(F.bit_or("bits").alias("bits")).toPandas())
    filters.blocks[blocks["block"].to_numpy()] = blocks["bits"].to_numpy().view(np.uint64)
    return filters


def _probe(words: DataFrame, filters: Filters, alphabet: np.ndarray) -> DataFrame:
    """Keys of words and of their edits that the filters may have."""
    shared = words.sparkSession.sparkContext.broadcast(filters)

    def probe(batches):
        filters = shared.value
        for batch in batches:
            for length, _, codes in _by_length(batch["word"].to_pylist()):
                step = max(1, PROBES // length)
                for start in range(0, len(codes), step):
                    own = codes[start:start + step]
                    keys = (_values(own) * _powers(length)).sum(axis=1, dtype=np.uint64)
                    for row, edited, size in edits(own, alphabet):
                        if size in filters.size:
                            likely = filters.may_have(edited, size)
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(keys[row[likely]].view(np.int64)), pa.array(edited[likely].view(np.int64))],
                                ["a_key", "b_key"])

    return words.mapInArrow(probe, "a_key long, b_key long")


def group_variants(vocabulary: DataFrame, ratio: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of every word of ``vocabulary(word, n)``.

    ``form`` is the most frequent word one edit away (ties: the first in code-point
    order), if it is at least ``ratio`` times as frequent (``ratio`` above 1).  ``root`` is where
    the forms of forms end: the word itself if it has no form.
    """
    vocabulary = materialize(vocabulary.select("word", "n"), "words")
    pairs = materialize(near_words(vocabulary), "near-words")
    near = pairs.selectExpr("a word", "b other", "b_n other_n").unionByName(
        pairs.selectExpr("b word", "a other", "a_n other_n"))
    near = near.groupBy(F.col("word").alias("_word")).agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("n"), "other")).alias("best"))
    words = vocabulary.join(near, F.col("word") == F.col("_word"), "left")
    has_form = -F.col("best.n") >= ratio * F.col("n")
    words = materialize(words.select(
        "word", F.when(has_form, F.col("best.other")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(has_form, -F.col("best.n")).alias("form_n")), "forms")

    # Every step is at least twice as frequent, so chains are short; each round doubles the steps taken.
    links = words.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = materialize(links.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if links.where("moved").isEmpty():
            break
        links = links.drop("moved")
    return (words.join(links.select(F.col("word").alias("_word"), "root"), F.col("word") == F.col("_word"), "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
