"""Encode texts with a word-level BPE tokenizer, each distinct word once.

The tokenizers library spends most of its time on words it has seen before.  Its
word-end BPE never joins characters across white space, so a text's ids are the
ids of its white-space separated words.  A batch is therefore split and
dictionary-encoded by Arrow, only its distinct words are encoded, and the ids are
gathered back with numpy.  Plain words go straight to the library's BPE model, many
at a time; anything else passes through the whole tokenizer.
"""

from __future__ import annotations

import os
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Most words whose ids one Python worker remembers.
REMEMBERED_WORDS = 500_000
#: Most bytes of text that are split into words at a time.
SLICE_BYTES = 4 << 20
# Dotted capital I is left out: its lower case ends in a combining dot, which is no letter.
_UNUSUAL = {"\u03a3", "\u0130"}  # their lower case depends on the context or is no letter
_LETTERS_THEN_MARKS = r"^(?P<letters>[^\PL\x{130}]+)(?P<marks>[!-&(-/:-@\[-`{-~]*)$"


def default_tokenizer(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _gather(pool: np.ndarray, sizes: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join the runs ``codes`` of ``pool``, whose runs are ``sizes`` long."""
    first = (np.cumsum(sizes) - sizes)[codes]
    count = sizes[codes]
    ends = np.cumsum(count)
    at = np.repeat(first - (ends - count), count)
    at += np.arange(len(at))
    return pool[at], count


class WordEncoder:
    """Ids of white-space separated words, remembered between batches."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.whole = Tokenizer.from_file(path)
        self.whole.encode_special_tokens = True  # their strings are ordinary text
        # Lower-case words of letters are one unit of the BPE model each.
        self.plain = Tokenizer(self.whole.model)
        self.plain.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.known: dict[str, bytes] = {}

    def _learn(self, units: list[str]) -> None:
        """Remember the ids of units without white space, as 32-bit integers."""
        plain = []
        for unit in units:
            if unit.isalpha() and (unit.isascii() or not _UNUSUAL & set(unit)
                                   and unicodedata.is_normalized("NFC", unit)):
                plain.append(unit)
            else:
                self.known[unit] = array("I", self.whole.encode(unit, add_special_tokens=False).ids).tobytes()
        found = self.plain.encode(" ".join(plain).lower())
        ids = array("I", found.ids).tobytes()
        ends = np.cumsum(np.bincount(np.array(found.word_ids, int), minlength=len(plain))) * 4
        start = 0
        for unit, end in zip(plain, ends.tolist()):
            self.known[unit] = ids[start:end]
            start = end

    def _pool(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if len(self.known) >= REMEMBERED_WORDS:
            self.known.clear()
        self._learn([unit for unit in units if unit not in self.known])
        each = [self.known[unit] for unit in units]
        sizes = np.fromiter(map(len, each), np.int64, len(each)) // 4
        return np.frombuffer(b"".join(each), np.uint32), sizes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a string array in order, and the number of ids of each text."""
        words = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
        bounds = words.offsets.to_numpy() - words.offsets[0].as_py()
        words = words.flatten().dictionary_encode()
        # A word of letters and the marks after it are two units, and case is folded.
        split = pc.extract_regex(words.dictionary, _LETTERS_THEN_MARKS)
        plain = split.is_valid()
        letters = pc.if_else(plain, pc.ascii_lower(split.field("letters")), words.dictionary)
        marks = pc.if_else(plain, split.field("marks"), "")
        units = pa.chunked_array([letters, marks]).dictionary_encode().combine_chunks()
        pool, sizes = self._pool(units.dictionary.to_pylist())
        pairs = units.indices.to_numpy().reshape(2, -1).T.reshape(-1)
        pool, sizes = _gather(pool, sizes, pairs)
        ids, count = _gather(pool, sizes.reshape(-1, 2).sum(axis=1), words.indices.to_numpy())
        return ids, np.diff(np.append(0, np.cumsum(count))[bounds])


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """One encoder per worker process and vocabulary."""
    return WordEncoder(path)


def text_slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of bounded text size (one row at least)."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        done = size[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(size, done + SLICE_BYTES, "right")))
        yield batch.slice(start, end - start)
        start = end


def encode_documents(batches, path: str, end_id: int):
    """Yield (batch slice, ids of its documents as a list), ``end_id`` after each."""
    encode = encoder(path).encode
    for batch in batches:
        for part in text_slices(batch, "text"):
            ids, counts = encode(part["text"])
            ends = np.cumsum(counts)
            ids = np.insert(ids, ends, end_id)
            yield part, np.split(ids, (ends + np.arange(1, len(ends) + 1))[:-1])
