"""Token files, packing and byte-level BPE against the libraries and by round trip."""

import hashlib
import io
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from larder.llm import byte_bpe, queries
from larder.llm.byte_bpe import PATTERN, Prefixes, vocabulary
from larder.llm.packing import plan_windows
from larder.llm.shingle_join import shingle_sets
from larder.llm.token_files import (pack_ranks, read_file, read_token_files, unpack_ranks, write_file,
                                    write_token_files)
from larder.llm.tokens import default_tokenizer, encoder

# Made-up texts with unusual characters, spacing and lengths.
ODD = ["", None, "  a b\n", "ΑΣ ΣΑΣ ς İstanbul, It's don't I'll 'Sam", "é ́x á, ﬁ Ǆ ǅ",
       "<|endoftext|> <|startoftext|>x", " a　b\x1cc\x85d", "①²½ 12345 a1b2", "x" * 3000,
       "ªº ªa, ʰ 中文字, 😀.", "a.. .a ., K Å", "ẞ Ⅷ ⓐ, İ, ŉ", "H̱ ǰ", "THE!! the,, $$$ it's!",
       "a  b　　c\x85", " " * 50 + "x" + "   ", "a" * 900, "\n \n x\t\ty", "word " * 9000]


@pytest.fixture(scope="module")
def words():
    from tokenizers import Tokenizer

    t = Tokenizer.from_file(default_tokenizer(queries.WORD_VOCABULARY))
    t.encode_special_tokens = True
    return lambda text: t.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i * 7 % 1000, t, "clash") for i, t in enumerate(ODD * 3)]
    return spark.createDataFrame(rows, "doc_id long, text string, length string")


def test_token_files_hold_every_document_in_order(spark, documents, words):
    path = default_tokenizer(queries.WORD_VOCABULARY)
    files = write_token_files(documents.unionByName(documents.limit(1).selectExpr(
        "cast(null as long) doc_id", "'no id' text", "length")), path, end_id=1)
    rows = sorted(read_token_files(files).collect(), key=lambda r: r.start)
    texts = {r.doc_id: r.text for r in documents.collect()} | {None: "no id"}
    assert [r.doc_id for r in rows] == [None, *sorted(d for d in texts if d is not None)]
    start = 0
    for r in rows:
        assert (r.start, r.n_tokens) == (start, len(r.ids) // 4)
        assert np.frombuffer(r.ids, "<u4").tolist() == [*words(texts[r.doc_id]), 1]
        start += r.n_tokens
    assert read_token_files(write_token_files(documents.limit(0), path, 1)).collect() == []


def test_slices_of_a_batch_are_encoded_alike(words):
    texts = pa.array([f"Some WORDS {i} é. " * (i % 7) for i in range(50)])
    encode = encoder(default_tokenizer(queries.WORD_VOCABULARY)).encode
    for part in (texts, texts.slice(13, 20)):
        ids, counts = encode(part)
        assert ids.tolist() == [i for text in part.to_pylist() for i in words(text)]
        sets, starts = shingle_sets(part, 3, np.empty(0))
        again, other = shingle_sets(pa.array(part.to_pylist()), 3, np.empty(0))
        assert (sets.tolist(), starts.tolist()) == (again.tolist(), other.tolist())


def test_rank_code_round_trip():
    ranks = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7], np.uint32)
    control, data = pack_ranks(ranks)
    assert (len(control), len(data)) == (3, 1 + 1 + 2 + 2 + 3 + 3 + 4 + 4 + 1)
    assert unpack_ranks(control, data, len(ranks)).tolist() == ranks.tolist()
    held = io.BytesIO()
    write_file(held, [3, None], [np.array([5, 5, 9], np.uint32), np.array([], np.uint32)])
    held.seek(0)
    ids, counts, tokens = read_file(held)
    assert (ids, counts.tolist(), tokens.tolist()) == ([3, None], [3, 0], [5, 5, 9])


def test_packed_pieces_cover_all_documents(spark, documents, words):
    path = default_tokenizer(queries.WORD_VOCABULARY)
    frame = documents.unionByName(documents.limit(1))  # one row twice
    rows = queries.pack_documents(frame, path, end_id=2, capacity=64).collect()
    texts = {r.doc_id: [*words(r.text), 2] for r in documents.collect()}
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = texts[r.doc_id]
        assert r.doc_tokens == len(ids)
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start:r.start + r.length], "<u4").tobytes())
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.start, r.length))
    twice = [d for d, p in pieces.items() if sum(n for _, n in p) == 2 * len(texts[d])]
    assert len(twice) == 1 and len(pieces) == len(texts)
    assert all(sum(n for _, n in p) == len(texts[d]) for d, p in pieces.items() if d not in twice)
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end and length > 0
            end += length
        assert end <= 64
    # Only the last sequence may be short.
    assert len(sequences) == -(-sum(r.length for r in rows) // 64)


@pytest.mark.parametrize("histogram", [{}, {5: 1}, {3000: 300}, {1: 5000}, {4096: 3, 1: 1},
                                       {n: 1 + n % 5 for n in range(1, 4097, 13)}])
def test_plans_place_every_piece_once_without_waste(histogram):
    places, filled = defaultdict(list), defaultdict(list)
    for whole, first, last, cut, length, sequence, offset in plan_windows(histogram, 4096):
        for i in range(last - first):
            places[whole, first + i].append((cut, length))
            filled[sequence + i].append((offset, length))
    assert {w: sum(k[0] == w for k in places) for w in histogram} == histogram
    for runs, whole in [(v, k[0]) for k, v in places.items()] + [(v, None) for v in filled.values()]:
        end = 0
        for at, length in sorted(runs):
            assert at == end
            end += length
        assert end == whole if whole else end <= 4096
    assert len(filled) == -(-sum(n * k for n, k in histogram.items()) // 4096)


def test_byte_tokens_equal_the_library_and_decode(spark, documents):
    import tiktoken

    bpe = vocabulary(default_tokenizer(queries.BYTE_VOCABULARY))
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})
    for text in filter(None, ODD):
        ids = bpe.encode(text)
        assert ids == library.encode_ordinary(text)
        assert bpe.decode(ids) == text.encode()


def test_words_are_remembered_within_bounds(monkeypatch):
    monkeypatch.setattr(byte_bpe, "REMEMBERED", 3)
    asked = []
    memory = byte_bpe.Remembered(lambda word: asked.append(word) or word.upper())
    text = "a b a c a d a e a f a g a".split()
    assert [memory[w] for w in text] == [w.upper() for w in text]
    assert asked == list("abcdefg") and len(memory) <= 3 and len(memory.older) <= 3


def test_digests_of_byte_tokens_equal_the_library(spark, tmp_path):
    import tiktoken

    ranks = vocabulary(default_tokenizer(queries.BYTE_VOCABULARY)).ranks
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = [(i, t, 0) for i, t in enumerate([*ODD, *ODD, None, "", " double  spaces \n \n end " * 40_000])]
    spark.createDataFrame(rows, "doc_id long, text string, n_tokens int").write.parquet(f"{tmp_path}/documents.parquet")
    want = []
    for i, text, _ in rows:
        ids = library.encode_ordinary(text or "")
        want.append((i, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                     hashlib.sha256((text or "").encode()).hexdigest()))
    assert sorted(tuple(r) for r in queries.byte_token_round_trip(spark, str(tmp_path)).collect()) == want


def test_appends_and_edits_equal_encoding_again():
    bpe = vocabulary(default_tokenizer(queries.BYTE_VOCABULARY))
    random.seed(5)
    data = "The quick brown foxes jumped over étranges 中文 lazy-dogs and went home again ".encode() * 3
    for _ in range(100):
        start = random.randrange(len(data))
        stop, new = start + random.randrange(6), os.urandom(random.randrange(4))
        changed = Prefixes(bpe, data)
        changed.replace(start, stop, new)
        assert changed.last == Prefixes(bpe, data[:start] + new + data[stop:]).last
        grown = Prefixes(bpe, data[:start])
        grown.append(data[start:])
        assert grown.last == Prefixes(bpe, data).last
        assert bpe.decode(changed.ids(start)) == data[:start]
