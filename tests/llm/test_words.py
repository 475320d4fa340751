"""Spelling variants and license wording against plain calculations."""

import random
import re
import zlib
from collections import Counter

import pytest

from larder.llm import licenses, queries, variants

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, word string, n int"


def write_documents(spark, folder, rows):
    """Rows of doc_id and text, with columns whose names the operators use themselves."""
    frame = spark.createDataFrame([(i, t, "en", "a", 1, "x", 7) for i, t in rows], SCHEMA)
    frame.write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_variants(rows):
    total = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            at = h % len(run)
            total[run[:at] + run[at + 1:] if h % 97 == 0 else run] += 1
    words = {w: n for w, n in total.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if abs(len(v) - len(w)) < 2 and one_edit(v, w)] for w in words}
    form = {}
    for w, n in words.items():
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 2 * n else None
    out = set()
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n, len(near[w]), words.get(form[w])))
    return out


def test_variants_equal_a_comparison_of_all_words(spark, tmp_path):
    # Made-up words of few letters have many neighbours, chains and ties.
    draw = random.Random(3)
    words = ["".join(draw.choices("abÀÿ", k=draw.choice([4, 5, 5, 6, 7]))) for _ in range(150)]
    text = [" ".join(draw.choices(words, weights=range(1, 151), k=300)) for _ in range(20)]
    long = "z" * 5000
    rows = [*enumerate(text), (50, "Separate SEPARATE separate seperate Seperate separates " * 3), (51, None), (52, ""),
            (53, f"{long} {long}a " * 3), (54, f"{long}b " * 9), (55, "12 ... 一"), (56, text[0])]
    found = queries.spelling_variants(spark, write_documents(spark, tmp_path, rows)).collect()
    assert {tuple(r) for r in found} == brute_variants(rows) and len(found) == len({r.word for r in found})
    assert any(r.form and r.root != r.form for r in found)


def test_no_words_have_no_variants(spark, tmp_path):
    assert queries.spelling_variants(spark, write_documents(spark, tmp_path, [])).collect() == []


def test_filters_in_slices_find_the_same(spark, monkeypatch):
    draw = random.Random(4)
    words = sorted({"".join(draw.choices("abc", k=draw.choice([1, 2, 5, 6]))) for _ in range(300)})
    frame = spark.createDataFrame([(w, 1) for w in words], "word string, n long")
    monkeypatch.setattr(variants, "FILTER_WORDS", 70)
    monkeypatch.setattr(variants, "PROBES", 50)
    found = [tuple(sorted((r.a, r.b))) for r in variants.near_words(frame).collect()]
    assert sorted(found) == [(a, b) for a in words for b in words if a < b and one_edit(a, b)]


def brute_phrases(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    starts = [(i, label) for label, phrase in queries.LICENSE_PHRASES.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    labels = ",".join(sorted({label for _, label in starts}))
    return len(words), len(starts), min(starts)[0] if starts else None, max(starts)[0] if starts else None, labels


def test_license_phrases_equal_a_search_of_all_words(spark, tmp_path):
    draw = random.Random(5)
    vocabulary = ["MIT", "license", "License.", "apache", "general", "public", "of", "é", "ﬁ x", "İ", "4"]
    rows = [(i, draw.choice([" ", "\n", "-"]).join(draw.choices(vocabulary, k=draw.choice([3, 40, 400]))))
            for i in range(60)]
    rows += [(90, None), (91, ""), (92, "mit license" * 3), (93, "MIT license " * 200_000), (0, rows[0][1])]
    found = queries.licensed_documents(spark, write_documents(spark, tmp_path, rows)).collect()
    assert sorted((r.doc_id, *r[1:6]) for r in found if r.doc_id) == sorted(
        (i, *brute_phrases(t)) for i, t in rows if i)
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    assert next(r.score for r in found if r.doc_id == 93) == 1


def labels_of(text):
    scanner = licenses.Scanner({}, licenses.TEMPLATES)
    return {label for label, *_ in scanner.scan(licenses.words_of(text.encode()))[1]}


@pytest.mark.parametrize("text, labels", [
    ("Licensed under the Apache License, Version 2.0.", {"apache-2.0"}),
    ("Licensed under the Apache License, Version 1.0.", set()),
    ("This work is licensed under the GNU General Public License, version 3.", {"gpl-notice"}),
    ("Licensed under CC BY-NC 4.0.", {"cc-by-nc"}),
    ("Licensed under a CC BY 4.0 licence", {"cc-by"}),
    ("Released under the terms of the MIT License", {"mit"}),
    ("Not released under any MIT License", set()),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
     "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
     {"isc"}),
    ("Permission to use, copy and distribute this software is hereby granted", set()),
])
def test_templates_want_all_their_mandatory_words(text, labels):
    assert labels_of(text) == labels


def test_marked_regions_may_be_missing_or_replaced():
    one = licenses.Template("x", "a [b [c]] {2} d {e|f} [g]")
    fits = {"a d e": 3, "a b d f g": 5, "a b c x y d e": 7, "a b c x y z d e": None, "a c d e": 4, "a d": None,
            "a d g": None, "a x d e h": 4, "a d d d e": 5}
    assert {t: one.end(licenses.words_of(t.encode()), 0) for t in fits} == fits
    for wrong in ("[a", "[a] [b]", "{3} a"):
        with pytest.raises(ValueError):
            licenses.Template("x", wrong)
