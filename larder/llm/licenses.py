"""Find licenses by templates of their wording.

A template is the wording of a notice or license with marked regions: ``[...]`` may be
missing, ``{n}`` stands for up to n words of any kind and ``{a|b}`` for one of the given
words.  It is compiled into an automaton
over words.  The automaton runs from every word that can begin the template and accepts
a passage only if all words outside the marked regions are there, in order and with
nothing between them.  A phrase is a template without marked regions.

Words are runs of digits, letters a-z (A-Z lower-cased) and characters beyond ASCII, so
punctuation and line breaks don't matter.
"""

from __future__ import annotations

import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame

from larder.llm.tokens import text_slices

#: Wordings by label.
TEMPLATES = {
    "mit": [
        "[this work is] [this software is] released under the [terms of the] mit license",
        """permission is hereby granted free of charge to any person obtaining a copy of this
        software and associated documentation files [the software] to deal in the software without
        restriction including without limitation the rights to use copy modify merge publish
        distribute sublicense and or sell copies of the software and to permit persons to whom the
        software is furnished to do so subject to the following conditions the above copyright notice
        and this permission notice [including the next paragraph] shall be included in all copies or
        substantial portions of the software [the software is provided as is without warranty of any
        kind express or implied including but not limited to the warranties of merchantability fitness
        for a particular purpose and noninfringement in no event shall {8} be liable for any claim
        damages or other liability]"""],
    "apache-2.0": ["licensed under the apache license version 2 0 [the license]"],
    "gpl-notice": ["licensed under the gnu general public license [version {2}]",
                   """this program is free software you can redistribute it and or modify it under the
                   terms of the gnu general public license as published by the free software foundation
                   either version {1} of the license or at your option any later version"""],
    "cc-by": ["licensed under [a] [the] cc by {1|2|3|4} {0|5}",
              "licensed under [a] [the] creative commons attribution {1|2|3|4} {0|5} [international] license"],
    "cc-by-nc": ["licensed under [a] [the] cc by nc {1|2|3|4} {0|5}",
                 """licensed under [a] [the] creative commons attribution {noncommercial|non} [commercial]
                 {1|2|3|4} {0|5} [international] license"""],
    "isc": ["""permission to use copy modify and or distribute this software for any purpose with or
            without fee is hereby granted provided that the above copyright notice and this permission
            notice appear in all copies"""],
    "bsd": ["""redistribution and use in source and binary forms with or without modification are
            permitted provided that the following conditions are met [1] redistributions of source code
            must retain the above copyright notice this list of conditions and the following disclaimer
            [2] redistributions in binary form must reproduce the above copyright notice this list of
            conditions and the following disclaimer in the documentation and or other materials provided
            with the distribution [[3] neither the name of {12} nor the names of its contributors may be
            used to endorse or promote products derived from this software without specific prior written
            permission]"""],
}

#: Lower-cases A-Z and turns all that belongs to no word into spaces.
_CLEAN = bytes(b if b >= 0x80 or chr(b) in string.digits + string.ascii_lowercase
               else b + 32 if chr(b) in string.ascii_uppercase else 32 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_CLEAN).split()


class Template:
    """An automaton over words; sets of its states are the bits of an integer."""

    def __init__(self, label: str, markup: str):
        self.label, self.wild, self.moves = label, 0, {}
        skips, opened, state = [], [], 0
        for mark in re.findall(r"[\[\]]|\{[^}]+\}|[^\[\]{}]+", markup):
            if mark == "[":
                opened.append(state)
            elif mark == "]":
                skips.append((opened.pop(), state))
            elif "|" in mark:
                for word in words_of(mark.encode()):
                    self.moves[word] = self.moves.get(word, 0) | 1 << state
                state += 1
            elif mark[0] == "{":
                end = state + int(mark[1:-1])
                skips += [(at, end) for at in range(state, end)]
                self.wild |= (1 << end) - (1 << state)
                state = end
            else:
                for word in words_of(mark.encode()):
                    self.moves[word] = self.moves.get(word, 0) | 1 << state
                    state += 1
        if opened:
            raise ValueError(f"an optional region of {label} has no end")
        self.skips, self.final = sorted(skips), state
        self.begin = self._spread(1)
        self.starts = {word for word, at in self.moves.items() if at & self.begin}
        if self.begin & self.wild or self.begin >> state & 1:
            raise ValueError(f"{label} must begin with a given word")

    def _spread(self, states: int) -> int:
        """Add the states behind marked regions that may be missing."""
        for a, b in self.skips:
            if states >> a & 1:
                states |= 1 << b
        return states

    def end(self, words: list[bytes], start: int) -> int | None:
        """Where the longest passage from ``start`` that fits ends, if one does."""
        states, found = self.begin, None
        for at in range(start, len(words)):
            states = self._spread((states & (self.moves.get(words[at], 0) | self.wild)) << 1)
            if not states:
                break
            if states >> self.final & 1:
                found = at + 1
        return found


class Scanner:
    """Finds phrases and license templates in lists of words."""

    def __init__(self, phrases: dict[str, str], templates: dict[str, list[str]]):
        self.by_start: dict[bytes, list[tuple[bool, Template]]] = {}
        for is_phrase, label, markup in [(True, *p) for p in phrases.items()] + [
                (False, label, t) for label, each in templates.items() for t in each]:
            one = Template(label, markup)
            for word in one.starts:
                self.by_start.setdefault(word, []).append((is_phrase, one))

    def scan(self, words: list[bytes]) -> tuple[list, list, int]:
        """Places ``(label, start, stop)`` of phrases and of templates; words in any of them."""
        phrases, licenses, covered, reached = [], [], 0, 0
        if self.by_start.keys().isdisjoint(words):
            return phrases, licenses, covered
        for start in [i for i, word in enumerate(words) if word in self.by_start]:
            for is_phrase, template in self.by_start[words[start]]:
                stop = template.end(words, start)
                if stop is not None:
                    (phrases if is_phrase else licenses).append((template.label, start, stop))
                    covered += max(0, stop - max(start, reached))
                    reached = max(reached, stop)
        return phrases, licenses, covered


def find_licenses(documents: DataFrame, phrases: dict[str, str],
                  templates: dict[str, list[str]] | None = None) -> DataFrame:
    """License wording in ``documents(doc_id, text)``, one row for each of its rows.

    Returns ``doc_id, n_words``, the places ``phrases`` and ``licenses`` as lists of
    ``(label, start, stop)`` in words from 0, and ``covered``: how many words lie in any of
    them.  Null and empty texts have no words.
    """
    places = "array<struct<label: string, start: long, stop: long>>"
    kind = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("stop", pa.int64())]))
    templates = TEMPLATES if templates is None else templates

    def scan(batches):
        scanner = Scanner(phrases, templates)
        for batch in batches:
            for part in text_slices(batch, "text"):
                rows = []
                for text in part["text"].cast(pa.binary()).to_pylist():
                    words = words_of(text or b"")
                    rows.append((len(words), *scanner.scan(words)))
                n, found, licenses, covered = zip(*rows)
                named = [[[dict(zip(("label", "start", "stop"), p)) for p in row] for row in c]
                         for c in (found, licenses)]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(n, pa.int64()), *(pa.array(c, kind) for c in named),
                     pa.array(covered, pa.int64())], ["doc_id", "n_words", "phrases", "licenses", "covered"])

    return documents.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_words long, "
              f"phrases {places}, licenses {places}, covered long")
