"""Byte-level BPE by prefix dynamic programming.

For every prefix of a byte string exactly one token can end its encoding: the one
that is a token by itself and whose pair with the last token of the prefix before
it stays apart under the merges.  ``Prefixes`` stores that last token for each
prefix.  The encoding of any prefix is then read off backwards, bytes can be
appended without encoding anything again, and after an edit only the bytes near it
are encoded again.

Texts are first split by a pattern; each match is encoded separately.  No match
holds a visible character followed by white space, so a text's ids are those of
its words (with the white space before them).  What was found out about a word is
remembered, so that most words of a text cost one look-up.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

from pyarrow import fs

#: Splits a text for the public byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Python also counts U+001C to U+001F as white space; the pattern doesn't.
_WORDS = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|\s+")
#: Most words of either generation, and most pairs of tokens, that one worker remembers.
REMEMBERED = 400_000
REMEMBERED_LENGTH = 64


class Remembered(dict):
    """What ``find`` says of words, found at their first use.

    When the memory is full, it becomes the older generation and only words that are
    used again leave it for the new one; frequent words are never found twice.
    """

    def __init__(self, find):
        super().__init__()
        self.find, self.older = find, {}

    def __missing__(self, word: str):
        found = self.older.get(word)
        if found is None:
            found = self.find(word)
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED:
                self.older = dict(self)
                self.clear()
            self[word] = found
        return found


class ByteBpe:
    """A vocabulary of byte strings with merge ranks, which are also their ids."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        import ahocorasick
        import regex

        self.ranks = ranks
        self.bytes_of = {i: b for b, i in ranks.items()}
        self.longest = max(map(len, ranks))
        self.split = regex.compile(pattern).findall
        self.words, self.described = Remembered(self.encode_word), Remembered(self.describe)
        self.tokens = ahocorasick.Automaton()
        for data, rank in ranks.items():
            self.tokens.add_word(data.decode("latin-1"), (len(data), rank))
        self.tokens.make_automaton()
        self.apart: dict[tuple[int, int], bool] = {}
        self.single: dict[int, bool] = {}

    def merged(self, data: bytes) -> list[bytes]:
        """Join the adjacent parts of lowest rank, leftmost first, while any can be."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            best = min(range(len(parts) - 1),
                       key=lambda i: self.ranks.get(parts[i] + parts[i + 1], len(self.bytes_of) + 1))
            if parts[best] + parts[best + 1] not in self.ranks:
                break
            parts[best:best + 2] = [parts[best] + parts[best + 1]]
        return parts

    def stands_alone(self, token: int) -> bool:
        """Whether merging the token's own bytes gives the token."""
        known = self.single.get(token)
        if known is None:
            known = self.single[token] = len(self.merged(self.bytes_of[token])) == 1
        return known

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens gives just these two."""
        a, b = self.bytes_of[left], self.bytes_of[right]
        if len(self.apart) >= REMEMBERED:
            self.apart.clear()
        known = self.apart[left, right] = self.merged(a + b) == [a, b]
        return known

    def encode_bytes(self, data: bytes) -> list[int]:
        """Ids of one match of the split pattern."""
        whole = self.ranks.get(data)
        return [whole] if whole is not None else Prefixes(self, data).ids()

    def encode_word(self, word: str) -> tuple[int, ...]:
        """Ids of a word with the white space before it."""
        return tuple(chain.from_iterable(self.encode_bytes(match.encode()) for match in self.split(word)))

    def encode(self, text: str) -> list[int]:
        return list(chain.from_iterable(map(self.words.__getitem__, words_of(text))))

    def describe(self, word: str) -> tuple[int, bytes, bytes]:
        """How many ids a word has, these in decimal, and the bytes they decode to."""
        ids = self.encode_word(word)
        return len(ids), b",".join([b"%d" % i for i in ids]), self.decode(ids)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))


class Prefixes:
    """The last token of every prefix of ``data``."""

    def __init__(self, bpe: ByteBpe, data: bytes = b""):
        self.bpe, self.data, self.last = bpe, b"", []
        self.append(data)

    def _new(self, start: int) -> Iterator[int]:
        """The last tokens of the prefixes longer than ``start``, in turn.

        Each is wanted in ``self.last`` before the next is asked for.
        """
        bpe, last, apart = self.bpe, self.last, self.bpe.apart
        before, found = max(0, start - bpe.longest), -1
        # All tokens that end at each byte, the longest first.
        for at, (size, token) in bpe.tokens.iter(self.data[before:].decode("latin-1")):
            at += before
            if at == found or at < start:
                continue
            first = at + 1 - size
            if first > 0:
                fits = apart.get((last[first - 1], token))
                if fits is None:
                    fits = bpe.stay_apart(last[first - 1], token)
            else:
                fits = bpe.stands_alone(token)
            if fits:
                found = at
                yield token

    def append(self, more: bytes) -> None:
        start = len(self.data)
        self.data += more
        for token in self._new(start):
            self.last.append(token)

    def replace(self, start: int, stop: int, new: bytes) -> None:
        """Put ``new`` in place of bytes ``start`` to ``stop``.

        A last token depends on as many bytes and prefixes before it as the longest
        token is long.  Once that many in a row are as they were, so is the rest.
        """
        old = self.last[stop:]
        self.data = self.data[:start] + new + self.data[stop:]
        del self.last[start:]
        same, at = 0, -len(new)
        for token in self._new(start):
            self.last.append(token)
            same = same + 1 if at >= 0 and token == old[at] else 0
            at += 1
            if same > self.bpe.longest:
                self.last += old[at:]
                break

    def ids(self, end: int | None = None) -> list[int]:
        """The encoding of the first ``end`` bytes (all by default)."""
        end, out = len(self.data) if end is None else end, []
        while end:
            out.append(self.last[end - 1])
            end -= len(self.bpe.bytes_of[out[-1]])
        return out[::-1]


def words_of(text: str) -> list[str]:
    """The words of a text, each with the white space before it."""
    return _WORDS.findall(text)


@lru_cache(maxsize=2)
def vocabulary(path: str) -> ByteBpe:
    """Read a rank file: one base64 token and its rank a line."""
    system, name = fs.FileSystem.from_uri(path)
    with system.open_input_stream(name) as source:
        lines = source.read().splitlines()
    return ByteBpe({base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)})
