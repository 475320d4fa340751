"""Merkle proofs against a plain calculation."""

import hashlib
import zlib

from larder.llm import manifest, queries

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, up int, leaf string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, text, lang, source, n_chars):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def climb(hashes):
    """The root of a list of hashes, and for each its neighbours on the way: (hash, on the left)."""
    of, ways = [[i] for i in range(len(hashes))], [[] for _ in hashes]
    while len(hashes) > 1:
        for i, below in enumerate(of):
            other = i ^ 1
            for j in below if other < len(hashes) else []:
                ways[j].append((hashes[other], other < i))
            if other >= len(hashes):
                for j in below:
                    ways[j].append(("", False))
        hashes = [digest(*hashes[i:i + 2]) for i in range(0, len(hashes), 2)]
        of = [sum(of[i:i + 2], []) for i in range(0, len(of), 2)]
    return hashes[0], ways


def brute(rows):
    groups = {}
    for r in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(r[2], []).append(r)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: climb([leaf(*r) for r in groups[g]]) for g in order}
    root, tops = climb([trees[g][0] for g in order])
    out = set()
    for g, top in zip(order, tops):
        for r, way in zip(groups[g], trees[g][1]):
            folded = leaf(*r[:4], r[4] + 1) if r[4] is not None and zlib.crc32(str(r[0]).encode()) % 7 == 0 else leaf(*r)
            for other, left in way + top:
                folded = digest(other, folded) if left else digest(folded, other)
            out.add((r[0], leaf(*r), trees[g][0], root, digest(*(h for h, _ in way + top)), folded, folded == root))
    return out


def prove(spark, folder, rows):
    spark.createDataFrame([(*r, "k", 1, "l") for r in rows], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return queries.proven_documents(spark, str(folder)).collect()


def test_proofs_equal_a_plain_calculation(spark, tmp_path):
    # Groups of 1, 2, 5, 256, 257 and 600 records, one without a name.
    sizes = {None: 5, "": 1, "de": 256, "en": 600, "é": 257, "ﬁ": 2}
    rows = [(7 * i + 10_000 * k - 500, None if i % 11 == 3 else "é\n" * (i % 5), lang, None if i % 3 else "s",
             None if i % 13 == 1 else i) for k, (lang, n) in enumerate(sizes.items()) for i in range(n)]
    rows[0] = (*rows[0][:1], "long " * 400_000, *rows[0][2:])
    found = prove(spark, tmp_path, rows)
    assert {tuple(r) for r in found} == brute(rows) and len(found) == len(rows)
    assert 0 < sum(not r.verified for r in found) < len(rows) / 5


def test_one_record_is_the_root_and_none_has_none(spark, tmp_path):
    one = (1, "a", "en", "s", 1)
    assert {tuple(r) for r in prove(spark, tmp_path / "one", [one])} == brute([one])
    assert prove(spark, tmp_path / "none", []) == []


def test_repeated_and_unnamed_records_are_leaves_of_their_own(spark):
    rows = [("g", 1, "aa", "aa")] * 3 + [("g", None, "bb", "bb"), (None, None, "cc", "dd")]
    found = manifest.verify(spark.createDataFrame(rows, "group string, key long, leaf string, now string")).collect()
    assert sorted(r.verified for r in found) == [False, True, True, True, True]
    assert len({r.root for r in found}) == 1
