"""Archives, near copies, boilerplate, quality, URLs and the whole pipeline."""

import hashlib
import io
import itertools
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from larder.llm import lines, quality, queries, urls, warc
from larder.llm.shingle_join import near_copies


def test_archives_give_every_page_back(spark):
    # Made-up pages: copies, short copies, nulls and characters that need escaping.
    rows = [(5, "http://a/ü x\r\n1", "é" * 60, 0), (3, "http://b", "é" * 60, 0), (9, None, "é" * 60, 0),
            (1, "http://c", "short", 0), (2, "http://d", "short", 0), (4, "http://e", None, 0),
            (6, "http://f", "a\r\n\r\nb" * 50_000, 0), (None, None, "é" * 60, 0)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, size int")
    archives = warc.write_archives(frame)
    found = {r.record_id: r for r in warc.read_archives(archives).collect()}
    assert len(found) == len(rows)
    for page_id, url, html, _ in rows:
        r, payload = found[f"<urn:page:{'None' if page_id is None else page_id}>"], (html or "").encode()
        revisit = page_id in (5, 9)
        assert (r.record_type, r.refers_to_id) == (("revisit", "<urn:page:3>") if revisit else ("response", None))
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert r.payload == (None if revisit else payload)
        assert (r.target_uri is None) == (url is None)
    assert warc.read_archives(warc.write_archives(frame.limit(0))).collect() == []


def test_damaged_archives_are_refused():
    one = warc.record(1, "http://a", b"payload", hashlib.sha256(b"payload").hexdigest(), 7, None, "2024-01-01T00:00:00Z")
    assert [r[6] for r in warc.read_records(io.BytesIO(one + one))] == [b"payload"] * 2
    other = warc.record(1, "http://a", b"payload", "00", 7, None, "2024-01-01T00:00:00Z")
    for damaged in (one[:-9], one + one[:30], other):
        with pytest.raises(ValueError):
            list(warc.read_records(io.BytesIO(damaged)))


def brute_components(texts, words, percent):
    sets = {}
    for i, text in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[j:j + words]) for j in range(max(1, len(w) - words + 1))} if w else set()
    of = {i: i for i in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((of[a], of[b]))
                of = {i: low if c == high else c for i, c in of.items()}
    return {i: (len(sets[i]), of[i]) for i in texts}


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80), (1, 50)])
def test_near_copies_equal_brute_force(spark, words, percent):
    random.seed(words)
    vocabulary = [f"w{i}" for i in range(400)]
    shared = random.choices(vocabulary, k=25)  # a passage of many documents
    texts = {}
    for group in range(12):
        base = random.choices(vocabulary, k=random.choice([4, 12, 60, 150]))
        for _ in range(12):
            copy = list(base)
            for _ in range(random.randrange(0, 4)):
                copy[random.randrange(len(copy))] = random.choice(vocabulary)
            texts[len(texts) * 3] = " ".join(copy + (shared if group % 3 else []))
    texts |= {1000: "", 1001: None, 1002: " \n", 1003: "One", 1004: "one", 1005: "a b", 1006: "A\tB", 1007: "É x"}
    rows = [(i, t, 0) for i, t in texts.items()]
    frame = spark.createDataFrame([*rows, rows[3], (None, "one", 0)], "doc_id long, text string, id int")
    found = near_copies(frame, words, percent).collect()
    assert len(found) == len(rows) + 2
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == \
        brute_components(texts, words, percent)
    assert [r.component_id for r in found if r.doc_id is None] == [None]
    assert near_copies(frame.limit(0)).collect() == []


def test_boilerplate_lines_equal_counting_by_hand(spark):
    random.seed(2)
    rows = []
    for i in range(300):
        text = [f"line {random.randrange(10**6)}" for _ in range(4)] + ["", "everywhere "] * (i % 3 == 0)
        rows.append((i, "\n".join(text + ["menu", "menu"] * (i % 2)), ["a", "b", None][i % 3], "x"))
    rows += [(i, "\n".join(["whole copy", "of a page"]), "a", "x") for i in range(300, 350)]
    rows += [(400, None, "a", "x"), (401, "", "a", "x"), (None, "menu", "b", "x"), (402, "rare\nmenu", "tiny", "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, host string")
    pages, has, first = defaultdict(set), defaultdict(set), {}
    for i, text, source, _ in rows:
        if i is not None and text is not None:
            pages[source].add(i)
            for line in {x.strip(" ") for x in text.split("\n")} - {""}:
                has[source, line].add(i)
                first[source, line] = min(i, first.get((source, line), i))

    def cut(i, text, source):
        if i is None or text is None:
            return text
        return "\n".join(x for x in text.split("\n") if not (
            len(has[source, k := x.strip(" ")]) > 1 and len(has[source, k]) > 0.05 * len(pages[source])
            and first[source, k] != i))

    found = lines.without_boilerplate(frame, ratio=0.05)
    assert sorted((str(r.doc_id), r.text) for r in found.collect()) == \
        sorted((str(i), cut(i, text, source)) for i, text, source, _ in rows)
    assert found.where("text is not null and doc_id = 9").first().dropped_lines == 3
    plan = found._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_copies_of_a_page_count_one_by_one(spark):
    # Made-up site: 700 copies of one page, and a line that only 4 of 1,000 pages have.
    rows = [(i, "copied\npage") for i in range(700)]
    rows += [(i, f"page {i}" + "\nrare" * (i < 704)) for i in range(700, 1000)]
    frame = spark.createDataFrame([*rows, rows[-1], rows[-1]], "doc_id long, text string").withColumn("source", F.lit("a"))
    found = {r.doc_id: r.text for r in lines.without_boilerplate(frame).collect()}
    assert found == {i: "" if 0 < i < 700 else text for i, text in rows}


def test_lines_of_small_sites_follow_the_ratio_alone(spark):
    # Made-up site of ten pages: one line is on all, one on two of them.
    rows = [(i, f"menu\npage {i}" + "\ntwice" * (i < 2)) for i in range(10)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("source", F.lit("a"))
    texts = {r.doc_id: r.text for r in lines.without_boilerplate(frame, ratio=0.2).collect()}
    assert texts == {i: text if i == 0 else text.removeprefix("menu\n") for i, text in rows}
    texts = {r.doc_id: r.text for r in lines.without_boilerplate(frame, ratio=0.1, keep_first=False).collect()}
    assert texts == {i: f"page {i}" for i in range(10)}


def test_very_long_and_repeated_urls_are_judged(spark):
    urls_ = ["http://q.com/" + "ab" * 50_000, None, "", "http://w.net/x", "http://w.net/x", "http://w.org/fr/"]
    frame = spark.createDataFrame([(i, u, "a", "b", 0.5) for i, u in enumerate(urls_)],
                                  "page_id long, url string, window string, host string, score double")
    assert sorted(r.page_id for r in urls.judge_urls(frame, queries.URL_RULES).collect()) == list(range(6))
    assert urls.judge_urls(frame.limit(0), queries.URL_RULES).collect() == []


def test_long_near_copies_equal_a_comparison_of_all(spark):
    # Made-up texts of more than a thousand words: copies with a few or many changes, and a shared passage.
    draw = random.Random(8)
    passage = " ".join(f"p{i}" for i in range(300))
    texts = {}
    for group in range(6):
        base = [f"w{draw.randrange(9000)}" for _ in range(1500)]
        for i, changes in enumerate([0, 0, 5, 12, 25, 60, 300]):
            own = list(base)
            for _ in range(changes):
                own[draw.randrange(len(own))] = f"x{draw.randrange(99999)}"
            texts[10 * group + i] = " ".join(own) + (" " + passage) * (group % 2)
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(frame, words=3, percent=90).collect()}
    assert found == brute_components(texts, 3, 90)


def test_urls_follow_rules_and_models(spark):
    # Made-up addresses; only .com and most .org pages are left to the models.
    known = [(f"https://w{i}.example.net/en/page-{i}", f"https://w{i}.example.net/spam/{i}") for i in range(300)]
    odd = [None, "no scheme", "http://NET", "http://a.NET/x?y#z", "ftp://x.Example.com/de/a?b", "http://org/fr/",
           "http://myorg/fr/", "http://q.com/en/page-7", "http://q.com/spam/7", "http://h.com?q=/a", "a://b://c/d"]
    urls_ = [u for pair in known for u in pair] + odd
    frame = spark.createDataFrame(list(enumerate(urls_)), "page_id long, url string")
    rows = urls.judge_urls(frame, queries.URL_RULES).collect()
    assert len(rows) == len(urls_)
    at = {urls_[r.page_id]: (r.host, r.path, r.rule, r.verdict) for r in rows}
    assert all(at[a][2:] == ("example.net/en/", "allow") and at[b][2:] == ("net/", "block") for a, b in known)
    assert at[None][:3] == at["no scheme"][:3] == ("", "", None)
    assert at["http://NET"][:3] == ("net", "", None)
    assert at["http://a.NET/x?y#z"] == ("a.net", "/x", "net/", "block")
    assert at["ftp://x.Example.com/de/a?b"] == ("x.example.com", "/de/a", "example.com/de/", "block")
    assert at["http://org/fr/"] == ("org", "/fr/", "org/fr/", "allow")
    assert at["http://myorg/fr/"][2] is None
    assert at["http://h.com?q=/a"][:2] == ("h.com", "")
    assert at["a://b://c/d"][:2] == ("b:", "//c/d")
    assert (at["http://q.com/en/page-7"][3], at["http://q.com/spam/7"][3]) == ("allow", "block")
    # Without any rule that applies, nothing is learnt and all urls are allowed.
    assert {r.verdict for r in urls.judge_urls(frame, []).collect()} == {"allow"}


def test_probabilities_sum_to_one(spark):
    # Every text of two letters, so that both letters follow every context.
    texts = ["".join(t) for t in itertools.product("ab", repeat=urls.CONTEXT + 1)]
    frame = spark.createDataFrame([(t, n % 3, n % 7) for n, t in enumerate(texts)], "url string, allow long, block long")
    counts = urls.windows(frame).groupBy("window").agg(F.sum("allow").alias("allow"), F.sum("block").alias("block"))
    sums = defaultdict(lambda: np.zeros(2))
    for r in urls.chances(counts).collect():
        sums[r.window[:-1]] += (r.allow, r.block)
    assert len(sums) == 2 ** (urls.CONTEXT + 1) - 1
    assert np.allclose(list(sums.values()), 1)


def plain_scores(counts, scored):
    """Log-likelihood difference per character; ``counts`` maps each taught url to its (allow, block) pages."""
    def windows(url):
        padded = "\n" * urls.CONTEXT + url
        return [padded[i:i + urls.CONTEXT + 1] for i in range(len(url))]

    seen = [defaultdict(lambda: defaultdict(int)) for _ in range(2)]
    for url, pages in counts.items():
        for window in windows(url):
            for verdict in range(2):
                for start in range(urls.CONTEXT + 1):
                    seen[verdict][window[start:-1]][window[-1]] += pages[verdict]
    alphabet = len(set("".join(scored)))

    def chance(verdict, context, char):
        after = seen[verdict][context]
        kinds = sum(n > 0 for n in after.values()) + 1
        shorter = chance(verdict, context[1:], char) if context else 1 / alphabet
        return (after[char] + kinds * shorter) / (sum(after.values()) + kinds)
    return {url: np.mean([np.log(chance(0, w[:-1], w[-1]) / chance(1, w[:-1], w[-1])) for w in windows(url)]) for url in scored}


def test_url_scores_equal_a_plain_calculation_without_held_back_urls(spark):
    # Made-up addresses, some of them twice.
    draw = random.Random(3)
    pages = [f"http://{draw.choice('ab')}.{site}/{''.join(draw.choices('xyz', k=4))}" for _ in range(60)
             for site in ("example.net/en", "example.net/fr", "example.org")]
    frame = spark.createDataFrame(list(enumerate(pages)), "page_id long, url string")
    found = urls.judge_urls(frame, queries.URL_RULES).collect()
    taught = {u: (pages.count(u) * (".net/en" in u), pages.count(u) * (".net/fr" in u)) for u in set(pages)
              if zlib.crc32(u.encode()) % urls.HELD_BACK}
    want = plain_scores(taught, set(pages))
    assert {r.page_id: r.score for r in found} == pytest.approx({i: want[u] for i, u in enumerate(pages)}, abs=1e-8)
    # One bound parts the verdicts of urls without a rule.
    free = defaultdict(list)
    for r in found:
        if r.rule is None:
            free[r.verdict].append(r.score)
    assert not free["allow"] or not free["block"] or min(free["allow"]) > max(free["block"])


def test_urls_that_differ_in_digits_or_letters_score_apart(spark):
    # Made-up addresses: the digit, the letter or the character five places back tells the verdict.
    pairs = [("/7", "/8"), ("/\u0436", "/\u0448"), ("/k-----", "/m-----")]
    taught = [f"http://{i}.{site}{end}" for i in range(20) for pair in pairs
              for site, end in zip(("example.net/en", "example.net/fr"), pair)]
    asked = [f"http://q.com{end}" for pair in pairs for end in pair]
    frame = spark.createDataFrame(list(enumerate(taught + asked)), "page_id long, url string")
    score = {r.page_id - len(taught): r.score for r in urls.judge_urls(frame, queries.URL_RULES).collect()}
    assert all(score[i] > score[i + 1] for i in (0, 2, 4))


def test_quality_on_held_out_documents(spark, sf001):
    found = queries.document_quality(spark, sf001)
    labels = queries.table(spark, sf001, "labels").where("quality is not null")
    rows = found.join(labels, "doc_id").where("held_out").collect()
    assert found.count() == queries.table(spark, sf001, "documents").count()
    good = [r.predicted == r.quality for r in rows]
    assert len(good) > 40 and sum(good) >= 0.95 * len(good)
    bad = [r.predicted for r in rows if r.quality == 0]
    assert sum(bad) <= 0.3 * len(bad)


def test_quality_with_few_labels_and_odd_texts(spark):
    frame = spark.createDataFrame([(1, None, 1, 0.1), (2, "", 1, 0.1), (3, "a b", None, 0.1)],
                                  "doc_id long, text string, quality int, score double")
    assert {r.score for r in quality.fit(frame)(frame).collect()} == {1.0}
    assert {r.score for r in quality.fit(frame.limit(0))(frame).collect()} == {0.5}


def test_rules_are_read_from_printed_trees():
    printed = """Model
  Tree 0 (weight 1.0):
    If (feature 2 <= 0.5)
     If (feature 0 > 1.0E-3)
      Predict: 0.0
     Else (feature 0 <= 1.0E-3)
      Predict: 1.0
    Else (feature 2 > 0.5)
     Predict: 1.0
"""
    assert quality.paths(printed) == [((2, "<=", 0.5),), ((2, "<=", 0.5), (0, ">", 0.001)),
                                      ((2, "<=", 0.5), (0, "<=", 0.001)), ((2, ">", 0.5),)]


def test_pipeline_keeps_one_copy_and_all_clean_documents(spark, sf001):
    documents = queries.table(spark, sf001, "documents")
    docs = documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf001)
        assert kept.columns == documents.columns
        assert kept.join(docs, "doc_id", "left_anti").isEmpty()
        docs = kept
    packed = corpus_pipeline.run(spark, sf001)
    assert packed.select("doc_id").distinct().count() == docs.count()
    rejected = queries.table(spark, sf001, "labels").where("quality = 0")
    assert packed.join(rejected, "doc_id", "left_semi").select("doc_id").distinct().count() <= 0.05 * rejected.count()


def test_a_filter_on_quality_describes_each_text_once(spark):
    # Made-up texts: plain words against runs of marks.
    rows = [(i, "plain words in a row" if i % 2 else "## @@ !! 77 %%", i % 2, "kept") for i in range(40)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int, score string")
    good = quality.fit(frame)(frame, "good").where("good >= 0.5").drop("good")
    assert {(r.quality, r.score) for r in good.collect()} == {(1, "kept")} and good.count() == 20
    plan = good._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(r"\p{Lu}") == 1
