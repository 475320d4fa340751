"""Judge URLs by rules, and where none applies by character language models.

URLs that a rule allows or blocks teach two models of character sequences.  Each
predicts a character from up to five before it, falling back smoothly to shorter
contexts where a longer one is rare.  A URL's score is the difference of its
log-likelihoods under both models, divided by its length.  The threshold is the score that
best separates URLs that rules judge but that are held back from teaching: taught ones
would look easier to tell apart than new ones are.

All characters are kept apart, so the table of contexts grows with the URLs.  It stays
in the cluster and is joined to the contexts of the URLs to score.
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.storage import materialize

VERDICTS = ("allow", "block")
CONTEXT = 5
#: One of so many URLs is held back from teaching.
HELD_BACK = 5
#: Stands before a URL.
START = "\n"


class UrlRule(NamedTuple):
    """Applies to a host and its subdomains if the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def with_rules(pages: DataFrame, rules: list[UrlRule]) -> DataFrame:
    """``page_id, url, host, path, rule, judged``; the longest rule that fits wins."""
    at = F.instr(F.col("url"), "://")
    place = F.when(at > 0, F.regexp_extract(F.expr("substring(url, instr(url, '://') + 3)"), r"^([^?#]*)", 1))
    pages = (pages.select("page_id", "url", F.coalesce(place, F.lit("")).alias("_place"))
             .withColumn("host", F.regexp_extract("_place", r"^([^/]*)", 1))
             .withColumn("path", F.expr("substring(_place, length(host) + 1)"))
             .withColumn("host", F.translate("host", string.ascii_uppercase, string.ascii_lowercase)))
    ranked = sorted(rules, key=lambda r: (-len(r.name), r.name))
    fits = [((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path)
            for r in ranked]
    name = F.coalesce(*(F.when(f, r.name) for f, r in zip(fits, ranked)), F.lit(None).cast("string"))
    judged = F.coalesce(*(F.when(f, r.verdict) for f, r in zip(fits, ranked)), F.lit(None).cast("string"))
    return pages.select("page_id", "url", "host", "path", name.alias("rule"), judged.alias("judged"))


def windows(urls: DataFrame) -> DataFrame:
    """``urls(url, ...)`` without url, with one row for each character: it and those before, as ``window``."""
    padded = F.split(F.concat(F.lit(START * CONTEXT), "url"), "")
    # The outer transform binds the characters, so that they are split once for each URL.
    cut = F.transform(F.array(padded), lambda chars: F.transform(
        F.sequence(F.lit(1), F.size(chars) - CONTEXT),
        lambda i: F.array_join(F.slice(chars, i, CONTEXT + 1), "")))
    return urls.where("url != ''").withColumn("window", F.explode(cut[0])).drop("url")


def chances(counts: DataFrame) -> DataFrame:
    """Smoothed probability of each window's last character after the others.

    ``counts(window, allow, block)`` says how often each verdict's URLs have a window;
    the result has the probabilities under both models in the same columns.  The more
    different characters follow a context, the more the next shorter one weighs.
    """
    alphabet = counts.select(F.substring("window", -1, 1)).distinct().count()
    shorter = None
    for order in range(CONTEXT + 1):
        seen = counts.groupBy(F.substring("window", -order - 1, order + 1).alias("window")).agg(
            F.sum("allow").alias("allow"), F.sum("block").alias("block"))
        # A context has at most as many rows as there are characters.
        seen = seen.groupBy(F.substring("window", 1, order).alias("context")).agg(
            F.collect_list(F.struct("window", "allow", "block")).alias("rows"),
            *(F.sum(v).alias(f"{v}_all") for v in VERDICTS),
            *((F.count_if(F.col(v) > 0) + 1).alias(f"{v}_kinds") for v in VERDICTS),
        ).select("*", F.inline("rows"))
        if shorter is None:
            seen = seen.withColumns({f"{v}_shorter": F.lit(1 / max(1, alphabet)) for v in VERDICTS})
        else:
            seen = seen.join(shorter, F.substring("window", 2, order) == F.col("suffix"))
        chance = {v: (F.col(v) + F.col(f"{v}_kinds") * F.col(f"{v}_shorter"))
                  / (F.col(f"{v}_all") + F.col(f"{v}_kinds")) for v in VERDICTS}
        shorter = seen.select(F.col("window").alias("suffix"), *(c.alias(f"{v}_shorter") for v, c in chance.items()))
    return shorter.toDF("window", *VERDICTS)


def judge_urls(pages: DataFrame, rules: list[UrlRule]) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` of ``pages(page_id, url)``.

    A null or empty url scores 0.  If rules teach one verdict only, all other URLs
    get it; if they teach none, all are allowed.  If the URLs held back lack a verdict, all
    judged ones set the threshold.
    """
    known = with_rules(pages, rules)
    urls = materialize(known.groupBy("url").agg(
        *(F.count_if(F.col("judged") == v).alias(v) for v in VERDICTS)).withColumn(
        "id", F.monotonically_increasing_id()).withColumn("held", F.crc32("url") % HELD_BACK == 0), "urls")
    # Windows of URLs that don't teach count 0 times, but get a probability too.
    counts = materialize(windows(urls).groupBy("window").agg(
        *(F.sum(F.when(F.col("held"), 0).otherwise(F.col(v))).alias(v) for v in VERDICTS)), "windows")
    difference = chances(counts).select("window", (F.log("allow") - F.log("block")).alias("difference"))
    # Rounded, so that the order of a sum does not matter.
    scores = materialize(windows(urls).join(difference, "window").groupBy("id", "held", *VERDICTS).agg(
        F.round(F.avg("difference"), 9).alias("score")), "url-scores")
    # Scores of judged URLs in steps of 0.01 between -10 and 10: a bounded histogram.
    step = F.greatest(F.lit(-1000), F.least(F.lit(1000), F.floor(F.col("score") * 100)))
    spread = (scores.where("allow + block > 0").groupBy("held", step.alias("step"))
              .agg(*(F.sum(v).alias(v) for v in VERDICTS)).orderBy("step").toPandas())
    held = spread[spread["held"]]
    if held["allow"].any() and held["block"].any():
        spread = held
    else:
        spread = spread.groupby("step", as_index=False)[list(VERDICTS)].sum()
    threshold = best_threshold(spread["step"], spread["allow"], spread["block"])
    of_url = urls.select("url", "id").join(scores.select("id", "score"), "id").drop("id")
    return (known.join(of_url, "url", "left")
            .withColumn("score", F.coalesce("score", F.lit(0.0)))
            .select("page_id", "host", "path", "rule", F.coalesce(
                "judged", F.when(F.col("score") >= threshold, "allow").otherwise("block")).alias("verdict"), "score"))


def best_threshold(step, allow, block) -> float:
    """The bound with the fewest errors, both verdicts weighing alike."""
    if not len(step) or not sum(block):
        return float("-inf")
    if not sum(allow):
        return float("inf")
    lost = np.append(0, np.cumsum(allow)) / sum(allow)
    passed = 1 - np.append(0, np.cumsum(block)) / sum(block)
    best = int(np.argmin(lost + passed))
    # Halfway between the last step below and the first one above.
    edges = np.append(np.asarray(step, float), np.asarray(step, float)[-1:] + 1)
    below = edges[best - 1] + 1 if best else edges[0]
    return float((below + edges[best]) / 2) / 100
