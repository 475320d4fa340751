"""Remove boilerplate lines: those that a large share of a site's pages have.

For each host, the pages that contain a line are divided by all its pages.  A page is
a doc_id, so copies of a text count one by one.  A line above the ratio is dropped from
all pages but the first that has it (smallest doc_id), so no text leaves the corpus
altogether.  The ratio decides alone, on small hosts too; only a line that no second page
repeats is never boilerplate.
Everything is a DataFrame operation; lines are counted by hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Largest share of a host's pages that may have a line.
RATIO = 0.05


def _lines(text: str) -> Column:
    return F.split(text, "\n")


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def without_boilerplate(pages: DataFrame, host: str = "source", ratio: float = RATIO,
                        keep_first: bool = True) -> DataFrame:
    """``pages(doc_id, text, host, ...)`` with such lines cut out of ``text``.

    Adds ``dropped_lines``.  With ``keep_first`` off, such lines leave all pages.  Lines are compared without outer spaces; blank ones stay.
    Null hosts form one host.  Rows without text or doc_id stay as they are.
    """
    keyed = pages.where("doc_id is not null and text is not null").select(
        "doc_id", F.xxhash64(host).alias("host"), "text")
    totals = keyed.select("host", "doc_id").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    lines = keyed.select("doc_id", "host", F.explode(F.array_distinct(F.transform(
        F.filter(_lines("text"), lambda x: F.trim(x) != ""), _key))).alias("line"))
    common = (lines.distinct()
              .groupBy("host", "line").agg(F.count("*").alias("n"), F.min("doc_id").alias("first"))
              .where("n > 1").join(totals, "host")
              .where(F.col("n") > ratio * F.col("pages")).select("host", "line", "first"))
    cut = (lines.join(common, ["host", "line"]).where((F.col("doc_id") != F.col("first")) | F.lit(not keep_first))
           .groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("line").alias("_cut")))
    kept = F.filter(_lines("text"), lambda x: ~F.array_contains("_cut", _key(x)))
    before = F.size(_lines("text"))
    return (pages.join(cut, F.col("doc_id") == F.col("_id"), "left")
            .withColumn("_kept", F.when(F.col("_cut").isNotNull(), kept))
            .withColumn("dropped_lines", F.when(F.col("_kept").isNull(), 0).otherwise(before - F.size("_kept")))
            .withColumn("text", F.coalesce(F.array_join("_kept", "\n"), "text"))
            .drop("_id", "_cut", "_kept"))
