"""Pack documents into fixed windows by minimum bin slack.

Every document is cut into full windows and one remainder.  All remainders are
packed by their lengths alone: the longest one left opens a window, and a
subset-sum over the other lengths (a bitset holds the reachable sums) picks the
multiset that fills the window closest to its capacity.  The same choice is then
repeated for as many windows as the counts allow, so the plan has a size bounded
by the capacity, not by the number of documents.  If a window can't be filled
exactly, one more piece is cut to fill it and its rest is packed later; only the
last window of all may stay short.

Spark numbers the pieces of each length and joins them to the plan.  Lengths with
very many pieces are numbered in separate buckets, so none ends up in one task.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PLAN_SCHEMA = ("whole_length int, first_rank long, last_rank long, cut int, length int, "
               "first_sequence long, offset int")


def fullest_choice(need: int, lengths: list[int], count: dict[int, int]) -> dict[int, int]:
    """The multiset of available lengths whose sum comes closest to ``need``."""
    reach, mask, steps = 1, (1 << need + 1) - 1, []
    for length in lengths:
        left = min(count[length], need // length)
        times = 1
        while left > 0:
            times = min(times, left)
            steps.append((length, times, reach))
            reach |= reach << length * times & mask
            left -= times
            times *= 2
        if reach >> need & 1:
            break
    total, chosen = reach.bit_length() - 1, defaultdict(int)
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            total -= length * times
            chosen[length] += times
    return dict(chosen)


def plan_windows(histogram: dict[int, int], capacity: int) -> list[tuple]:
    """Place all pieces, given how many there are of each length.

    Returns rows ``(whole_length, first_rank, last_rank, cut, length,
    first_sequence, offset)``: of the pieces of ``whole_length``, numbers
    first_rank up to last_rank (not included) put ``length`` ids from position
    ``cut`` at ``offset`` of the sequences from first_sequence on.
    """
    # Runs of equal pieces still to be placed: [whole length, first rank, count, cut].
    runs: dict[int, list[list[int]]] = {n: [[n, 0, k, 0]] for n, k in histogram.items() if k}
    count = {n: k for n, k in histogram.items() if k}
    lengths = sorted(count, reverse=True)
    rows, sequence = [], 0
    while lengths:
        first = lengths[0]
        count[first] -= 1
        chosen = fullest_choice(capacity - first, [n for n in lengths if count[n] and n <= capacity - first], count)
        count[first] += 1
        chosen[first] = chosen.get(first, 0) + 1
        slack = capacity - sum(n * k for n, k in chosen.items())
        # What is left over is longer than the slack, or it would have been chosen.
        extra = next((n for n in reversed(lengths) if count[n] > chosen.get(n, 0)), None) if slack else None
        wanted = chosen | ({extra: chosen.get(extra, 0) + 1} if extra else {})
        taken, repeat = [], None
        for n, k in wanted.items():
            own = sorted(runs[n], key=lambda r: -r[2])
            split = [(own[0], k)] if own[0][2] >= k else []
            for run in own if not split else []:
                split.append((run, min(k - sum(s for _, s in split), run[2])))
                if sum(s for _, s in split) == k:
                    break
            repeat = min([r[2] // s for r, s in split] + ([repeat] if repeat else []))
            taken += [(n, run, slots) for run, slots in split]
        offset, cut_run = 0, None
        places = []
        for n, run, slots in taken:
            for _ in range(slots):
                whole, rank, _, cut = run
                run[1] += repeat
                run[2] -= repeat
                places.append((n, whole, rank, cut))
            count[n] -= slots * repeat
        if extra:
            at = next(i for i, p in enumerate(places) if p[0] == extra)
            cut_run = places.pop(at)
        for n, whole, rank, cut in places:
            rows.append((whole, rank, rank + repeat, cut, n, sequence, offset))
            offset += n
        if cut_run:
            n, whole, rank, cut = cut_run
            rows.append((whole, rank, rank + repeat, cut, slack, sequence, offset))
            runs.setdefault(n - slack, []).append([whole, rank, repeat, cut + slack])
            count[n - slack] = count.get(n - slack, 0) + repeat
        sequence += repeat
        for n in wanted:
            runs[n] = [r for r in runs[n] if r[2]]
        if any(not count[n] for n in wanted) or cut_run:
            lengths = sorted((n for n, k in count.items() if k), reverse=True)
    return rows


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Place ``pieces(..., length)`` with lengths 1 to ``capacity`` in sequences.

    Returns their columns with ``whole_length`` for the former ``length``, and
    ``cut`` (position in the piece), ``length``, ``sequence_id`` and ``offset``.
    A piece that had to be cut has several rows.  ``pieces`` must be a written
    table: it is read twice.  Rows without a length are left out.
    """
    spark = pieces.sparkSession
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    names = [c for c in pieces.columns if c != "length"]
    pieces = pieces.where("length is not null").select(
        *names, F.col("length").alias("whole_length"),
        F.pmod(F.xxhash64(*names), F.lit(buckets)).alias("_bucket"))
    sizes = pieces.groupBy("whole_length", "_bucket").agg(F.count("*").alias("_n"))
    # At most ``capacity`` rows reach the driver, and the plan is bounded alike.
    histogram = {r[0]: r[1] for r in sizes.groupBy("whole_length").agg(F.sum("_n")).collect()}
    plan = spark.createDataFrame(plan_windows(histogram, capacity), PLAN_SCHEMA)
    before = Window.partitionBy("whole_length").orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    sizes = sizes.select("whole_length", "_bucket",
                         F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    own = Window.partitionBy("whole_length", "_bucket").orderBy(*names)
    ranked = (pieces.withColumn("_own", F.row_number().over(own) - 1)
              .join(sizes, ["whole_length", "_bucket"])
              .withColumn("_rank", F.col("_before") + F.col("_own")))
    return (ranked.join(F.broadcast(plan), "whole_length")
            .where("_rank >= first_rank and _rank < last_rank")
            .select(*names, "whole_length", "cut", "length",
                    (F.col("first_sequence") + F.col("_rank") - F.col("first_rank")).alias("sequence_id"),
                    "offset"))
