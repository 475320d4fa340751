"""Run a job and write its result as a table.

    python -m larder.run nearest_supplier --data /warehouse --out /reports/nearest_supplier

The result is written as a new committed snapshot of the output table (see
``larder.sources.snapshots``): rerunning replaces the table's content, and a
run that fails part way leaves the previous content in place.  The daily web
report is partitioned by ``activity_date`` and records how many click-stream
rows had invalid JSON in its commit tag.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import DataFrame, SparkSession

from larder.plans import (activity, loads, menus, mining, nutrition, orders, preferences, samples, search, service, sites,
                          supply, visitors, visits)
from larder.sources.snapshots import write_snapshot
from larder.streaming import carts
from larder.streaming import jobs as streaming

MODULES = (supply, preferences, nutrition, activity, loads, samples, mining, visits, search, service, orders, menus, sites, visitors,
           streaming, carts)

# Report tables written partitioned by a date column.
PARTITIONS = {"daily_activity": ["activity_date"]}


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise KeyError(f"unknown job {name}")


def run_job(spark: SparkSession, name: str, source, output: str, **params) -> DataFrame:
    """Compute job ``name`` over ``source`` and commit it as a snapshot of ``output``."""
    result = find_job(name)(spark, source, **params)
    tag = None
    if name == "daily_activity":
        tag = json.dumps({"invalid_json_rows": activity.invalid_json_rows(spark, source)})
    return write_snapshot(result, output, partition_by=PARTITIONS.get(name), tag=tag)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("--data", required=True, help="folder with one <table>.parquet per table")
    parser.add_argument("--out", required=True, help="output table folder")
    parser.add_argument("--param", action="append", default=[], help="name=value (JSON value)")
    args = parser.parse_args(argv)
    from larder.session import build_session

    params = {}
    for item in args.param:
        key, value = item.split("=", 1)
        params[key] = json.loads(value)
    spark = build_session(f"larder-{args.job}")
    written = run_job(spark, args.job, args.data, args.out, **params)
    print(json.dumps({"job": args.job, "rows": written.count(), "table": args.out}))


if __name__ == "__main__":
    main()
