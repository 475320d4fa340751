"""Tables and binary files in the cluster's shared working folder.

Intermediate tables are written once and read back, so that a lost executor costs
one task and not the whole lineage, and so that every later branch sees the same
rows.  Binary files are written by tasks through Arrow's file systems, which take
the same URIs as Spark.  A retried task writes under a new name; only files named
in the written list of files count, so leftovers of failed attempts are never read.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from larder.session import work_root


def shared_folder(spark: SparkSession, label: str) -> str:
    """A new folder name under ``spark.checkpoint.dir``."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` as Parquet into the shared folder and read it back."""
    path = shared_folder(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def one_task_each(frame: DataFrame) -> DataFrame:
    """Deal the rows of a short list (files, blocks) out to one task per row."""
    return frame.repartition(max(1, frame.count()))


def new_file(folder: str, suffix: str) -> str:
    """A name in ``folder`` that no other task or attempt uses."""
    context = TaskContext.get()
    part = context.partitionId() if context else 0
    return f"{folder}/part-{part:05d}-{uuid.uuid4().hex}{suffix}"


def open_output(path: str):
    system, name = fs.FileSystem.from_uri(path)
    system.create_dir(name.rpartition("/")[0], recursive=True)
    return system.open_output_stream(name)


def open_input(path: str):
    system, name = fs.FileSystem.from_uri(path)
    return system.open_input_stream(name)
