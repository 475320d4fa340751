"""Spark session construction and the shared working folder.

Jobs never invent machine-local scratch paths on a cluster: intermediate tables,
checkpoints and default outputs live under ``spark.checkpoint.dir``, which a
cluster points at shared storage.  Only when that setting is missing and Spark
runs in local mode (tests, a laptop) do we create a private temporary folder.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock (timestamps are zone-less),
# adaptive execution for runtime broadcast / skew handling, Arrow for the few
# pandas-backed operators.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Let Spark remove reliable checkpoint files once nothing references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "larder", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's required settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> None:
    """Apply the runtime settings that can change on a live session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    work_root(spark)


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir`` from the session.  If it is unset and the
    master is local, a private temporary folder is created and registered as
    the checkpoint directory; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            root = current
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="larder-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def default_location(spark: SparkSession, kind: str, name: str, source) -> str:
    """Default folder for a job's table under the shared work root.

    The folder is stable per (job, input folder, library version), so reruns
    on the same input replace or resume the same table, different inputs never
    mix, and streaming state written by another version of the code is never
    resumed.  Inputs given as in-memory frames get a fresh folder each time.
    """
    import hashlib
    import uuid

    from larder import __version__

    folder = getattr(source, "data_dir", source)
    if isinstance(folder, str):
        key = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    else:
        key = uuid.uuid4().hex[:12]
    return f"{work_root(spark)}/{kind}/v{__version__}/{name}-{key}"


def scale_settings(input_bytes: int, partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Shuffle and scan sizing for a job that reads about ``input_bytes``.

    Shuffles start with enough partitions for ``partition_bytes`` each and adaptive execution coalesces the ones that turn
    out small after map-side aggregation, so one setting serves both the large
    stages and the small ones.  Skew splitting kicks in for partitions a few
    times larger than the target.  Pass the result as ``conf`` to
    ``build_session`` (or to ``spark-submit``).
    """
    import math

    n = max(8, math.ceil(input_bytes / partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(n),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(n),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(min(partition_bytes, 512 << 20)),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes),
    }
