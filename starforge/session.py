"""Session settings the library relies on, and shared scratch locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job needs: UTC so that calendar parts and time text never depend
# on the machine's zone, and adaptive execution so that joins switch to broadcast
# only when the measured side is small and skewed partitions get split.
_SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Read bucketed lookup tables by bucket even for a plain filter, so a lookup
    # by the bucket column opens one bucket's files only.
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    # Parquet keeps statistics of times in this form only, so that scans can skip row groups by time.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings above to a session and return it."""
    for key, value in _SESSION_DEFAULTS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the session names none and runs in local mode (a test run), a fresh
    folder is made and set as the checkpoint directory.  On a cluster a
    machine-local folder would not be shared, so the setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    made = tempfile.mkdtemp(prefix="starforge-")
    spark.sparkContext.setCheckpointDir(made)
    return made


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused location under the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/starforge-{label}-{uuid.uuid4().hex[:12]}"


def materialize(df, label: str):
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Cuts the lineage: later plans read fixed files, so a plan that evaluates the
    result twice sees identical rows, and lost executors recompute nothing
    upstream.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)
