"""Session settings and shared working folders.

Jobs that write intermediate results (staged collections, lineage cuts,
streaming checkpoints) put them under the shared folder the cluster names in
``spark.checkpoint.dir``.  Where that is not set they use the session's warehouse
folder, which a cluster shares too, and never a machine-local temporary one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Settings the jobs are designed for.  AQE coalesces small shuffle partitions,
#: splits skewed join partitions and turns joins into broadcasts from runtime
#: sizes; timestamps are handled in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`RECOMMENDED_CONF` to a running session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder: ``spark.checkpoint.dir``, or one in the warehouse if that is unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_shared"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, e.g. ``shared_path(spark, "stage")``."""
    return "/".join([shared_root(spark), "bioscope", *parts])


def new_run_path(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return shared_path(spark, "runs", f"{job}-{uuid.uuid4().hex[:12]}")
