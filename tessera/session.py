"""Session construction and the shared work folder for checkpoints and saved tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Settings that matter at scale: adaptive execution re-plans joins and shuffle
# sizes at runtime, splits skewed join partitions and coalesces small ones.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tessera",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SCALE_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and saved job tables.

    The cluster names it in ``spark.checkpoint.dir``; when that is unset the
    session's warehouse folder is used.  On a cluster that must be shared storage:
    a folder of one machine is refused.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        if not spark.sparkContext.master.startswith("local") and warehouse.startswith(("/", "file:")):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        configured = warehouse + "/_tessera_work"
    return configured.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable, shared target."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    target = work_root(spark) + "/checkpoints"
    sc.setCheckpointDir(target)
    return target


def job_path(spark: SparkSession, job: str, *inputs: str) -> str:
    """Stable output folder of one job for one set of inputs."""
    tag = hashlib.sha1("|".join(inputs).encode()).hexdigest()[:12] if inputs else "default"
    return f"{work_root(spark)}/tables/{job}/{tag}"
