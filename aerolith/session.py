"""Spark session and shared-folder helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


TARGET_PARTITION_BYTES = 128 * 1024 * 1024


def shuffle_partitions_for(input_bytes: int, target: int = TARGET_PARTITION_BYTES) -> int:
    """Initial shuffle partitions so each holds about ``target`` bytes of input."""
    return max(1, -(-input_bytes // target))


def build_session(master: str | None = None, app_name: str = "aerolith",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None,
                  input_bytes: int | None = None) -> SparkSession:
    """Create (or reuse) a session configured for these jobs.

    Adaptive query execution re-plans joins and coalesces shuffle partitions
    at run time; skew-join splitting handles hot keys such as the group
    booking account. The web UI stays off.

    Give ``input_bytes`` (the size of the raw tables) on a cluster: the
    initial shuffle partition count is then sized for about 128 MB of input
    each, and adaptive execution coalesces small ones, so a 100 TB run does
    not squeeze its shuffles into the default 200 partitions.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Checkpoint files of a finished job are removed once unreferenced.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Hides the privacy salt in plans and logs.
        "spark.sql.redaction.string.regex": "(?i)salt|secret|password|token",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    elif input_bytes:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions_for(input_bytes))
        conf["spark.sql.adaptive.advisoryPartitionSizeInBytes"] = str(TARGET_PARTITION_BYTES)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


LOCAL_DIR_CONF = "spark.aerolith.localSharedDir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without the
    setting gets a fresh folder of its own (remembered for the session); a
    cluster must name one.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.conf.get(LOCAL_DIR_CONF, None)
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a shared folder before running jobs on a cluster")
        path = tempfile.mkdtemp(prefix="aerolith-")
        spark.conf.set(LOCAL_DIR_CONF, path)
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/aerolith/{job}/{uuid.uuid4().hex}"


def resolve_salt(spark: SparkSession, salt: str | None = None) -> str:
    """The secret salt for hashing personal data.

    Taken from the argument, else the ``spark.aerolith.salt`` setting, else
    the ``AEROLITH_SALT`` environment variable. A missing or empty salt is an
    error: hashes without a secret can be reversed by brute force.
    """
    if salt is None:
        salt = spark.conf.get("spark.aerolith.salt", None) or os.environ.get("AEROLITH_SALT")
    if salt is None or salt == "":
        raise ValueError("a non-empty salt is required for hashing personal data")
    return salt


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created earlier in the same run (any Hadoop
    file system). Never call it on a path that came from an argument or a
    setting."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)
