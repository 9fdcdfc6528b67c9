"""Session helpers: a local session for scripts and a shared scratch area.

Jobs that must write intermediate or output files put them in a fresh
folder under the cluster's ``spark.checkpoint.dir`` -- a location that every
executor can reach -- rather than on one machine's local disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(app_name: str = "patentlens", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local-mode session with adaptive execution, for scripts and tests."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    On a cluster it must be set (``spark.checkpoint.dir``), because it is the
    one folder every executor shares.  In local mode a private folder is
    created and registered when none is configured.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="patentlens-ckpt-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the checkpoint folder all executors share.

    Later steps read it from there, also after executors are lost.  Spark
    removes the files when the DataFrame is no longer used and
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def free_folder(spark: SparkSession, folder: str) -> str:
    """``folder``, or the first of ``folder/run-2``, ``folder/run-3``... without files.

    Lets a job run again into one folder without deleting earlier results.
    """
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path
    fs = jvm_path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found, run = folder, 1
    while fs.exists(jvm_path(found)) and len(fs.listStatus(jvm_path(found))):
        run += 1
        found = f"{folder}/run-{run}"
    return found


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new, uniquely named folder path under the checkpoint root.

    The folder does not exist yet; writers create it.  Nothing else ever
    writes there, so a job may treat it as its own.
    """
    return f"{checkpoint_root(spark)}/patentlens-{label}-{uuid.uuid4().hex}"


def folder_exists(spark: SparkSession, folder: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jvm_path)
