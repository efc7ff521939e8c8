"""Where jobs keep their zones and intermediate tables.

Everything a job writes for itself lives under the shared folder the cluster
names in ``spark.checkpoint.dir``, in a fresh sub-folder per run, so reruns and
concurrent runs never touch each other's files.  When no checkpoint folder is
configured, a local session gets its own temporary one; a cluster session
must configure it, because a machine-local folder is not visible to executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def qualified(spark: SparkSession, folder: str) -> str:
    """The folder with its scheme; without one it lies on the session's default file system, as for Spark."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local sessions when missing."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return qualified(spark, configured.rstrip("/"))
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return qualified(spark, current.rstrip("/"))
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="realty-lake-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/realty_lake/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in a new run folder and return it read back.

    This cuts the lineage in one job (``checkpoint()`` would compute its
    input twice unless cached), and the table lives in the shared checkpoint
    folder, so it survives the loss of executors.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
