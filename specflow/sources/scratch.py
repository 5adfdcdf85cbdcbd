"""Where jobs put intermediate datasets (staged data, stored responses, snapshots).

Intermediate data must survive the loss of an executor, so it goes to the shared folder
the cluster names in ``spark.checkpoint.dir``. Each call gets a fresh sub-folder, so a
job never overwrites or deletes anything it did not create in the same run.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    When it is unset and Spark runs in local mode, a private temporary folder is
    registered for this session; on a cluster an unset folder is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="specflow-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root for one run of one step."""
    return f"{checkpoint_root(spark)}/specflow/{purpose}-{uuid.uuid4().hex}"


def _located(spark: SparkSession, uri: str):
    """The Hadoop file system of a URI and its path there."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def path_exists(spark: SparkSession, uri: str) -> bool:
    """Whether a file or folder exists."""
    fs, path = _located(spark, uri)
    return bool(fs.exists(path))


def is_folder(spark: SparkSession, uri: str) -> bool:
    """Whether a folder exists at the URI."""
    fs, path = _located(spark, uri)
    return bool(fs.exists(path) and fs.getFileStatus(path).isDirectory())


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the checkpoint root and read it back.

    For inputs that a job reads several times: later passes read the stored narrow
    copy instead of re-scanning and re-parsing the source, and the lineage is cut, so a
    lost executor does not recompute the whole chain.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
