"""Session helpers: the shared work folder for checkpoints and written tables."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's checkpoint folder: ``spark.checkpoint.dir`` or the context's setting."""
    found = spark.sparkContext.getCheckpointDir()
    return found or spark.conf.get("spark.checkpoint.dir", None) or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder that all executors share.

    A session on one machine (``local[...]``) that names none gets a fresh
    private folder. On a cluster such a folder would exist on one machine only,
    so there a missing setting is an error.
    """
    found = checkpoint_dir(spark)
    if not found:
        master = spark.sparkContext.master
        if not (master == "local" or master.startswith("local[")):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="spokewise-checkpoints-"))
        found = spark.sparkContext.getCheckpointDir()
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(found)
    return found


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the checkpoint folder for a table this run writes."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/tables/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and return it as read back.

    Cuts the lineage like a checkpoint, but keeps column pruning and compression;
    use it for results that several later steps read.
    """
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
