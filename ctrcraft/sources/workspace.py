"""Where jobs keep their stored tables, progress markers and checkpoints.

Everything is placed under the shared folder the cluster names in
``spark.checkpoint.dir``, so that every executor sees it and it survives the
loss of any one machine.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared folder for checkpoints and stored outputs.

    It is ``spark.checkpoint.dir`` (or the checkpoint folder already set on the context).
    A local session without one gets a ``ctrcraft-checkpoints`` folder under its SQL warehouse; on
    a cluster that folder may lie on one machine alone, so the setting is required there.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        d = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/ctrcraft-checkpoints"
        spark.sparkContext.setCheckpointDir(d)
    return d


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write to the shared folder and return that folder."""
    d = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d


def workspace(spark: SparkSession, tables_dir: str) -> str:
    """A folder for the outputs of the queries run over the tables in ``tables_dir``.

    It is scoped to the input folder and to the Spark application: reruns within one
    application reuse it (and are idempotent), while a new application starts from an
    empty one, so outputs or completion markers of an earlier run (possibly over other
    data or with other code) are never taken as finished work. Jobs that must resume
    across applications are given an explicit output root instead.
    """
    tag = hashlib.sha1(os.path.abspath(tables_dir).encode()).hexdigest()[:12]
    root = shared_dir(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, "ctrcraft", tag, spark.sparkContext.applicationId)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder (eagerly) and return the checkpointed frame.

    Used where a result is read more than once, or must not change if recomputed after
    a lost executor; it also cuts the lineage, so later plans stay small.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the shared one and return it as read back.

    Like a checkpoint it cuts the lineage and survives lost executors, but the files are
    columnar and compressed, and a later join plans them as a plain scan, so adaptive
    execution can split its hot keys. The folder is removed when the application ends.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark).rstrip('/')}/ctrcraft-stored/{uuid.uuid4().hex}"
    df.write.parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)
