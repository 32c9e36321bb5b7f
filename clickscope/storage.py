"""Where jobs write: a folder under the session's shared checkpoint directory.

On a cluster ``spark.checkpoint.dir`` names shared storage that survives the loss
of any executor; jobs put their tables, streaming checkpoints and lineage cuts
there unless the caller passes another location.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``; raises when the session names none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; configure shared storage for job output")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, *key_parts: object) -> str:
    """A stable folder for ``job`` and its inputs, so a rerun resumes the same state."""
    digest = hashlib.sha1("\x1f".join(str(p) for p in key_parts).encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/clickscope/{job}/{digest}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``."""
    return f"{checkpoint_root(spark)}/clickscope/{job}/run-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table under the shared checkpoint folder and read it back.

    One pass computes and writes the rows (a reliable RDD checkpoint would
    compute them twice); the copy survives the loss of any executor, and later
    plans start from it instead of re-running the lineage.  The copy goes when the
    application ends.
    """
    path = run_dir(df.sparkSession, "cut")
    df.write.parquet(path)
    spark = df.sparkSession
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.parquet(path)
