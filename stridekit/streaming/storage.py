"""Where jobs keep their checkpoints and output.

Streams write plain Parquet tables that only ever grow. Rows go through Spark's file sink, whose log
tells finished micro-batches. Running counts are appended as they change and only ever rise, so the
current count is the largest one; a micro-batch that is replayed after a restart changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (required)."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    return base.rstrip("/") + "/stridekit"


def new_attempt(folder: str, prefix: str = "") -> str:
    """A path inside ``folder`` that no earlier run has used."""
    return f"{folder.rstrip('/')}/{prefix}{uuid.uuid4().hex}"


def fresh_run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared work root."""
    return new_attempt(f"{work_root(spark)}/{job}")


def finished_attempts(spark: SparkSession, folder: str) -> list[str]:
    """Completely written folders directly inside ``folder``, oldest first."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/*/_SUCCESS")
    found = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marker)
    return [path for _, path in sorted((m.getModificationTime(), m.getPath().getParent().toString()) for m in found or [])]


def append(df: DataFrame, table_dir: str) -> None:
    df.write.mode("append").parquet(table_dir)
