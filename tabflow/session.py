"""Session helpers: a tuned SparkSession for running jobs, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution (runtime re-planning, partition
# coalescing and skew-join splitting), UTC session time, ANSI SQL semantics.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "tabflow",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the library's defaults.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` to the data
    (roughly input bytes / 128 MB); AQE coalesces small partitions at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for ``name`` under the session's checkpoint folder.

    Jobs that persist intermediate tables, stream checkpoints or outputs use the
    shared folder named by ``spark.checkpoint.dir``. Only a local-mode session with
    no such setting gets a private temporary folder (the setting is then filled in).
    """
    base = ensure_checkpoint_dir(spark)
    return os.path.join(base, name, uuid.uuid4().hex)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tabflow-"))
        base = spark.sparkContext.getCheckpointDir()
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.replace("file:", "") if base.startswith("file:") else base


def materialize(df: DataFrame, name: str, group_bytes: int | None = None) -> DataFrame:
    """Write ``df`` as parquet to a fresh folder under the shared work folder and
    read it back. This cuts the lineage (a lost executor recomputes nothing before
    it), stores the rows compressed and columnar, and lets later passes read only
    the columns they use. Row groups of about ``group_bytes`` let small parts of a file be read by tasks of their own."""
    path = work_dir(df.sparkSession, name)
    (df.write.option("parquet.block.size", group_bytes) if group_bytes else df.write).parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def parts_of(spark: SparkSession, size: int) -> Iterator[None]:
    """Jobs that start in this block read files in parts of at most ``size`` bytes."""
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(size))
    try:
        yield
    finally:
        spark.conf.set(setting, before)
