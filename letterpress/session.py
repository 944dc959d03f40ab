"""Session helpers: the shared work folder and a session for local runs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that write files (sinks, stream checkpoints, stored tables) place
    them below this folder so that every executor can reach them. When the
    setting is missing and Spark runs in local mode, a fresh folder is made
    and registered as the checkpoint folder; on a cluster a missing setting
    is an error, because a machine-local folder would not survive the loss
    of an executor.
    """
    sc = spark.sparkContext
    configured = None
    try:
        configured = spark.conf.get(CHECKPOINT_CONF, None)
    except Exception:
        configured = None
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; set it to a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="letterpress-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, not yet existing path below the shared folder."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def keep(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back, so nothing before it is computed again."""
    out = fresh_path(df.sparkSession, label)
    df.write.parquet(out)
    return df.sparkSession.read.schema(df.schema).parquet(out)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller wrote itself in this run, wherever Spark keeps it."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Run a block with a session setting, then put the old one back."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def local_session(app_name: str = "letterpress", cores: str = "*") -> SparkSession:
    """A session tuned for running the jobs on one machine."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .getOrCreate()
    )
