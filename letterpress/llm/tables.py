"""Reading tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from letterpress.session import fresh_path, remove_folder, setting


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or with underscores added if ``df`` has such a column, for a column that is dropped again."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


#: Has Spark remove a query's shuffle files as soon as the query is done.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Folders written by :func:`keep`, by the calls of :func:`settled` they belong to.
_written: list[list[str]] = []


def keep(df: DataFrame, label: str, buckets: int = 0, by: str | None = None) -> DataFrame:
    """Write ``df`` below ``spark.checkpoint.dir`` and read it back.

    The result has no lineage to recompute: a lost executor costs the tasks it
    was running, not the work that led to this table. In ``buckets`` of the column
    ``by``, its rows stay where they are in joins on that column.
    """
    spark = df.sparkSession
    out = fresh_path(spark, label)
    if _written:
        _written[-1].append(out)
    with setting(spark, SHUFFLE_CLEANUP, "true"):
        if not buckets:
            df.write.parquet(out)
            return spark.read.schema(df.schema).parquet(out)
        # Only a table of the catalog knows its buckets. What was read from it still does without its entry there.
        name = f"spark_catalog.default.kept_{uuid.uuid4().hex}"
        df.write.bucketBy(buckets, by).saveAsTable(name, format="parquet", path=out)
        kept = spark.table(name)
        spark.sql(f"DROP TABLE {name}")
        return kept


def settled(
    spark: SparkSession,
    build: Callable[[], DataFrame | Iterable[DataFrame]],
    label: str,
    buckets: int = 0,
    by: str | None = None,
) -> DataFrame:
    """Keep what ``build`` returns, and remove the tables that it kept on the way there.

    A result in several shares is kept share by share, so only one is shuffled at a time.
    """
    _written.append([])
    try:
        result = build()
    finally:
        steps = _written.pop()
    shares = [result] if isinstance(result, DataFrame) else result
    result = reduce(DataFrame.union, [keep(share, label, buckets, by) for share in shares])
    for folder in steps:
        remove_folder(spark, folder)
    return result


def shared_object(spark: SparkSession, value):
    """Broadcast an object of this package's own classes; read it with :func:`received`."""
    return spark.sparkContext.broadcast(cloudpickle.dumps(value))


def received(shared):
    """The object behind :func:`shared_object`, on an executor."""
    return pickle.loads(shared.value)
