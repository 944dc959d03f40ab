"""Repeated XML record elements read as typed rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def scan_xml(
    spark: SparkSession,
    path: str | Sequence[str],
    record_name: str,
    schema: T.StructType,
) -> DataFrame:
    """One row per ``record_name`` element; children are matched by name.

    Text is kept exactly, outer spaces included; a missing child is NULL and
    unknown children are ignored. The schema is declared, never inferred.
    """
    paths = [path] if isinstance(path, str) else list(path)
    return (
        spark.read.format("xml")
        .schema(schema)
        .option("rowTag", record_name)
        .option("ignoreSurroundingSpaces", "false")
        .option("mode", "FAILFAST")
        .load(paths)
    )
