"""Text sinks: one line per row, written in parallel as one file per task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from letterpress.functions.lines import tuple_line


def sink_lines(df: DataFrame, path: str, column: str = "line", compression: str | None = None) -> None:
    """Write a string column as LF-ended lines into text files under ``path``."""
    writer = df.select(F.col(column).alias("value")).write
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The LF-ended lines of every text file under ``path``, as column ``line``."""
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")


def tuple_lines(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One ``(a,b,c)`` line per row."""
    cols = list(columns) if columns else df.columns
    return df.select(tuple_line(*cols).alias("line"))


def sink_tuple_text(df: DataFrame, path: str, columns: Sequence[str] | None = None) -> None:
    """Write each row as an ``(a,b,c)`` text line; NULL is written as ``null``."""
    sink_lines(tuple_lines(df, columns), path)
