"""Headerless comma-separated text with a declared schema, and typed binding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def string_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]


def fill_empty_text(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Turn NULL text back into the empty string.

    In delimited text an empty field is the only way to write "no value", and
    Spark's CSV reader returns it as NULL; for text columns the empty string
    is the faithful reading. Apply it after filters so they still reach the
    scan.
    """
    cols = [c for c in string_columns(schema) if c in df.columns]
    return df.na.fill("", subset=cols) if cols else df


def scan_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: T.StructType,
    quote: str | None = None,
    mode: str = "FAILFAST",
    fill_empty: bool = True,
) -> DataFrame:
    """Read headerless comma-and-newline text into typed columns.

    Fields bind by position; outer spaces are kept; an empty numeric field is
    NULL and an empty text field the empty string (``fill_empty``). Without
    ``quote`` no quoting is recognised. Lines end with LF alone, so text may
    hold CR. In ``FAILFAST`` mode a line with another field count or a bad
    number stops the read, whichever columns are used.
    """
    paths = [path] if isinstance(path, str) else list(path)
    df = (
        spark.read.schema(schema)
        .option("header", "false")
        .option("lineSep", "\n")
        .option("columnPruning", "false")
        .option("mode", mode)
        .option("quote", quote if quote else "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(paths)
    )
    if mode == "FAILFAST":
        # Always true; it makes the reader convert every field, also those nobody asks for.
        df = df.where(F.hash(*df.columns) >= -(2**31))
    return fill_empty_text(df, schema) if fill_empty else df


# Plain decimal integer text, no spaces.
INTEGER_TEXT = r"\A[+-]?\d+\z"

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _typed(name: str, kind: T.DataType):
    text = F.col(name)
    value = text.try_cast(kind)
    if isinstance(kind, _INTEGRAL):
        value = F.when(text.rlike(INTEGER_TEXT), value)
    return value


def bind_typed_columns(
    df: DataFrame,
    schema: T.StructType,
    selected: Sequence[str] | None = None,
    on_invalid: str = "drop",
) -> DataFrame:
    """Cast text columns to the declared types.

    ``selected`` limits the output to those fields (in schema order); the
    others are left out. A text that does not cast to its type makes the
    row invalid: ``drop`` removes such rows, ``fail`` stops the job.
    Integers must be plain decimal text without spaces.
    """
    fields = [f for f in schema.fields if selected is None or f.name in selected]
    typed = [_typed(f.name, f.dataType).alias(f.name) for f in fields]
    bad = [
        F.col(f.name).isNotNull() & _typed(f.name, f.dataType).isNull()
        for f in fields
        if not isinstance(f.dataType, T.StringType)
    ]
    out = df
    if bad:
        invalid = bad[0]
        for b in bad[1:]:
            invalid = invalid | b
        if on_invalid == "drop":
            out = out.where(~invalid)
        elif on_invalid == "fail":
            out = out.where(
                F.when(~invalid, F.lit(True)).otherwise(
                    F.raise_error(F.lit("a field does not fit its declared type"))
                )
            )
        else:
            raise ValueError(f"on_invalid is 'drop' or 'fail', not {on_invalid!r}")
    return out.select(*typed)
