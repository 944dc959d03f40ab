"""Records and fields ended by literal, possibly multi-character, delimiters.

A mail archive ends each record with ``##//##`` and each field with ``#|#``.
Spark's text source splits records on any separator string and keeps line
breaks inside them as data; ``split`` then cuts the fields. There is no
quoting, escaping or trimming. Gzip files are decompressed by the text
source (one task per file, since gzip cannot be split); uncompressed files
are split into byte ranges and each record is read whole by exactly one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from letterpress.functions.text import literal_pattern

MAIL_RECORD_SEP = "##//##"
MAIL_FIELD_SEP = "#|#"


def read_records(
    spark: SparkSession,
    path: str | Sequence[str],
    record_sep: str | None = MAIL_RECORD_SEP,
    min_partitions: int | None = None,
) -> DataFrame:
    """One row per record, in column ``value``; the last separator is optional.

    ``record_sep=None`` means text lines ended by LF, CRLF or CR.

    ``path`` may be a file, a folder or a glob. With ``min_partitions`` the
    records are spread round-robin over so many tasks (useful for a few large
    gzip files); without it they stay in their input splits.

    With a separator of several bytes, Hadoop's line reader can join
    two records into one when a file split ends just after a record that
    itself ends with the separator's first characters (a body ending in
    ``#`` before ``##//##``). Every value is therefore cut again at the
    separator, which restores those records.

    Where such a record also fills a whole split, the reader can lose the
    record behind it, so the job stops with an error there. Spark makes splits
    of 4 MB (``spark.sql.files.openCostInBytes``) to 128 MB by default; raise
    the former for longer records. Gzip files are never split.
    """
    if record_sep == "":
        raise ValueError("the record separator must not be empty")
    paths = [path] if isinstance(path, str) else list(path)
    reader = spark.read if record_sep is None else spark.read.option("lineSep", record_sep)
    df = reader.text(paths)
    if record_sep is not None and len(record_sep.encode("utf-8")) > 1:
        df = _recut(df, record_sep)
    if min_partitions:
        df = df.repartition(min_partitions)
    return df


def _recut(df: DataFrame, record_sep: str) -> DataFrame:
    """Values cut again at the separator; fails where the reader may have lost a record."""
    size = len(record_sep.encode("utf-8"))
    split = F.col("_metadata.file_block_length")
    behind = F.col("_metadata.file_size") - F.col("_metadata.file_block_start") - split
    found = F.split("value", literal_pattern(record_sep), -1)
    # A split that ends inside the file's last separator may return it as text; no record follows it.
    at_end = (behind > 0) & (behind < size) & (F.size(found) > 1) & F.col("value").endswith(record_sep)
    found = F.when(at_end, F.slice(found, 1, F.size(found) - 1)).otherwise(found)
    records = df.select(F.explode(found).alias("value"), F.when(behind > 0, split).alias("split"))
    unsafe = F.octet_length("value") + size >= F.col("split")
    unsafe &= reduce(or_, [F.col("value").endswith(record_sep[:n]) for n in range(1, len(record_sep))])
    message = "a record fills a whole file split; raise spark.sql.files.openCostInBytes above the longest record"
    return records.where(F.when(unsafe, F.raise_error(F.lit(message))).otherwise(True)).select("value")


def split_fields(df: DataFrame, field_sep: str = MAIL_FIELD_SEP, value_col: str = "value") -> DataFrame:
    """Add ``fields``: the record cut at every literal field separator.

    Empty fields stay as empty strings, trailing ones included.
    """
    return df.withColumn("fields", F.split(F.col(value_col), literal_pattern(field_sep), -1))


def mask_positions(mask: str, order: str) -> list[int]:
    """Positions a field mask selects.

    ``order='left'`` reads the first character as field 0; ``order='right'``
    reads the last character as field 0 (a binary number). Only ``0`` and
    ``1`` are allowed.
    """
    if not mask or set(mask) - {"0", "1"}:
        raise ValueError(f"a field mask holds only 0 and 1: {mask!r}")
    if order == "left":
        digits = mask
    elif order == "right":
        digits = mask[::-1]
    else:
        raise ValueError(f"mask order is 'left' or 'right', not {order!r}")
    return [i for i, ch in enumerate(digits) if ch == "1"]


def _positions(names: Sequence[str], mask: str | None, order: str | None) -> list[int]:
    if not names or any(not n for n in names):
        raise ValueError("field names must be given and non-empty")
    if mask is None:
        return list(range(len(names)))
    if order is None:
        raise ValueError("a field mask needs an explicit order, 'left' or 'right'")
    positions = mask_positions(mask, order)
    if len(positions) != len(names):
        raise ValueError(f"mask {mask!r} selects {len(positions)} fields for {len(names)} names")
    return positions


def project_field_mask(
    df: DataFrame,
    names: Sequence[str],
    mask: str | None = None,
    order: str | None = None,
    fields_col: str = "fields",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Keep the masked positions of an array of fields and name them in order.

    The selected positions, ascending, bind to ``names``. Without a mask the
    first ``len(names)`` positions are taken. A position past the end of a
    record gives NULL. The mask is checked before any row is read.
    """
    positions = _positions(names, mask, order)
    fields = F.col(fields_col)
    return df.select(*keep, *[F.get(fields, p).alias(n) for p, n in zip(positions, names)])


def _short_check(ok: Column, on_malformed: str, what: str) -> Column:
    if on_malformed == "drop":
        return ok
    if on_malformed == "fail":
        return F.when(ok, F.lit(True)).otherwise(F.raise_error(F.lit(what)))
    raise ValueError(f"on_malformed is 'drop' or 'fail', not {on_malformed!r}")


def drop_short_records(
    df: DataFrame,
    positions: Sequence[int],
    on_malformed: str = "drop",
    fields_col: str = "fields",
) -> DataFrame:
    """Drop records that lack a selected position; ``fail`` stops the job instead.

    Extra fields and missing unselected fields are accepted.
    """
    need = max(positions) + 1
    ok = F.coalesce(F.size(F.col(fields_col)) >= need, F.lit(False))
    return df.where(_short_check(ok, on_malformed, f"record with fewer than {need} fields"))


def scan_delimited(
    spark: SparkSession,
    path: str | Sequence[str],
    names: Sequence[str],
    record_sep: str = MAIL_RECORD_SEP,
    field_sep: str = MAIL_FIELD_SEP,
    mask: str | None = None,
    order: str | None = None,
    short_records: str = "null",
    min_partitions: int | None = None,
) -> DataFrame:
    """Load delimited records as named string columns.

    Fields missing at the end of a short record are NULL (``short_records=
    'null'``); with ``'drop'`` or ``'fail'`` a record lacking a selected field
    is dropped or stops the job. Fields beyond the selected ones are ignored.
    """
    positions = _positions(names, mask, order)
    df = split_fields(read_records(spark, path, record_sep, min_partitions), field_sep)
    if short_records != "null":
        df = drop_short_records(df, positions, short_records)
    return project_field_mask(df, names, mask, order)


def scan_gzip(
    spark: SparkSession,
    path: str | Sequence[str],
    names: Sequence[str],
    record_sep: str = MAIL_RECORD_SEP,
    field_sep: str = MAIL_FIELD_SEP,
    mask: str | None = None,
    order: str | None = None,
    short_records: str = "null",
    min_partitions: int | None = None,
) -> DataFrame:
    """``scan_delimited`` over gzip files; they are recognised by the ``.gz`` suffix."""
    paths = [path] if isinstance(path, str) else list(path)
    return scan_delimited(
        spark, paths, names, record_sep, field_sep, mask, order, short_records, min_partitions
    )


def scan_file_pattern(
    spark: SparkSession,
    folder: str,
    pattern: str,
    names: Sequence[str],
    record_sep: str = MAIL_RECORD_SEP,
    field_sep: str = MAIL_FIELD_SEP,
    mask: str | None = None,
    order: str | None = None,
    short_records: str = "null",
    min_partitions: int | None = None,
) -> DataFrame:
    """Read every file of ``folder`` whose name matches the glob ``pattern`` as one table."""
    return scan_delimited(
        spark,
        f"{folder.rstrip('/')}/{pattern}",
        names,
        record_sep,
        field_sep,
        mask,
        order,
        short_records,
        min_partitions,
    )


def scan_delimited_typed(
    spark: SparkSession,
    path: str | Sequence[str],
    schema,
    record_sep: str = MAIL_RECORD_SEP,
    field_sep: str = MAIL_FIELD_SEP,
    mask: str | None = None,
    order: str | None = None,
    short_records: str = "null",
    on_invalid: str = "drop",
    min_partitions: int | None = None,
) -> DataFrame:
    """Delimited records bound to a declared schema in one step.

    The masked fields bind, in file order, to the schema's fields; each text
    is cast to its type, and a value that does not fit makes the record
    invalid (dropped, or the job stops with ``on_invalid='fail'``).
    """
    from letterpress.sources.csv import bind_typed_columns

    names = [f.name for f in schema.fields]
    texts = scan_delimited(
        spark, path, names, record_sep, field_sep, mask, order, short_records, min_partitions
    )
    return bind_typed_columns(texts, schema, on_invalid=on_invalid)
