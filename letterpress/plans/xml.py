"""Delimited text to XML records, and the check that XML reads back the same."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from letterpress.sinks.xml import sink_xml, xml_writable
from letterpress.sources.delimited import (
    MAIL_FIELD_SEP,
    MAIL_RECORD_SEP,
    drop_short_records,
    mask_positions,
    project_field_mask,
    read_records,
    split_fields,
)
from letterpress.sources.xml import scan_xml

# The user-list conversion: positions 0, 1, 2 and 6, first character is field 0.
USER_XML_MASK = "111000100000000000"

# The mail conversion: message id, subject and reply-to (positions 0, 3 and 5).
MAIL_XML_MASK = "100101"


def selected_records(
    spark: SparkSession,
    src: str | Sequence[str],
    names: Sequence[str],
    mask: str,
    order: str = "left",
    record_sep: str = "\n",
    field_sep: str = ",",
    min_partitions: int | None = None,
) -> DataFrame:
    """Masked fields of delimited records; records lacking a selected field are dropped."""
    positions = mask_positions(mask, order)
    records = split_fields(read_records(spark, src, record_sep, min_partitions), field_sep)
    return project_field_mask(drop_short_records(records, positions, "drop"), names, mask, order)


def delimited_to_xml(
    spark: SparkSession,
    src: str | Sequence[str],
    dst: str,
    names: Sequence[str],
    mask: str,
    order: str = "left",
    record_sep: str = "\n",
    field_sep: str = ",",
    record_name: str = "row",
    root_name: str | None = None,
) -> None:
    """Convert the selected fields of delimited records into XML record files.

    Each record with all selected fields becomes one ``record_name`` element
    with one child per name; shorter records and records XML cannot hold
    are dropped. No shuffle: every input split is converted by one task.
    """
    rows = selected_records(spark, src, names, mask, order, record_sep, field_sep)
    sink_xml(rows, dst, record_name, root_name, on_unwritable="drop")


def mail_archive_to_xml(
    spark: SparkSession,
    src: str | Sequence[str],
    dst: str,
    names: Sequence[str] = ("f0", "f3", "f5"),
    mask: str = MAIL_XML_MASK,
    order: str = "left",
    record_name: str = "mail",
    root_name: str = "mails",
) -> None:
    """Convert fields of a (gzip) mail archive into XML mail records."""
    delimited_to_xml(
        spark, src, dst, names, mask, order, MAIL_RECORD_SEP, MAIL_FIELD_SEP, record_name, root_name
    )


def read_xml_records(spark: SparkSession, path: str, names: Sequence[str], record_name: str = "row") -> DataFrame:
    """XML records written by ``delimited_to_xml``, as string columns."""
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    return scan_xml(spark, path, record_name, schema)


def multiset_comparison(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row: sizes of two multisets and the rows missing from / extra in ``right``.

    Each side is counted per distinct row first, then the counts are joined
    with NULL-safe equality, so the work is one aggregation per side and a
    join of distinct rows; nothing is collected.
    """
    cols = list(columns)
    lc = left.groupBy(*cols).agg(F.count(F.lit(1)).alias("_l"))
    rc = right.groupBy(*cols).agg(F.count(F.lit(1)).alias("_r"))
    cond = None
    for c in cols:
        test = lc[c].eqNullSafe(rc[c])
        cond = test if cond is None else cond & test
    joined = lc.join(rc, cond, "full_outer")
    lcount = F.coalesce(F.col("_l"), F.lit(0))
    rcount = F.coalesce(F.col("_r"), F.lit(0))
    totals = joined.agg(
        F.sum(lcount).cast("long").alias("source_rows"),
        F.sum(rcount).cast("long").alias("xml_rows"),
        F.sum(F.greatest(lcount - rcount, F.lit(0))).cast("long").alias("missing"),
        F.sum(F.greatest(rcount - lcount, F.lit(0))).cast("long").alias("extra"),
    )
    return totals.select(
        F.coalesce("source_rows", F.lit(0)).alias("source_rows"),
        F.coalesce("xml_rows", F.lit(0)).alias("xml_rows"),
        F.coalesce("missing", F.lit(0)).alias("missing"),
        F.coalesce("extra", F.lit(0)).alias("extra"),
        ((F.coalesce("missing", F.lit(0)) == 0) & (F.coalesce("extra", F.lit(0)) == 0)).alias("equal"),
    )


def xml_round_trip_check(
    spark: SparkSession,
    src: str | Sequence[str],
    xml_path: str,
    names: Sequence[str],
    mask: str,
    order: str = "left",
    record_sep: str = "\n",
    field_sep: str = ",",
    record_name: str = "row",
) -> DataFrame:
    """Compare the delimited source records with the XML records read back.

    The source side is the records the conversion should have written:
    those with every selected field and no character XML forbids.
    """
    source = selected_records(spark, src, names, mask, order, record_sep, field_sep)
    source = source.where(xml_writable(source))
    back = read_xml_records(spark, xml_path, names, record_name)
    return multiset_comparison(source, back, names)
