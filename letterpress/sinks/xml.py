"""XML sink: one element per row, one child per column, UTF-8."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from letterpress.functions.text import has_xml_forbidden_char


def xml_writable(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """True for rows whose text columns hold no character XML 1.0 forbids."""
    cols = list(columns) if columns else [
        f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)
    ]
    ok = F.lit(True)
    for c in cols:
        ok = ok & ~F.coalesce(has_xml_forbidden_char(F.col(c)), F.lit(False))
    return ok


def sink_xml(
    df: DataFrame,
    path: str,
    record_name: str = "row",
    root_name: str | None = None,
    on_unwritable: str = "drop",
) -> None:
    """Write rows as XML documents, one per output file.

    The root element is ``root_name`` (default: the record name plus ``s``).
    Values are escaped, so ``&``, ``<``, ``>``, ``]]>``, quotes, carriage
    returns and outer spaces read back unchanged; a NULL gives no child.
    Rows holding a character XML cannot represent are left out (``drop``)
    or stop the job (``fail``).
    """
    ok = xml_writable(df)
    if on_unwritable == "drop":
        out = df.where(ok)
    elif on_unwritable == "fail":
        out = df.where(F.when(ok, F.lit(True)).otherwise(F.raise_error(F.lit("row XML cannot hold"))))
    else:
        raise ValueError(f"on_unwritable is 'drop' or 'fail', not {on_unwritable!r}")
    (
        out.write.format("xml")
        .option("rowTag", record_name)
        .option("rootTag", root_name or record_name + "s")
        .option("encoding", "UTF-8")
        .save(path)
    )
