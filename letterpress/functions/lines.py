"""Column expressions that render rows as text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_count_line(month: Column | str, email: Column | str, n: Column | str) -> Column:
    """``month address count`` with single spaces and the count in plain decimal."""
    return F.concat_ws(" ", _col(month), _col(email), _col(n).cast("string"))


def tuple_line(*cols: Column | str) -> Column:
    """``(a,b,c)``: values in order, joined by commas, NULL written as ``null``."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit("null")) for c in cols]
    return F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")"))
