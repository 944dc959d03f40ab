"""Row filters: field equality, geofence, alphanumeric tokens and stop words."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from letterpress.functions.text import is_alphanumeric_token

# Default stop words of the TF-IDF job (29 distinct words).
STOP_WORDS = (
    "a am an and are as at be by can for have i in is it message not of on or "
    "that the there this to was with you"
).split()


class Box(NamedTuple):
    """A longitude-latitude rectangle, bounds included."""

    min_lon: float
    max_lon: float
    min_lat: float
    max_lat: float


# Default city box of the ride filter: longitude -74.25 to -73.75, latitude 40.5 to 40.875.
CITY_BOX = Box(-74.25, -73.75, 40.5, 40.875)


_BITS = {T.ByteType: 8, T.ShortType: 16, T.IntegerType: 32, T.LongType: 64}


def _text_equals(df: DataFrame, field: str, text: str) -> Column:
    c = F.col(field)
    kind = df.schema[field].dataType
    if isinstance(kind, T.StringType):
        test = c == F.lit(text)
    elif type(kind) in _BITS:
        # An integer's text form is its plain decimal, so compare numbers
        # (a filter Parquet can use) when the text is one, else nothing matches.
        plain = re.fullmatch("0|-?[1-9][0-9]*", text)
        limit = 1 << (_BITS[type(kind)] - 1)
        fits = plain and -limit <= int(text) < limit
        test = c == F.lit(int(text)).cast(kind) if fits else F.lit(False)
    else:
        test = c.cast("string") == F.lit(text)
    if text == "null":
        test = c.isNull() | test
    return test


def filter_field_equals(df: DataFrame, tests: Mapping[str, str]) -> DataFrame:
    """Keep rows whose named fields, as text, equal the given texts (all must hold).

    The text form of a NULL field is ``null``. Comparisons are exact:
    case-sensitive and untrimmed. Text columns are compared without a cast,
    so the tests reach the scan as pushed filters.
    """
    out = df
    for field, text in tests.items():
        out = out.where(_text_equals(df, field, text))
    return out


def point_inside(lon: Column | str, lat: Column | str, box: Box = CITY_BOX) -> Column:
    """True when the point lies in the box, bounds included.

    A NULL coordinate gives NULL or false, never true, so a filter treats
    the point as outside. The plain comparisons let Parquet skip row groups
    whose coordinate ranges miss the box.
    """
    lon_c = F.col(lon) if isinstance(lon, str) else lon
    lat_c = F.col(lat) if isinstance(lat, str) else lat
    return lon_c.between(box.min_lon, box.max_lon) & lat_c.between(box.min_lat, box.max_lat)


def filter_geofence(
    df: DataFrame,
    box: Box = CITY_BOX,
    start: tuple[str, str] = ("start_lon", "start_lat"),
    end: tuple[str, str] = ("end_lon", "end_lat"),
) -> DataFrame:
    """Keep rows whose start point or end point lies inside the box.

    Stateless, so it works unchanged on a table and on a stream.
    """
    return df.where(point_inside(*start, box) | point_inside(*end, box))


def filter_alphanumeric(df: DataFrame, column: str = "token") -> DataFrame:
    """Keep rows whose token is made only of letters and decimal digits."""
    return df.where(is_alphanumeric_token(column))


def filter_stop_words(df: DataFrame, column: str = "term", words: Iterable[str] = STOP_WORDS) -> DataFrame:
    """Drop rows whose (lower-cased) term is a stop word."""
    return df.where(~F.col(column).isin(list(words)))
