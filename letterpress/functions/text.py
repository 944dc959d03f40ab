"""Column expressions over free text: tokens, letters, initials and XML safety."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's whitespace class: space, tab, LF, VT, FF, CR, U+001C-U+001F and the
# Unicode space, line and paragraph separators except the no-break spaces.
WHITESPACE_RUN = r"\p{javaWhitespace}+"

# A token made only of letters and decimal digits of the Basic Multilingual
# Plane; anything above U+FFFF is two UTF-16 units that are not letters.
ALPHANUMERIC_TOKEN = r"\A[\p{L}\p{Nd}&&[\x{0}-\x{FFFF}]]+\z"

# Characters that XML 1.0 cannot hold, even escaped.
XML_FORBIDDEN_CHAR = r"[^\x{9}\x{A}\x{D}\x{20}-\x{D7FF}\x{E000}-\x{FFFD}\x{10000}-\x{10FFFF}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def literal_pattern(text: str) -> str:
    """A Java regular expression that matches ``text`` literally."""
    if not text:
        raise ValueError("a delimiter must not be empty")
    return "".join(ch if ch.isalnum() else "\\" + ch for ch in text)


def token_array(text: Column | str) -> Column:
    """Maximal runs of non-whitespace characters, in order, without empty ones."""
    return F.array_remove(F.split(_col(text), WHITESPACE_RUN, -1), "")


def is_alphanumeric_token(token: Column | str) -> Column:
    """True when every UTF-16 unit of the token is a letter or a decimal digit."""
    return _col(token).rlike(ALPHANUMERIC_TOKEN)


def first_character(text: Column | str) -> Column:
    """First character of the text, or one space when it is NULL, empty or blank."""
    t = _col(text)
    return F.when(t.rlike(r"\P{javaWhitespace}"), F.substring(t, 1, 1)).otherwise(F.lit(" "))


def has_xml_forbidden_char(text: Column | str) -> Column:
    """True when the text holds a character XML 1.0 forbids (NULL stays NULL)."""
    return _col(text).rlike(XML_FORBIDDEN_CHAR)


# Check SQL (DuckDB) fragments used by the tests to check the Spark
# expressions with an independent engine.
# Java's whitespace characters, as a character class.
WHITESPACE_CLASS_SQL = (
    r"\t-\r\x1c-\x20\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200a}\x{2028}\x{2029}\x{205f}\x{3000}"
)


def tokens_sql(s: str) -> str:
    return f"list_filter(regexp_split_to_array({s}, '[{WHITESPACE_CLASS_SQL}]+'), lambda x: x <> '')"


def alphanumeric_sql(s: str) -> str:
    return (
        rf"(regexp_full_match({s}, '[\p{{L}}\p{{Nd}}]+') "
        rf"AND NOT regexp_matches({s}, '[\x{{10000}}-\x{{10ffff}}]'))"
    )


def lower_sql(s: str) -> str:
    """Full Unicode lower-casing: dotted capital I gives i + U+0307, and a
    capital sigma after a cased letter and not before one is a final sigma."""
    cased = r"\p{Lu}\p{Ll}\p{Lt}"
    return (
        f"lower(regexp_replace(replace({s}, 'İ', 'i̇'), "
        f"'([{cased}])Σ($|[^{cased}])', '\\1ς\\2', 'g'))"
    )


def first_character_sql(s: str) -> str:
    return f"CASE WHEN regexp_matches({s}, '[^{WHITESPACE_CLASS_SQL}]') THEN substr({s}, 1, 1) ELSE ' ' END"


def xml_forbidden_sql(s: str) -> str:
    return rf"regexp_matches({s}, '[\x00-\x08\x0b\x0c\x0e-\x1f\x{{fffe}}\x{{ffff}}]')"
