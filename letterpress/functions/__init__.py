"""Column expressions: addresses, months, timestamps, tokens and text lines."""

from letterpress.functions.mail import (
    extract_sender_email,
    format_mail_timestamp,
    format_month,
    month_prefix,
    parse_mail_timestamp,
)
from letterpress.functions.text import (
    first_character,
    has_xml_forbidden_char,
    is_alphanumeric_token,
    literal_pattern,
    token_array,
)
from letterpress.functions.lines import format_count_line, tuple_line

__all__ = [
    "extract_sender_email",
    "first_character",
    "format_count_line",
    "format_mail_timestamp",
    "format_month",
    "has_xml_forbidden_char",
    "is_alphanumeric_token",
    "literal_pattern",
    "month_prefix",
    "parse_mail_timestamp",
    "token_array",
    "tuple_line",
]
