"""Column-level building blocks (text decoding, header fields, dates, recipients)."""

from mailframe.functions.dates import mail_date, mail_date_seconds
from mailframe.functions.headers import field_names, has_header_fields, header_block, header_fields, header_value
from mailframe.functions.recipients import recipient_set
from mailframe.functions.text import decode_utf8, is_valid_utf8, strip_whitespace

__all__ = [
    "decode_utf8",
    "field_names",
    "has_header_fields",
    "header_block",
    "header_fields",
    "header_value",
    "is_valid_utf8",
    "mail_date",
    "mail_date_seconds",
    "recipient_set",
    "strip_whitespace",
]
