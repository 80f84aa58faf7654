"""Column functions for raw bytes and text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Well-formed UTF-8 byte sequences (Unicode Table 3-7), written over the
# upper-case hex digits of the content.  Each alternative consumes whole bytes
# (two hex digits); group 1 keeps a valid sequence and the fallback consumes
# one byte that starts no valid sequence, so replacing with "$1" deletes
# exactly the bytes a lenient UTF-8 decoder would skip.
_UTF8_SEQUENCE_HEX = (
    "("
    "[0-7][0-9A-F]"  # 00..7F
    "|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]"  # C2..DF 80..BF
    "|E0[AB][0-9A-F][89AB][0-9A-F]"  # E0 A0..BF 80..BF
    "|(?:E[1-9A-C]|E[EF])[89AB][0-9A-F][89AB][0-9A-F]"  # E1..EC, EE..EF 80..BF 80..BF
    "|ED[89][0-9A-F][89AB][0-9A-F]"  # ED 80..9F 80..BF
    "|F0[9AB][0-9A-F](?:[89AB][0-9A-F]){2}"  # F0 90..BF 80..BF 80..BF
    "|F[1-3](?:[89AB][0-9A-F]){3}"  # F1..F3 80..BF 80..BF 80..BF
    "|F48[0-9A-F](?:[89AB][0-9A-F]){2}"  # F4 80..8F 80..BF 80..BF
    ")|[0-9A-F]{2}"
)

# The characters Python's str.strip() removes by default (str.isspace()).
PY_WHITESPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x20\\x85\\xA0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000]"
)


def is_valid_utf8(content: Column | str) -> Column:
    """True when a binary column is well-formed UTF-8."""
    content = F.col(content) if isinstance(content, str) else content
    return F.is_valid_utf8(content.cast("string"))


def decode_utf8(content: Column | str) -> Column:
    """Decode a binary column as UTF-8, deleting bytes that are not valid UTF-8.

    Valid content (the common case) is a zero-copy cast.  Only rows with
    invalid bytes take the slower hex rewrite, which runs inside the same
    generated code; a real U+FFFD in the input is kept.
    """
    content = F.col(content) if isinstance(content, str) else content
    as_text = content.cast("string")
    repaired = F.unhex(F.regexp_replace(F.hex(content), _UTF8_SEQUENCE_HEX, "$1")).cast("string")
    return F.when(content.isNull(), F.lit(None).cast("string")).when(
        F.is_valid_utf8(as_text), as_text
    ).otherwise(repaired)


# The same characters as one string, for trimming without a regex.
PY_WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def strip_whitespace(col: Column | str) -> Column:
    """Remove leading and trailing white space the way Python's ``str.strip`` does."""
    col = F.col(col) if isinstance(col, str) else col
    return F.btrim(col, F.lit(PY_WHITESPACE_CHARS))
