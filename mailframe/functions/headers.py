"""Column functions that read RFC 822 style header fields from mail text.

The header block is the run of lines at the start of the text where each line
is either a field (``name:value``, the name being printable ASCII without
colon or space) or a continuation line starting with a space or tab.  The
first other line, blank included, ends the block.  A leading mbox ``From ``
line is skipped.  Lines end at LF, CRLF or a lone CR.
"""

from __future__ import annotations


from pyspark.sql import Column
from pyspark.sql import functions as F

from mailframe.functions.text import decode_utf8

_EOL = "(?:\\r\\n|\\r|\\n|\\z)"

# Possessive quantifiers keep very long folded headers from backtracking.
HEADER_BLOCK_PATTERN = (
    "\\A(?:From [^\\r\\n]*+" + _EOL + ")?"
    "((?:(?:[!-9;-~]++:|[ \\t])[^\\r\\n]*+" + _EOL + ")*+)"
)

# Logical fields: the block split at line breaks that do not start a
# continuation line, so a folded field keeps its inner line breaks.  A CR
# directly followed by LF is never a break on its own.
_FIELD_BREAK = "(?:\\r\\n|\\r(?!\\n)|\\n)(?![ \\t])"

#: Header fields the ingestion reads, keyed by output column.
INGESTED_FIELDS = {
    "message_id": "Message-ID",
    "date_text": "Date",
    "from_text": "From",
    "to_text": "To",
    "subject": "Subject",
    "cc_text": "Cc",
    "bcc_text": "Bcc",
    "x_cc_text": "X-cc",
    "x_bcc_text": "X-bcc",
}


# Every blank line starts at one of these two-character sequences (a line
# end directly followed by another line end; CRLF counts as one line end).
_BLANK_LINE_STARTS = ("\n\n", "\n\r", "\r\r")


def header_region(text: Column | str) -> Column:
    """The text up to and including the line end before its first blank line.

    The header block always ends at or before the first blank line, so the
    block of this prefix equals the block of the whole text.  Finding it is
    a byte search, which spares the regex engine from converting long
    bodies.
    """
    text = F.col(text) if isinstance(text, str) else text
    first = F.least(*[F.nullif(F.locate(seq, text), F.lit(0)) for seq in _BLANK_LINE_STARTS])
    return F.coalesce(F.substring(text, 1, first), text)


def header_block(text: Column | str) -> Column:
    """The header block of a mail text (without a leading mbox line)."""
    return F.regexp_extract(header_region(text), HEADER_BLOCK_PATTERN, 1)


def mail_body(content: Column | str) -> Column:
    """All text of a binary mail record after its header block."""
    return F.regexp_replace(decode_utf8(content), HEADER_BLOCK_PATTERN, "")


def header_fields(block: Column | str) -> Column:
    """The logical fields of a header block, continuation lines joined to their field."""
    block = F.col(block) if isinstance(block, str) else block
    return F.filter(F.split(block, _FIELD_BREAK), lambda f: f != F.lit(""))


def field_names(fields: Column | str) -> Column:
    """Lower-cased names of logical fields (the text before the first colon)."""
    fields = F.col(fields) if isinstance(fields, str) else fields
    return F.transform(fields, lambda f: F.lower(F.substring_index(f, ":", 1)))


def has_header_fields(fields: Column | str) -> Column:
    """True when the logical fields hold at least one field (not only continuation lines)."""
    fields = F.col(fields) if isinstance(fields, str) else fields
    return F.exists(fields, lambda f: ~(f.startswith(" ") | f.startswith("\t")))


def header_value(fields: Column | str, names: Column | str, name: str) -> Column:
    """Value of the first field called ``name`` (ASCII case ignored); NULL when absent.

    Leading spaces and tabs are dropped; trailing blanks and folded
    continuation lines, with their line breaks, are kept.
    """
    fields = F.col(fields) if isinstance(fields, str) else fields
    names = F.col(names) if isinstance(names, str) else names
    position = F.array_position(names, F.lit(name.lower()))
    field = F.when(position > 0, F.element_at(fields, position.cast("int")))
    return F.ltrim(F.substr(field, F.lit(len(name) + 2)), F.lit(" \t"))
