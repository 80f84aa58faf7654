"""Column function turning loosely formatted, zoned mail dates into instants.

Accepted forms: an optional weekday (with or without comma); day, month name
and year, optionally joined by dashes; or month first as in
``May 14 16:39:00 2001``; time ``hh:mm`` or ``hh:mm:ss`` with colons or dots;
an optional numeric or named zone; anything after that is ignored.  Two-digit
years 0-68 mean 20xx and 69-99 mean 19xx (so ``0001`` is 2001).  Days past the
end of a month roll into the next month.  A missing or unknown zone is UTC.
Anything else gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIME = "(\\d{1,2})[:.](\\d{1,2})(?:[:.](\\d{1,2}))?"
_WEEKDAY = "(?:(?i:(?:mon|tue|wed|thu|fri|sat|sun)[a-z]*),?\\s*|[A-Za-z]+,\\s*)?"

MAIL_DATE_PATTERN = (
    "\\A\\s*" + _WEEKDAY + "(?:"
    # day month year time: groups 1-6
    "(\\d{1,2})(?:\\s+|-)([A-Za-z]+)(?:\\s+|-)(\\d{1,4})\\s+" + _TIME + ""
    "|"
    # month day time year: groups 7-12
    "([A-Za-z]+)\\s+(\\d{1,2})\\s+" + _TIME + "\\s+(\\d{1,4})"
    ")"
    # zone: group 13
    "(?:\\s*([+-][^\\s(|]*|[A-Za-z]+))?"
)

# Month names, abbreviated then in full, January first.
MONTH_NAMES = [
    "jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec",
    "january", "february", "march", "april", "may", "june", "july", "august",
    "september", "october", "november", "december",
]

# Named zones and their offsets from UTC in hours.
ZONE_HOURS = {
    "UT": 0, "UTC": 0, "GMT": 0, "Z": 0,
    "AST": -4, "ADT": -3,
    "EST": -5, "EDT": -4,
    "CST": -6, "CDT": -5,
    "MST": -7, "MDT": -6,
    "PST": -8, "PDT": -7,
}


_GROUPS = 13
# One regex pass rewrites a readable date into its 13 groups joined by '|',
# behind a \u0001 marker; an unreadable one is left as it was (no marker).
_PARTS_REPLACEMENT = "\u0001" + "|".join(f"${i}" for i in range(1, _GROUPS + 1))


def mail_date_parts(text: Column | str) -> Column:
    """The pattern groups of a mail date as an array of 13 strings ('' when unused), or NULL."""
    text = F.col(text) if isinstance(text, str) else text
    rewritten = F.regexp_replace(text, "(?s)" + MAIL_DATE_PATTERN + ".*", _PARTS_REPLACEMENT)
    return F.when(rewritten.startswith("\u0001"), F.split(F.substr(rewritten, F.lit(2)), "\\|"))


def seconds_from_parts(parts: Column) -> Column:
    """Epoch seconds from :func:`mail_date_parts`, or NULL when the month name is unknown."""

    def group(idx: int) -> Column:
        return F.nullif(F.get(parts, idx - 1), F.lit(""))

    day = F.coalesce(group(1), group(8)).try_cast("int")
    month_name = F.lower(F.coalesce(group(2), group(7)))
    year_raw = F.coalesce(group(3), group(12)).try_cast("int")
    hour = F.coalesce(group(4), group(9)).try_cast("long")
    minute = F.coalesce(group(5), group(10)).try_cast("long")
    second = F.coalesce(F.coalesce(group(6), group(11)).try_cast("long"), F.lit(0).cast("long"))
    zone = F.upper(group(13))

    position = F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), month_name)
    month = F.when(position > 0, ((position - 1) % 12) + 1).cast("int")
    year = (
        F.when(year_raw < 69, year_raw + 2000)
        .when(year_raw < 100, year_raw + 1900)
        .otherwise(year_raw)
    )

    zone_map = F.create_map(*[x for k, v in ZONE_HOURS.items() for x in (F.lit(k), F.lit(v * 3600))])
    numeric = F.regexp_extract(zone, "\\A[+-](\\d{1,4})\\z", 1).try_cast("long")
    sign = F.when(zone.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    offset = F.coalesce(
        F.when(numeric.isNotNull(), sign * (F.floor(numeric / 100) * 3600 + (numeric % 100) * 60)),
        F.try_element_at(zone_map, zone).cast("long"),
        F.lit(0).cast("long"),
    )

    first_of_month = F.unix_date(F.make_date(year, month, F.lit(1))).cast("long")
    seconds = (first_of_month + day - 1) * 86400 + hour * 3600 + minute * 60 + second - offset
    return F.when(parts.isNotNull() & month.isNotNull(), seconds.cast("long"))


def mail_date_seconds(text: Column | str) -> Column:
    """Seconds since the epoch for a mail ``Date`` value, or NULL when unreadable.

    The date pattern is matched once per row; the groups are bound to a lambda
    variable so the arithmetic reads them without matching again.
    """
    bound = F.transform(F.array(mail_date_parts(text)), seconds_from_parts)
    return F.get(bound, 0)


def mail_date(text: Column | str) -> Column:
    """A mail ``Date`` value as a timestamp (whole seconds), or NULL when unreadable."""
    return F.timestamp_seconds(mail_date_seconds(text))
