"""Hand-written mail messages for tests.  All addresses and contents are made up."""

from datetime import datetime, timedelta, timezone

BASE = datetime(2001, 5, 14, 16, 0, 0, tzinfo=timezone.utc)


def render(headers: list[tuple[str, str]], body: str = "body line\nTo: decoy@x\nSubject: decoy\n") -> bytes:
    lines = [f"{k}: {v}" for k, v in headers]
    return ("\r\n".join(lines) + "\r\n\r\n" + body).encode("utf-8")


def mail_date(seconds: int) -> str:
    t = (BASE + timedelta(seconds=seconds)).astimezone(timezone(timedelta(hours=-7)))
    return t.strftime("%a, %d %b %Y %H:%M:%S -0700 (PDT)")


# (file, id, t, from, to, x-cc, x-bcc, subject); None = absent header.
GOLDEN = [
    ("01", "m1", 0, "a", "b", None, None, "Budget"),
    ("02", "m2", 240, "b", "a", "", "", "Re: Budget"),
    ("03", "m3", 300, "a", "b", None, None, "Re: Budget"),
    ("04", "m4", 0, "a", "b, c", "d", None, "Plan"),
    ("05", "m5", 30, "d", "a", None, None, "Fw: Plans"),
    ("06", "m6", 10, "c", "a", None, None, "RE: PLAN"),
    ("07", "m7", 0, "b", "a", None, None, "Re: Plan"),
    ("08", "m8", 500, "c", "b", "b", "b", ""),
    ("09", "m9", 505, "b", "c", None, None, "Hello"),
    ("10", "m10", 600, "c", None, None, None, "Note"),
    ("11", "m11", 700, "c", "b,", None, None, None),
    ("12", "m12", 800, "d", "a", "Doe, Pat", None, "Lunch"),
    ("13", "m2", 240, "b", "a", "", "", "Re: Budget"),
    ("14", "m13", 900, "b", "a, c", None, None, "Re: Budget"),
    ("15", "m14", 5, "d", "a", None, None, "Re: Budget"),
]


def golden_records() -> list[tuple[str, bytes]]:
    out = []
    for name, mid, t, frm, to, xcc, xbcc, subject in GOLDEN:
        headers = [("Message-ID", mid), ("Date", mail_date(t)), ("From", frm)]
        if to is not None:
            headers.append(("To", to))
        if subject is not None:
            headers.append(("Subject", subject))
        headers.append(("Cc", "decoy-cc"))
        if xcc is not None:
            headers.append(("X-cc", xcc))
        if xbcc is not None:
            headers.append(("X-bcc", xbcc))
        out.append((f"maildir/test/inbox/{name}.", render(headers)))
    return out
