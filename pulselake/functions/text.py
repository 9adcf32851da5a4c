"""Parsing of text values into typed columns, all JVM-side.

Spark's own casts are lenient (they trim spaces, accept '+' and more), so each
parser first checks the exact text form with a regular expression and only
then casts with ``try_cast``, which turns overflow into null.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, vertical tab, form feed, return.
_ASCII_SPACE = "[ \\t\\n\\x0B\\f\\r]"
# Characters Python's str.strip() removes: Unicode white space plus the
# information separators U+001C to U+001F.
UNICODE_SPACE = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x20\\x85\\xA0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000]"
)

_SIGNED_DIGITS = "^-?[0-9]+\\z"
_FORM_DIGITS = "^[+-]?[0-9]+\\z"
_ISO_LOCAL = "^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?\\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ascii(c: Column | str) -> Column:
    """Remove leading and trailing ASCII white space."""
    return F.regexp_replace(_col(c), f"^{_ASCII_SPACE}+|{_ASCII_SPACE}+\\z", "")


def strip_unicode(c: Column | str) -> Column:
    """Remove leading and trailing white space of any script."""
    return F.regexp_replace(_col(c), f"^{UNICODE_SPACE}+|{UNICODE_SPACE}+\\z", "")


def strict_int(c: Column | str) -> Column:
    """INT from text that is an optional '-' and ASCII digits, else null."""
    c = _col(c)
    return F.when(c.rlike(_SIGNED_DIGITS), c.try_cast("int"))


def form_int(c: Column | str) -> Column:
    """INT from form text: ASCII white space around, optional sign, digits."""
    s = strip_ascii(c)
    return F.when(s.rlike(_FORM_DIGITS), s.try_cast("int"))


def iso_local_time(c: Column | str) -> Column:
    """TIMESTAMP_NTZ from 'YYYY-MM-DDTHH:MM:SS' with optional fraction."""
    c = _col(c)
    return F.when(c.rlike(_ISO_LOCAL), c.try_cast("timestamp_ntz"))


def iso_text(c: Column | str) -> Column:
    """ISO text of a TIMESTAMP_NTZ: 'YYYY-MM-DDTHH:MM:SS' plus '.ffffff' unless
    the fraction is zero. Independent of the session time zone."""
    s = _col(c).cast("timestamp_ntz").cast("string")
    head = F.regexp_replace(F.substring(s, 1, 19), " ", "T")
    frac = F.when(F.length(s) > 19, F.rpad(F.substring(s, 20, 7), 7, "0")).otherwise(F.lit(""))
    return F.when(s.isNotNull(), F.concat(head, frac))


def epoch_seconds_to_time(c: Column | str) -> Column:
    """TIMESTAMP from decimal epoch seconds, keeping the fraction."""
    c = _col(c)
    return F.when(c.isNotNull(), F.timestamp_seconds(c.cast("decimal(20,6)")))


def epoch_text_to_time(c: Column | str) -> Column:
    """TIMESTAMP from epoch seconds written as decimal text, else null."""
    c = _col(c)
    ok = c.rlike("^-?[0-9]+(\\.[0-9]+)?\\z")
    return F.when(ok, F.timestamp_seconds(c.try_cast("decimal(20,6)")))


def utc_date(c: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros = F.unix_micros(_col(c))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def utc_micros(c: Column | str) -> Column:
    """Microseconds since 1970 of a TIMESTAMP_NTZ read as UTC, whatever the session time zone."""
    c = _col(c)
    minutes = F.unix_date(c.cast("date")).cast("long") * 1440 + F.hour(c) * 60 + F.minute(c)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("long")


def null_tokens(c: Column | str, tokens: Iterable[str]) -> Column:
    """Null where the text is one of the given tokens."""
    tokens = list(tokens)
    c = _col(c)
    if not tokens:
        return c
    return F.when(~c.isin(tokens), c)


def fill_template(template: str, *cols: Column) -> Column:
    """Fill a template's ``{}`` slots in order with the text of ``cols``."""
    pattern = template.replace("%", "%%").replace("{}", "%s")
    return F.format_string(pattern, *cols)
