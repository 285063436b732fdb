"""Parsing the capture files' day-first, 12-hour timestamp text.

The text looks like ``3/3/2025 7:59:55 AM``: day/month/four-digit year, a
space, hour 1-12, two-digit minutes and seconds, a space, AM or PM.  It carries
no zone and is read as UTC whatever the session's zone.  Anything else (junk,
empty text, 24-hour text, null, an impossible date) takes a default instant.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2018-01-01 00:00:00 UTC, the instant a value that does not parse takes.
DEFAULT_EPOCH_SECONDS = 1514764800

DAY_FIRST_12H = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2}) (AM|PM)$"


def parsed_instant(col: Column | str) -> Column:
    """The parsed instant as a TIMESTAMP, or null when the text does not fit."""
    c = F.col(col) if isinstance(col, str) else col

    def part(i: int) -> Column:
        return F.regexp_extract(c, DAY_FIRST_12H, i)

    matched = c.rlike(DAY_FIRST_12H)
    hour12 = part(4).try_cast("int")
    hour = F.when(hour12 == 12, 0).otherwise(hour12) + F.when(part(7) == "PM", 12).otherwise(0)
    ok = matched & hour12.between(1, 12) & part(5).try_cast("int").between(0, 59) & part(6).try_cast("int").between(0, 59)
    ts = F.try_make_timestamp(
        part(3).try_cast("int"), part(2).try_cast("int"), part(1).try_cast("int"),
        hour, part(5).try_cast("int"), part(6).try_cast("int").try_cast("decimal(16,6)"), F.lit("UTC"))
    return F.when(ok, ts)


def epoch_seconds(col: Column | str) -> Column:
    """Epoch seconds of the parsed text, or the default instant."""
    return F.coalesce(F.unix_seconds(parsed_instant(col)), F.lit(DEFAULT_EPOCH_SECONDS).cast("long"))


def is_defaulted(col: Column | str) -> Column:
    return parsed_instant(col).isNull()
