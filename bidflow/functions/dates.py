"""Zone-free handling of the hourly bid dates.

Bid and rate dates arrive as ``H-d-M-yyyy`` text, hour first.  Inside the
library an hour is a LONG count of hours since 1970-01-01 00:00 (``bid_hour``):
a cheap join, group and sort key that no session time zone or daylight-saving
rule can shift.  Text is produced only at the edges.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole text: hour, day, month (one or two digits each) and a four-digit year.
HOUR_TEXT_PATTERN = r"^\d{1,2}-\d{1,2}-\d{1,2}-\d{4}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_bid_hour(text: Column | str) -> Column:
    """Hours since the epoch for a valid ``H-d-M-yyyy`` text, else NULL.

    Valid means the whole text matches the pattern and names a real calendar
    hour 0-23; no time zone applies, so skipped daylight-saving hours are kept.
    Fields are cut with ``substring_index`` (byte operations, no regex and no
    array), a text that does not match gives a NULL year, and an impossible
    hour or date (hour 24, 30 February) a NULL timestamp.  The expression is
    cheap even where Catalyst copies it into a filter, which evaluates it
    without sharing subexpressions.
    """
    text = _col(text)
    hour = F.substring_index(text, "-", 1).try_cast("int")
    day = F.substring_index(F.substring_index(text, "-", 2), "-", -1).try_cast("int")
    month = F.substring_index(F.substring_index(text, "-", 3), "-", -1).try_cast("int")
    year = F.when(text.rlike(HOUR_TEXT_PATTERN), F.substring_index(text, "-", -1).try_cast("int"))
    stamp = F.try_make_timestamp_ntz(year, month, day, hour, F.lit(0), F.lit(0))
    return F.unix_date(stamp.cast("date")).cast("long") * 24 + hour


def hour_text(bid_hour: Column | str) -> Column:
    """``yyyy-MM-dd HH:00`` text of an hour count (NULL stays NULL)."""
    bid_hour = _col(bid_hour)
    day = F.date_from_unix_date(F.floor(bid_hour / 24).cast("int")).cast("string")
    return F.concat(day, F.lit(" "), F.lpad(F.pmod(bid_hour, F.lit(24)).cast("string"), 2, "0"), F.lit(":00"))


def day_text(bid_hour: Column | str) -> Column:
    """``yyyy-MM-dd`` text of the day holding an hour count."""
    return F.date_from_unix_date(F.floor(_col(bid_hour) / 24).cast("int")).cast("string")


def convert_date(text: Column | str) -> Column:
    """Reformat ``H-d-M-yyyy`` bid-date text as ``yyyy-MM-dd HH:00`` (NULL when invalid)."""
    return hour_text(parse_bid_hour(text))


def strict_convert_date(text: Column | str) -> Column:
    """As :func:`convert_date`, but a non-NULL text that is not a valid hour raises an error."""
    text = _col(text)
    hour = parse_bid_hour(text)
    return F.when(text.isNull(), F.lit(None).cast("string")).when(hour.isNull(), F.raise_error(F.concat(F.lit("not a valid bid hour: "), text)).cast("string")).otherwise(hour_text(hour))


def epoch_seconds_ntz(ts: Column | str) -> Column:
    """Whole seconds since the epoch of a TIMESTAMP_NTZ, independent of the session zone."""
    ts = _col(ts)
    return (
        F.unix_date(ts.cast("date")).cast("long") * 86400
        + F.hour(ts).cast("long") * 3600
        + F.minute(ts).cast("long") * 60
        + F.second(ts).cast("long")
    )
