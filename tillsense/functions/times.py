"""Order-time parsing and calendar fields.

Feed times are UTC wall-clock text without a zone. Parsing appends an explicit
``Z`` so the instant never depends on the session time zone. Calendar fields
(month, day, hour) follow the session zone, which the jobs pin to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillsense.functions.columns import as_col

# Accepted feed forms: a date, or a date with a space- or T-separated time of
# day and optional fractional seconds. Anything else parses to null.
FEED_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d+)?)?$"

# Accepted message forms: ISO 8601 with a T, optional fraction and optional
# zone (Z or an offset), or a space-separated time without zone.
MESSAGE_TIME_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)?"
    r"| \d{2}:\d{2}:\d{2})$"
)


def parse_feed_time(text: Column | str) -> Column:
    """Parse feed order-time text as a UTC TIMESTAMP, null when malformed.

    Impossible dates such as 2023-02-30 are null too. The row is never
    dropped; callers decide what a null time means.
    """
    text = as_col(text)
    with_clock = F.when(F.length(text) == 10, F.concat(text, F.lit(" 00:00:00"))).otherwise(text)
    return F.when(
        text.rlike(FEED_TIME_PATTERN),
        F.concat(with_clock, F.lit("Z")).try_cast("timestamp"),
    )


def parse_message_time(text: Column | str) -> Column:
    """Parse message order-time text as a TIMESTAMP; text without a zone is UTC."""
    text = as_col(text)
    has_zone = text.rlike(r"(Z|[+-]\d{2}(:?\d{2})?)$") & text.contains("T")
    zoned = F.when(has_zone, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(MESSAGE_TIME_PATTERN), zoned.try_cast("timestamp"))


def month_start(ts: Column | str) -> Column:
    """Start of the calendar month of ``ts``, as a TIMESTAMP."""
    return F.date_trunc("month", as_col(ts))


def calendar_day(ts: Column | str) -> Column:
    """Calendar date of ``ts``."""
    return F.to_date(as_col(ts))


def hour_of_day(ts: Column | str) -> Column:
    """Hour of day of ``ts``, 0 to 23."""
    return F.hour(as_col(ts))


def folder_date(path: Column | str) -> Column:
    """The date in a ``date=YYYY-MM-DD`` path segment, null when there is none."""
    found = F.regexp_extract(as_col(path), r"(^|/)date=(\d{4}-\d{2}-\d{2})(/|$)", 2)
    return F.when(found != "", found.try_cast("date"))
