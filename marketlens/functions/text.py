"""Text predicates and parsers shared by the operators."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Email shape accepted on profile edits: one '@', no white space, a dot inside
# the domain. ``\z`` anchors at the very end (Java's ``$`` would allow a final
# newline).
EMAIL_PATTERN = r"^[^\s@]+@[^\s@]+\.[^\s@]+\z"

# Clock time H:MM or HH:MM, hour 0-23, minute 00-59.
CLOCK_PATTERN = r"^([01]?[0-9]|2[0-3]):([0-5][0-9])\z"


def is_blank(c: Column) -> Column:
    """NULL or the empty string (the marketplace application treats both as missing)."""
    return c.isNull() | (c == F.lit(""))


def is_email(c: Column) -> Column:
    return F.coalesce(c.rlike(EMAIL_PATTERN), F.lit(False))


def ascii_lower(c: Column) -> Column:
    """``c`` with A-Z in lower case: enough to find plain words, and far cheaper to begin with than Unicode's rules."""
    return F.translate(c, ascii_uppercase, ascii_lowercase)


def comparable_email(c: Column) -> Column:
    """The email in lower case without surrounding white space."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def scheduled_at(service_date: Column, service_time: Column) -> Column:
    """Appointment instant from the date and a free-text clock time.

    NULL when the trimmed time is not H:MM or HH:MM, so such bookings sort last.
    """
    t = F.trim(service_time)
    ok = t.rlike(CLOCK_PATTERN)
    hour = F.regexp_extract(t, CLOCK_PATTERN, 1).cast("int")
    minute = F.regexp_extract(t, CLOCK_PATTERN, 2).cast("int")
    ts = F.make_timestamp_ntz(F.year(service_date), F.month(service_date),
                              F.dayofmonth(service_date), hour, minute, F.lit(0))
    return F.when(ok & service_date.isNotNull(), ts)


def is_clock_time(service_time: Column) -> Column:
    return F.coalesce(F.trim(service_time).rlike(CLOCK_PATTERN), F.lit(False))
