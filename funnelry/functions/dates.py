"""Lenient-but-safe parsing of delivered date and time text.

Feeds carry dates as text in many shapes. Only ISO text is accepted: a real
calendar day ``yyyy-MM-dd``, optionally followed by ``T`` or a space,
``HH:MM:SS``, an optional fraction and an optional ``Z`` or ``+HH:MM`` offset.
An offset converts to UTC. Anything else (bare years, epoch numbers, ``now``,
``dd/MM/yyyy``, impossible days, blanks) becomes NULL. The text is not trimmed.

All instants are read in UTC, so jobs run with ``spark.sql.session.timeZone``
set to UTC (see :func:`funnelry.session.use_utc`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted shape of date and date-time text.
ISO_DATETIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?\z"
)


def parse_instant(col: Column) -> Column:
    """ISO text -> TimestampType (UTC instant, fraction kept); other text -> NULL.

    ``try_cast`` rejects impossible days and times, the pattern rejects the
    shapes Spark would otherwise accept (``2024``, ``now``, padded text).
    """
    return F.when(col.rlike(ISO_DATETIME_PATTERN), col.try_cast("timestamp"))


def parse_timestamp(col: Column) -> Column:
    """ISO text -> UTC timestamp truncated to whole seconds."""
    return F.date_trunc("second", parse_instant(col))


def parse_date(col: Column) -> Column:
    """ISO text -> the UTC calendar day of the instant it names."""
    return F.to_date(parse_instant(col))


def month_number(col: Column) -> Column:
    """Months since year 0, so that neighbouring months differ by one."""
    return F.year(col) * 12 + F.month(col) - 1


def month_number_text(col: Column) -> Column:
    """'yyyy-MM' of a month number."""
    return F.format_string("%04d-%02d", F.floor(col / 12), col % 12 + 1)


def month_text(col: Column) -> Column:
    """'yyyy-MM' of a date or timestamp; NULL stays NULL."""
    return F.date_format(col, "yyyy-MM")
