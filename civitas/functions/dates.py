"""Date expressions for incident export text (``MM/dd/yyyy hh:mm:ss AM``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date is read only from a zero-padded ``MM/dd/yyyy`` prefix at the very start.
_PREFIX = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}"


def leading_date(text: Column) -> Column:
    """The calendar day named by a leading ``MM/dd/yyyy``, else null.

    Impossible days (``02/30/2015``, month 13), other layouts, a leading space
    and null text all give null; whatever follows the prefix is ignored.
    """
    return F.when(text.rlike(_PREFIX), F.try_to_date(F.substring(text, 1, 10), "MM/dd/yyyy"))


def month_text(day: Column) -> Column:
    """Two-digit month text, ``01``-``12``."""
    return F.date_format(day, "MM")


def year_text(day: Column) -> Column:
    """Four-digit year text."""
    return F.date_format(day, "yyyy")


def weekday_monday0(day: Column) -> Column:
    """Day of week with Monday 0 through Sunday 6."""
    return F.weekday(day)


def iso_week(day: Column) -> Column:
    """ISO-8601 week number, 1-53."""
    return F.weekofyear(day)


def export_timestamp(text: Column) -> Column:
    """Parse exactly ``MM/dd/yyyy hh:mm:ss AM`` (or ``PM``) naming a real time, else null.

    ``12 AM`` is hour 0 and ``12 PM`` hour 12.
    """
    pattern = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)\z"
    return F.when(text.rlike(pattern), F.try_to_timestamp(text, F.lit("MM/dd/yyyy hh:mm:ss a")))
