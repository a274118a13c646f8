"""Strict day parsing and week keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_iso_date(text: Column | str) -> Column:
    """Date of ``YYYY-MM-DD`` text naming a real calendar day, else null.

    Unlike ``to_date`` this never raises, so it can be used to find bad values.
    """
    t = F.col(text) if isinstance(text, str) else text
    return F.when((F.length(t) == 10) & t.rlike(ISO_DAY_PATTERN), t.try_cast("date"))


def iso_week(day: Column | str) -> Column:
    """ISO 8601 week number (1-53) of a date."""
    return F.weekofyear(F.col(day) if isinstance(day, str) else day)


def iso_week_year(day: Column | str) -> Column:
    """ISO 8601 week-numbering year of a date."""
    return F.extract(F.lit("YEAROFWEEK"), F.col(day) if isinstance(day, str) else day)
