"""Boolean row flags derived from code columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from pedalwise.schema import PEAK_HOUR_RANGES, WEEKEND_CODES


def peak_hour_flag(hr: Column | str = "hr", ranges=PEAK_HOUR_RANGES) -> Column:
    """True when the hour lies in one of the inclusive peak ranges, on every day."""
    col = F.col(hr) if isinstance(hr, str) else hr
    return reduce(lambda a, b: a | b, [col.between(lo, hi) for lo, hi in ranges])


def weekend_flag(weekday: Column | str = "weekday", codes=WEEKEND_CODES) -> Column:
    """True for the weekend codes of the weekday column; holidays are not considered."""
    col = F.col(weekday) if isinstance(weekday, str) else weekday
    return col.isin(*codes)
