"""Column expressions: labels, flags, unit conversion, dates and exact means."""

from pedalwise.functions.dates import iso_week, iso_week_year, parse_iso_date
from pedalwise.functions.flags import peak_hour_flag, weekend_flag
from pedalwise.functions.labels import day_label, label_lookup, month_label, season_label, weather_label
from pedalwise.functions.measures import exact_mean, rescale_measures

__all__ = [
    "day_label", "exact_mean", "iso_week", "iso_week_year", "label_lookup", "month_label",
    "parse_iso_date", "peak_hour_flag", "rescale_measures", "season_label", "weather_label",
    "weekend_flag",
]
