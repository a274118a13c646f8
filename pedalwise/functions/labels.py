"""Code-to-label lookups over literal dictionaries.

Each lookup is a literal map expression that Catalyst constant-folds, so the
label costs one hash probe per row inside generated code. Codes outside the
dictionary, and null codes, give a null label.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from pedalwise.schema import DAY_LABELS, MONTH_LABELS, SEASON_LABELS, WEATHER_LABELS


def label_lookup(code: Column | str, mapping: dict[int, str]) -> Column:
    """Label of an integer code, null for codes outside ``mapping``."""
    literal_map = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in mapping.items()))
    return F.try_element_at(literal_map, F.col(code) if isinstance(code, str) else code)


def season_label(code: Column | str = "season") -> Column:
    return label_lookup(code, SEASON_LABELS)


def weather_label(code: Column | str = "weathersit") -> Column:
    return label_lookup(code, WEATHER_LABELS)


def day_label(code: Column | str = "weekday") -> Column:
    return label_lookup(code, DAY_LABELS)


def month_label(code: Column | str = "mnth") -> Column:
    return label_lookup(code, MONTH_LABELS)
