"""Weather unit conversion and exact, partition-independent means."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalwise.schema import MEASURE_FACTORS

#: From here on a double has no digits after the point, and decimals take over from longs.
LARGE = float(1 << 52)
#: Longs are summed up in two parts, split at this bit.
HALF = 26


def rescale_measures(df: DataFrame, factors: dict[str, tuple[str, float]] = MEASURE_FACTORS) -> DataFrame:
    """Add physical-unit columns: ``out = source x factor``, unrounded; null stays null."""
    return df.withColumns({out: F.col(src) * F.lit(factor) for out, (src, factor) in factors.items()})


def exact_mean(col: Column | str, digits: int = 6) -> Column:
    """Mean of the non-null values, summed in fixed point with ``digits`` decimals.

    Floating-point sums depend on the order in which partitions are combined,
    so a plain ``avg`` can differ in its last bits between runs with different
    partitioning. The measures carry at most six decimals, so summing them as
    decimal integers of 10**-digits units is exact and associative, and the mean is
    the same whatever the partition layout. Values have up to 22 digits before
    the point, and their sum 32. NaN and infinite values count as missing; the mean is null when
    nothing is left.
    """
    scaled, whole = _scaled(col, digits)
    large = F.when(F.abs(scaled) >= LARGE, F.round(scaled).try_cast("decimal(28,0)"))
    # Longs add up far faster than decimals. Split in two, their sums stay within a long for 2**37 rows.
    high, low = F.sum(F.shiftright(whole, HALF)), F.sum(whole.bitwiseAND(F.lit((1 << HALF) - 1)))
    parts = [high.cast("decimal(20,0)") * F.lit(1 << HALF).cast("decimal(9,0)"), low.cast("decimal(20,0)"), F.sum(large)]
    total = sum((F.coalesce(p, F.lit(0)).cast("decimal(37,0)") for p in parts[1:]), F.coalesce(parts[0], F.lit(0)).cast("decimal(37,0)"))
    count = F.count(whole) + F.count(large)
    return F.try_divide(F.try_divide(total.cast("double"), count.cast("double")), F.lit(float(10 ** digits)))


def exact_mean_parts(name: str, digits: int = 6) -> list[Column]:
    """The sum and the count behind ``exact_mean`` of a column, to be added up further."""
    fixed = _fixed_point(name, digits)
    return [F.sum(fixed).alias(f"{name}_sum"), F.count(fixed).alias(f"{name}_count")]


def exact_mean_of_parts(name: str, digits: int = 6) -> Column:
    """``exact_mean`` from the sums of its parts."""
    return F.try_divide(F.try_divide(F.sum(f"{name}_sum").cast("double"), F.sum(f"{name}_count").cast("double")), F.lit(float(10 ** digits)))


def exact_sum(col: Column | str, digits: int = 6) -> Column:
    """Sum in the same fixed point as ``exact_mean``; 0 when there are no values."""
    return F.coalesce(F.sum(_fixed_point(col, digits)).cast("double") / F.lit(float(10 ** digits)), F.lit(0.0))


def _scaled(col: Column | str, digits: int) -> tuple[Column, Column]:
    """A value in units of 10**-digits, and the same rounded to a long, which is null for large values."""
    c = F.col(col) if isinstance(col, str) else col
    scaled = c * F.lit(10 ** digits)
    # Rounding half away from zero, as ``round`` does, but without a decimal object for each value.
    nearest = F.rint(scaled)
    rounded = F.when(F.abs(scaled - nearest) == 0.5, scaled + F.signum(scaled) / 2).otherwise(nearest)
    return scaled, F.when(F.abs(scaled) < LARGE, rounded.cast("long"))


def _fixed_point(col: Column | str, digits: int) -> Column:
    scaled, whole = _scaled(col, digits)
    return F.when(F.abs(scaled) < LARGE, whole.cast("decimal(28,0)")).otherwise(F.round(scaled).try_cast("decimal(28,0)"))
