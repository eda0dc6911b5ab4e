"""Rounding, percentages and aviation units."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Conversion factors from the feed's metric units.
FEET_PER_METRE = 3.28084
KNOTS_PER_MPS = 1.94384
FPM_PER_MPS = 196.85


def whole(value: Column) -> Column:
    """Round a double to a bigint, with ties away from zero; null on overflow.

    Equivalent to ``round``, but avoids its per-row decimal allocation.
    """
    rounded = F.rint(value)
    is_tie = F.abs(value - rounded) == 0.5
    return (
        F.when(is_tie, value + F.signum(value) * 0.5)
        .otherwise(rounded)
        .try_cast("long")
    )


def to_feet(metres: Column) -> Column:
    """Convert metres to whole feet."""
    return whole(metres * FEET_PER_METRE)


def to_knots(mps: Column) -> Column:
    """Convert metres per second to whole knots."""
    return whole(mps * KNOTS_PER_MPS)


def to_fpm(mps: Column) -> Column:
    """Convert metres per second to whole feet per minute."""
    return whole(mps * FPM_PER_MPS)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half up to one decimal place.

    Integer arithmetic keeps ties exact: 23 of 80 is 28.8, where doubles would give 28.7.
    """
    return F.call_function("div", part * 2000 + total, total * 2) / 10.0


def grid_index(degrees: Column, cell_degrees: float) -> Column:
    """Return the index of the grid cell containing a coordinate, counted from zero degrees."""
    return F.floor(degrees / cell_degrees).try_cast("int")


def bin_index(value: Column, low: float, high: float, step: float) -> Column:
    """Return a value's bin index, clamping out-of-range values to the edge bins and mapping null to -1."""
    clamped = F.least(F.greatest(value, F.lit(low)), F.lit(high))
    return F.when(value.isNull(), -1).otherwise(F.floor((clamped - low) / step))
