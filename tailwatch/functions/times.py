"""Convert epoch seconds to timestamps, dates and windows in UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_S = 3600
DAY_S = 86400

# Maximum gap between reports that still counts as continuous contact.
CONTACT_GAP_S = 900

# The first second of the year 1 and the last of the year 9999.
MIN_EPOCH = -62_135_596_800
MAX_EPOCH = 253_402_300_799


def floor_epoch(epoch: Column, step_s: int) -> Column:
    """Round ``epoch`` down to a multiple of ``step_s``."""
    return epoch - F.pmod(epoch, F.lit(step_s))


def snapshot_ts(epoch: Column) -> Column:
    """Convert ``epoch`` to a timestamp; out-of-range values become null so that they cannot fail a job."""
    return F.when(epoch.between(MIN_EPOCH, MAX_EPOCH), F.timestamp_seconds(epoch))


def utc_date(epoch: Column) -> Column:
    """Convert ``epoch`` to a UTC date, clamped to the supported date range."""
    clamped = (
        F.when(epoch < MIN_EPOCH, MIN_EPOCH)
        .when(epoch > MAX_EPOCH, MAX_EPOCH)
        .otherwise(epoch)
    )
    return F.date_from_unix_date(F.floor(clamped / DAY_S).cast("int"))


def now_epoch() -> Column:
    """Return the current time in epoch seconds."""
    return F.unix_seconds(F.current_timestamp())
