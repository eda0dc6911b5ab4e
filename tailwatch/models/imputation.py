"""Model-based imputation of missing values in reports."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tailwatch.functions.numbers import bin_index
from tailwatch.functions.times import HOUR_S
from tailwatch.models.trees import BinnedTree, is_held_out
from tailwatch.operators.sequences import with_bounded_window
from tailwatch.schemas import STATE_KEY

# Maximum time over which a climb or descent is extrapolated from the last known altitude.
MAX_DEAD_RECKONING_S = 330


def impute_ground_state(raw_df: DataFrame) -> DataFrame:
    """Predict the on-ground probability for reports with a null ``on_ground`` flag and for held-out aircraft."""
    features = {
        "altitude": bin_index(F.col("baro_altitude"), 0, 4000, 100),
        "speed": bin_index(F.col("velocity"), 0, 100, 2.5),
        "vertical_speed": bin_index(F.abs("vertical_rate"), 0, 3, 0.25),
    }
    model = BinnedTree.fit(raw_df.filter(~is_held_out()), features, F.col("on_ground"))
    return model.predict(
        raw_df.filter(is_held_out() | F.col("on_ground").isNull())
    ).select(
        *STATE_KEY,
        is_held_out().alias("held_out"),
        F.col("prediction").alias("probability"),
        (F.col("prediction") >= 0.5).alias("predicted_on_ground"),
    )


def impute_missing_altitude(
    raw_df: DataFrame, lookback_s: int = HOUR_S // 2
) -> DataFrame:
    """Predict the altitude in meters for airborne reports that lack one or belong to held-out aircraft.

    The last known altitude is extrapolated using the vertical rate, and a regression tree predicts the
    residual. If no altitude is known within ``lookback_s`` seconds, the tree predicts the full altitude.
    """

    def get_last_known_reading(window: WindowSpec) -> dict[str, Column]:
        reading = F.when(
            F.col("baro_altitude").isNotNull(),
            F.struct("batch_time", "baro_altitude", "vertical_rate"),
        )
        return {
            "known": F.last(reading, ignorenulls=True).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )
        }

    elapsed_s = F.col("batch_time") - F.col("known.batch_time")
    rate, prev_rate = (
        F.coalesce(name, F.lit(0.0))
        for name in ("vertical_rate", "known.vertical_rate")
    )
    altitude_delta = (
        _clamp(rate + prev_rate, -50, 50)
        / 2
        * F.least(elapsed_s, F.lit(MAX_DEAD_RECKONING_S))
    )
    baseline_altitude = F.col("reckoned")
    airborne_df = (
        with_bounded_window(
            raw_df, ["icao24"], get_last_known_reading, before_s=lookback_s
        )
        .filter(~F.col("on_ground"))
        .withColumn("known", F.when(elapsed_s <= lookback_s, F.col("known")))
        .withColumn("carried", F.col("known.baro_altitude") + altitude_delta)
        .withColumn(
            "reckoned", F.coalesce(_clamp(F.col("carried"), 0, 20_000), F.lit(0.0))
        )
    )
    features = {
        "elapsed": bin_index(elapsed_s, 0, 1800, 450),
        "speed": bin_index(F.col("velocity"), 0, 300, 15),
        "rate": bin_index(rate, -15, 15, 2),
        "earlier_rate": bin_index(prev_rate, -15, 15, 2),
    }
    residual = _clamp(F.col("baro_altitude") - baseline_altitude, -15_000, 15_000)
    model = BinnedTree.fit(airborne_df.filter(~is_held_out()), features, residual)
    return model.predict(
        airborne_df.filter(is_held_out() | F.col("baro_altitude").isNull())
    ).select(
        *STATE_KEY,
        is_held_out().alias("held_out"),
        (baseline_altitude + F.col("prediction")).alias("predicted_altitude"),
    )


def _clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]`` to limit the effect of sensor spikes, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)
