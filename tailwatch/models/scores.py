"""Anomaly scores fitted per altitude band, as an alternative to fixed thresholds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailwatch.operators.joins import join_lookup
from tailwatch.runtime import materialize
from tailwatch.schemas import STATE_KEY

MIN_BAND_ROWS = 30
MAX_SQUARED_CORRELATION = 0.999

# Chi-squared critical value (2 degrees of freedom), exceeded by 0.1% of bivariate normal samples.
OUTLIER_THRESHOLD = 13.8


def compute_anomaly_scores(
    raw_df: DataFrame,
    band_m: float = 1500,
    outlier_threshold: float = OUTLIER_THRESHOLD,
) -> DataFrame:
    """Score airborne reports by the squared Mahalanobis distance of speed and vertical rate within each altitude band.

    The score is null if the band has too few rows, or if the two features are constant or nearly collinear.
    """
    airborne_df = raw_df.filter(~F.col("on_ground")).dropna(
        subset=["baro_altitude", "velocity", "vertical_rate"]
    )
    banded_df = airborne_df.select(
        *STATE_KEY,
        F.floor(F.col("baro_altitude") / band_m).try_cast("int").alias("band"),
        "velocity",
        "vertical_rate",
    )
    feature_cols = ["velocity", "vertical_rate"]
    correlation = F.col("correlation")
    band_stats_df = (
        banded_df.groupBy("band")
        .agg(
            *(F.avg(name).alias(f"mean_{name}") for name in feature_cols),
            *(
                F.when(F.min(name) < F.max(name), F.stddev_samp(name)).alias(
                    f"spread_{name}"
                )
                for name in feature_cols
            ),
            F.when(F.count("*") >= MIN_BAND_ROWS, F.covar_samp(*feature_cols)).alias(
                "covariance"
            ),
        )
        .withColumn(
            "correlation",
            F.try_divide(
                "covariance", F.col("spread_velocity") * F.col("spread_vertical_rate")
            ),
        )
        .filter(correlation * correlation < MAX_SQUARED_CORRELATION)
    )
    speed_z, rate_z = (
        (F.col(name) - F.col(f"mean_{name}")) / F.col(f"spread_{name}")
        for name in feature_cols
    )
    score = (
        speed_z * speed_z - 2 * correlation * speed_z * rate_z + rate_z * rate_z
    ) / (1 - correlation * correlation)
    return (
        join_lookup(banded_df, materialize(band_stats_df), ["band"], "left")
        .select(*STATE_KEY, "band", score.alias("score"))
        .withColumn(
            "outlier", F.coalesce(F.col("score") > outlier_threshold, F.lit(False))
        )
    )
