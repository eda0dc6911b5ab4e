"""Jobs that train and apply machine learning models on the history."""

from pyspark.sql import DataFrame, SparkSession

from tailwatch.models import arrivals, corridors, forecast, imputation, phases, scores
from tailwatch.sources.datasets import read_history, read_tables


def learn_ground_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ground flags from altitude, speed and vertical rate, so those reports can be counted.

    Returns one row per report with a null ``on_ground`` or from an aircraft in the ``held_out`` test set, with
    the ``probability`` of being on the ground.
    """
    return imputation.impute_ground_state(read_history(spark, data_dir))


def learn_missing_altitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing altitudes, the most common cause of quality gate failures.

    Returns one row per airborne report with a null altitude or from an aircraft in the ``held_out`` test set.
    The estimate, in metres, uses only the report's other fields and earlier reports.
    """
    return imputation.impute_missing_altitude(read_history(spark, data_dir))


def learn_flight_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster reports into flight phases instead of using fixed thresholds.

    Returns one row per report that has altitude, speed and vertical rate. ``phase`` ranges from 0 to 4, ordered
    by ascending mean altitude.
    """
    return phases.cluster_flight_phases(read_history(spark, data_dir))


def learn_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each airborne report against the baseline for its altitude, which fixed thresholds cannot capture.

    ``score`` is the squared Mahalanobis distance of speed and vertical rate within a 1,500 m altitude ``band``.
    ``outlier`` is true when the score exceeds 13.8.
    """
    return scores.compute_anomaly_scores(read_history(spark, data_dir))


def forecast_hub_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each hub's traffic about an hour ahead and backtest the forecast.

    Returns one row per hub for each of the twelve latest snapshots, with the ``actual`` traffic and a
    ``forecast`` from a model trained only on earlier snapshots.
    """
    return forecast.forecast_hub_traffic(
        *read_tables(spark, data_dir, "state_vectors", "airports")
    )


def predict_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which airborne aircraft will land within fifteen minutes, to give advance notice of arrivals.

    Returns one row per airborne report from a held-out aircraft, and per report too recent to have a ``landed``
    label yet.
    """
    return arrivals.predict_landings(read_history(spark, data_dir))


def predict_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the destination hub of airborne aircraft, which the feed does not provide.

    Returns one row per airborne report from a held-out aircraft, with the ``predicted`` hub and the actual
    ``destination``, the hub near which it was next on the ground.
    """
    return arrivals.predict_destination(
        *read_tables(spark, data_dir, "state_vectors", "airports")
    )


def cluster_flight_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster flight paths into shared corridors and flag outliers.

    Returns one row per leg of the ``flight_legs`` job: its ``corridor``, the corridor's flight count, and the
    maximum distance of the leg's reports from the corridor axis. ``status`` explains unassigned legs: ``strays``
    (deviates from a corridor it mostly follows), ``alone`` (follows no shared corridor) or ``too_short`` (too
    short to define a path). The first two are flagged as ``outlier``.
    """
    return corridors.cluster_flight_paths(read_history(spark, data_dir))
