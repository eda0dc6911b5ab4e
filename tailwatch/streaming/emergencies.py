"""Live tables that track emergency squawks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailwatch.functions.labels import blank_to_null, emergency_label, is_emergency
from tailwatch.functions.numbers import to_fpm
from tailwatch.functions.rules import DEFAULT_THRESHOLDS, Thresholds
from tailwatch.functions.times import CONTACT_GAP_S
from tailwatch.operators.enrichment import with_hub
from tailwatch.runtime import run_concurrently, materialize
from tailwatch.streaming.live_table import LiveTable, read_prior_rows_in_range
from tailwatch.warehouse.tables import partition_by_day, single_partition


class EmergencyLog(LiveTable):
    """One entry per aircraft and emergency code, with the callsign and hub of its latest report."""

    inputs = ("batch_time", "icao24", "callsign", "latitude", "longitude", "squawk")

    def __init__(self, spark: SparkSession, path: str, airports: DataFrame):
        super().__init__(spark, path)
        self.airports = airports
        schema = (
            "icao24 string, alert string, first_time long, last_time long, reports long, "
            "callsign string, hub string, hub_km long"
        )
        self.entries = self.stored(
            "entries", schema, single_partition(), append_only=True
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        reports_df = with_hub(
            batch_df.filter(is_emergency()), self.airports
        ).withColumns(
            {
                "alert": emergency_label(),
                "first_time": F.col("batch_time"),
                "last_time": F.col("batch_time"),
                "reports": F.lit(1),
                "callsign": blank_to_null(F.col("callsign")),
            }
        )
        self.entries.add(
            materialize(self._combined(reports_df)), batch_id, self._combined
        )

    @staticmethod
    def _combined(entries_df: DataFrame) -> DataFrame:
        return entries_df.groupBy("icao24", "alert").agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("reports").alias("reports"),
            *(
                F.max_by(name, "last_time").alias(name)
                for name in ("callsign", "hub", "hub_km")
            ),
        )

    def read(self) -> DataFrame:
        return self._combined(self.entries.read())


class EmergencyDescents(LiveTable):
    """Emergency squawks paired with steep descents of the same aircraft within ``within_s`` seconds.

    Both types of report are logged. Each pair is appended exactly once, by the micro-batch that contains
    whichever of its two reports arrives last. ``within_s`` must not exceed one day.
    """

    inputs = ("batch_time", "icao24", "squawk", "vertical_rate")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
        within_s: int = CONTACT_GAP_S,
    ):
        super().__init__(spark, path)
        self.descent = thresholds.rule("Steep descent")
        self.within_s = within_s
        shared_fields = "squawk string, vertical_rate_fpm long"
        signal_schema = f"icao24 string, batch_time long, {shared_fields}"
        pair_schema = (
            f"icao24 string, emergency_time long, descent_time long, {shared_fields}"
        )
        self.signals = self.stored(
            "signals", signal_schema, partition_by_day("batch_time"), append_only=True
        )
        self.pairs = self.stored(
            "pairs",
            pair_schema,
            partition_by_day("emergency_time", "emergency_date"),
            append_only=True,
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        reports_df = batch_df.withColumn(
            "vertical_rate_fpm", to_fpm(F.col("vertical_rate"))
        )
        incoming_df = materialize(
            reports_df.filter(is_emergency() | self.descent.broken).select(
                self.signals.schema.names
            )
        )
        existing_df = read_prior_rows_in_range(
            self.signals, incoming_df, "batch_time", batch_id, self.within_s
        )
        signals_df = existing_df.withColumn("is_new", F.lit(False)).unionByName(
            incoming_df.withColumn("is_new", F.lit(True))
        )
        run_concurrently(
            self.spark,
            lambda: self.pairs.add(materialize(self._new_pairs(signals_df)), batch_id),
            lambda: self.signals.add(incoming_df, batch_id, order=["batch_time"]),
        )

    def _new_pairs(self, signals_df: DataFrame) -> DataFrame:
        """Find new pairs with an equi-join on aircraft and time bucket, limiting each report to three buckets."""
        bucket = F.floor(F.col("batch_time") / self.within_s)
        emergencies_df = signals_df.filter(is_emergency()).select(
            "icao24",
            F.explode(F.array(bucket - 1, bucket, bucket + 1)).alias("slot"),
            F.col("batch_time").alias("emergency_time"),
            "squawk",
            F.col("is_new").alias("new_emergency"),
        )
        descents_df = signals_df.filter(self.descent.broken).select(
            "icao24",
            bucket.alias("slot"),
            F.col("batch_time").alias("descent_time"),
            "vertical_rate_fpm",
            "is_new",
        )
        is_in_range = (
            F.abs(F.col("emergency_time") - F.col("descent_time")) <= self.within_s
        )
        return emergencies_df.join(descents_df, ["icao24", "slot"]).filter(
            is_in_range & (F.col("new_emergency") | F.col("is_new"))
        )

    def read(self) -> DataFrame:
        return self.pairs.read()
