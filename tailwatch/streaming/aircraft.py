"""Live tables of each aircraft's last known state and contact sessions."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tailwatch import schemas
from tailwatch.functions.times import CONTACT_GAP_S, DAY_S
from tailwatch.operators.joins import first_per_key
from tailwatch.operators.loads import STAGED_ORDER, drop_unpositioned, has_null_key
from tailwatch.runtime import materialize
from tailwatch.streaming.live_table import LiveTable
from tailwatch.streaming.runner import DEFAULT_INTERVAL_S
from tailwatch.warehouse.locations import Location
from tailwatch.warehouse.tables import partition_by_day, single_partition


class LastKnown(LiveTable):
    """The latest report for each aircraft, including aircraft missing from the latest snapshot.

    Ties are broken in favor of the initial history, then the earliest delivery. Each micro-batch appends
    its latest report per aircraft to a log, which is deduplicated on read.
    """

    inputs = tuple(schemas.STAGED.names)

    def __init__(
        self, spark: SparkSession, path: str, history: DataFrame | None = None
    ):
        super().__init__(spark, path)
        self.history = history
        self.states = self.stored(
            "states", schemas.STAGED, single_partition(), append_only=True
        )

    def start(
        self, stream_df: DataFrame, interval_s: float | None = DEFAULT_INTERVAL_S
    ) -> StreamingQuery:
        """Start the query, first bootstrapping the table from the initial history if there is no checkpoint."""
        if (
            self.history is not None
            and not Location(self.spark, self.checkpoint).exists()
        ):
            latest_df = first_per_key(
                self.history.select(schemas.STATE.names),
                ["icao24"],
                [F.desc("batch_time")],
            )
            self.states.publish(latest_df, [], version=-1)
        return super().start(stream_df, interval_s)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = (
            drop_unpositioned(batch_df)
            .filter(~has_null_key())
            .select(schemas.STAGED.names)
        )
        self.states.add(materialize(self._newest(valid_df)), batch_id, self._newest)

    def read(self) -> DataFrame:
        return self._newest(self.states.read()).select(schemas.STATE.names)

    @staticmethod
    def _newest(df: DataFrame) -> DataFrame:
        return first_per_key(
            df,
            ["icao24"],
            [F.desc("batch_time"), *map(F.asc_nulls_first, STAGED_ORDER)],
        )


class ContactSessions(LiveTable):
    """Sessions of continuous contact with each aircraft; a late report can merge two sessions.

    Sessions are partitioned by end date, and only the affected partitions are rewritten.
    """

    inputs = ("batch_time", "icao24", "latitude", "longitude", "on_ground")

    def __init__(self, spark: SparkSession, path: str, max_gap_s: int = CONTACT_GAP_S):
        super().__init__(spark, path)
        self.max_gap_s = max_gap_s
        schema = (
            "icao24 string, start_time long, end_time long, reports long, "
            "last_latitude double, last_longitude double, last_on_ground boolean"
        )
        self.sessions = self.stored(
            "sessions", schema, partition_by_day("end_time", "end_date")
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        point_intervals_df = batch_df.select(
            "icao24",
            F.col("batch_time").alias("start_time"),
            F.col("batch_time").alias("end_time"),
            F.lit(1).alias("reports"),
            *(
                F.col(name).alias(f"last_{name}")
                for name in ("latitude", "longitude", "on_ground")
            ),
        )
        # Merge within each day first, leaving at most one interval per aircraft and gap regardless of report count.
        incoming_df = materialize(
            self._joined(point_intervals_df, F.floor(F.col("start_time") / DAY_S))
        )
        if changed_days := self._changed_days(incoming_df, batch_id):
            intervals_df = self.sessions.read(
                changed_days, before=batch_id
            ).unionByName(incoming_df)
            self.sessions.publish(
                self._joined(intervals_df, F.lit(0)),
                changed_days,
                batch_id,
                order=["start_time"],
            )

    def _changed_days(self, incoming_df: DataFrame, batch_id: int) -> list[str]:
        """Return the old and new end-date partitions of the sessions affected by the incoming intervals.

        Earlier partitions are not listed, and files of later sessions are skipped using their statistics.
        """
        gap_s = self.max_gap_s
        bounds_df = incoming_df.agg(
            (F.min("start_time") - gap_s).alias("end_time"),
            (F.max("end_time") + gap_s).alias("until"),
        )
        min_time, max_time, first_day = bounds_df.select(
            "*", self.sessions.partitioning.value().cast("string")
        ).first()
        if min_time is None:
            return []
        existing_df = self.sessions.read(
            [day for day in self.sessions.partitions() if day >= first_day],
            before=batch_id,
        )
        candidates_df = existing_df.filter(
            (F.col("end_time") >= min_time) & (F.col("start_time") <= max_time)
        )
        intervals_df = candidates_df.withColumn("is_new", F.lit(False)).unionByName(
            incoming_df.withColumn("is_new", F.lit(True))
        )
        is_changed = F.max("is_new").over(
            Window.partitionBy("icao24", "period", "session")
        )
        changed_df = (
            self._numbered(intervals_df, F.lit(0))
            .withColumn("is_changed", is_changed)
            .filter("is_changed")
        )
        return self.sessions.partitions_of(changed_df)

    def _numbered(self, intervals_df: DataFrame, period: Column) -> DataFrame:
        """Assign ``session`` IDs per aircraft and ``period``; a gap longer than ``max_gap_s`` starts a new session."""
        window = Window.partitionBy("icao24", "period").orderBy(
            "start_time", "end_time"
        )
        prev_max_end = F.max("end_time").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            intervals_df.withColumn("period", period)
            .withColumn("opens", F.col("start_time") - prev_max_end > self.max_gap_s)
            .withColumn(
                "session",
                F.count_if("opens").over(
                    window.rowsBetween(Window.unboundedPreceding, 0)
                ),
            )
        )

    def _joined(self, intervals_df: DataFrame, period: Column) -> DataFrame:
        return (
            self._numbered(intervals_df, period)
            .groupBy("icao24", "period", "session")
            .agg(
                F.min("start_time").alias("start_time"),
                F.max("end_time").alias("end_time"),
                F.sum("reports").alias("reports"),
                *(
                    F.max_by(name, "end_time").alias(name)
                    for name in intervals_df.columns
                    if name.startswith("last_")
                ),
            )
            .drop("period", "session")
        )

    def read(self) -> DataFrame:
        """Return all sessions; a session is ``closed`` once the feed is more than ``max_gap_s`` past its end."""
        sessions_df = self.sessions.read()
        is_closed = (
            sessions_df.agg(F.max("end_time")).scalar() - F.col("end_time")
            > self.max_gap_s
        )
        is_lost = F.col("closed") & F.col("last_on_ground").eqNullSafe(False)
        return (
            sessions_df.withColumn("closed", is_closed)
            .withColumn("lost_airborne", is_lost)
            .drop("last_on_ground")
        )
