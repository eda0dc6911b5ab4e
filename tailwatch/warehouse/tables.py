"""Path-based Parquet tables that need no catalog or table format.

Spark's overwrite mode is not atomic: it deletes the old files before writing the new ones, so readers
see no data in between and a crash loses both. Instead, replacement data is written to a staging
directory and renamed to the next ``version=<n>`` directory, and readers use the highest version.
"""

import json
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, StructField, StructType

from tailwatch import schemas
from tailwatch.functions.times import utc_date
from tailwatch.warehouse.locations import Location, Owned

LATEST = float("inf")

# Maximum number of version directories read for a single log partition.
MAX_LOG_VERSIONS = 12

_SCHEMA_FILE = "_schema-"
_FOLDED_SINCE = "_since-"


def _list_versions(directory: Location) -> list[int]:
    return sorted(
        int(name.removeprefix("version=")) for name in directory.names("version=")
    )


class TableDirectory:
    """A table's root directory, which stores the schema used to read its data files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Location(spark, path)

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return bool(self.folder.names(_SCHEMA_FILE))

    @cached_property
    def schema(self) -> StructType:
        """The latest stored schema."""
        schema_files = self.folder.names(_SCHEMA_FILE)
        if not schema_files:
            raise FileNotFoundError(f"there is no table at {self.folder.path}")
        return StructType.fromJson(
            json.loads((self.folder / schema_files[-1]).read_text())
        )

    def create(self, schema: StructType) -> None:
        """Create an empty table if none exists. Raise ``FileExistsError`` if the directory holds unrelated files."""
        if self.exists():
            return
        if self.folder.names():
            raise FileExistsError(
                f"{self.folder.path} holds files that are not a table of this library"
            )
        self._record_schema(schema)

    def evolve_schema(self, target_schema: StructType) -> list[str]:
        """Add missing columns and return their names. No files are rewritten; existing rows read them as null."""
        for field in self.schema:
            if (
                field.name in target_schema.names
                and target_schema[field.name].dataType != field.dataType
            ):
                raise TypeError(
                    f"{self.folder.path}: the type of {field.name} cannot be changed"
                )
        missing_columns = [
            name for name in target_schema.names if name not in self.schema.names
        ]
        if missing_columns:
            extra_fields = [
                field for field in self.schema if field.name not in target_schema.names
            ]
            self._record_schema(StructType(target_schema.fields + extra_fields))
        return missing_columns

    def _record_schema(self, schema: StructType) -> None:
        schema_version = len(self.folder.names(_SCHEMA_FILE))
        with self.folder.draft() as staging_file:
            staging_file.write_text(schema.toNullable().json())
            staging_file.move_to(
                self.folder / f"{_SCHEMA_FILE}{schema_version:04d}.json"
            )
        self.schema = schema.toNullable()


class Table(TableDirectory):
    """An unpartitioned table that supports appends and full overwrites."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._published: list[Owned] = []

    def location(self) -> Location:
        """Return the directory that holds the current version as plain Parquet files."""
        return self.folder / f"version={max(_list_versions(self.folder), default=0)}"

    def read(self) -> DataFrame:
        """Read the current version. The result is unaffected by the next :meth:`replace`."""
        current_dir = self.location()
        return self.spark.read.schema(self.schema).parquet(
            *([current_dir.path] if current_dir.exists() else [])
        )

    def is_empty(self) -> bool:
        """Return whether the table has no rows."""
        return not _list_versions(self.folder) or self.read().isEmpty()

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as new files, filling missing columns with nulls."""
        df.to(self.schema).write.mode("append").parquet(self.location().path)

    def replace(self, df: DataFrame) -> None:
        """Atomically overwrite the table with ``df``, creating the table if needed.

        Of the versions written by this instance, the last two are retained for in-flight readers.
        """
        self.create(df.schema)
        with self.folder.draft() as staging_dir:
            df.to(self.schema).write.parquet(staging_dir.path)
            version = max(_list_versions(self.folder), default=-1) + 1
            self._published.append(
                staging_dir.move_to(self.folder / f"version={version}")
            )
        if len(self._published) > 2:
            self._published.pop(0).discard()

    def retired(self) -> list[str]:
        """Return the paths of superseded versions. New readers ignore them, so they can be expired."""
        return [
            f"{self.folder.path}/version={version}"
            for version in _list_versions(self.folder)[:-1]
        ]


@dataclass(frozen=True)
class Partitioning:
    """A partition column's name, data type and the expression that derives it."""

    name: str
    kind: DataType
    value: Callable[[], Column]


def partition_by_day(epoch_col: str, name: str = "snapshot_date") -> Partitioning:
    """Partition by the UTC date of an epoch-seconds column."""
    return Partitioning(name, DateType(), lambda: utc_date(F.col(epoch_col)))


def single_partition() -> Partitioning:
    """Put all rows in one partition, for logs whose keys have no time component."""
    return Partitioning("part", schemas.INT, lambda: F.lit(0))


class PartitionedTable(TableDirectory):
    """A table laid out as ``<partition>=<value>/version=<n>``, with atomic overwrites per partition.

    A crash leaves each partition with either its old rows or its new ones, and a retried step
    can still read the version it started from.
    """

    def __init__(self, spark: SparkSession, path: str, partitioning: Partitioning):
        super().__init__(spark, path)
        self.partitioning = partitioning
        self._published: dict[str, dict[int, Owned]] = {}

    def partitions(self) -> list[str]:
        """Return the stored partition values as sorted strings."""
        return self._partitions_in(self.folder)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values of ``df`` as sorted strings."""
        partitions_df = df.select(
            self.partitioning.value().cast("string").alias("partition")
        )
        return sorted(row.partition for row in partitions_df.distinct().collect())

    def versions(self, partition: str) -> list[int]:
        """Return the stored versions of a partition, oldest first."""
        return _list_versions(self.folder / f"{self.partitioning.name}={partition}")

    def location(self, partition: str, version: int) -> Location:
        """Return the directory for the given partition and version."""
        return self.folder / f"{self.partitioning.name}={partition}/version={version}"

    def current_versions(
        self, partitions: Iterable[str] | None = None, before: float = LATEST
    ) -> dict[str, int]:
        """Return the latest version below ``before`` for each partition that has one."""
        selected = self.partitions() if partitions is None else partitions
        return {
            part: version
            for part in selected
            for version in self.versions(part)
            if version < before
        }

    def next_version(self, partitions: Iterable[str] | None = None) -> int:
        """Return a version number higher than any existing version of the given partitions."""
        return max(self.current_versions(partitions).values(), default=-1) + 1

    def retired(self) -> list[str]:
        """Return the paths of superseded versions. New readers ignore them, so they can be expired."""
        return [
            self.location(part, version).path
            for part in self.partitions()
            for version in self.versions(part)[:-1]
        ]

    def read(
        self, partitions: Iterable[str] | None = None, before: float = LATEST
    ) -> DataFrame:
        """Read some or all partitions as they were prior to version ``before``, without listing other partitions."""
        return self.read_partitioned(partitions, before).drop(self.partitioning.name)

    def read_partitioned(
        self, partitions: Iterable[str] | None = None, before: float = LATEST
    ) -> DataFrame:
        """Like :meth:`read`, but include the partition column last to allow partition pruning."""
        return self._read_versions(self.current_versions(partitions, before).items())

    def _read_versions(self, versions: Iterable[tuple[str, int]]) -> DataFrame:
        paths = [
            self.location(partition, version).path for partition, version in versions
        ]
        dir_fields = [
            StructField(self.partitioning.name, self.partitioning.kind),
            StructField("version", schemas.LONG),
        ]
        reader = self.spark.read.schema(
            StructType(self.schema.fields + dir_fields)
        ).option("basePath", self.folder.path)
        return reader.parquet(*paths).drop("version")

    def is_empty(self) -> bool:
        """Return whether the table has no rows."""
        return not self.partitions() or self.read().isEmpty()

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` by partition value to avoid every task writing a small file to every partition.

        Spark splits large partitions across multiple tasks according to their size.
        """
        partition_col = self.partitioning.name
        return (
            df.withColumn(partition_col, self.partitioning.value())
            .hint("rebalance", partition_col)
            .drop(partition_col)
        )

    def append(
        self,
        df: DataFrame,
        partitions: Iterable[str] | None = None,
        order: Iterable[str] = (),
    ) -> None:
        """Append ``df``, sorted by ``order`` within each file. Pass its ``partitions`` to avoid listing the others."""
        partition_col = self.partitioning.name
        version = F.lit(0)
        if rewritten_versions := {
            part: v for part, v in self.current_versions(partitions).items() if v
        }:
            version_map = F.from_json(
                F.lit(json.dumps(rewritten_versions)), "map<string, long>"
            )
            version = F.coalesce(
                version_map[F.col(partition_col).cast("string")], version
            )
        output_df = self._with_partition(df).withColumn("version", version)
        writer = output_df.sortWithinPartitions(
            partition_col, "version", *order
        ).write.partitionBy(partition_col, "version")
        writer.mode("append").parquet(self.folder.path)

    def append_in_order(self, df: DataFrame) -> None:
        """Append a small DataFrame as one file per partition, in ascending order so that a crash leaves no gaps."""
        partition_col = self.partitioning.name
        with self.folder.draft() as staging_dir:
            self._with_partition(df).repartition(partition_col).write.partitionBy(
                partition_col
            ).parquet(staging_dir.path)
            for partition in self._partitions_in(staging_dir):
                source_dir = staging_dir / f"{partition_col}={partition}"
                target_dir = self.location(
                    partition, max(self.versions(partition), default=0)
                )
                for file_name in source_dir.names():
                    (source_dir / file_name).move_to(target_dir / file_name)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df`` by publishing a new version of every partition."""
        self.create(df.schema)
        self.publish(df, self.partitions(), self.next_version())

    def publish(
        self,
        df: DataFrame,
        partitions: Iterable[str],
        version: int,
        order: Iterable[str] = (),
        validate: Callable[[DataFrame], None] | None = None,
        marks: Mapping[str, str] | None = None,
    ) -> None:
        """Write ``df`` as a new version of its partitions; any of ``partitions`` absent from ``df`` become empty.

        ``validate`` receives the staged rows before they are visible to readers and may raise to abort the commit.
        ``marks`` maps partitions to the name of an empty marker file that is committed together with their data.
        Partitions that already have this version from an interrupted attempt are skipped.
        """
        partition_col = self.partitioning.name
        output_df = self._with_partition(df)
        with self.folder.draft() as staging_dir:
            # Write to a subdirectory because Spark would not read the hidden staging directory itself.
            data_dir = staging_dir / "rows"
            output_df.sortWithinPartitions(partition_col, *order).write.partitionBy(
                partition_col
            ).parquet(data_dir.path)
            if validate:
                validate(
                    self.spark.read.schema(output_df.schema).parquet(data_dir.path)
                )
            for partition in sorted({*partitions, *self._partitions_in(data_dir)}):
                target_dir, source_dir = (
                    self.location(partition, version),
                    data_dir / f"{partition_col}={partition}",
                )
                if not target_dir.exists():
                    source_dir.make_folder()
                    if marks and partition in marks:
                        (source_dir / marks[partition]).write_text("")
                    self._published.setdefault(partition, {})[version] = (
                        source_dir.move_to(target_dir)
                    )

    def drop_superseded(self, before: int) -> None:
        """Delete the versions that this instance published and then superseded with a version below ``before``."""
        for owned_versions in self._published.values():
            for version in sorted(v for v in owned_versions if v < before)[:-1]:
                owned_versions.pop(version).discard()

    def _partitions_in(self, directory: Location) -> list[str]:
        prefix = f"{self.partitioning.name}="
        names = directory.names()
        if not all(name.startswith(prefix) for name in names):
            raise ValueError(
                f"{directory.path} is not partitioned by {self.partitioning.name}"
            )
        return [name.removeprefix(prefix) for name in names]

    def _with_partition(self, df: DataFrame) -> DataFrame:
        return df.to(self.schema).withColumn(
            self.partitioning.name, self.partitioning.value()
        )


class AppendLog(PartitionedTable):
    """A partitioned table whose versions are incremental, so the cost of a write is proportional to the new data.

    When a partition has too many versions, the next write compacts the most recent ones and supersedes them.
    Compaction stops at a version much larger than all newer ones combined, which limits write amplification.
    """

    def add(
        self,
        df: DataFrame,
        version: int,
        combine: Callable[[DataFrame], DataFrame] | None = None,
        order: Iterable[str] = (),
    ) -> None:
        """Idempotently write ``df`` as ``version``. Note that ``df`` is evaluated twice.

        During compaction, ``combine`` may reduce the merged rows to a smaller, equivalent set.
        """
        if not (affected_partitions := self.partitions_of(df)):
            return
        to_compact = {
            part: versions
            for part in affected_partitions
            if (versions := self._due_for_folding(part, version))
        }
        if to_compact:
            existing_df = self._read_versions(
                (part, v) for part, versions in to_compact.items() for v in versions
            )
            df = existing_df.unionByName(df, allowMissingColumns=True).select(
                self.schema.names
            )
            df = combine(df) if combine else df
        markers = {
            part: f"{_FOLDED_SINCE}{self._since(part, versions[-1])}"
            for part, versions in to_compact.items()
        }
        self.publish(self.gathered(df), [], version, order, marks=markers)

    def live_versions(self, partition: str, before: float = LATEST) -> list[int]:
        """Return the versions that make up a partition prior to version ``before``, newest first."""
        live = []
        for version in reversed(self.versions(partition)):
            if version < before:
                live.append(version)
                before = self._since(partition, version)
        return live

    def read_partitioned(
        self, partitions: Iterable[str] | None = None, before: float = LATEST
    ) -> DataFrame:
        selected = self.partitions() if partitions is None else partitions
        return self._read_versions(
            (part, version)
            for part in selected
            for version in self.live_versions(part, before)
        )

    def retired(self) -> list[str]:
        return [
            self.location(partition, version).path
            for partition in self.partitions()
            for version in sorted(
                set(self.versions(partition)) - set(self.live_versions(partition))
            )
        ]

    def drop_superseded(self, before: int) -> None:
        for partition, owned_versions in self._published.items():
            if before - 1 in owned_versions:
                for version in {v for v in owned_versions if v < before} - {
                    *self.live_versions(partition, before)
                }:
                    owned_versions.pop(version).discard()

    def _since(self, partition: str, version: int) -> int:
        """Return the oldest version whose rows are included in ``version``."""
        markers = self.location(partition, version).names(_FOLDED_SINCE)
        return int(markers[0].removeprefix(_FOLDED_SINCE)) if markers else version

    def _due_for_folding(self, partition: str, before: int) -> list[int]:
        live = self.live_versions(partition, before)
        if len(live) < MAX_LOG_VERSIONS:
            return []
        sizes = [self.location(partition, version).size() for version in live]
        num_to_compact = max(MAX_LOG_VERSIONS // 2, 1)
        while num_to_compact < len(live) and sizes[num_to_compact] <= 2 * sum(
            sizes[:num_to_compact]
        ):
            num_to_compact += 1
        return live[:num_to_compact]
