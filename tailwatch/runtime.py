"""Spark session setup and helpers for checkpoints and temporary tables on shared storage."""

import tempfile
import time
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tailwatch.warehouse.locations import Owned

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# A step that runs this long may leave shuffle files that are worth freeing before the next one starts.
LONG_STEP_S = 4

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One refresh overflows the default codegen cache of 100 classes. The cache is also keyed by class loader, and
    # artifact isolation gives each stream its own. With the defaults, every micro-batch would recompile the same plans.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    name: str = "tailwatch", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, none of which affect results."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**SESSION_DEFAULTS, **(settings or {})})
        .getOrCreate()
    )


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tailwatch-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write Parquet for compression, column pruning and accurate size statistics.

    A checkpoint inherits its plan's size estimate, which grows without bound across iterative joins.
    """
    return _write_and_read_back(df, new_scratch_path(df.sparkSession, "rows"))


class WorkingTables:
    """Context manager for temporary Parquet tables that are deleted when the ``with`` block exits."""

    def __init__(self) -> None:
        self._folders: dict[DataFrame, Owned] = {}

    def store(self, df: DataFrame) -> DataFrame:
        """Like :func:`store`, but the result is only readable inside the ``with`` block."""
        scratch_dir = Owned(df.sparkSession, new_scratch_path(df.sparkSession, "rows"))
        table = _write_and_read_back(df, scratch_dir.path)
        self._folders[table] = scratch_dir
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete the given tables without waiting for the block to exit."""
        for table in tables:
            self._folders.pop(table).discard()

    def __enter__(self) -> "WorkingTables":
        return self

    def __exit__(self, *_) -> None:
        self.release(*self._folders)


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    start_time = time.monotonic()
    df.write.parquet(path)
    if time.monotonic() - start_time > LONG_STEP_S:
        # Spark frees a query's shuffle files when its plan is garbage collected, which may take half an
        # hour. Wait briefly for the listeners to release the plan after the write, then force a GC.
        time.sleep(0.2)
        spark._jvm.System.gc()
    return spark.read.schema(df.schema).parquet(path)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that has at most half as many partitions as cores; otherwise avoid the shuffle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently so that small stages do not leave the cluster idle.

    Waits for all steps to finish, then returns their results or raises the first error in argument order.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
