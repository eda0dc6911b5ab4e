"""Time-series operators that avoid processing a key's entire history in a single task.

Rows must be unique per key and ``batch_time``, so a key has at most ``SLICE_S`` rows per time
slice. Windows are partitioned by slice, and only one or two boundary rows link each slice to the
next. With an empty key list, the same operators work on a table with one row per snapshot.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tailwatch.functions.times import DAY_S

SLICE_S = DAY_S

# An aggregate function that can merge its own partial results (sum, min or max), and its input column.
Measure = tuple[Callable[[Column], Column], Column]


def _slice(offset_s: int = 0) -> Column:
    return F.floor((F.col("batch_time") + offset_s) / SLICE_S)


def _with_time_slice(rows: DataFrame) -> DataFrame:
    # The output of with_bounded_window is already partitioned by slice; reusing the column avoids a second shuffle.
    return rows if "_slice" in rows.columns else rows.withColumn("_slice", _slice())


def slice_start_times(start: Column, end: Column) -> Column:
    """Return an array of the interval's first timestamp in each time slice it overlaps."""
    slices = F.sequence(F.floor(start / SLICE_S), F.floor(end / SLICE_S))
    return F.transform(
        slices, lambda slice_index: F.greatest(start, slice_index * SLICE_S)
    )


def with_bounded_window(
    rows: DataFrame,
    keys: Sequence[str],
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    before_s: int = 0,
    after_s: int = 0,
) -> DataFrame:
    """Add window columns that look at most ``before_s`` seconds back and ``after_s`` ahead.

    ``build_columns`` receives the time-ordered window. Rows near a slice boundary are replicated to adjacent slices,
    so each row's window includes all rows in that range; rows outside the range may or may not be included.
    """
    replicated = rows.withColumn(
        "_slice", F.explode(F.sequence(_slice(-after_s), _slice(before_s)))
    )
    window = Window.partitionBy(*keys, "_slice").orderBy("batch_time")
    return replicated.withColumns(dict(build_columns(window))).filter(
        F.col("_slice") == _slice()
    )


def with_previous_within(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str], within_s: int
) -> DataFrame:
    """Like :func:`with_previous`, but null if the previous row is over ``within_s`` seconds older. Shuffles once."""

    def build_columns(window: WindowSpec) -> dict[str, Column]:
        is_recent = F.col("batch_time") - F.lag("batch_time").over(window) <= within_s
        return {
            "previous": F.when(
                is_recent, F.lag(F.struct("batch_time", *columns)).over(window)
            )
        }

    return with_bounded_window(rows, keys, build_columns, before_s=within_s)


def with_previous(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str] = ()
) -> DataFrame:
    """Add ``previous``: a struct of ``batch_time`` and ``columns`` from the key's previous row, regardless of age.

    The last row of each slice is replicated to the key's next slice. Reads ``rows`` twice, but shuffles them once.
    """
    sliced = _with_time_slice(rows)
    boundaries = (
        sliced.groupBy(*keys, "_slice")
        .agg(
            F.max("batch_time").alias("batch_time"),
            *(F.max_by(name, "batch_time").alias(name) for name in columns)
        )
        .withColumn(
            "_slice", F.lead("_slice").over(Window.partitionBy(*keys).orderBy("_slice"))
        )
    )
    window = Window.partitionBy(*keys, "_slice").orderBy("batch_time")
    return _with_boundary_window(
        sliced,
        boundaries,
        "previous",
        F.lag(F.struct("batch_time", *columns)).over(window),
    )


def with_least_later(
    rows: DataFrame, keys: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add column ``name``: the minimum ``value`` over the key's later rows, or null if there are none.

    Each slice gets one boundary row that aggregates all later slices. Reads ``rows`` twice, but shuffles them once.
    """

    def suffix_min(column: str, window: WindowSpec) -> Column:
        return F.min(column).over(
            window.orderBy(F.desc("batch_time")).rowsBetween(
                Window.unboundedPreceding, -1
            )
        )

    sliced = _with_time_slice(rows)
    boundaries = (
        sliced.groupBy(*keys, "_slice")
        .agg(F.min("batch_time").alias("batch_time"), F.min(value).alias(value))
        .withColumns(
            {
                column: suffix_min(column, Window.partitionBy(*keys))
                for column in ("batch_time", value)
            }
        )
    )
    return _with_boundary_window(
        sliced, boundaries, name, suffix_min(value, Window.partitionBy(*keys, "_slice"))
    )


def with_running_total(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    name: str,
    total: Callable[[str], Column] = F.sum,
) -> DataFrame:
    """Add column ``name``: the running sum, minimum or maximum of ``value`` per key, including the current row.

    Each slice gets one boundary row that aggregates all earlier slices. Reads ``rows`` twice, but shuffles them once.
    """
    preceding = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sliced = _with_time_slice(rows)
    boundaries = (
        sliced.groupBy(*keys, "_slice")
        .agg(F.max("batch_time").alias("batch_time"), total(value).alias(value))
        .withColumns(
            {
                "batch_time": F.max("batch_time").over(preceding),
                value: total(value).over(preceding),
            }
        )
    )
    cumulative = (
        Window.partitionBy(*keys, "_slice")
        .orderBy("batch_time")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return _with_boundary_window(
        sliced, boundaries, name, total(value).over(cumulative)
    )


def _with_boundary_window(
    sliced: DataFrame, boundaries: DataFrame, name: str, window_expr: Column
) -> DataFrame:
    """Add a window column computed over each slice and its boundary rows, whose timestamps lie outside the slice."""
    combined = sliced.unionByName(
        boundaries.dropna(subset=["_slice", "batch_time"]), allowMissingColumns=True
    )
    return (
        combined.withColumn(name, window_expr)
        .filter(F.col("_slice") == _slice())
        .drop("_slice")
    )


def sum_between(value: Column, window: WindowSpec, from_s: int, to_s: int) -> Column:
    """Sum an integer column over rows ``from_s`` to ``to_s`` seconds after the current row; 0 if there are none.

    Spark recomputes a sliding frame for every row, whereas the difference of two running sums takes one pass.
    """

    def running_sum(offset_s: int) -> Column:
        return F.coalesce(
            F.sum(value).over(window.rangeBetween(Window.unboundedPreceding, offset_s)),
            F.lit(0),
        )

    return running_sum(to_s) - running_sum(from_s - 1)


def sessionize(
    rows: DataFrame,
    keys: Sequence[str],
    state: Column,
    max_gap_s: int | None = None,
    measures: Mapping[str, Measure] | None = None,
) -> DataFrame:
    """Collapse each key's consecutive rows with the same ``state`` (null-safe) into one row per session.

    A gap of more than ``max_gap_s`` seconds also ends a session. Returns the keys, ``state``,
    ``start_time``, ``end_time``, ``reports`` and the measures, plus ``before`` and ``after``: structs
    of the ``batch_time`` and ``state`` of the adjacent rows, null at either end of the history.
    """
    measures = {
        "start_time": (F.min, F.col("batch_time")),
        "end_time": (F.max, F.col("batch_time")),
        "reports": (F.sum, F.lit(1)),
        **(measures or {}),
    }

    def state_at(time_column: str) -> Column:
        return F.struct(F.col(time_column).alias("batch_time"), "state")

    same_session = F.col("before").isNotNull() & F.col("before.state").eqNullSafe(
        F.col("state")
    )
    if max_gap_s is not None:
        same_session &= F.col("start_time") - F.col("before.batch_time") <= max_gap_s

    def merge_sessions(
        sessions: DataFrame,
        group_keys: list[str],
        should_merge: Column,
        *extra_aggs: Column
    ) -> DataFrame:
        cumulative = (
            Window.partitionBy(*group_keys)
            .orderBy("start_time")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return (
            sessions.withColumn("_run", F.count_if(~should_merge).over(cumulative))
            .groupBy(*group_keys, "_run", "state")
            .agg(
                *(
                    agg_func(F.col(name)).alias(name)
                    for name, (agg_func, _) in measures.items()
                ),
                *extra_aggs
            )
        )

    slice_keys = [*keys, "_slice"]
    window = Window.partitionBy(*slice_keys).orderBy("start_time")
    single_row_sessions = (
        _with_time_slice(rows)
        .select(
            *slice_keys,
            state.alias("state"),
            *(value.alias(name) for name, (_, value) in measures.items())
        )
        .withColumn("before", F.lag(state_at("end_time")).over(window))
    )
    partial_sessions = merge_sessions(
        single_row_sessions, slice_keys, same_session
    ).withColumns(
        {
            "before": F.lag(state_at("end_time")).over(window),
            "after": F.lead(state_at("start_time")).over(window),
        }
    )

    # Only a slice's first and last sessions can extend into another slice; interior ones stay grouped by slice.
    is_interior = F.col("before").isNotNull() & F.col("after").isNotNull()
    cross_slice_window = Window.partitionBy(*keys, "_inner").orderBy("start_time")
    linked = partial_sessions.withColumns(
        {
            "_inner": F.when(is_interior, F.col("_slice")),
            "_opens": F.col("before").isNull(),
        }
    ).withColumns(
        {
            "before": F.coalesce(
                "before", F.lag(state_at("end_time")).over(cross_slice_window)
            ),
            "after": F.coalesce(
                "after", F.lead(state_at("start_time")).over(cross_slice_window)
            ),
        }
    )
    neighbours = F.min_by("before", "start_time").alias("before"), F.max_by(
        "after", "start_time"
    ).alias("after")
    return merge_sessions(
        linked, [*keys, "_inner"], F.col("_opens") & same_session, *neighbours
    ).drop("_inner", "_run")
