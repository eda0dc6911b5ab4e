"""Nearest-neighbour search over sites, with no distance limit and no cross join.

Sites are rows of ``code``, ``latitude`` and ``longitude``. Distances are compared in whole
kilometres, and ties are broken by ascending code, nulls last.

A spatial index partitions the globe into cells, small where sites are dense and large at sea. Each cell
lists the few candidate sites that can be nearest to a point inside it. A row looks up its cell's level
in a small directory, joins to that cell and is compared only with its candidates. The index depends only
on the distinct sites, not on the input's row count or order, where it is built or how it is partitioned.
"""

import hashlib
import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F

from tailwatch import __version__
from tailwatch.functions.geo import (
    AXES,
    EARTH_RADIUS_KM,
    Vector,
    cosine_to_km,
    has_coordinates,
    position_vector,
)
from tailwatch.kernels.candidates import (
    DEPTH,
    DIRECTORY_LEVEL,
    TOP_CELLS,
    TOP_COLUMNS,
    TOP_DEGREES,
    TOP_REGIONS,
    RefinementConfig,
    can_be_nearest,
    build_region_index,
)
from tailwatch.operators.joins import compute_once, join_lookup, total_bytes
from tailwatch.runtime import WorkingTables, shared_folder
from tailwatch.warehouse.locations import Location

# Lists up to this size are indexed on the driver, which is faster than starting a Spark job.
SHORT_LIST_SITES = 1000

# Regions with more candidates than this are split into quadrants before being assigned to tasks. Lists up to
# this size are replicated in full to each of the INDEX_TASKS tasks.
REGION_SITES = 200_000
INDEX_TASKS = 8

# Candidate counts at which a cell stops being subdivided. Exact results do not depend on this threshold, so short
# lists can use finer cells. Approximate results do, so they use the same threshold for every list.
SHORT_LIST_CELL_SITES = 4
LONG_LIST_CELL_SITES = 32
SLACK_CELL_SITES = 16

# Distances that differ by less than this can round to the same kilometre.
TIE_KM = 1.001

_BYTES_FILE = "_bytes"
_REGION = ["level", "row", "column"]
_SITE = "x double, y double, z double, code string"
_INDEX = f"level long, row long, column long, sites array<struct<{_SITE}>>, levels array<tinyint>"


class DistanceTolerance(NamedTuple):
    """Allowed error over the true nearest distance: a fraction (``share``) of that distance plus ``km``."""

    share: float
    km: float


def with_nearest(
    df: DataFrame,
    sites: DataFrame,
    code: str,
    km: str,
    tolerance: DistanceTolerance | None = None,
    point: Vector | None = None,
) -> DataFrame:
    """Add the nearest site's code and distance to rows with a position; both are null if there are no sites.

    The position comes from ``latitude`` and ``longitude``, unless ``point`` supplies another unit vector.
    """
    sites = sites.filter(has_coordinates()).select(*position_vector().aliased(), "code")
    first_sites = sites.take(SHORT_LIST_SITES + 1)
    if not first_sites:
        return df.withColumns(
            {code: F.lit(None).cast("string"), km: F.lit(None).cast("long")}
        )
    if len(first_sites) <= SHORT_LIST_SITES:
        config = _choose_index_resolution(SHORT_LIST_CELL_SITES, tolerance)
        cells = _build_in_memory_index(first_sites, config)
        index = df.sparkSession.createDataFrame(cells, _INDEX)
        index_bytes = 2 * cells.nbytes
    else:
        config = _choose_index_resolution(LONG_LIST_CELL_SITES, tolerance)
        index, index_bytes = _get_or_build_index(sites, config)

    points_with_cell = _assign_cells(
        df.select("*", *(point or position_vector()).aliased("_")), index
    )
    candidates = index.filter(F.col("sites").isNotNull()).select(
        _cell_id(*map(F.col, _REGION)), "sites"
    )
    matched = join_lookup(
        points_with_cell,
        candidates.toDF("_cell", "_sites"),
        ["_cell"],
        lookup_bytes=index_bytes,
    )
    nearest = _select_nearest_candidate(
        matched, config.cell_sites, breaks_ties=tolerance is None
    )
    return nearest.select(
        *df.columns, F.col("_code").alias(code), F.col("_km").alias(km)
    )


def _choose_index_resolution(
    exact_cell_sites: int, tolerance: DistanceTolerance | None
) -> RefinementConfig:
    tie_radians = TIE_KM / EARTH_RADIUS_KM
    if tolerance is None:
        return RefinementConfig(exact_cell_sites, tie_radians)
    # Both distances are rounded to whole kilometres, which may use up part of the tolerance.
    return RefinementConfig(
        SLACK_CELL_SITES,
        tie_radians,
        (
            tolerance.share,
            (tolerance.km - TIE_KM - tolerance.share / 2) / EARTH_RADIUS_KM,
        ),
    )


def _build_in_memory_index(sites: Sequence[Row], config: RefinementConfig) -> pa.Table:
    table = pa.Table.from_pylist(
        [site.asDict() for site in sites],
        pa.schema({**dict.fromkeys(AXES, pa.float64()), "code": pa.string()}),
    )
    unique_sites = (
        table.group_by(AXES)
        .aggregate([("code", "min")])
        .rename_columns(table.column_names)
    )
    return build_region_index(unique_sites, TOP_REGIONS, config).combine_chunks()


def _get_or_build_index(
    sites: DataFrame, config: RefinementConfig
) -> tuple[DataFrame, int]:
    """Return a long site list's index and its size in bytes, cached by content hash in the checkpoint directory."""
    spark = sites.sparkSession
    checksums = (
        F.sum(F.xxhash64(F.lit(seed), *sites.columns).cast("decimal(38)"))
        for seed in range(2)
    )
    summary = sites.agg(F.count("*"), *checksums).first()
    digest = hashlib.sha256(repr((__version__, config, *summary)).encode()).hexdigest()
    cache_dir = Location(spark, f"{shared_folder(spark)}/site-indexes")
    target = cache_dir / digest
    if not target.exists():
        with cache_dir.draft() as staging_dir, WorkingTables() as working_tables:
            index = _built_index(sites, summary[0], config, working_tables)
            observation = Observation()
            index.observe(
                observation, total_bytes(index.schema).alias("bytes")
            ).write.parquet(staging_dir.path)
            (staging_dir / _BYTES_FILE).write_text(str(observation.get["bytes"]))
            try:
                staging_dir.move_to(target)
            except OSError:
                # A concurrent job may have already written the same index.
                if not target.exists():
                    raise
    return spark.read.schema(_INDEX).parquet(target.path), int(
        (target / _BYTES_FILE).read_text()
    )


def _built_index(
    sites: DataFrame,
    count: int,
    config: RefinementConfig,
    working_tables: WorkingTables,
) -> DataFrame:
    """Build the index in parallel, with each task indexing its regions from their candidate sites."""

    def index_region(region: tuple[pa.Scalar, ...], candidates: pa.Table) -> pa.Table:
        return build_region_index(
            candidates.drop_columns(_REGION),
            [tuple(part.as_py() for part in region)],
            config,
        )

    def index_task_regions(task: tuple[pa.Scalar], all_sites: pa.Table) -> pa.Table:
        return build_region_index(
            all_sites.drop_columns("task"),
            TOP_REGIONS[task[0].as_py() :: INDEX_TASKS],
            config,
        )

    unique_sites = sites.groupBy(*AXES).agg(F.min("code").alias("code"))
    if count <= REGION_SITES:
        replicated = unique_sites.withColumn(
            "task", F.explode(F.sequence(F.lit(0), F.lit(INDEX_TASKS - 1)))
        )
        return (
            replicated.repartitionById(INDEX_TASKS, "task")
            .groupBy("task")
            .applyInArrow(index_task_regions, _INDEX)
        )
    pending = (
        unique_sites.withColumn(
            "top", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(TOP_CELLS - 1)))
        )
        .selectExpr(
            "0L", f"top div {TOP_COLUMNS}", f"top % {TOP_COLUMNS}", *AXES, "code"
        )
        .toDF(*_REGION, *AXES, "code")
    )
    ready = pending.limit(0)
    for _ in range(DIRECTORY_LEVEL):
        pending = working_tables.store(pending)
        # Safe to broadcast: there is at most one row per cell above the directory level.
        anchored = pending.join(
            F.broadcast(working_tables.store(_find_dense_regions(pending))),
            _REGION,
            "left",
        )
        ready = ready.unionByName(
            anchored.filter(F.col("anchor").isNull()).drop("anchor")
        )
        pending = _split_into_quadrants(
            anchored.filter(F.col("anchor").isNotNull()), config.tie
        )
    regions = ready.unionByName(pending).repartition(
        TOP_CELLS * math.ceil(count / REGION_SITES), *_REGION
    )
    return regions.groupBy(_REGION).applyInArrow(index_region, _INDEX)


def _find_dense_regions(candidates: DataFrame) -> DataFrame:
    """Return regions with too many candidates, each with its ``anchor``: the candidate nearest its centre."""
    cell_degrees = TOP_DEGREES / F.pow(2, "level")
    centre = Vector.at(
        (F.col("row") + 0.5) * cell_degrees - 90,
        (F.col("column") + 0.5) * cell_degrees - 180,
    )
    anchor = F.max(F.struct(Vector.named().dot(centre), F.array(*AXES).alias("at")))[
        "at"
    ].alias("anchor")
    regions = candidates.groupBy(_REGION).agg(anchor, F.count("*").alias("sites"))
    return regions.filter(F.col("sites") > REGION_SITES).drop("sites")


def _split_into_quadrants(anchored: DataFrame, tie_radians: float) -> DataFrame:
    """Keep candidates that can beat or tie their region's anchor, and replicate them to its four quadrants."""

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            regions, region_indices = np.unique(
                [batch[name].to_numpy() for name in _REGION],
                axis=1,
                return_inverse=True,
            )
            for i, region in enumerate(regions.T):
                group = batch.filter(region_indices == i)
                vectors = np.stack([group[axis].to_numpy() for axis in AXES])
                yield group.filter(
                    can_be_nearest(
                        vectors, group["anchor"][0].as_py(), region, tie_radians
                    )
                ).drop_columns("anchor")

    return (
        anchored.mapInArrow(prune, f"level long, row long, column long, {_SITE}")
        .withColumn("part", F.explode(F.lit([0, 1, 2, 3])))
        .selectExpr(
            "level + 1", "2 * row + part div 2", "2 * column + part % 2", *AXES, "code"
        )
        .toDF(*_REGION, *AXES, "code")
    )


def _cell_id(level: Column, row: Column, column: Column) -> Column:
    return F.shiftleft(level.cast("long"), 48) + F.shiftleft(row, 24) + column


def _assign_cells(points: DataFrame, index: DataFrame) -> DataFrame:
    """Add ``_cell``, the ID of the index cell that contains each point."""
    x, y, z = Vector.named("_")
    cell_degrees = TOP_DEGREES / 2**DEPTH

    def finest_grid_index(angle: Column, span: int) -> Column:
        return F.least(
            F.floor((F.degrees(angle) + span / 2) / cell_degrees),
            F.lit(int(span / cell_degrees) - 1),
        )

    def cell_id_at(level: Column) -> Column:
        return _cell_id(
            level,
            *(
                F.call_function("shiftright", name, DEPTH - level)
                for name in ("_row", "_column")
            ),
        )

    # Safe to broadcast: the directories hold at most one byte per finest-level cell, 8 MB in total.
    directories = index.filter(F.col("levels").isNotNull()).select(
        _cell_id(*map(F.col, _REGION)).alias("_directory"),
        F.col("levels").alias("_levels"),
        F.sqrt(F.size("levels")).cast("int").alias("_side"),
    )
    cells_per_side = 2 ** (DEPTH - DIRECTORY_LEVEL)
    offset = F.expr(
        f"int(_row % {cells_per_side} * _side div {cells_per_side} * _side + _column % {cells_per_side} * _side div {cells_per_side})"
    )
    return (
        compute_once(
            points,
            _row=finest_grid_index(F.atan2(z, F.sqrt(x * x + y * y)), 180),
            _column=finest_grid_index(F.atan2(y, x), 360),
        )
        .withColumn("_directory", cell_id_at(F.lit(DIRECTORY_LEVEL)))
        .join(F.broadcast(directories), "_directory")
        .select(
            *points.columns,
            cell_id_at(F.get("_levels", offset).cast("int")).alias("_cell"),
        )
    )


def _select_nearest_candidate(
    matched: DataFrame, unroll_limit: int, breaks_ties: bool
) -> DataFrame:
    """Add ``_km`` and ``_code`` from the candidate with the highest cosine similarity.

    With ``breaks_ties``, use the lowest code among candidates at the same whole-kilometre distance.

    Spark interprets array lambdas, making them several times slower than plain arithmetic. The expression
    is therefore unrolled for up to ``unroll_limit`` sites, with a lambda fallback for the rare larger cell.
    """

    def build_array_expr(template: str) -> str:
        unrolled = (
            f"array({', '.join(template.format(i=i) for i in range(unroll_limit))})"
        )
        fallback = f"transform(_sites, (_site, _i) -> {template.format(i='_i')})"
        return f"IF(size(_sites) <= {unroll_limit}, {unrolled}, {fallback})"

    cosines = build_array_expr(
        " + ".join(f"_{axis} * get(_sites, {{i}}).{axis}" for axis in AXES)
    )
    tied_codes = build_array_expr(
        "IF(get(_cosines, {i}) >= _tied, get(_sites, {i}).code, NULL)"
    )
    max_cosine = F.array_max("_cosines")
    matched = matched.withColumn("_cosines", F.expr(cosines))
    if not breaks_ties:
        nearest = F.get(
            "_sites", F.array_position("_cosines", max_cosine).cast("int") - 1
        )
        return compute_once(
            matched, _km=cosine_to_km(max_cosine), _code=nearest["code"]
        )
    max_tie_angle = F.least(
        (cosine_to_km(max_cosine) + 0.5) / EARTH_RADIUS_KM, F.lit(math.pi)
    )
    with_distance = compute_once(
        matched,
        _km=cosine_to_km(max_cosine),
        _tied=F.least(max_cosine, F.cos(max_tie_angle)),
    )
    return compute_once(with_distance, _code=F.array_min(F.expr(tied_codes)))
