"""Build a quadtree index by subdividing grid cells until each has few nearest-neighbour candidates.

A cell's subdivision depends only on its own candidates, so the result is independent of partitioning.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

TOP_DEGREES = 45
TOP_COLUMNS = 360 // TOP_DEGREES
TOP_CELLS = TOP_COLUMNS * 180 // TOP_DEGREES
DEPTH = 9

# Each cell at this level has a directory of the leaf levels of its subcells.
DIRECTORY_LEVEL = 3

# A cell identified by (level, row, column).
Region = tuple[int, int, int]
TOP_REGIONS = [(0, *divmod(cell, TOP_COLUMNS)) for cell in range(TOP_CELLS)]


class RefinementConfig(NamedTuple):
    """Quadtree refinement settings: a cell is subdivided while it has more than ``cell_sites`` candidates.

    ``tie`` is the angular tolerance within which two distances may count as equal. ``slack`` is the relative and
    absolute (angular) tolerance by which the best candidate may be farther than the true nearest site.
    """

    cell_sites: int
    tie: float
    slack: tuple[float, float] | None = None


def build_region_index(
    sites: pa.Table, regions: Sequence[Region], config: RefinementConfig
) -> pa.Table:
    """Build the index for regions at one level, given all ``sites`` that can be nearest to a point in them.

    Rows with ``sites`` are the leaf cells that tile the regions. Rows with ``levels`` are their directories: square
    grids, in row-major order, giving the level of the leaf that contains each subcell of the directory's cell.
    """
    cells = _build_leaf_cells(
        sites.sort_by([(axis, "ascending") for axis in "xyz"]), regions, config
    )
    return pa.concat_tables(
        [cells, _build_directories(cells, regions)], promote_options="default"
    )


def can_be_nearest(
    sites: np.ndarray, anchor: np.ndarray, region: Region, tie_tolerance: float
) -> np.ndarray:
    """Return a mask of the sites that may be at least as close as ``anchor`` to some point in the cell.

    ``sites`` may be a subset of the cell's sites, but ``anchor`` must be the nearest to its centre among all of them.
    """
    level, row, column = region
    vectors = np.column_stack([sites, anchor])
    discs = _bounding_discs(level, np.array([row]), np.array([column]))
    return _compare_with_anchor(
        vectors, np.array([vectors.shape[1]]), *discs, tie_tolerance, None
    )[0][:-1]


def _build_leaf_cells(
    sites: pa.Table, regions: Sequence[Region], config: RefinementConfig
) -> pa.Table:
    vectors = np.stack([sites[axis].to_numpy() for axis in "xyz"])
    records = sites.combine_chunks().to_batches()[0].to_struct_array()
    (root_level, *_), rows, columns = np.array(regions).T
    counts = np.full(len(rows), len(sites))
    site_idx = np.tile(np.arange(len(sites)), len(rows))
    leaves = []
    for level in range(root_level, DEPTH + 1):
        cell_idx = np.repeat(np.arange(len(rows)), counts)
        masks = _compare_with_anchor(
            vectors[:, site_idx],
            counts,
            *_bounding_discs(level, rows, columns),
            *config[1:]
        )
        (is_candidate, is_required, _), (counts, n_required, n_tied) = masks, (
            np.bincount(cell_idx[mask]) for mask in masks
        )
        # Subdividing cannot separate sites that are equidistant from the cell's centre.
        is_leaf = (n_required <= np.maximum(config.cell_sites, 2 * n_tied)) | (
            level == DEPTH
        )
        offsets = np.append(0, np.cumsum(n_required[is_leaf])).astype(np.int32)
        site_lists = pa.ListArray.from_arrays(
            offsets, records.take(site_idx[is_required & is_leaf[cell_idx]])
        )
        leaves.append(
            pa.table(
                {
                    "level": np.full(len(site_lists), level),
                    "row": rows[is_leaf],
                    "column": columns[is_leaf],
                    "sites": site_lists,
                }
            )
        )
        if is_leaf.all():
            break
        site_idx = np.tile(site_idx[is_candidate & ~is_leaf[cell_idx]], 4)
        counts = np.tile(counts[~is_leaf], 4)
        rows = np.concatenate(
            [rows[~is_leaf] * 2 + row_offset for row_offset in (0, 0, 1, 1)]
        )
        columns = np.concatenate(
            [columns[~is_leaf] * 2 + column_offset for column_offset in (0, 1, 0, 1)]
        )
    return pa.concat_tables(leaves)


def _build_directories(cells: pa.Table, regions: Sequence[Region]) -> pa.Table:
    levels, rows, columns = (
        cells[name].to_numpy() for name in ("level", "row", "column")
    )
    directory_keys, level_grids = [], []
    for root_level, root_row, root_column in regions:
        in_region = (rows >> (levels - root_level) == root_row) & (
            columns >> (levels - root_level) == root_column
        )
        grid = np.full((1, 1), root_level, np.int8)
        for level in range(
            root_level + 1, max(levels[in_region].max(), DIRECTORY_LEVEL) + 1
        ):
            grid = grid.repeat(2, axis=0).repeat(2, axis=1)
            at_level = in_region & (levels == level)
            grid[
                rows[at_level] - root_row * len(grid),
                columns[at_level] - root_column * len(grid),
            ] = level

        blocks_per_side = 2 ** (DIRECTORY_LEVEL - root_level)
        side = len(grid) // blocks_per_side
        blocks = (
            grid.reshape(blocks_per_side, side, blocks_per_side, side)
            .swapaxes(1, 2)
            .reshape(-1, side, side)
        )
        strides = side >> np.maximum(
            blocks.max(axis=(1, 2)).astype(int) - DIRECTORY_LEVEL, 0
        )
        level_grids += [
            block[::stride, ::stride].ravel()
            for block, stride in zip(blocks, strides.tolist())
        ]
        row, column = np.divmod(np.arange(len(blocks)), blocks_per_side)
        directory_keys.append(
            [
                np.full(len(row), DIRECTORY_LEVEL),
                root_row * blocks_per_side + row,
                root_column * blocks_per_side + column,
            ]
        )
    grids = pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, level_grids)], dtype=np.int32),
        np.concatenate(level_grids),
    )
    return pa.table(
        [*np.hstack(directory_keys), grids], ["level", "row", "column", "levels"]
    )


def _bounding_discs(
    level: int, rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centres (unit vectors) and angular radii of the cells' bounding discs."""
    size = np.radians(TOP_DEGREES / 2**level)
    lat = (rows + 0.5) * size - np.pi / 2
    lon = (columns + 0.5) * size - np.pi
    centres = np.stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )
    return centres, size / 2 * np.hypot(1, np.cos(np.abs(lat) - size / 2))


def _compare_with_anchor(
    vectors: np.ndarray,
    counts: np.ndarray,
    centres: np.ndarray,
    radii: np.ndarray,
    tie_tolerance: float,
    slack: tuple[float, float] | None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compare each site with its cell's anchor, the site nearest to the cell's centre.

    Return three masks: sites that may be at least as close as the anchor somewhere in the cell, sites that
    may be closer by more than ``slack`` (plus the anchor itself), and sites tied with it at the centre.

    At a point p, the cosine margin of a site s over the anchor a is p·(s - a). Moving p from the centre to
    anywhere in the disc increases that margin by at most radius × |s - a|.
    """

    def repeat_per_site(values: np.ndarray) -> np.ndarray:
        return np.repeat(values, counts, axis=-1)

    starts = np.cumsum(counts) - counts
    cosines = (vectors * repeat_per_site(centres)).sum(axis=0)
    max_cosines = np.maximum.reduceat(cosines, starts)
    indices = np.arange(len(cosines))
    anchor_idx = np.maximum.reduceat(
        np.where(cosines == repeat_per_site(max_cosines), indices, 0), starts
    )
    anchor_distance = np.sqrt(
        np.square(vectors - repeat_per_site(vectors[:, anchor_idx])).sum(axis=0)
    )
    max_margin = (
        cosines
        - repeat_per_site(max_cosines)
        + repeat_per_site(radii) * anchor_distance
    )

    search_radius = np.arccos(np.clip(max_cosines, -1, 1)) + 2 * radii + tie_tolerance
    in_range = cosines >= repeat_per_site(
        np.where(search_radius < np.pi, np.cos(search_radius), -2)
    )
    tie_margin = repeat_per_site(-tie_tolerance * np.minimum(search_radius + radii, 1))
    is_candidate = in_range & (max_margin >= tie_margin)
    is_tied = cosines - repeat_per_site(max_cosines) >= tie_margin
    if slack is None:
        return is_candidate, is_candidate, is_tied

    candidate_idx = indices[is_candidate]
    angle = np.arccos(np.clip(cosines[candidate_idx], -1, 1))
    radius = repeat_per_site(radii)[candidate_idx]
    min_angle = np.maximum(angle - radius, 0)
    max_angle = np.minimum(angle + radius, np.pi)
    tolerance = min_angle * slack[0] + slack[1]
    allowed_margin = np.minimum(
        *(
            np.cos(bound) - np.cos(np.minimum(bound + tolerance, np.pi))
            for bound in (min_angle, max_angle)
        )
    )
    is_required = np.zeros_like(is_candidate)
    is_required[candidate_idx] = max_margin[candidate_idx] > allowed_margin
    is_required[anchor_idx] = True
    return is_candidate, is_required, is_tied
