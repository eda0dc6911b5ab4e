"""Single-linkage clustering of the aircraft in each tile, vectorized across tiles."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def chain_tiles(
    batches: Iterator[pa.RecordBatch], side: float, km: int, radius_km: float
) -> Iterator[pa.RecordBatch]:
    """Cluster the rows of batches sorted by ``tile``, ``batch_time`` and ``icao24``.

    A connected component with no ``shared`` row is complete and gets ``cluster`` and ``aircraft`` values, unless it
    is a singleton. Any other is partial: ``piece`` identifies it by one of its cubes, and ``border`` holds the cubes
    of its shared rows. The last tile of each batch is buffered because it may continue in the next batch.
    """
    buffered = None
    for batch in batches:
        rows = batch if buffered is None else pa.concat_batches([buffered, batch])
        last_tile_start = np.flatnonzero(_is_tile_start(rows))[-1]
        buffered = rows.slice(last_tile_start)
        if last_tile_start:
            yield _cluster_batch(rows.slice(0, last_tile_start), side, km, radius_km)
    if buffered is not None:
        yield _cluster_batch(buffered, side, km, radius_km)


def _is_tile_start(rows: pa.RecordBatch) -> np.ndarray:
    tile = rows["tile"].to_numpy()
    batch_time = rows["batch_time"].to_numpy()
    return np.append(
        True, (tile[1:] != tile[:-1]) | (batch_time[1:] != batch_time[:-1])
    )


def _cluster_batch(
    rows: pa.RecordBatch, side: float, km: int, radius_km: float
) -> pa.RecordBatch:
    points = np.stack([rows[axis].to_numpy() for axis in "xyz"], axis=1)
    node, is_home, is_shared = (
        rows[name].to_numpy(zero_copy_only=False) for name in ("node", "home", "shared")
    )
    labels = _label_components(points, _is_tile_start(rows), side, km, radius_km)
    _, first_indices, component, sizes = np.unique(
        labels, return_index=True, return_inverse=True, return_counts=True
    )
    first_idx = first_indices[component]
    size = sizes[component]
    is_complete = np.bincount(component, is_shared)[component] == 0
    is_border = is_shared & (node != node[first_idx])
    output_columns = {
        **{name: rows[name] for name in ("batch_time", "icao24", "home")},
        "cluster": rows["icao24"].take(pa.array(first_idx, mask=~is_complete)),
        "aircraft": pa.array(size, mask=~is_complete),
        "piece": pa.array(node[first_idx], mask=is_complete),
        "border": pa.array(node, mask=~is_border),
    }
    return pa.record_batch(output_columns).filter(
        np.where(is_complete, size > 1, is_home | is_border)
    )


def _label_components(
    points: np.ndarray,
    is_tile_start: np.ndarray,
    side: float,
    km: int,
    radius_km: float,
) -> np.ndarray:
    """Return each point's connected component label. Cube pairs are skipped once they are connected."""
    tile = np.cumsum(is_tile_start) - 1
    cubes = np.floor(points / side).astype(np.int64)
    cubes -= np.minimum.reduceat(cubes, np.flatnonzero(is_tile_start))[tile]
    width = cubes.max() + 3
    keys = np.ravel_multi_index((tile, *cubes.T), (tile[-1] + 1, width, width, width))
    sorted_points = points[np.argsort(keys)]
    keys, cube_idx, sizes = np.unique(keys, return_inverse=True, return_counts=True)
    starts = np.cumsum(sizes) - sizes
    bbox_min = np.minimum.reduceat(sorted_points, starts)
    bbox_max = np.maximum.reduceat(sorted_points, starts)

    roots, (src, dst), probe_offset = (
        np.arange(len(keys)),
        _find_neighbour_cubes(keys, width),
        0,
    )
    while len(src):
        probes = sorted_points[starts[src] + probe_offset]
        bbox_distance = np.linalg.norm(
            probes - np.clip(probes, bbox_min[dst], bbox_max[dst]), axis=1
        )
        pair_idx, point_idx = _expand_ranges(
            starts[dst],
            np.where(bbox_distance * radius_km <= km + 0.501, sizes[dst], 0),
        )
        cosines = np.clip(sum((probes[pair_idx] * sorted_points[point_idx]).T), -1, 1)
        linked_pairs = pair_idx[np.floor(np.arccos(cosines) * radius_km + 0.5) <= km]
        roots = _union_components(roots, src[linked_pairs], dst[linked_pairs])
        probe_offset = probe_offset + 1
        is_pending = (roots[src] != roots[dst]) & (probe_offset < sizes[src])
        src, dst = src[is_pending], dst[is_pending]
    return roots[cube_idx]


def _find_neighbour_cubes(keys: np.ndarray, width: int) -> np.ndarray:
    """Return the unique index pairs into sorted ``keys`` whose cubes are at most two apart along every axis."""
    pairs = []
    for dx, dy in (
        delta for delta in itertools.product(range(-2, 3), repeat=2) if delta >= (0, 0)
    ):
        offset = (dx * width + dy) * width
        starts = np.searchsorted(keys, keys + max(offset - 2, 1))
        ends = np.searchsorted(keys, keys + offset + 3)
        pairs.append(_expand_ranges(starts, ends - starts))
    return np.concatenate(pairs, axis=1)


def _expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges into parallel arrays of range indices and values."""
    range_idx = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts - np.cumsum(sizes) + sizes)[range_idx],
    )


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Run union-find over the ``src``-``dst`` edges and return the lowest cube index in each cube's component."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
