"""Vectorized Douglas-Peucker simplification of track segments, using time-synchronized distance."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def thin_pieces(
    batches: Iterator[pa.RecordBatch], tolerance_km: int, radius_km: float
) -> Iterator[pa.RecordBatch]:
    """Simplify the track segments in batches sorted by ``icao24``, ``piece`` and ``batch_time``.

    The last segment of each batch is buffered because it may continue in the next batch.
    """
    buffered = None
    for batch in batches:
        rows = batch if buffered is None else pa.concat_batches([buffered, batch])
        last_start = np.flatnonzero(_is_segment_start(rows))[-1]
        buffered = rows.slice(last_start)
        if last_start:
            yield _simplify_tracks(rows.slice(0, last_start), tolerance_km, radius_km)
    if buffered is not None:
        yield _simplify_tracks(buffered, tolerance_km, radius_km)


def _is_segment_start(batch: pa.RecordBatch) -> np.ndarray:
    aircraft = batch["icao24"].dictionary_encode().indices.to_numpy()
    segment = batch["piece"].to_numpy()
    return np.append(
        True, (aircraft[1:] != aircraft[:-1]) | (segment[1:] != segment[:-1])
    )


def _simplify_tracks(
    batch: pa.RecordBatch, tolerance_km: int, radius_km: float
) -> pa.RecordBatch:
    time, lat, lon = (
        batch[name].to_numpy() for name in ("batch_time", "latitude", "longitude")
    )
    is_start = _is_segment_start(batch)
    is_end = np.append(is_start[1:], True)
    keep_mask = is_start | is_end
    lefts = np.flatnonzero(is_start)
    rights = np.flatnonzero(is_end)
    while (has_interior := rights - lefts > 1).any():
        lefts = lefts[has_interior]
        rights = rights[has_interior]
        sizes = rights - lefts - 1
        starts = np.cumsum(sizes) - sizes
        left = np.repeat(lefts, sizes)
        right = np.repeat(rights, sizes)
        interior = np.arange(sizes.sum()) - np.repeat(starts, sizes) + left + 1

        fraction = (time[interior] - time[left]) / (time[right] - time[left])
        delta_lon = lon[right] - lon[left]
        delta_lon += 360.0 * (delta_lon < -180) - 360.0 * (delta_lon >= 180)
        interpolated = (
            lat[left] + (lat[right] - lat[left]) * fraction,
            lon[left] + delta_lon * fraction,
        )
        errors = np.floor(
            radius_km * _central_angle(*interpolated, lat[interior], lon[interior])
            + 0.5
        )

        max_errors = np.maximum.reduceat(errors, starts)
        argmax = np.minimum.reduceat(
            np.where(errors == np.repeat(max_errors, sizes), interior, len(batch)),
            starts,
        )
        exceeds_tolerance = max_errors > tolerance_km
        splits = argmax[exceeds_tolerance]
        keep_mask[splits] = True
        lefts = np.append(lefts[exceeds_tolerance], splits)
        rights = np.append(splits, rights[exceeds_tolerance])
    return batch.filter(keep_mask)


def _central_angle(
    lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray, lon2: np.ndarray
) -> np.ndarray:
    hav_lat, hav_lon = (
        np.sin(np.radians(delta) * 0.5) ** 2 for delta in (lat2 - lat1, lon2 - lon1)
    )
    haversine = hav_lat + np.cos(np.radians(lat1)) * np.cos(np.radians(lat2)) * hav_lon
    return 2 * np.arcsin(np.sqrt(np.clip(haversine, 0, 1)))
