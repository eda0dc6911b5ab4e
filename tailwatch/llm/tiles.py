"""Partition the pairwise comparison of a group's two large sides into tiles that each fit in one task."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def explode_tile_ids(
    row_id: Column, is_query: Column, query_buckets: Column, candidate_buckets: Column
) -> Column:
    """Return a generator expression that emits the id of every tile a row belongs to.

    Each side of the group is split into its number of buckets by a hash of ``row_id``. A tile pairs one query
    bucket with one candidate bucket, so any two rows from opposite sides share exactly one tile.
    """
    row_hash = F.xxhash64(row_id, F.lit("tile"))
    first_query_tile = F.pmod(row_hash, query_buckets) * candidate_buckets
    query_tiles = F.sequence(first_query_tile, first_query_tile + candidate_buckets - 1)
    candidate_tiles = F.sequence(
        F.pmod(row_hash, candidate_buckets),
        query_buckets * candidate_buckets - 1,
        candidate_buckets,
    )
    return F.explode(F.when(is_query, query_tiles).otherwise(candidate_tiles))
