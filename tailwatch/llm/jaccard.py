"""An exact self-join of documents on the Jaccard similarity of their word shingles.

The join uses prefix filtering: under any global shingle ordering, two similar sets share a shingle in their
prefixes. A candidate pair must pass this filter under several orderings before it is verified:

1. Group documents with identical sets into an equivalence *class*, identified by its minimum ``doc_id``.
2. Order shingles by descending hash and prune classes whose prefix is mostly unique, as they cannot match.
   This eliminates most of the corpus while shuffling only some of its hashes.
3. Order shingles by ascending frequency among the remaining classes, and put classes that share a prefix
   shingle in one candidate *block* (the ``meeting`` column). Boilerplate and common phrases sort last, so
   they generate no candidates.
4. Split blocks into tiles of bounded size. Each task applies the filters of three orderings to the pairs in
   its tile and computes the overlap of those that pass (see ``shingles.SetTile``).

Shingles are compared by 64-bit hashes and whole sets by 128-bit hashes. Nothing is sampled or capped.

A text that is null or has no words has an empty set and matches nothing. Rows are deduplicated by
``doc_id``, rows with a null ``doc_id`` are dropped, and other columns are ignored.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tailwatch.llm.inputs import (
    deduplicate_texts_by_id,
    join_doc_results,
    deduplicate_by_key,
)
from tailwatch.llm.shingles import SetTile, Threshold, shingle_sets
from tailwatch.llm.tasks import (
    Columns,
    lengths_to_offsets,
    make_arrow_udf,
    flatten_list_array,
    to_list_array,
    map_groups,
    owners,
)
from tailwatch.llm.tiles import explode_tile_ids
from tailwatch.llm.words import to_utf8_bytes
from tailwatch.operators.graphs import connected_components
from tailwatch.operators.joins import join_with_skew_counts, join_lookup
from tailwatch.runtime import WorkingTables, store

# Approximate maximum number of shingles on one side of a tile.
TILE_SHINGLES = 100_000

# Groups of many short documents are split further to increase parallelism. This is both the target number of
# classes per tile side and the maximum number of sides in that finer split.
FINE_CUT = 48

# Approximate number of anchor classes replicated to every tile of a primary block to connect its tiles.
WITNESSES = 16

# The screening prefix extends the standard prefix by the minimum overlap divided by this value. Similar sets
# must then share many prefix shingles, more than a line or two of boilerplate would account for.
MARGIN_DIVISOR = 10

_LINKS = "origin long, destination long"


def near_duplicate_groups(
    docs: DataFrame, similarity: float = 0.8, width: int = 5
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``class_id``.

    Two documents are linked if the Jaccard similarity of their ``width``-word shingles is at least
    ``similarity``. ``component_id`` is the minimum ``doc_id`` in the connected component. Classes already known
    to be connected are not compared, so the cost of a large cluster is linear in its size.
    """
    with WorkingTables() as working:
        search = _Search.prepare(docs, Threshold.of(similarity), width, working)
        primary_blocks = search.families()
        initial_links = working.store(search.links_within(primary_blocks))
        links = initial_links.unionByName(
            search.links_between(primary_blocks, initial_links)
        )
        components = connected_components(links)
        min_ids = working.store(
            components.groupBy("component").agg(F.min("node").alias("least"), _count())
        )
        labels = join_with_skew_counts(components, min_ids, ["component"]).select(
            F.col("node").alias("class_id"), "least"
        )
        component_id = F.coalesce("least", "class_id").alias("component_id")
        members = join_lookup(
            search.classes, working.store(labels), ["class_id"], "left"
        )
        return store(members.select("doc_id", "n_shingles", component_id, "class_id"))


def similar_pairs(
    docs: DataFrame, similarity: float = 0.8, width: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the document-to-class mapping.

    The first table has ``class_id`` < ``other_class_id`` and their ``similarity``. The second has ``doc_id``,
    ``n_shingles`` and ``class_id``. The number of pairs is quadratic in the size of a near-duplicate cluster;
    if only counts or groups are needed, use :func:`link_counts` or :func:`near_duplicate_groups`.
    """
    with WorkingTables() as working:
        search = _Search.prepare(docs, Threshold.of(similarity), width, working)
        return store(search.all_links()), store(
            search.classes.select("doc_id", "n_shingles", "class_id")
        )


def link_counts(docs: DataFrame, similarity: float = 0.8, width: int = 5) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles``, ``class_id`` and ``n_links``, its number of near-duplicates.

    Links are aggregated within each tile, so pairs are never materialized as rows. Identical sets are counted
    without comparison, but every pair of distinct sets in a cluster is compared.
    """
    with WorkingTables() as working:
        search = _Search.prepare(docs, Threshold.of(similarity), width, working)
        sizes = working.store(search.classes.groupBy("class_id").count())
        n_links = F.col("count") - 1 + F.coalesce("partners", F.lit(0))
        totals = working.store(
            sizes.join(search.partners(sizes), "class_id", "left").withColumn(
                "n_links", n_links
            )
        )
        members = join_with_skew_counts(search.classes, totals, ["class_id"])
        return store(members.select("doc_id", "n_shingles", "class_id", "n_links"))


def drop_near_duplicates(
    docs: DataFrame, similarity: float = 0.8, width: int = 5
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each near-duplicate group, preserving all columns."""
    canonical_docs = near_duplicate_groups(docs, similarity, width).filter(
        F.col("doc_id") == F.col("component_id")
    )
    unique_docs = deduplicate_by_key(docs, "doc_id", "text").select(
        "doc_id", F.struct("*").alias("row")
    )
    return join_doc_results(unique_docs, canonical_docs, "left_semi").select("row.*")


@dataclass(frozen=True)
class _Search:
    """Materialized tables for a similarity join: document classes, and the candidates' shingle sets and blocks."""

    threshold: Threshold
    working: WorkingTables
    classes: DataFrame
    sets: DataFrame
    meetings: DataFrame

    @classmethod
    def prepare(
        cls, docs: DataFrame, threshold: Threshold, width: int, working: WorkingTables
    ) -> "_Search":
        texts = deduplicate_texts_by_id(docs)
        classes = _screened_classes(texts, threshold, width, working)
        candidates = classes.filter(
            F.col("may_link") & (F.col("doc_id") == F.col("class_id"))
        )
        sets = _sort_shingles_by_frequency(
            join_doc_results(texts, candidates, "left_semi"), threshold, width, working
        )
        return cls(
            threshold, working, classes, sets, _build_candidate_blocks(sets, working)
        )

    def families(self) -> DataFrame:
        """Map each ``class_id`` to its primary (lowest-ID) block, ``family``, and its split count, ``parts``."""
        members = self.meetings.groupBy("class_id", "weight").agg(
            F.min("meeting").alias("family")
        )
        members = self.working.store(members)
        sizes = members.groupBy("family").agg(
            _parts(F.sum("weight"), F.count("*")).alias("parts"), _count()
        )
        return self.working.store(
            join_with_skew_counts(members, self.working.store(sizes), ["family"])
        )

    def links_within(self, primary_blocks: DataFrame) -> DataFrame:
        """Find links that span most components.

        The cost is linear because each non-anchor class is compared in only one tile of its primary block.
        """
        n_anchors = F.least(F.lit(WITNESSES), F.col("count") / F.col("parts"))
        is_anchor = (
            F.pmod(F.xxhash64("class_id", F.lit("witness")), F.col("count")) < n_anchors
        )
        own_tile = F.array(F.pmod(F.xxhash64("class_id"), F.col("parts")))
        assignments = primary_blocks.select(
            F.col("family").alias("meeting"),
            F.explode(
                F.when(is_anchor, F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(
                    own_tile
                )
            ).alias("tile"),
            "class_id",
            F.col("class_id").alias("label"),
            is_anchor.alias("leads"),
        )
        return self._in_tiles(
            assignments, partial(_spanning_links, leaders_are_done=False), _LINKS
        )

    def links_between(self, primary_blocks: DataFrame, known: DataFrame) -> DataFrame:
        """Find the links needed to complete the components, given the ``known`` links within primary blocks.

        A ``party`` is a group that needs no further internal comparisons: either a primary block that fit in one
        tile, or classes known to be connected. Only blocks containing several such groups are processed, and
        the largest group in each is not compared with itself.
        """
        labels = known.groupBy(F.col("origin").alias("class_id")).agg(
            F.min("destination").alias("label")
        )
        label = F.coalesce("label", "class_id").alias("label")
        is_unsplit = (F.col("parts") == 1).alias("is_whole")
        group = F.struct(
            is_unsplit,
            F.when(is_unsplit, F.col("family")).otherwise(label).alias("name"),
        ).alias("party")
        class_groups = primary_blocks.join(labels, "class_id", "left").select(
            "class_id", label, group
        )
        members = self.working.store(self.meetings.join(class_groups, "class_id"))
        largest = F.max(F.struct("size", "count", "party"))
        mixed_blocks = (
            members.groupBy("meeting", "party")
            .agg(F.sum("weight").alias("size"), _count())
            .groupBy("meeting")
            .agg(
                largest["party"].alias("largest"),
                _parts(
                    F.sum("size") - largest["size"], F.sum("count") - largest["count"]
                ).alias("asking_parts"),
                _parts(F.sum("size"), F.sum("count")).alias("parts"),
                F.sum("count").alias("count"),
            )
            .filter(F.col("asking_parts") > 0)
        )
        members = join_with_skew_counts(
            members, self.working.store(mixed_blocks), ["meeting"]
        )
        assignments = _assign_tiles(
            members.withColumn("leads", F.col("party") == F.col("largest")),
            "label",
            "leads",
        )
        return self._in_tiles(
            assignments, partial(_spanning_links, leaders_are_done=True), _LINKS
        )

    def all_links(self) -> DataFrame:
        """Return every similar pair of classes exactly once."""
        schema = "class_id long, other_class_id long, similarity double"
        return self._in_tiles(
            self._seats_for_all_pairs(self.sets.select("class_id")),
            _list_tile_links,
            schema,
        )

    def partners(self, class_sizes: DataFrame) -> DataFrame:
        """Return each linked ``class_id`` with ``partners``, the total ``count`` of the classes similar to it."""
        assignments = self._seats_for_all_pairs(
            class_sizes.withColumnRenamed("count", "copies")
        )
        partial_counts = self._in_tiles(
            assignments, _count_tile_links, "class_id long, partners long"
        )
        return partial_counts.groupBy("class_id").agg(
            F.sum("partners").alias("partners")
        )

    def _seats_for_all_pairs(self, classes: DataFrame) -> DataFrame:
        """Assign ``classes`` to tiles for an all-pairs comparison within each block.

        ``asks`` marks the query side, ``answers`` the candidate side, and ``attends`` lists the class's blocks.
        """
        n_parts = _parts(F.sum("weight"), F.count("*")).alias("parts")
        block_sizes = self.working.store(
            self.meetings.groupBy("meeting").agg(n_parts, _count())
        )
        blocks_by_class = self.meetings.groupBy("class_id").agg(
            F.collect_list("meeting").alias("attends")
        )
        return (
            join_with_skew_counts(self.meetings, block_sizes, ["meeting"])
            .withColumn("side", F.explode(F.lit([False, True])))
            .withColumn(
                "tile",
                explode_tile_ids(
                    F.col("class_id"), F.col("side"), F.col("parts"), F.col("parts")
                ),
            )
            .groupBy("meeting", "tile", "class_id")
            .agg(F.max("side").alias("asks"), (~F.min("side")).alias("answers"))
            .join(blocks_by_class.join(classes, "class_id"), "class_id")
        )

    def _in_tiles(
        self, assignments: DataFrame, compare: Callable[..., Columns], schema: str
    ) -> DataFrame:
        tiled_sets = assignments.join(self.sets.drop("prefix_length"), "class_id")
        return map_groups(
            tiled_sets,
            ["meeting", "tile"],
            partial(compare, threshold=self.threshold),
            schema,
        )


def _count() -> Column:
    return F.count("*").alias("count")


def _parts(shingles: Column, n_classes: Column) -> Column:
    return F.greatest(
        F.ceil(shingles / TILE_SHINGLES),
        F.least(F.ceil(n_classes / FINE_CUT), F.lit(FINE_CUT)),
    )


def _assign_tiles(members: DataFrame, *columns: str) -> DataFrame:
    """Assign block members to tiles so that every pair shares a tile, unless both are marked as ``leads``."""
    sides = F.when(F.col("leads"), F.array(F.lit(False))).otherwise(
        F.array(F.lit(False), F.lit(True))
    )
    tile = explode_tile_ids(
        F.col("class_id"), F.col("asks"), F.col("asking_parts"), F.col("parts")
    ).alias("tile")
    return (
        members.withColumn("asks", F.explode(sides))
        .select("meeting", tile, "class_id", *columns)
        .distinct()
    )


def _screened_classes(
    texts: DataFrame, threshold: Threshold, width: int, working: WorkingTables
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles``, ``class_id`` and ``may_link``, the prefix filter result."""
    profile_udf = make_arrow_udf(
        partial(_compute_set_profiles, threshold=threshold, width=width),
        "n_shingles long, fingerprint binary, prefix array<long>, may_own long",
    )
    profiles = working.store(
        texts.select("doc_id", profile_udf(F.col("text")).alias("of")).select(
            "doc_id", "of.*"
        )
    )
    unique_counts = working.store(
        profiles.select("doc_id", F.explode("prefix").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), _count())
        .filter(F.col("count") == 1)
        .groupBy("doc_id")
        .agg(F.count("*").alias("owns"))
    )
    duplicates = profiles.groupBy("fingerprint").agg(
        F.min("doc_id").alias("class_id"), _count()
    )
    duplicates = working.store(duplicates.filter(F.col("count") > 1))
    classes = working.store(
        join_with_skew_counts(
            profiles.drop("prefix"), duplicates, ["fingerprint"], "left"
        )
        .join(unique_counts, "doc_id", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.coalesce(
                F.when(F.col("n_shingles") > 0, F.col("class_id")), "doc_id"
            ).alias("class_id"),
            (F.coalesce("owns", F.lit(0)) <= F.col("may_own")).alias("may_link"),
        )
    )
    working.release(profiles, unique_counts, duplicates)
    return classes


def _compute_set_profiles(texts: pa.Array, threshold: Threshold, width: int) -> Columns:
    """Compute each set's size, fingerprint, screening prefix and maximum allowed number of unique prefix shingles.

    Similar sets with prefixes extended by ``m`` share ``m + 1`` prefix shingles, where ``m`` is the smaller
    of their two margins (Wang, Li and Feng, "Can we beat the prefix filtering?", 2012).
    """
    sets = shingle_sets(to_utf8_bytes(texts), width)
    sizes = np.array([len(shingles) for shingles in sets])

    def get_margin(size: np.ndarray) -> np.ndarray:
        return np.maximum(threshold.least_overlap(size) - 1, 0) // MARGIN_DIVISOR

    lengths = np.minimum(threshold.prefix(sizes) + get_margin(sizes), sizes)
    prefixes = [shingles[::-1][:length] for shingles, length in zip(sets, lengths)]
    return {
        "n_shingles": sizes,
        "fingerprint": [xxh3_128_digest(shingles) for shingles in sets],
        "prefix": to_list_array(np.concatenate(prefixes), lengths_to_offsets(lengths)),
        "may_own": lengths - get_margin(threshold.least_overlap(sizes)) - 1,
    }


def _sort_shingles_by_frequency(
    texts: DataFrame, threshold: Threshold, width: int, working: WorkingTables
) -> DataFrame:
    """Return each ``class_id`` with ``n_shingles``, its shared ``shingles`` (rarest first) and ``prefix_length``.

    Shingles unique to a class would sort first and need not be stored. Classes whose prefix contains only
    unique shingles are dropped.
    """

    def compute_shingles(chunk: pa.Array) -> Columns:
        sets = shingle_sets(to_utf8_bytes(chunk), width)
        sizes = list(map(len, sets))
        return {
            "n_shingles": sizes,
            "shingles": to_list_array(np.concatenate(sets), lengths_to_offsets(sizes)),
        }

    set_col = make_arrow_udf(compute_shingles, "n_shingles long, shingles array<long>")(
        F.col("text")
    ).alias("of")
    full_sets = working.store(
        texts.select(F.col("doc_id").alias("class_id"), set_col).select(
            "class_id", "of.*"
        )
    )
    postings = full_sets.select("class_id", F.explode("shingles").alias("shingle"))
    shared_shingles = working.store(
        postings.groupBy("shingle").count().filter(F.col("count") > 1)
    )
    max_unmatched = F.expr(
        f"n_shingles * {threshold.denominator - threshold.numerator} div {threshold.denominator}"
    )
    sets = working.store(
        join_with_skew_counts(postings, shared_shingles, ["shingle"])
        .groupBy("class_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "shingle")))["shingle"].alias(
                "shingles"
            )
        )
        .join(full_sets.drop("shingles"), "class_id")
        .withColumn(
            "prefix_length",
            (max_unmatched + 1 - (F.col("n_shingles") - F.size("shingles"))).cast(
                "int"
            ),
        )
        .filter(F.col("prefix_length") > 0)
    )
    working.release(full_sets, shared_shingles)
    return sets


def _build_candidate_blocks(sets: DataFrame, working: WorkingTables) -> DataFrame:
    """Return one row per block (``meeting``) and ``class_id``, with the class's ``weight`` in a tile.

    A prefix shingle's block ID is the minimum ``class_id`` with that shingle in its prefix. Near-duplicates
    therefore fall into only a few blocks, even though they share hundreds of shingles.
    """
    weight = F.least("n_shingles", F.lit(TILE_SHINGLES)).alias("weight")
    postings = sets.select(
        "class_id",
        weight,
        F.explode(F.slice("shingles", 1, "prefix_length")).alias("shingle"),
    )
    shared_shingles = postings.groupBy("shingle").agg(
        F.min("class_id").alias("meeting"), _count()
    )
    shared_shingles = working.store(shared_shingles.filter(F.col("count") > 1))
    members = join_with_skew_counts(postings, shared_shingles, ["shingle"]).select(
        "meeting", "class_id", "weight"
    )
    blocks = working.store(members.distinct())
    working.release(shared_shingles)
    return blocks


def _to_set_tile(tile: pa.RecordBatch, threshold: Threshold) -> SetTile:
    return SetTile(
        *flatten_list_array(tile["shingles"]), tile["n_shingles"].to_numpy(), threshold
    )


def _spanning_links(
    tile: pa.RecordBatch, threshold: Threshold, leaders_are_done: bool
) -> Columns:
    """Link each label to the first label of its connected component in the tile; ``leads`` rows sort first."""
    tile = tile.sort_by([("leads", "descending"), ("label", "ascending")])
    sets = _to_set_tile(tile, threshold)
    labels = tile["label"].to_numpy()
    _, first_rows, label_indices = np.unique(
        labels, return_index=True, return_inverse=True
    )
    roots = first_rows[label_indices]
    for row in range(tile["leads"].true_count if leaders_are_done else 1, len(tile)):
        unlinked = np.flatnonzero(roots[:row] != roots[row])
        # One link per component is enough, so try each root before the other members.
        for candidates in (
            unlinked[roots[unlinked] == unlinked],
            unlinked[roots[unlinked] != unlinked],
        ):
            matches, _ = sets.similar(row, candidates[roots[candidates] != roots[row]])
            if len(matches):
                is_merged = np.zeros(len(roots), bool)
                is_merged[roots[matches]] = is_merged[roots[row]] = True
                roots[is_merged[roots]] = is_merged.argmax()
    merged_rows = first_rows[roots[first_rows] != first_rows]
    return {"origin": labels[merged_rows], "destination": labels[roots[merged_rows]]}


def _iter_owned_links(
    tile: pa.RecordBatch, threshold: Threshold
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each query row with its matching rows and their overlaps, skipping pairs owned by another tile.

    A pair is owned by its lowest-ID shared block, and within it by the tile that has the smaller ``class_id``
    on the query side.
    """
    sets = _to_set_tile(tile, threshold)
    class_ids = tile["class_id"].to_numpy()
    is_query, is_candidate = (
        tile[side].to_numpy(zero_copy_only=False) for side in ("asks", "answers")
    )
    block_ids, offsets = flatten_list_array(tile["attends"])
    is_earlier = block_ids < tile["meeting"][0].as_py()
    block_ids = block_ids[is_earlier]
    member_rows = owners(offsets)[is_earlier]
    for row in np.flatnonzero(is_query):
        should_compare = is_candidate & (class_ids > class_ids[row])
        should_compare[
            member_rows[np.isin(block_ids, block_ids[member_rows == row])]
        ] = False
        yield row, *sets.similar(row, np.flatnonzero(should_compare))


def _list_tile_links(tile: pa.RecordBatch, threshold: Threshold) -> Columns:
    class_ids = tile["class_id"].to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    links = (
        [np.full(len(matches), row), matches, overlaps]
        for row, matches, overlaps in _iter_owned_links(tile, threshold)
    )
    left, right, overlaps = np.hstack([np.empty((3, 0), np.int64), *links])
    similarity = overlaps / (sizes[left] + sizes[right] - overlaps)
    return {
        "class_id": class_ids[left],
        "other_class_id": class_ids[right],
        "similarity": similarity,
    }


def _count_tile_links(tile: pa.RecordBatch, threshold: Threshold) -> Columns:
    class_sizes = tile["copies"].to_numpy()
    match_counts = np.zeros(len(tile), np.int64)
    for row, matches, _ in _iter_owned_links(tile, threshold):
        match_counts[row] += class_sizes[matches].sum()
        match_counts[matches] += class_sizes[row]
    return {
        "class_id": tile["class_id"].to_numpy()[match_counts > 0],
        "partners": match_counts[match_counts > 0],
    }
