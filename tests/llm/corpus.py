"""Small synthetic test corpora and simple reference implementations of the operators."""

import random
import re
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import table

# Column names that the operators use internally.
CLASHING_COLUMNS = [
    "count",
    "row",
    "place",
    "spans",
    "score",
    "of",
    "class_id",
    "component_id",
    "start",
    "length",
    "_salt",
]


def make_documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, with extra columns to expose column name collisions."""
    return with_clashing_columns(table(spark, "doc_id long, text string", rows))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def random_text(seed: int, num_words: int) -> str:
    """Generate random text that is unlikely to share long substrings with text from other seeds."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "né", "pu", "ra", "sö", "ti", "ve", "Zu"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Randomly replace, delete or insert words in ``text``."""
    rng, words = random.Random(seed), text.split(" ")
    for n in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [f"e{seed}x{n}"] * rng.randint(0, 1)
    return " ".join(words)


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_similar_pairs(
    sets: dict[int, frozenset], threshold_pct: int
) -> dict[tuple[int, int], float]:
    """Compare all pairs and return the Jaccard similarity of those at or above ``threshold_pct`` percent."""
    similarities = {}
    for a, b in combinations(sorted(key for key in sets if sets[key]), 2):
        intersection_size = len(sets[a] & sets[b])
        if 100 * intersection_size >= threshold_pct * (
            union_size := len(sets[a]) + len(sets[b]) - intersection_size
        ):
            similarities[a, b] = intersection_size / union_size
    return similarities


def reference_components(
    nodes: Sequence[int], edges: Sequence[tuple[int, int]]
) -> dict[int, int]:
    labels = {node: node for node in nodes}
    while unconverged_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def repeated_spans(
    texts: dict[int, str | None], length: int, keep_first: bool
) -> dict[int, list[tuple[int, int]]]:
    """Return the duplicate byte spans to remove from each document, found by indexing every sliding window."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in sorted(texts.items())}
    removal_masks = {doc_id: bytearray(len(text)) for doc_id, text in encoded.items()}
    first_occurrences = {}
    for doc_id, text in encoded.items():
        for start in range(len(text) - length + 1):
            first = first_occurrences.setdefault(
                text[start : start + length], (doc_id, start)
            )
            if first != (doc_id, start):
                for match_doc_id, offset in [(doc_id, start)] + [first] * (
                    not keep_first
                ):
                    removal_masks[match_doc_id][offset : offset + length] = (
                        b"x" * length
                    )
    return {
        doc_id: [run.span() for run in re.finditer(b"x+", mask)]
        for doc_id, mask in removal_masks.items()
    }


def remove_spans(text: str | None, spans: Sequence[tuple[int, int]]) -> bytes:
    remaining = bytearray((text or "").encode())
    for start, end in reversed(spans):
        del remaining[start:end]
    return bytes(remaining)
