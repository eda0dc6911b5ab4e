"""Tests for the block-max index against brute force, and for toxicity scores on held-out documents."""

import random
import zlib

import numpy as np
import pytest

from tailwatch.llm import jobs, toxicity
from tailwatch.llm.block_max import BlockMaxIndex, SparseVector
from tests.builders import load, table, sorted_tuples
from tests.llm.corpus import make_documents, random_text, with_clashing_columns

# Made-up words used as placeholders for insults.
TOXIC_WORDS = ["grobnik", "grobnika", "flarp", "snurgle"]


def make_labelled_corpus() -> tuple[list[tuple], list[tuple]]:
    rng, docs = random.Random(0), []
    for doc_id in range(400):
        docs.append(
            (
                doc_id,
                " ".join(
                    [
                        random_text(doc_id, rng.randint(20, 200)),
                        *rng.sample(TOXIC_WORDS, 2 * (doc_id % 7 == 0)),
                    ]
                ),
            )
        )
    return docs, [(doc_id, int(doc_id % 7 == 0)) for doc_id in range(300)]


def make_labels(spark, rows):
    return with_clashing_columns(table(spark, "doc_id long, toxic int", rows))


def sparse(dense: np.ndarray) -> SparseVector:
    """Convert a dense array to a SparseVector, using the last component as the residual."""
    terms = np.flatnonzero(dense[:-1])
    return SparseVector(terms, dense[terms], dense[-1])


def make_index(matrix: np.ndarray) -> BlockMaxIndex:
    return BlockMaxIndex(list(map(sparse, matrix)), matrix.shape[1] - 1)


@pytest.mark.parametrize("k", [1, 15, 5000])
def test_index_finds_exact_neighbours_and_breaks_ties_by_row_order(k):
    rng = np.random.default_rng(k)
    matrix, queries = (
        rng.integers(1, 9, (n, 40)) / 8 * (rng.random((n, 40)) < 0.1)
        for n in (1000, 60)
    )
    matrix[:, -1], queries[:, -1] = (
        rng.integers(4, size=1000) / 8,
        rng.integers(4, size=60) / 8,
    )
    index = make_index(matrix)
    for query in queries:
        dot_products, has_shared_term = matrix @ query, matrix[:, :-1] @ query[:-1] > 0
        expected = [
            row
            for row in np.argsort(-dot_products, kind="stable")
            if has_shared_term[row]
        ][:k]
        rows, scores = index.nearest(sparse(query), k)
        assert (rows.tolist(), scores.tolist()) == (
            expected,
            dot_products[expected].tolist(),
        )


def test_index_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    index = make_index(np.linspace([0.1, 0], [1, 0], 6400))
    scanned_blocks = []
    original_products = index._products
    monkeypatch.setattr(
        index,
        "_products",
        lambda *args: scanned_blocks.extend(args[-1]) or original_products(*args),
    )
    assert index.nearest(sparse(np.ones(2)), 3)[0].tolist() == [6399, 6398, 6397]
    assert len(scanned_blocks) == 2


def test_classifies_unlabelled_and_edge_case_texts_by_their_terms(spark):
    rows, labels = make_labelled_corpus()
    edge_cases = [
        (1000, None),
        (1001, ""),
        (1002, "…"),
        (1003, "«FLARP»"),
        (1003, "«FLARP»"),
        (None, "grobniks"),
    ]
    edge_cases.append((1004, f"{random_text(1, 200_000)} snurgle"))
    docs_df = make_documents(spark, rows + edge_cases)
    model = toxicity.fit_toxicity(
        docs_df,
        make_labels(spark, labels + [(7, 0), (7, 1), (1, None), (None, 1), (2, 9)]),
    )
    scored = toxicity.score_toxicity(docs_df, model).collect()

    toxic_ids = [doc_id for doc_id, _ in rows if doc_id % 7 == 0] + [
        1003,
        1003,
        1004,
        None,
    ]
    assert len(scored) == docs_df.count() and all(0 < row.score < 1 for row in scored)
    assert (
        sorted((row.doc_id for row in scored if row.score >= 0.5), key=toxic_ids.index)
        == toxic_ids
    )
    evidence = {row.doc_id: row.evidence for row in scored}
    assert evidence[1000] == [] and [example.toxic for example in evidence[1003]] == [
        1,
        1,
        1,
    ]
    assert all("flarp" in rows[example.doc_id][1] for example in evidence[1003])

    non_toxic_df = toxicity.drop_toxic(docs_df, model)
    assert non_toxic_df.columns == docs_df.columns and non_toxic_df.where(
        "score = 'score'"
    ).count() == len(scored) - len(toxic_ids)


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)]])
def test_drops_no_documents_without_toxic_labels(spark, labels):
    docs_df = make_documents(spark, [(0, "flarp"), (1, "flarp again"), (2, None)])
    assert (
        toxicity.drop_toxic(
            docs_df, toxicity.fit_toxicity(docs_df, make_labels(spark, labels))
        ).count()
        == 3
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = make_documents(spark, [])
    assert (
        sorted_tuples(
            toxicity.score_toxicity(
                docs_df, toxicity.fit_toxicity(docs_df, make_labels(spark, [(1, 1)]))
            )
        )
        == []
    )


def test_model_respects_vocabulary_and_posting_limits(spark):
    rows, labels = make_labelled_corpus()
    model = toxicity.fit_toxicity(
        make_documents(spark, rows),
        make_labels(spark, labels),
        vocabulary_size=4,
        max_postings=20,
    )
    assert model.vocabulary.count == 4 and 5 <= len(model.doc_ids) <= 20


def test_job_is_accurate_and_calibrated_on_held_out_documents(spark, sample_dir):
    scored = jobs.toxicity_scores(spark, sample_dir).toPandas()
    assert len(scored) == len(load(sample_dir, "documents"))
    assert scored.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scored.doc_id
    ]
    evidence_ids = scored.evidence.str.extractall(r'"doc_id":(\d+)')[0].astype(int)
    assert (
        len(evidence_ids)
        and not evidence_ids.isin(scored.doc_id[scored.held_out]).any()
    )

    holdout = scored[scored.held_out].merge(load(sample_dir, "labels"))
    assert (holdout.predicted != holdout.toxic).mean() < 0.5 * holdout.toxic.mean()
    assert ((holdout.score - holdout.toxic) ** 2).mean() < 0.5 * holdout.toxic.var()
