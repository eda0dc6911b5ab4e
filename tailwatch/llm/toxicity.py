"""Toxicity scoring from a text's k nearest labelled examples by TF-IDF cosine similarity.

With a full vocabulary, nearest neighbours match on topic and language rather than tone. The vectors therefore
have components only for terms (words and word prefixes) that the labels associate with toxicity, each weighted
by the strength of that association. All other words share one residual component, so cosine similarity also
distinguishes a text that is dense in toxic terms from a long one that happens to contain a few.

The examples are a bounded sample and their index is broadcast, so scoring is one scan without a shuffle.
Document frequencies are counted over the whole corpus.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailwatch.llm.block_max import BlockMaxIndex, SparseVector
from tailwatch.llm.inputs import text_or_empty
from tailwatch.llm.shingles import shingle_sets
from tailwatch.llm.tasks import (
    Columns,
    make_arrow_udf,
    map_batches,
    owners,
    chunk_text_batches,
)
from tailwatch.llm.words import HashIndexer, Words, to_utf8_bytes
from tailwatch.operators.joins import first_per_key
from tailwatch.runtime import WorkingTables

# Lengths, in bytes, of the word prefixes that also count as terms, so that inflected forms are matched.
STEM_LENGTHS = (4, 5, 6, 7, 8)

# Within an example, a stem is counted once per distinct word form, up to this limit.
MAX_FORMS = 3

# The residual component is this times sqrt(word count). For scale, a rare, unambiguous insult weighs about 40.
REST_WEIGHT = 2.5

# Weight, per neighbour, of the prior (the toxic rate of texts with no terms). A neighbour's vote weighs up to 1.
PRIOR_WEIGHT = 0.05

EVIDENCE_ROWS = 3

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())


@dataclass(frozen=True)
class ToxicityModel:
    """A weighted vocabulary, indexed examples, and the calibration coefficients that map votes to log odds."""

    vocabulary: HashIndexer
    term_weights: np.ndarray
    index: BlockMaxIndex
    doc_ids: np.ndarray
    labels: np.ndarray
    prior: float
    k: int
    slope: float = 1.0
    intercept: float = 0.0

    def assess(self, text: Column) -> Column:
        """Return a struct with a ``score`` from 0 to 1 and the nearest examples as ``evidence``.

        A text with no vocabulary terms, such as a null or empty one, has no evidence and is scored from the
        prior, the toxic rate of such texts among the examples.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        schema = "score double, evidence array<struct<doc_id: long, toxic: int, cosine: double>>"
        return make_arrow_udf(
            lambda texts: broadcast_model.value._assess(texts), schema
        )(text.cast("string"))

    def _assess(self, texts: pa.Array) -> Columns:
        vote_shares = np.full(len(texts), self.prior)
        evidence = [[]] * len(texts)
        for i, vector in enumerate(
            _vectorize(texts, self.vocabulary, self.term_weights)
        ):
            if len(vector.terms):
                neighbours, cosines = self.index.nearest(vector, self.k)
                vote_shares[i] = self.toxic_share(neighbours, cosines)
                neighbours = neighbours[:EVIDENCE_ROWS]
                evidence[i] = list(
                    zip(
                        self.doc_ids[neighbours].tolist(),
                        self.labels[neighbours].tolist(),
                        cosines.tolist(),
                    )
                )
        return {
            "score": _sigmoid(self.slope * _logit(vote_shares) + self.intercept),
            "evidence": evidence,
        }

    def toxic_share(self, neighbours: np.ndarray, cosines: np.ndarray) -> float:
        """Return the toxic vote share, strictly between 0 and 1. Votes are weighted by squared cosine similarity."""
        vote_weights = cosines**2
        prior_weight = PRIOR_WEIGHT * self.k
        return float(
            (vote_weights @ self.labels[neighbours] + prior_weight * self.prior)
            / (vote_weights.sum() + prior_weight)
        )


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    k: int = 15,
    max_examples: int = 40_000,
    vocabulary_size: int = 2048,
    max_postings: int = 4_000_000,
) -> ToxicityModel:
    """Fit a model on the documents whose ``toxic`` label in ``labels_df`` is 0 or 1.

    The examples are at most ``max_examples`` labelled documents, sampled by a hash of ``doc_id``, with at most
    ``max_postings`` vector entries in total. Together with ``vocabulary_size``, this limits the model to about
    55 MB by default. Near-duplicate examples are counted once.

    Null labels and ids are ignored, and a document with conflicting labels is treated as toxic. With no examples,
    every text scores below 0.5.
    """
    valid_labels = labels_df.filter(
        F.col("doc_id").isNotNull() & F.col("toxic").cast("int").isin(0, 1)
    )
    valid_labels = valid_labels.groupBy(F.col("doc_id").cast("long").alias("doc_id"))
    ordered_labels_df = valid_labels.agg(
        F.max(F.col("toxic").cast("int")).alias("toxic")
    ).orderBy(F.xxhash64("doc_id"))
    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )

    with WorkingTables() as working_tables:
        sample_df = texts_df.join(
            F.broadcast(ordered_labels_df.limit(max_examples)), "doc_id"
        )
        sample_df = sample_df.withColumn(
            "family",
            make_arrow_udf(_compute_minhashes, "least long")(F.col("text"))["least"],
        )
        examples_df = working_tables.store(
            first_per_key(sample_df, ["family", "toxic"], ["doc_id", "text"])
        )
        vocabulary, log_odds = _select_toxic_terms(
            examples_df, vocabulary_size, working_tables
        )
        term_weights = _compute_idf(texts_df, vocabulary) * log_odds

        def vectorize_chunk(chunk: pa.Array) -> Columns:
            return dict(
                zip(
                    SparseVector._fields,
                    zip(*_vectorize(chunk, vocabulary, term_weights)),
                )
            )

        vector = make_arrow_udf(
            vectorize_chunk, "terms array<int>, weights array<double>, rest double"
        )(F.col("text"))
        examples_df = working_tables.store(
            examples_df.select("doc_id", "toxic", vector.alias("vector"))
        )
        return _calibrate_model(
            _build_model(examples_df, vocabulary, term_weights, k, max_postings),
            examples_df,
        )


def score_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``evidence`` for every row, including duplicates. Only ``text`` is scored."""
    return docs_df.select("doc_id", model.assess(F.col("text")).alias("found")).select(
        "doc_id", "found.*"
    )


def drop_toxic(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return docs_df.filter(model.assess(F.col("text"))["score"] < threshold)


def _tokenize(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric tokens."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
    )
    return Words.between(to_utf8_bytes(normalized), _SEPARATORS)


def _hash_terms(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield term hashes and per-text offsets, first for whole words and then for each stem length."""
    yield words.hashes(), words.bounds
    for length in STEM_LENGTHS:
        stems = words.beginnings(length)
        yield ~stems.hashes(), stems.bounds


def _term_counts(
    texts: pa.Array, vocabulary: HashIndexer
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's sorted term ids, their frequencies, the per-text offsets and the per-text word counts."""
    words, doc_term_keys = _tokenize(texts), []
    for hashes, offsets in _hash_terms(words):
        term_ids = vocabulary.find(hashes)
        matched = np.flatnonzero(term_ids >= 0)
        doc_term_keys.append(
            (np.searchsorted(offsets, matched, "right") - 1) << 32 | term_ids[matched]
        )
    doc_term_keys, counts = np.unique(np.concatenate(doc_term_keys), return_counts=True)
    return (
        doc_term_keys.astype(np.int32),
        counts,
        np.searchsorted(doc_term_keys >> 32, np.arange(len(texts) + 1)),
        np.diff(words.bounds),
    )


def _vectorize(
    texts: pa.Array, vocabulary: HashIndexer, term_weights: np.ndarray
) -> list[SparseVector]:
    terms, counts, offsets, word_counts = _term_counts(texts, vocabulary)
    weights = (1 + np.log(counts)) * term_weights[terms]
    residuals = REST_WEIGHT * np.sqrt(np.maximum(word_counts, 1))
    norms = np.sqrt(np.bincount(owners(offsets), weights**2, len(texts)) + residuals**2)
    spans = map(slice, offsets.tolist(), offsets[1:].tolist())
    return [
        SparseVector(terms[span], weights[span] / norm, residual / norm)
        for span, residual, norm in zip(spans, residuals, norms)
    ]


def _to_sparse_vector(record: dict) -> SparseVector:
    return SparseVector(
        np.array(record["terms"], np.int32), np.array(record["weights"]), record["rest"]
    )


def _compute_minhashes(texts: pa.Array) -> Columns:
    """Compute one MinHash per text. Near-duplicates usually get the same value."""
    return {
        "least": [
            int(shingles[0]) if len(shingles) else 0
            for shingles in shingle_sets(to_utf8_bytes(texts), 5)
        ]
    }


def _select_toxic_terms(
    examples_df: DataFrame, vocabulary_size: int, working_tables: WorkingTables
) -> tuple[HashIndexer, np.ndarray]:
    """Return the terms associated with toxicity and their log odds ratios.

    A term must be significantly overrepresented in toxic examples, by a G-test corrected for multiple comparisons.
    """
    # Per term: total occurrences, occurrences in toxic examples, and the number of toxic examples containing it.
    count_cols = "uses", "toxic", "holders"

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in chunk_text_batches(batches):
            labels = chunk["toxic"].to_numpy()
            for hashes, offsets in _hash_terms(_tokenize(chunk["text"]).distinct()):
                terms = pa.array(hashes.view(np.int64)).dictionary_encode()
                doc_term_keys, form_counts = np.unique(
                    owners(offsets) << 32 | terms.indices.to_numpy(), return_counts=True
                )
                form_counts, is_toxic = (
                    np.minimum(form_counts, MAX_FORMS),
                    labels[doc_term_keys >> 32],
                )
                sums = (
                    np.bincount(doc_term_keys.astype(np.int32), weights)
                    for weights in (form_counts, form_counts * is_toxic, is_toxic)
                )
                yield {"term": terms.dictionary, **dict(zip(count_cols, sums))}

    counts_df = map_batches(
        examples_df.select("text", "toxic"),
        count_terms,
        "term long, uses long, toxic long, holders long",
    )
    counts_df = counts_df.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    term_count = F.col("uses")
    toxic_count = F.col("toxic")
    is_tested = F.col("holders") > 1
    counts_df = working_tables.store(counts_df.filter(term_count > 1))
    num_tested, toxic_total, total = counts_df.agg(
        F.count_if(is_tested), F.sum(toxic_count), F.sum(term_count)
    ).first()

    vocabulary = HashIndexer(16 * vocabulary_size)
    if not num_tested or toxic_total == total:
        return vocabulary, np.empty(0)
    # Use the rate per occurrence, not per example, since long texts contain more terms regardless of label.
    base_rate = toxic_total / total
    clean_count = term_count - toxic_count
    log_likelihood_ratio = toxic_count * F.log(toxic_count / term_count / base_rate)
    log_likelihood_ratio += F.when(
        clean_count > 0, clean_count * F.log(clean_count / term_count / (1 - base_rate))
    ).otherwise(0.0)
    log_odds = F.log(
        (toxic_count + 0.5) / (clean_count + 0.5) * ((1 - base_rate) / base_rate)
    )
    significant_df = counts_df.filter(
        is_tested
        & (toxic_count > term_count * base_rate)
        & (log_odds > 0)
        & (log_likelihood_ratio > math.log(num_tested))
    )
    top_terms = (
        significant_df.orderBy(log_likelihood_ratio.desc(), "term")
        .limit(vocabulary_size)
        .select("term", log_odds)
        .toArrow()
    )
    vocabulary.add(top_terms[0].to_numpy().view(np.uint64))
    return vocabulary, top_terms[1].to_numpy()


def _compute_idf(texts_df: DataFrame, vocabulary: HashIndexer) -> np.ndarray:
    """Compute smoothed inverse document frequencies. Each task emits one row per term, plus its document count."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        doc_freqs = np.zeros(vocabulary.count + 1, np.int64)
        for chunk in chunk_text_batches(batches):
            doc_freqs[:-1] += np.bincount(
                _term_counts(chunk["text"], vocabulary)[0], minlength=vocabulary.count
            )
            doc_freqs[-1] += len(chunk)
        yield {"term": np.arange(len(doc_freqs)), "holders": doc_freqs}

    doc_freqs = np.zeros(vocabulary.count + 1)
    counts_df = map_batches(
        texts_df.select("text"), count_documents, "term long, holders long"
    )
    for term, total in counts_df.groupBy("term").sum("holders").collect():
        doc_freqs[term] = total
    return 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))


def _build_model(
    examples_df: DataFrame,
    vocabulary: HashIndexer,
    term_weights: np.ndarray,
    k: int,
    max_postings: int,
) -> ToxicityModel:
    has_terms = F.size("vector.terms") > 0
    num_empty, num_toxic_empty = (
        examples_df.filter(~has_terms)
        .agg(F.count("*"), F.count_if(F.col("toxic") == 1))
        .first()
    )
    rows, num_postings = [], 0
    for doc_id, toxic, vector in (
        examples_df.filter(has_terms)
        .orderBy(F.xxhash64("doc_id"), "vector")
        .toLocalIterator()
    ):
        if (num_postings := num_postings + len(vector.terms)) > max_postings:
            break
        rows.append((doc_id, toxic, _to_sparse_vector(vector)))
    # Cluster examples into blocks by their highest-weighted term, which keeps the other blocks' upper bounds low.
    rows.sort(
        key=lambda row: (row[2].terms[row[2].weights.argmax()], row[2].rest, row[0])
    )
    doc_ids, labels, vectors = zip(*rows) if rows else ((), (), ())
    index = BlockMaxIndex(vectors, vocabulary.count)
    prior = (num_toxic_empty + 0.5) / (num_empty + 2)
    return ToxicityModel(
        vocabulary,
        term_weights,
        index,
        np.array(doc_ids, int),
        np.array(labels, int),
        prior,
        k,
    )


def _calibrate_model(model: ToxicityModel, examples_df: DataFrame) -> ToxicityModel:
    """Fit the slope and intercept by Platt scaling on the examples' leave-one-out vote shares (Platt, 1999)."""
    broadcast_model = examples_df.sparkSession.sparkContext.broadcast(model)

    def compute_vote_shares(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        model = broadcast_model.value
        for batch in batches:
            vote_shares = []
            for doc_id, vector in zip(batch["doc_id"].to_pylist(), batch["vector"]):
                neighbours, cosines = model.index.nearest(
                    _to_sparse_vector(vector.as_py()), model.k + 1
                )
                non_self_indices = np.flatnonzero(model.doc_ids[neighbours] != doc_id)[
                    : model.k
                ]
                vote_shares.append(
                    model.toxic_share(
                        neighbours[non_self_indices], cosines[non_self_indices]
                    )
                )
            yield {"share": vote_shares, "toxic": batch["toxic"]}

    votes = np.array(
        sorted(
            map_batches(
                examples_df, compute_vote_shares, "share double, toxic int"
            ).collect()
        )
    ).reshape(-1, 2)
    broadcast_model.destroy()
    num_toxic = votes[:, 1].sum()
    targets = np.where(
        votes[:, 1], (num_toxic + 1) / (num_toxic + 2), 1 / (len(votes) - num_toxic + 2)
    )
    features = np.column_stack([_logit(votes[:, 0]), np.ones(len(votes))])
    # Using an upper bound on the Hessian prevents overshooting. A unit L2 penalty keeps the coefficients near
    # their uncalibrated values when there are few examples.
    initial_coefs = coefs = np.array([model.slope, model.intercept])
    inverse_hessian = np.linalg.inv(features.T @ features / 4 + np.eye(2))
    for _ in range(300):
        coefs = coefs - inverse_hessian @ (
            features.T @ (_sigmoid(features @ coefs) - targets) + coefs - initial_coefs
        )
    return replace(model, slope=float(coefs[0]), intercept=float(coefs[1]))


def _logit(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
