"""Jobs that run each operator on its full table with production settings. Each takes ``(spark, data_dir)``.

Tokenizer files are loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailwatch.llm import (
    chat,
    forest,
    html_text,
    jaccard,
    packing,
    pieces,
    pii,
    pivots,
    repeats,
    toxicity,
)
from tailwatch.llm.inputs import read_corpus_table
from tailwatch.runtime import ensure_parallelism

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2


def tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the URI of a tokenizer file in ``folder``, a local path or URI that defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return (
        f"{folder}/{filename}"
        if "://" in folder
        else f"file://{os.path.abspath(folder)}/{filename}"
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set, whose labels are used only for evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the documents in ``data_dir``, excluding holdout labels."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return toxicity.fit_toxicity(_read_documents(spark, data_dir), train_labels)


def build_training_sequences(docs: DataFrame) -> DataFrame:
    """Split documents into sequences of up to 4096 tokens. Each holds one piece, so ``offset`` is always 0."""
    packed = packing.pack_documents(
        docs, tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT_ID, by_word=True
    )
    offset = F.lit(0).cast("long").alias("offset")
    piece_cols = "doc_id", "start", "length", "ids_crc32", "doc_tokens"
    return packed.select(*piece_cols, "sequence_id", offset, "batch_id", "ids")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share at least 80% of their five-word shingles, for deduplication."""
    return jaccard.near_duplicate_groups(_read_documents(spark, data_dir))


NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE
worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[n:n + 4], ' ') FOR n IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM worded WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(DISTINCT shingle) AS n FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY 1),
overlapping AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL),
links AS (
    SELECT one, other FROM overlapping JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n + b.n - shared)),
reach AS (
    SELECT doc_id, doc_id AS reached FROM sizes UNION SELECT doc_id, other FROM reach JOIN links ON one = reached),
equal AS (
    SELECT one AS doc_id, min(other) AS class_id
    FROM overlapping JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE shared = a.n AND shared = b.n GROUP BY 1)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, coalesce(class_id, doc_id) AS class_id
FROM sizes JOIN reach USING (doc_id) LEFT JOIN equal USING (doc_id) GROUP BY ALL
"""


def near_duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's near-duplicates, so that common texts can be downweighted instead of dropped."""
    return jaccard.link_counts(_read_documents(spark, data_dir))


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours of every 20th embedding, at a measured recall of 95%."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return forest.approximate_neighbours(
        embeddings.filter(F.col("vec_id") % 20 == 0), embeddings, k=20
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, including the labelled examples that support the score."""
    scored = toxicity.score_toxicity(
        _read_documents(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    evidence = F.to_json("evidence").alias("evidence")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, evidence
    )


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the SentencePiece model, and verify parity and round-trip decoding."""
    return pieces.encode_pieces(
        _read_documents(spark, data_dir), tokenizer_path(PIECE_MODEL)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics after removing repeated 200-byte passages, including first occurrences."""
    deduplicated = repeats.remove_repeats(
        _read_documents(spark, data_dir), length=200, keep_first=False
    )
    summary_cols = F.size("spans").cast("long").alias("n_spans"), F.sha2(
        "kept", 256
    ).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_bytes", "n_removed", *summary_cols)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the training sequences of all documents, with a checksum in place of their token IDs."""
    return build_training_sequences(_read_documents(spark, data_dir)).drop("ids")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII counts and locations for each document, without exposing the values.

    ``spans`` lists every match as ``kind:start:end``. ``base_sha256`` hashes that list for the high-confidence
    kinds, which need no context: email and IP addresses, card numbers and international phone numbers.
    """
    detections = pii.find_pii(read_corpus_table(spark, data_dir, "documents"))
    high_confidence_kinds = [rule.kind for rule in pii.HIGH_CONFIDENCE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return detections.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in high_confidence_kinds
        ),
        F.sha2(format_spans(filter_spans(*high_confidence_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 100th embedding, using integers so results match across engines."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return pivots.exact_neighbours(
        embeddings.filter(F.col("vec_id") % 100 == 0), embeddings, k=10, scale=1024
    )


EXACT_NEIGHBOURS_SQL = """
WITH whole AS (
    SELECT DISTINCT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS v FROM embeddings
    WHERE len(embedding) = len([x FOR x IN embedding IF isfinite(x)])),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM whole q JOIN whole c ON q.vec_id <> c.vec_id WHERE q.vec_id % 100 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored QUALIFY rank <= 10
"""


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation for training, with a loss mask that selects the assistant's messages."""
    return chat.format_conversations(
        read_corpus_table(spark, data_dir, "conversations")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text from every web page."""
    return html_text.extract_text(
        ensure_parallelism(
            read_corpus_table(spark, data_dir, "pages").select("page_id", "html")
        )
    )
