"""Build training sequences from raw documents: filter, deduplicate, redact and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables, and processes
the previous stage's full output. All but the last preserve the columns of ``docs``, including any extra ones.

Null text stays null and is packed as empty text. From the second stage on, rows sharing a ``doc_id`` are
treated as one document and rows with a null ``doc_id`` are dropped. Empty input produces an empty result.
"""

import hashlib
import logging
from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailwatch import __version__
from tailwatch.llm import jaccard, jobs, pii, repeats, toxicity
from tailwatch.llm.inputs import read_corpus_table
from tailwatch.runtime import WorkingTables, build_session, store
from tailwatch.sources.datasets import table_path
from tailwatch.warehouse.locations import Location

log = logging.getLogger("tailwatch.llm.pipeline")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a nearest-neighbour vote over labelled examples."""
    return toxicity.drop_toxic(docs, jobs.train_toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return jaccard.drop_near_duplicates(docs)


def strip_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of 200 bytes or more, keeping the first occurrence."""
    return _update_char_counts(repeats.strip_repeats(docs, length=200, keep_first=True))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace addresses, account numbers and phone numbers with PII type placeholders."""
    return _update_char_counts(pii.redact_pii(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and split them into sequences of power-of-two lengths, batched by length."""
    return jobs.build_training_sequences(docs)


def _update_char_counts(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", strip_repeated_passages),
    ("personal_data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build training sequences from the ``documents`` table in ``sf_dir``.

    Each stage's output is written to shared storage and read back, then deleted once the next stage is written.
    """
    source_docs = docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with WorkingTables() as working_tables:
        for _, stage in cleaning_stages:
            previous_docs, docs = docs, working_tables.store(stage(spark, docs, sf_dir))
            if previous_docs is not source_docs:
                working_tables.release(previous_docs)
        return store(final_stage(spark, docs, sf_dir))


def resume(spark: SparkSession, sf_dir: str, stages_dir: str) -> DataFrame:
    """Like :func:`run`, but checkpoint every stage in ``stages_dir`` and skip stages that are already complete.

    A checkpoint is moved to its final path only when fully written. Checkpoints are keyed by the path, size and
    modification time of the input tables, so a changed corpus is reprocessed from scratch.
    """
    tables = [
        Location(spark, table_path(sf_dir, name)) for name in ("documents", "labels")
    ]
    cache_key = [
        __version__,
        *((table.qualified(), table.size(), table.modified_at()) for table in tables),
    ]
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpoint_dir = Location(spark, stages_dir)
    for name, stage in STAGES:
        cache_key.append(name)
        target = (
            checkpoint_dir
            / f"{name}-{hashlib.sha256(repr(cache_key).encode()).hexdigest()[:16]}"
        )
        if not target.exists():
            with checkpoint_dir.draft() as staging_dir:
                stage(spark, docs, sf_dir).write.parquet(staging_dir.path)
                staging_dir.move_to(target)
        docs = spark.read.parquet(target.path)
        log.info("%s leaves %d rows in %s", name, docs.count(), target.path)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument(
        "output", help="new folder for the sequences, which gets a subfolder per length"
    )
    parser.add_argument(
        "--stages",
        help="shared folder that keeps every stage, so that a stopped run can go on",
    )
    arguments = parser.parse_args()
    logging.basicConfig()
    log.setLevel(logging.INFO)
    session = build_session()
    sequences = (
        resume(session, arguments.data, arguments.stages)
        if arguments.stages
        else run(session, arguments.data)
    )
    sequences.write.partitionBy("length").parquet(arguments.output)
