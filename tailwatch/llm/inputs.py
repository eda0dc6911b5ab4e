"""Helpers for reading, deduplicating and joining corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tailwatch.sources.datasets import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw corpus table: ``documents``, ``labels``, ``embeddings``, ``pages`` or ``conversations``."""
    return spark.read.parquet(table_path(data_dir, table))


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def deduplicate_by_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Return one row per ``key``, keeping the row with the greatest ``order_col``.

    Used by operators that compare rows and identify them by key, so rows with a null key are dropped.
    Only the keys are shuffled unless there are duplicates.
    """
    df = df.filter(F.col(key).isNotNull())
    if not df.groupBy(key).count().filter(F.col("count") > 1).count():
        return df
    order = F.desc_nulls_last(F.col("row")[order_col]), F.col("row").cast("string")
    row_number = F.row_number().over(
        Window.partitionBy(F.col("row")[key]).orderBy(*order)
    )
    return (
        df.select(F.struct("*").alias("row"))
        .withColumn("place", row_number)
        .filter("place = 1")
        .select("row.*")
    )


def deduplicate_texts_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per document with non-null ``doc_id`` and ``text``; see :func:`deduplicate_by_key`."""
    return deduplicate_by_key(
        docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")),
        "doc_id",
        "text",
    )


def join_doc_results(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Sort-merge join documents to a results table with at most one row per ``doc_id``.

    Results grow with the corpus, so they are never broadcast, even when their files are small. This keeps
    the query plan the same at every scale.
    """
    return docs.join(results.hint("merge"), "doc_id", how)
