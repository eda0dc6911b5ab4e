"""Strict readers for CSV lookup tables: one malformed record rejects the whole file.

Spark's CSV reader skips blank lines, accepts unclosed quotes and rewrites line breaks inside quotes,
so files are read as text and split into records and fields with two regular expressions instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tailwatch import schemas
from tailwatch.functions.tokens import DECIMAL_NUMBER
from tailwatch.operators.joins import compute_once

_RECORD_PATTERN = r'((?:"[^"]*+"|[^"\r\n]++|\r(?!\n)|")*+)\r?\n'
_FIELD_PATTERN = r'((?:"[^"]*+"|[^",]++)*+),'
_QUOTED_PATTERN = r'"((?:[^"]++|"")*+)"'


def read_lookup_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each UTF-8 file at ``path`` as a row of ``file_id`` (modification time), ``file_name`` and ``content``."""
    return spark.read.text(path, wholetext=True).select(
        F.unix_millis("_metadata.file_modification_time").alias("file_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("content"),
    )


def parse_csv_records(files_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse the records after each header into ``schema`` by position, with ``file_id`` and any error in ``problem``.

    Unquoted empty fields become null; all other text is preserved. Columns must be strings or doubles.
    """
    content = F.col("content")
    terminated_content = F.when(content.endswith("\n"), content).otherwise(
        F.concat(content, F.lit("\n"))
    )
    has_unclosed_quote = F.regexp_count("record", F.lit('"')) % 2 == 1
    records_df = (
        files_df.select(
            "file_id",
            F.posexplode(
                F.regexp_extract_all(terminated_content, F.lit(_RECORD_PATTERN))
            ).alias("line", "record"),
        )
        .filter((F.col("line") > 0) | has_unclosed_quote)
        .transform(
            compute_once,
            fields=F.regexp_extract_all(
                F.concat("record", F.lit(",")), F.lit(_FIELD_PATTERN)
            ),
        )
    )

    def unquote_field(index: int) -> Column:
        raw_field = F.nullif(F.get("fields", index), F.lit(""))
        return F.replace(
            F.regexp_replace(raw_field, _QUOTED_PATTERN, "$1"), F.lit('""'), F.lit('"')
        )

    error = F.when(has_unclosed_quote, "unclosed quote").when(
        F.array_size("fields") != len(schema), "wrong field count"
    )
    for index, field in enumerate(schema):
        if field.dataType == schemas.DOUBLE:
            error = error.when(
                ~unquote_field(index).rlike(DECIMAL_NUMBER),
                f"{field.name} is not a number",
            )
    typed_cols = [
        unquote_field(index).try_cast(field.dataType).alias(field.name)
        for index, field in enumerate(schema)
    ]
    return records_df.select("file_id", *typed_cols, error.alias("problem"))


def read_seed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV lookup table with the given schema; a malformed record fails the job that reads it."""
    records_df = parse_csv_records(read_lookup_files(spark, path), schema)
    validity_check = F.assert_true(
        F.col("problem").isNull(), F.concat(F.lit(f"{path}: "), "problem")
    ).isNull()
    return records_df.filter(validity_check).select(schema.names)
