"""Render conversations as training text with a loss mask, in a format that round-trips exactly.

Text containing the template's control strings could inject a turn. Each rendered turn is therefore re-parsed
and compared with its source, with progressively stronger escaping until the two match (see ``chat_template``).
"""

import hashlib
import itertools
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailwatch.llm.chat_template import INSTRUCT, Template, Turn, unescape
from tailwatch.llm.inputs import text_or_empty
from tailwatch.llm.tasks import Columns, make_arrow_udf, map_batches

# Soft limit on characters per part: the turn that exceeds it is the last one in the part.
PART_CHARACTERS = 2**20

_ROWS_PER_BATCH = 64


def format_conversations(
    turns: DataFrame,
    template: Template = INSTRUCT,
    loss_roles: Sequence[str] = ("assistant",),
    max_turns: int = 1024,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as one formatted ``text`` per conversation.

    ``loss_spans`` holds the code point offsets (``start``, exclusive ``end``) of text from ``loss_roles``, and
    ``n_turns`` is the turn count. To bound task memory, each range of ``max_turns`` turn numbers forms a separate
    ``section``, and oversized sections are split further by ``part``. Each output row is well formed on its own;
    a typical conversation is section 0, part 0.

    A null text or role is treated as empty, and rows with a null ``conv_id`` form one conversation. Duplicate turn
    numbers are kept and ordered by role and text, and null turns sort last. Other columns are ignored.
    """
    turn = F.col("turn").cast("long")
    section = F.coalesce(
        F.expr(f"cast(turn as long) div {int(max_turns)}"), F.lit(2**63 - 1)
    ).alias("section")
    role = text_or_empty("role").alias("role")
    text = text_or_empty().alias("text")
    sorted_df = (
        turns.select(F.col("conv_id").cast("long"), section, turn, role, text)
        .repartition("conv_id", "section")
        .sortWithinPartitions(
            "conv_id", "section", F.asc_nulls_last("turn"), "role", "text"
        )
        .drop("turn")
    )

    def render_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for key, rows in itertools.groupby(_iter_rows(batches), lambda row: row[:2]):
            for part_idx, part in enumerate(
                _split_turns((Turn(*row[2:]) for row in rows), max_turns)
            ):
                formatted, parsed_turns = template.render(part)
                spans = [
                    (parsed.start, parsed.end)
                    for parsed in parsed_turns
                    if parsed.turn.role in loss_roles
                ]
                yield *key, part_idx, len(part), formatted, spans

    column_names = "conv_id", "section", "part", "n_turns", "text", "loss_spans"
    schema = "conv_id long, section long, part long, n_turns long, text string, "
    schema += "loss_spans array<struct<start: int, end: int>>"
    return map_batches(
        sorted_df,
        lambda batches: _batch_rows(render_partition(batches), column_names),
        schema,
    )


def parse_conversations(
    formatted_df: DataFrame, template: Template = INSTRUCT
) -> DataFrame:
    """Parse formatted rows into ``turns`` and ``loss_text``, the unescaped text covered by the loss mask.

    ``turns`` is null if the text is null or does not match the template.
    """

    def parse_batch(texts: pa.Array, masks: pa.Array) -> Columns:
        turns, loss_texts = [], []
        for text, spans in zip(texts.to_pylist(), masks.to_pylist()):
            parsed_turns = None if text is None else template.parse(text)
            turns.append(parsed_turns and [parsed.turn for parsed in parsed_turns])
            loss_texts.append(
                "".join(
                    unescape((text or "")[span["start"] : span["end"]])
                    for span in spans or ()
                )
            )
        return {"turns": turns, "loss_text": loss_texts}

    parse_udf = make_arrow_udf(
        parse_batch, "turns array<struct<role: string, text: string>>, loss_text string"
    )
    cols = "conv_id", "section", "part", "text"
    return formatted_df.select(
        *cols, parse_udf(F.col("text"), F.col("loss_spans")).alias("read")
    ).select(*cols, "read.*")


def conversation_digests(
    formatted_df: DataFrame, template: Template = INSTRUCT
) -> DataFrame:
    """Compute per-conversation digests for auditing an export, using only content parsed from the formatted text.

    ``turns_sha256`` hashes role, newline, text and newline for each of the ``n_turns`` turns. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text in the loss mask, and ``formatted_chars`` counts all code points.
    Parts are parsed before the shuffle. Hashing is sequential, so each conversation then streams through one task.
    """
    parts_df = parse_conversations(formatted_df, template)
    parts_df = parts_df.select(
        "conv_id",
        "turns",
        "loss_text",
        F.length("text").alias("characters"),
        "section",
        "part",
    )

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, rows in itertools.groupby(_iter_rows(batches), lambda row: row[0]):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = 0
            loss_chars = 0
            formatted_chars = 0
            for _, turns, loss_text, n_chars, *_ in rows:
                for turn in turns or ():
                    turns_hash.update(f"{turn['role']}\n{turn['text']}\n".encode())
                    n_turns += 1
                loss_hash.update(loss_text.encode())
                loss_chars += len(loss_text)
                formatted_chars += n_chars or 0
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    column_names = (
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
    )
    schema = ", ".join(
        f"{name} {'string' if name.endswith('sha256') else 'long'}"
        for name in column_names
    )
    sorted_df = parts_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section", "part"
    )
    return map_batches(
        sorted_df,
        lambda batches: _batch_rows(hash_partition(batches), column_names),
        schema,
    )


def _split_turns(turns: Iterable[Turn], max_turns: int) -> Iterator[list[Turn]]:
    part, n_chars = [], 0
    for turn in turns:
        part.append(turn)
        n_chars += len(turn.role) + len(turn.text)
        if n_chars > PART_CHARACTERS or len(part) == max_turns:
            yield part
            part, n_chars = [], 0
    if part:
        yield part


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batch_rows(
    rows: Iterator[tuple], column_names: Sequence[str]
) -> Iterator[Columns]:
    while batch := list(itertools.islice(rows, _ROWS_PER_BATCH)):
        yield dict(zip(column_names, zip(*batch)))
