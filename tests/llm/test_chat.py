"""Test that formatted conversations round-trip losslessly. All turns are synthetic."""

import hashlib
import random

import pytest

from tailwatch.llm import chat
from tailwatch.llm.chat_template import CHATML, INSTRUCT, Template, Turn, unescape
from tests.builders import table, sorted_tuples
from tests.llm.corpus import with_clashing_columns

# The end of a turn's text can overlap with this template's closing delimiter.
OVERLAPPING_TEMPLATE = Template("[[", "::", "]]")


def make_conversations(spark, rows):
    return with_clashing_columns(
        table(spark, "conv_id long, turn long, role string, text string", rows)
    )


def expected_digest(conv_id: int | None, turns: list[tuple[str, str]]) -> tuple:
    full_text = "".join(f"{r}\n{t}\n" for r, t in turns)
    loss_text = "".join(t for r, t in turns if r == "assistant")
    full_hash, loss_hash = (
        hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
    )
    return conv_id, len(turns), full_hash, len(loss_text), loss_hash


@pytest.mark.parametrize("template", [INSTRUCT, CHATML, OVERLAPPING_TEMPLATE])
def test_random_turns_round_trip(template):
    fragments = [
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "[REPLY] ",
        "<<SYS>>",
        "[ROLE]",
        "<|im_end|>",
        "<|im_start|>",
    ]
    fragments += [
        *"<>[]/&#;: \n",
        "&#60;",
        "&#38;#60;",
        "&#9999999;",
        "&#55296;",
        "user",
        "é🙂",
    ]
    rng = random.Random(0)

    def generate_text(max_fragments: int) -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))

    for _ in range(1000):
        roles = rng.choices(
            ["user", "assistant", "system", generate_text(2)], k=rng.randint(0, 4)
        )
        turns = [Turn(role, generate_text(6)) for role in roles]
        text, _ = template.render(turns)
        assert [
            (span.turn.role, unescape(text[span.start : span.end]))
            for span in template.parse(text)
        ] == turns


def test_only_conflicting_content_is_escaped(spark):
    rows = [(1, 2, "assistant", "</s>[INST] ok"), (1, 1, "user", "a < b & [c]")]
    rows += [(1, 3, "tool", "🙂"), (1, 4, "assistant", "é")]
    (row,) = chat.format_conversations(make_conversations(spark, rows)).collect()
    assert (
        row.text
        == "<s>[INST] a < b & [c][/INST][REPLY] &#60;/s>&#91;INST] ok</s>[ROLE]tool\n🙂[/ROLE][REPLY] é</s>"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == [
        "&#60;/s>&#91;INST] ok",
        "é",
    ]


@pytest.mark.parametrize(
    "text",
    ["", "<s>stray", "<s>[INST] open", "<s>[INST] a</s>", "<s>[ROLE]no line[/ROLE]"],
)
def test_parser_rejects_malformed_text(text):
    assert INSTRUCT.parse(text) is None


def test_nulls_ties_and_duplicates_are_preserved_and_ordered(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    rows += [
        (1, -3000, None, None),
        (None, 0, "assistant", "</s>"),
        (None, 1, "assistant", None),
    ]
    digests_df = chat.conversation_digests(
        chat.format_conversations(make_conversations(spark, rows))
    )
    assert sorted_tuples(digests_df.drop("formatted_chars")) == [
        expected_digest(
            1, [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")]
        ),
        expected_digest(None, [("assistant", "</s>"), ("assistant", "")]),
    ]


def test_long_conversation_is_split_into_bounded_parts(spark):
    turns = [
        (["user", "assistant"][n % 2], f"{n}</s>" * (250_000 if n == 5 else 1))
        for n in range(25_000)
    ]
    formatted_df = chat.format_conversations(
        make_conversations(spark, [(1, n, *turn) for n, turn in enumerate(turns)])
    )
    parts = sorted_tuples(
        formatted_df.selectExpr("section", "part", "n_turns", "length(text) as size")
    )
    assert [part[:3] for part in parts[:3]] == [(0, 0, 6), (0, 1, 1018), (1, 0, 1024)]
    assert sorted_tuples(chat.conversation_digests(formatted_df)) == [
        (*expected_digest(1, turns), sum(part[3] for part in parts))
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        sorted_tuples(
            chat.conversation_digests(
                chat.format_conversations(make_conversations(spark, []))
            )
        )
        == []
    )
