"""Tests for PII detection against reference regular expressions. All addresses and numbers are synthetic."""

import hashlib
import random
import re

from tailwatch.llm import jobs, pii
from tests.builders import load, sorted_tuples
from tests.llm.corpus import make_documents


def digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def is_card(value: str) -> bool:
    luhn_terms = [
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(digits(value)[::-1])
    ]
    return 16 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 8 <= len(digits(value)) <= 15),
}


def plain_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def collect_pii_spans(
    spark, texts: list[str | None], *fields: str
) -> list[list[tuple]]:
    rows = sorted_tuples(pii.find_pii(make_documents(spark, list(enumerate(texts)))))
    return [
        [tuple(span[field] for field in fields) for span in spans] for _, spans in rows
    ]


def test_high_confidence_kinds_match_reference_patterns_in_any_context(spark):
    fragments = [
        *"ab_%+@@..--  ()19",
        "255",
        "256",
        "007",
        "é",
        "🙂",
        "\n",
        "a@b.c",
        "1.2.3.4",
        "+1 (555) 010-0000",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "4111111111111112",
        "version ",
        " order ",
        "99999999999.",
        "00000000000001.",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(2000)]
    texts += ["a@b.c_d@e.f", "1.2.3.400.1.2.3"]
    actual = collect_pii_spans(spark, texts, "kind", "start", "end")
    assert [
        [span for span in spans if span[0] in REFERENCE_RULES] for spans in actual
    ] == list(map(plain_spans, texts))


def test_detection_and_scores_depend_on_checksums_and_context(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 soon": [("iban", 0.8)],
        "IBAN DE89370400440532013000": [("iban", 1.0)],
        "IBAN DE89370400440532013001": [],
        "Amex 3782 822463 10005": [("short_card", 0.65)],
        "Amex 3782 822463 10006": [],
        "discard 3782 822463 10005": [],
        "078-05-1120 is the SSN": [("ssn", 0.7)],
        "SSN 666-05-1120": [],
        "Téléphone: 01 23 45 67 89": [("local_phone", 0.6)],
        "call (555) 010-0000": [("local_phone", 0.6)],
        "call +1 (555) 010-0000": [("phone", 1.0)],
        "call" + " far" * 20 + " (555) 010-0000": [],
        "version 1.2.3.4": [("ip", 0.55)],
    }
    assert (
        dict(zip(cases, collect_pii_spans(spark, list(cases), "kind", "score")))
        == cases
    )


def test_handles_long_character_runs_and_many_spans(spark):
    texts = [
        "a" * 10**6 + " @",
        "1" * 10**6,
        "1-" * 10**5,
        "x@" + "y." * 10**5 + "z",
        "é a@b.c " * 20_000,
    ]
    expected = [
        [],
        [],
        [],
        [(0, len(texts[3]))],
        [(n * 8 + 2, n * 8 + 7) for n in range(20_000)],
    ]
    assert collect_pii_spans(spark, texts, "start", "end") == expected
    assert sorted_tuples(
        pii.redact_pii(make_documents(spark, [(1, texts[4])])), "text"
    ) == [("é [EMAIL] " * 20_000,)]


def test_redaction_preserves_non_pii_and_merges_overlapping_spans(spark):
    rows = [
        (1, "🙂 a@b.c, 1.2.3.4@d.e or 10.0.0.1+1 555 010 0000 é"),
        (2, None),
        (3, ""),
        (3, ""),
        (None, "clean 1.2"),
    ]
    docs_df = make_documents(spark, rows)
    redacted_df = pii.redact_pii(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert sorted_tuples(redacted_df, "doc_id", "text") == [
        (1, "🙂 [EMAIL], [IP] or [IP][PHONE] é"),
        *rows[1:],
    ]


def test_null_texts_and_empty_tables_have_no_spans(spark):
    assert (
        collect_pii_spans(spark, [None, ""], "kind") == [[], []]
        and collect_pii_spans(spark, [], "kind") == []
    )


def test_job_matches_reference_patterns_in_one_scan_without_python_udfs(
    spark, sample_dir
):
    report_df = jobs.personal_data_report(spark, sample_dir)
    expected = []
    for doc_id, text in sorted(
        load(sample_dir, "documents")[["doc_id", "text"]].values.tolist()
    ):
        spans = plain_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert sorted_tuples(report_df) == expected
    plan = report_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Exchange", plan) and plan.count(
        "regexp_extract_all"
    ) == len(pii.RULES)
