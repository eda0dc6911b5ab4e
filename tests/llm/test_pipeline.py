"""Tests that every stage's changes propagate to the training sequences. Toxic words and the email are synthetic."""

from pathlib import Path
from urllib.parse import urlparse

import pandas as pd
import pytest

import corpus_pipeline
from tailwatch.llm import __main__ as command_line
from tailwatch.llm import jobs
from tailwatch.runtime import store
from tests.builders import load, sorted_tuples
from tests.llm.corpus import make_documents, apply_random_edits, random_text
from tests.llm.test_tokens import assert_packed
from tests.llm.test_toxicity import make_labelled_corpus, make_labels

PASSAGE = random_text(900, 70)
ORIGINAL = random_text(901, 150)
INJECTED_DOCS = {
    1000: (f"{random_text(902, 80)} flarp snurgle", None),
    1001: (ORIGINAL, ORIGINAL),
    1002: (ORIGINAL, None),
    1003: (apply_random_edits(ORIGINAL, 1, 1), None),
    1004: (
        f"{random_text(903, 90)} ({PASSAGE})",
        f"{random_text(903, 90)} ({PASSAGE})",
    ),
    1005: (f"{random_text(904, 90)} [{PASSAGE}]", f"{random_text(904, 90)} []"),
    1006: ("write to kim@example.org today", "write to [EMAIL] today"),
    1007: ("", ""),
    1008: (random_text(905, 20_000), random_text(905, 20_000)),
}


def write_corpus(spark, corpus_dir, rows, labels) -> str:
    docs_df = make_documents(spark, rows).selectExpr(
        "*", "cast(length(text) as long) as n_chars"
    )
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    make_labels(spark, labels).write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def test_cleans_injected_documents_and_preserves_clean_ones(spark, tmp_path):
    rows, labels = make_labelled_corpus()
    expected = {doc_id: text for doc_id, text in rows if doc_id % 7}
    expected |= {
        doc_id: cleaned
        for doc_id, (_, cleaned) in INJECTED_DOCS.items()
        if cleaned is not None
    }
    rows += [(doc_id, text) for doc_id, (text, _) in INJECTED_DOCS.items()] + [
        rows[1],
        (2000, None),
        (None, "no id"),
    ]
    corpus_dir = write_corpus(spark, tmp_path, rows, labels)

    docs_df = source_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = store(stage(spark, docs_df, corpus_dir))
        assert docs_df.schema == source_df.schema
    cleaned_rows = docs_df.collect()
    assert sorted((row.doc_id, row.text) for row in cleaned_rows) == [
        *sorted(expected.items()),
        (2000, None),
    ]
    assert all(
        row.n_chars == len(row.text) for row in cleaned_rows if row.text is not None
    )
    assert_packed(
        corpus_pipeline.run(spark, corpus_dir).collect(),
        expected | {2000: None},
        jobs.PACKING_TOKENIZER,
        4096,
    )


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_empty_corpus_returns_no_sequences(spark, tmp_path, rows):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows, [])).collect()
        == []
    )


def test_deletes_intermediate_output_after_next_stage_and_keeps_input(
    spark, tmp_path, monkeypatch
):
    input_paths, exists_by_stage = [], []

    def recording_stage(spark, docs_df, sf_dir):
        input_paths.append(Path(urlparse(docs_df.inputFiles()[0]).path))
        exists_by_stage.append([path.exists() for path in input_paths])
        return docs_df

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, recording_stage) for name in "abcd"]
    )
    assert sorted_tuples(
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [(1, "x")], [])),
        "text",
    ) == [("x",)]
    assert exists_by_stage[-1] == [True, False, False, True]


def test_resumes_from_failed_stage_unless_corpus_changed(spark, tmp_path, monkeypatch):
    corpus_dir = write_corpus(spark, tmp_path, [(1, "x")], [])
    started_stages = []
    suffix_exprs = {"a": "'a'", "b": "raise_error('stopped')"}

    def make_append_stage(name: str):
        def stage(spark, docs_df, sf_dir):
            started_stages.append(name)
            return docs_df.selectExpr(f"concat(text, {suffix_exprs[name]}) AS text")

        return name, stage

    def resume_pipeline() -> list[tuple]:
        return sorted_tuples(
            corpus_pipeline.resume(spark, corpus_dir, f"{corpus_dir}/stages")
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_append_stage("a"), make_append_stage("b")]
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        resume_pipeline()
    suffix_exprs["b"] = "'b'"
    assert resume_pipeline() == resume_pipeline() == [("xab",)]
    assert started_stages == ["a", "b", "b"]
    make_documents(spark, [(2, "y")]).write.mode("append").parquet(
        f"{corpus_dir}/documents.parquet"
    )
    assert resume_pipeline() == [("xab",), ("yab",)]


def test_job_runs_from_command_line(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(["formatted_conversations", sample_dir, str(tmp_path / "chats")])
    assert pd.read_parquet(tmp_path / "chats").n_turns.sum() == len(
        load(sample_dir, "conversations")
    )
