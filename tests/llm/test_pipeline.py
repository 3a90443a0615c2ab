"""Tests for the pipeline stages, in isolation and end to end. All injected data is synthetic."""

import logging
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tableprep.llm import jobs
from tests.llm.samples import DOCUMENTS_SCHEMA, EDGE_CASE_ROWS, random_prose
from tests.support.compare import collect_sorted_rows

BENCHMARK_ITEM = random_prose("benchmark item", 30)

DROPPED_EDGE_CASE_ROWS = {"language_id": [1, 2, 3, 4], "near_dedup": [2, 3, 5, 6]}


@pytest.fixture
def folder(frame, tmp_path):
    frame("item_id long, text string", (1, BENCHMARK_ITEM)).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


@pytest.fixture
def run(spark, folder):
    def run_pipeline(docs_df):
        docs_df.write.parquet(f"{folder}/documents.parquet")
        return corpus_pipeline.run(spark, folder)

    return run_pipeline


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, odd_documents, folder, name
):
    # Exclude doc_id 9: it is a single repeated letter, so its predicted language is arbitrary.
    docs_df = odd_documents.filter("NOT doc_id <=> 9")
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, folder)
    rows = result_df.select("doc_id", "key", "`a.b`").collect()
    input_counts = Counter(row[0] for row in EDGE_CASE_ROWS if row[0] != 9)
    assert Counter(row.doc_id for row in rows) == input_counts - Counter(
        DROPPED_EDGE_CASE_ROWS.get(name)
    )
    assert {row[1:] for row in rows} == {("mine", "mine")}
    assert result_df.toArrow().column_names[: len(docs_df.columns)] == docs_df.columns


def test_applies_all_stages_and_retains_clean_documents(frame, odd_documents, run):
    original = random_prose("original", 3000)
    injected_texts = {
        20: original,
        21: f"{original.upper()} more",
        22: f"{random_prose('leak')} {BENCHMARK_ITEM}",
        23: f"{random_prose('private')} ann@example.org",
    }
    rows = (
        (doc_id, text, "en", "a", len(text)) for doc_id, text in injected_texts.items()
    )
    result_df = run(
        odd_documents.unionByName(
            frame(DOCUMENTS_SCHEMA, *rows), allowMissingColumns=True
        )
    )

    output_rows = collect_sorted_rows(result_df, "doc_id", "text", "n_chars", "ids")
    assert [row[0] for row in output_rows if row[0] != 9] == [5, 7, 7, 8, 20, 23, None]
    assert (
        output_rows[-2][1] == f"{random_prose('private')} [EMAIL]"
        and output_rows[-3][1] == original
    )
    tokenizer = SentencePieceProcessor(model_file=jobs.tokenizer_file(jobs.PIECE_MODEL))
    assert all(
        (n_chars, ids) == (len(text), tokenizer.encode(text))
        for _, text, n_chars, ids in output_rows
    )
    assert result_df.columns == [*odd_documents.columns, "parity", "round_trip"]


def test_empty_input_passes_through_all_stages(no_documents, run, caplog):
    with caplog.at_level(logging.INFO, corpus_pipeline.__name__):
        assert run(no_documents).collect() == []
    assert caplog.messages == [
        f"{name} kept 0 documents" for name, _ in corpus_pipeline.STAGES
    ]
