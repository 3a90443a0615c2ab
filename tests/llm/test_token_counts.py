"""Tests that token counts match the tokenizers library."""

import pytest
from hypothesis import given, strategies as st
from tokenizers import Tokenizer

from tableprep.llm import jobs
from tableprep.llm.token_counts import count_merges, count_tokens
from tests.llm.samples import EDGE_CASE_ROWS, edge_case_texts
from tests.support.compare import collect_sorted_rows, run_sql, collect_column


@pytest.fixture(scope="module")
def file():
    return jobs.tokenizer_file(jobs.BYTE_TOKENIZER)


def reference_token_counts(tokenizer_path, texts):
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        list(texts), add_special_tokens=False
    )
    return list(map(len, encodings))


def test_job_token_counts_match_reference_tokenizer(spark, data_dir, file):
    input_dir = data_dir("sf0.001")
    texts = dict(
        run_sql("SELECT doc_id, text FROM documents ORDER BY 1", input_dir).fetchall()
    )
    counts = zip(
        texts.items(), reference_token_counts(file, texts.values()), strict=True
    )
    expected = [
        (doc_id, len(text.encode()), n, n > 512) for (doc_id, text), n in counts
    ]
    assert collect_sorted_rows(jobs.token_counts(spark, input_dir)) == expected


def test_handles_whitespace_non_latin_scripts_and_special_tokens(corpus, file):
    texts = edge_case_texts(3000)
    assert collect_column(
        count_tokens(corpus(*texts), file), "n_tokens"
    ) == reference_token_counts(file, texts)


def test_handles_edge_case_rows_and_empty_input(odd_documents, no_documents, file):
    counts_df = count_tokens(odd_documents, file)
    assert collect_column(counts_df, "n_tokens") == reference_token_counts(
        file, (row[1] or "" for row in EDGE_CASE_ROWS)
    )
    assert counts_df.columns == [*odd_documents.columns, "n_bytes"]
    assert count_tokens(no_documents, file).collect() == []


@given(
    st.text("ab", max_size=30),
    st.permutations(["a a", "a b", "b a", "aa a", "ab ab", "b aa"]),
)
def test_heap_merge_count_matches_naive_bpe(word, merges):
    ranks = {tuple(merge.split()): rank for rank, merge in enumerate(merges)}
    symbols = list(word)
    while positions := [
        i for i in range(len(symbols)) if tuple(symbols[i : i + 2]) in ranks
    ]:
        best = min(positions, key=lambda i: ranks[symbols[i], symbols[i + 1]])
        symbols[best : best + 2] = [symbols[best] + symbols[best + 1]]
    assert count_merges(word, ranks) == len(word) - len(symbols)


def test_rejects_non_byte_level_tokenizer(no_documents):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(no_documents, jobs.tokenizer_file("word_bpe_49k.json"))
