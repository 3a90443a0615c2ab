"""Tests for spaced-seed overlap detection against a brute-force comparison of all alignments."""

import random

import numpy as np
import pytest

from tableprep.llm import jobs
from tableprep.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    flag_contamination,
)
from tests.llm.samples import EDGE_CASE_ROWS, random_prose
from tests.support.compare import collect_sorted_rows, run_sql, collect_column

BENCHMARK_SCHEMA = "item_id long, text string"


def max_matching_words(document, item):
    matches = np.equal.outer(np.array(document, object), np.array(item, object)).astype(
        int
    )
    diagonals = (
        matches.diagonal(offset) for offset in range(1 - len(document), len(item))
    )
    return max(np.convolve(diagonal, np.ones(16, int)).max() for diagonal in diagonals)


@pytest.mark.parametrize("broadcast_rows", [10**6, -1])
def test_overlaps_with_substitutions_match_brute_force(
    frame, corpus, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("tableprep.llm.rows.BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(1)

    def random_words(n):
        return [f"w{rng.randrange(500)}" for _ in range(n)]

    items = [random_words(n) for n in (13, 14, 16, 20, 30)]
    documents = []
    for _ in range(300):
        passage = rng.choice(items)[rng.randrange(3) :]
        edited = [word if rng.random() < 0.8 else "swapped" for word in passage]
        documents.append(
            random_words(rng.randrange(3)) + edited + random_words(rng.randrange(3))
        )
    max_matches = [
        max(max_matching_words(document, item) for item in items)
        for document in documents
    ]
    expected = [
        (doc_id, count if count >= 13 else None)
        for doc_id, count in enumerate(max_matches)
    ]

    benchmark_df = frame(BENCHMARK_SCHEMA, *enumerate(map(" ".join, items)))
    flagged_df = flag_contamination(corpus(*map(" ".join, documents)), benchmark_df)
    assert collect_sorted_rows(flagged_df, "doc_id", "equal_words") == expected
    assert 50 < sum(count >= 13 for count in max_matches) < 250


def test_ignores_formatting_and_requires_full_match_for_short_items(frame, corpus):
    item = "what is the tallest mountain on the moon of mars"
    benchmark_df = frame(
        BENCHMARK_SCHEMA, (7, item), (8, item), (9, "yes or no"), (None, None)
    )
    docs_df = corpus(
        "Q: WHAT is the  tallest\nmountain -- on the Moon, of Mars?",
        item.replace("mars", "earth"),
        "yes or no",
        "what is the tallest mountain",
        "on the moon of mars",
    )
    rows = collect_sorted_rows(flag_contamination(docs_df, benchmark_df))
    assert rows[0] == (0, True, 7, 10, 1, 4) and not any(row[1] for row in rows[1:])


def test_job_flags_documents_containing_benchmark_items(spark, data_dir):
    input_dir = data_dir("sf0.01")
    reference_sql = """
        SELECT DISTINCT doc_id FROM documents d, benchmark b
        WHERE contains(regexp_replace(lower(d.text), '\\PL+', '', 'g'),
                       regexp_replace(lower(b.text), '\\PL+', '', 'g'))
    """
    flags = dict(
        collect_sorted_rows(
            jobs.benchmark_overlaps(spark, input_dir), "doc_id", "contaminated"
        )
    )
    expected_ids = {
        doc_id for (doc_id,) in run_sql(reference_sql, input_dir).fetchall()
    }
    assert expected_ids and flags == {
        doc_id: doc_id in expected_ids for doc_id in range(1000)
    }


def test_edge_case_rows_are_filtered_by_their_own_text(frame, odd_documents):
    items = [
        random_prose("same id"),
        random_prose("no id"),
        EDGE_CASE_ROWS[10][1][-200:],
    ]
    clean_df = drop_contaminated(
        odd_documents, frame(BENCHMARK_SCHEMA, *enumerate(items))
    )
    assert clean_df.columns == odd_documents.columns
    assert [row[:5] for row in clean_df.collect()] == [
        *EDGE_CASE_ROWS[:7],
        EDGE_CASE_ROWS[8],
        EDGE_CASE_ROWS[11],
    ]


def test_handles_empty_benchmark_or_corpus(frame, odd_documents, no_documents):
    flagged_df = flag_contamination(odd_documents, frame(BENCHMARK_SCHEMA))
    assert collect_column(flagged_df, "contaminated") == [False] * len(EDGE_CASE_ROWS)
    assert (
        flag_contamination(
            no_documents, frame(BENCHMARK_SCHEMA, (1, random_prose(1)))
        ).collect()
        == []
    )


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="miss an overlap"):
        OverlapRule(masks=("1111111",))
    assert OverlapRule(window=13, substitutions=0, masks=("1111111",)).lead == 6
