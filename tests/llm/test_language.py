"""Tests for language identification, evaluated on held-out texts."""

import random
import zlib
from string import ascii_lowercase

import numpy as np
import pytest

from tableprep.llm import jobs
from tableprep.llm.language import LanguageIdentifier, codewords, minimum_distance
from tests.llm.samples import EDGE_CASE_ROWS, random_prose
from tests.support.compare import run_sql, collect_column

# Ten synthetic languages with eight letters each, so that any two alphabets overlap.
ALPHABETS = {
    f"l{n}": "".join(random.Random(n).sample(ascii_lowercase, 8)) for n in range(10)
}


def test_predicts_language_of_held_out_documents(spark, data_dir):
    input_dir = data_dir("sf0.01")
    labels = dict(run_sql("SELECT doc_id, lang FROM documents", input_dir).fetchall())
    rows = jobs.languages(spark, input_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )
    assert np.mean([row.ambiguous for row in rows]) < 0.01


def test_handles_class_imbalance_and_mixed_language_text(frame, corpus):
    rows = [
        (random_prose((lang, n), letters=letters), lang)
        for lang, letters in ALPHABETS.items()
        for n in range(600 if lang == "l0" else 12)
    ]
    train_df = frame("text string, lang string", *rows).coalesce(2)
    model = LanguageIdentifier.fit(train_df, examples_per_language=20)
    held_out = [random_prose("unseen", 40, letters) for letters in ALPHABETS.values()]
    *monolingual, mixed = model.predict(
        corpus(*held_out, " ".join(held_out[1:3])), min_lead=0.7
    ).collect()
    assert [(row.lang_pred, row.ambiguous) for row in monolingual] == [
        (lang, False) for lang in ALPHABETS
    ]
    assert mixed.ambiguous and mixed.lang_pred in ("l1", "l2")
    assert model.predict(corpus(held_out[3])).first().score == monolingual[3].score


@pytest.mark.parametrize("n_languages", [4, 6, 7, 50])
def test_decoding_corrects_bit_errors(n_languages):
    codebook = codewords(n_languages)
    model = LanguageIdentifier([], codebook, np.empty(0), np.ones(codebook.shape))
    n_correctable = int(minimum_distance(codebook) - 1) // 2
    margins = (
        3 * codebook * np.where(np.arange(codebook.shape[1]) < n_correctable, -1, 1)
    )
    assert n_correctable > 0
    assert list(model.decode(margins).argmax(axis=1)) == list(range(n_languages))


def test_decoding_downweights_unreliable_bits_per_language():
    codebook = codewords(3)
    reliability = np.ones((3, 3))
    tied_margins = 3 * (codebook[0] + codebook[1])[None] / 2
    differing_bits = np.flatnonzero(codebook[0] != codebook[1])
    tied_margins[0, differing_bits] = 3 * codebook[[0, 1], differing_bits]
    reliability[1, differing_bits[0]] = 0.5
    assert (
        LanguageIdentifier([], codebook, np.empty(0), reliability)
        .decode(tied_margins)
        .argmax()
        == 1
    )


def test_handles_edge_case_rows(odd_documents):
    model = LanguageIdentifier.fit(odd_documents)
    rows = model.predict(odd_documents).collect()
    assert {(row.lang_pred, row.score, row.ambiguous) for row in rows[:4]} == {
        ("und", 0, True)
    }
    assert all(row.lang_pred == row.lang for row in rows[4:-1]) and len(rows) == len(
        EDGE_CASE_ROWS
    )
    assert (
        model.keep_identified(odd_documents).collect()[:7]
        == odd_documents.collect()[4:-1]
    )


def test_untrained_model_predicts_undetermined_and_keeps_alphabetic_text(
    corpus, no_documents
):
    model = LanguageIdentifier.fit(no_documents)
    assert collect_column(model.predict(corpus("words")), "lang_pred") == ["und"]
    assert collect_column(model.keep_identified(corpus("words", "12")), "text") == [
        "words"
    ]
    assert model.predict(no_documents).collect() == []
