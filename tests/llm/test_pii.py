"""Tests for PII detection and redaction. All personal data and credentials are synthetic."""

import hashlib
import random
import re
import string

import pyarrow as pa
import pytest

from tableprep.llm import jobs
from tableprep.llm.characters import CharacterBatch
from tableprep.llm.pii import SPANS_SCHEMA, PiiTagger, find_pii, redact_pii
from tableprep.llm.pii_examples import generate_synthetic_examples
from tableprep.llm.pii_patterns import pattern_spans
from tableprep.sources.tables import read_table
from tests.llm.samples import EDGE_CASE_ROWS, random_prose
from tests.support.compare import run_sql, collect_column


def digits_of(match):
    return [int(character) for character in match if character.isdigit()]


def is_card(match):
    digits = digits_of(match)
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 8 <= len(digits_of(m)) <= 15),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def documents(spark, data_dir):
    return read_table(spark, data_dir("sf0.01"), "documents")


@pytest.fixture(scope="module")
def tagger(documents):
    return PiiTagger.fit(generate_synthetic_examples(documents))


def test_pattern_spans_match_reference_regexes():
    rng = random.Random(1)
    fragments = [
        *"@.._- +(aé1",
        "a@b.c",
        ".1.1",
        "0255",
        "256",
        "4111 1111 ",
        "1111-1111",
        "+1 555",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(14)))
        assert pattern_spans(text) == reference_spans(text)


@pytest.mark.parametrize("unit", ["a", "1", "1 ", "a@", "+1", "9999."])
def test_scans_long_near_matches_in_linear_time(unit):
    assert pattern_spans(unit * 500_000) == []


def test_tagger_is_accurate_on_held_out_examples(documents, tagger):
    held_out = generate_synthetic_examples(documents, 1000, seed=1).collect()
    predictions = tagger.spans(CharacterBatch(pa.array([row.text for row in held_out])))
    assert (
        sum(
            spans == row.spans for spans, row in zip(predictions, held_out, strict=True)
        )
        > 970
    )


def test_redaction_covers_patterns_and_tagged_spans(corpus, tagger):
    cases = {
        "\U0001f600 write to Dr. Quilla Vantre, or to qv@example.org.": (
            "\U0001f600 write to Dr. [NAME], or to [EMAIL]."
        ),
        "she lives at 48 Larkspur Avenue and her SSN is 078-05-1120": (
            "she lives at [ADDRESS] and her SSN is [NATIONAL_ID]"
        ),
        "use 10.0.0.7 with password=9f3ab07c41de55a0 today": "use [IP] with [SECRET] today",
        'login( token = "24be64439e3e49cf46b2d7c90f36")); done': "login( token = [SECRET]; done",
        "call +1 (212) 555-0147 or 212-555-0148": "call [PHONE] or [LOCAL_PHONE]",
        "4111111111111111@example.org paid": "[EMAIL] paid",
        "see 10.0.0.7 4111111111111111 here": "see [IP] [CARD_NUMBER] here",
        "order 4111111111111112 of 1.2.3.400": "order 4111111111111112 of 1.2.3.400",
    }
    assert collect_column(redact_pii(corpus(*cases), tagger), "text") == list(
        cases.values()
    )


def test_fully_redacts_secret_containing_valid_card_number(corpus, tagger):
    docs_df = corpus('set token = "5c4111111111111111ad90c7e21b6f3a8d40e7b2" today')
    assert collect_column(redact_pii(docs_df, tagger), "text") == [
        "set token = [SECRET] today"
    ]
    assert [span.kind for span in find_pii(docs_df, tagger).first().spans] == [
        "card",
        "secret",
    ]


@pytest.mark.parametrize(("prefix", "kinds"), [("AKIA", ["secret"]), ("WHAT", [])])
def test_prefix_distinguishes_letters_only_access_key_from_uppercase_text(
    tagger, prefix, kinds
):
    rng = random.Random(2)
    suffixes = ("".join(rng.choices(string.ascii_uppercase, k=16)) for _ in range(200))
    texts = [
        f"{random_prose(n, 6)} {prefix}{suffix} {random_prose(suffix, 6)}"
        for n, suffix in enumerate(suffixes)
    ]
    predictions = tagger.spans(CharacterBatch(pa.array(texts)))
    assert all([span.kind for span in spans] == kinds for spans in predictions)


def test_job_preserves_pattern_spans_without_false_positives(spark, data_dir):
    input_dir = data_dir("sf0.01")
    texts = dict(run_sql("SELECT doc_id, text FROM documents", input_dir).fetchall())
    rows = jobs.personal_data(spark, input_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        expected = reference_spans(texts[row.doc_id])
        serialized_spans = ",".join(":".join(map(str, span)) for span in expected)
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert list(row[1:5]) == [
            serialized_spans.count(kind) for kind in REFERENCE_PATTERNS
        ]
        has_credential = re.search(
            r'password=|token\S* =\S* "|AKIA', texts[row.doc_id], re.I
        )
        n_cards = sum(map(is_card, re.findall(r"\b\d{16}\b", texts[row.doc_id])))
        assert row.spans.startswith(serialized_spans)
        assert (row.spans != serialized_spans) == bool(
            has_credential or n_cards > row.n_card
        )


def test_handles_edge_case_rows_and_empty_input(odd_documents, no_documents, tagger):
    assert collect_column(find_pii(odd_documents, tagger), "spans") == [[]] * len(
        EDGE_CASE_ROWS
    )
    assert redact_pii(odd_documents, tagger).collect() == odd_documents.collect()
    assert find_pii(no_documents, tagger).collect() == []


@pytest.mark.parametrize(
    "rows", [[], [(None, None), ("", [None]), ("a", [("x", None, 1)])]]
)
def test_redacts_pattern_matches_without_valid_training_examples(frame, corpus, rows):
    untrained_tagger = PiiTagger.fit(frame(f"text string, spans {SPANS_SCHEMA}", *rows))
    assert collect_column(
        redact_pii(corpus("a@b.c x", ""), untrained_tagger), "text"
    ) == ["[EMAIL] x", ""]
