"""PII detection and redaction.

Regex patterns detect PII with a fixed syntax. A conditional random field (CRF) over word-shape
features, trained on a small labelled dataset, detects PII that is only recognisable from context or
shape, such as names, street addresses and credentials. Pattern spans are always kept, and a tagged
span is added if it covers a letter or digit that no pattern span covers.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tableprep.llm.batches import (
    apply_batch_udf,
    to_python_values,
    with_batch_udf_columns,
)
from tableprep.llm.characters import CharacterBatch, WordSpans
from tableprep.llm.crf import OUTSIDE_TAG, LinearChain
from tableprep.llm.expressions import column, sanitized_text
from tableprep.llm.pii_patterns import PATTERN_KINDS, Span, is_card, pattern_spans
from tableprep.llm.rows import bounded_sample
from tableprep.llm.word_shapes import ShapeFeatures

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"

# The regex misses card numbers adjacent to other digits. The tagger may detect them as this kind,
# in which case they are kept only if they pass the Luhn check.
CARD_NUMBER = "card_number"

_CLOSING_PUNCTUATION = ".,;:"

# Tokens at or beyond this position in a span share one tag.
_LAST_OWN_PLACE = 6


@dataclass(frozen=True)
class PiiTagger:
    """A CRF sequence tagger over whitespace-delimited tokens.

    Tag 0 marks tokens outside any span. Every other tag maps to an entry in ``roles``: a kind and a
    position within the span. Unlike a single "inside" tag, positional tags prevent a span from
    extending across a long sequence of similar tokens.
    """

    roles: list[tuple[str, int]]
    features: ShapeFeatures
    chain: LinearChain

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        *,
        max_examples: int = 20_000,
        span_start_penalty: float = 2.0,
    ) -> "PiiTagger":
        """Train on at most ``max_examples`` sentences, given as ``text`` and ``spans`` columns.

        PII is far more frequent in training examples than in a corpus, so ``span_start_penalty`` is
        subtracted from the transition scores for starting a span. Null texts and incomplete spans
        are ignored. If there are no training spans, the tagger detects nothing.
        """
        labelled = examples.select(sanitized_text("text").alias("text"), "spans")
        sample = (
            bounded_sample(labelled, max_examples, F.col("text"))
            .toArrow()
            .sort_by("text")
        )
        spans = [
            (row, Span(span["kind"], span["start"], span["end"]))
            for row, row_spans in enumerate(sample["spans"].to_pylist())
            for span in row_spans or ()
            if span and None not in span.values()
        ]
        characters = CharacterBatch(sample["text"].combine_chunks())
        tokens = characters.tokens()
        roles, tags = _spans_to_roles_and_tags(spans, characters, tokens)
        features = ShapeFeatures.learn(characters, tokens, tags != OUTSIDE_TAG)
        shape = len(features), len(roles) + 1
        chain = LinearChain.fit(
            features.extract(characters, tokens), tags, tokens.bounds, shape
        )
        chain.transitions[OUTSIDE_TAG, 1:] -= span_start_penalty
        return cls(roles, features, chain)

    def spans(self, characters: CharacterBatch) -> list[list[Span]]:
        """Return the predicted spans for each text, with trailing clause punctuation stripped."""
        tokens = characters.tokens()
        emissions = self.chain.emissions(self.features.extract(characters, tokens))
        tags = self.chain.best_tags(emissions, tokens.bounds)

        spans_by_row = [[] for _ in characters.texts]
        for token in np.flatnonzero(tags).tolist():
            row = tokens.rows[token]
            start = int(tokens.starts[token] - characters.bounds[row])
            end = int(tokens.ends[token] - characters.bounds[row])
            end = start + (
                len(characters.texts[row][start:end].rstrip(_CLOSING_PUNCTUATION)) or 1
            )
            kind, position = self.roles[tags[token] - 1]
            if (
                position
                and tags[token - 1]
                and spans_by_row[row]
                and spans_by_row[row][-1].kind == kind
            ):
                start = spans_by_row[row].pop().start
            spans_by_row[row].append(Span(kind, start, end))
        return spans_by_row


def find_pii(docs: DataFrame, tagger: PiiTagger, *, text: str = "text") -> DataFrame:
    """Add ``pattern_spans`` (regex matches) and ``spans`` (all detections), without a shuffle.

    Each text is scanned in full. A span has a kind and start and end offsets in code points. Spans
    are sorted by kind (email, ip, card, phone, then the tagger's kinds alphabetically) and then by
    start. Null and empty texts have no spans. No rows are added or removed, and existing columns
    with the output names are overwritten.
    """
    schema = f"pattern_spans {SPANS_SCHEMA}, spans {SPANS_SCHEMA}"
    return with_batch_udf_columns(
        docs, sanitized_text(text), partial(_find_spans_batch, tagger), schema
    )


def redact_pii(docs: DataFrame, tagger: PiiTagger, *, text: str = "text") -> DataFrame:
    """Replace each span from :func:`find_pii` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and take the first span's kind. Null texts stay null, and other
    columns are unchanged.
    """
    redacted = apply_batch_udf(
        docs.sparkSession,
        sanitized_text(text),
        partial(_redact_batch, tagger),
        "text string",
    )
    return docs.withColumn(text, F.when(column(text).isNotNull(), redacted["text"]))


def _find_spans_batch(
    tagger: PiiTagger, texts: pa.Array
) -> tuple[list[list[Span]], list[list[Span]]]:
    characters = CharacterBatch(texts)
    kind_order = list(
        dict.fromkeys([*PATTERN_KINDS, *(kind for kind, _ in tagger.roles)])
    )
    regex_spans_by_row, all_spans_by_row = [], []
    for text, tagged_spans in zip(
        characters.texts, tagger.spans(characters), strict=True
    ):
        regex_spans_by_row.append(regex_spans := pattern_spans(text))
        covered_offsets = (
            {i for span in regex_spans for i in range(span.start, span.end)}
            if tagged_spans
            else set()
        )
        candidates = (
            span
            for span in tagged_spans
            if _has_uncovered_alnum(text, span, covered_offsets)
        )
        extra_spans = [
            s
            for s in candidates
            if s.kind != CARD_NUMBER or is_card(text[s.start : s.end])
        ]
        all_spans_by_row.append(
            sorted(
                regex_spans + extra_spans,
                key=lambda span: (kind_order.index(span.kind), span.start),
            )
        )
    return regex_spans_by_row, all_spans_by_row


def _has_uncovered_alnum(text: str, span: Span, covered_offsets: set[int]) -> bool:
    return any(
        text[i].isalnum() and i not in covered_offsets
        for i in range(span.start, span.end)
    )


def _redact_batch(tagger: PiiTagger, texts: pa.Array) -> tuple[list[str]]:
    redacted = []
    for text, spans in zip(
        to_python_values(texts), _find_spans_batch(tagger, texts)[1], strict=True
    ):
        parts, cursor = [], 0
        for span in sorted(spans, key=lambda span: span.start):
            if span.start >= cursor:
                parts += text[cursor : span.start], f"[{span.kind.upper()}]"
            cursor = max(cursor, span.end)
        redacted.append("".join([*parts, text[cursor:]]))
    return (redacted,)


def _spans_to_roles_and_tags(
    spans: list[tuple[int, Span]], characters: CharacterBatch, tokens: WordSpans
) -> tuple[list[tuple[str, int]], np.ndarray]:
    """Convert spans to roles and per-token tags, tagging every token that overlaps a span."""
    role_by_token = {}
    for row, span in spans:
        text_start, text_end = characters.bounds[row : row + 2]
        start_token = tokens.ends.searchsorted(text_start + max(span.start, 0), "right")
        end_token = tokens.starts.searchsorted(min(text_start + span.end, text_end))
        for position, token in enumerate(range(start_token, end_token)):
            role_by_token[token] = span.kind, min(position, _LAST_OWN_PLACE)
    roles = sorted(set(role_by_token.values()))
    tags = np.full(len(tokens.starts), OUTSIDE_TAG)
    tags[list(role_by_token)] = [
        roles.index(role) + 1 for role in role_by_token.values()
    ]
    return roles, tags
