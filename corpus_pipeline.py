"""Pipeline that turns raw documents into training-ready token IDs.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return the ``documents`` schema. Every stage processes text without truncation, accepts
nulls in any column, passes extra columns through, and returns empty output for empty input.
"""

import logging

from pyspark.sql import DataFrame, SparkSession, functions as F

from tableprep.llm.decontamination import drop_contaminated
from tableprep.llm.jobs import PIECE_MODEL, tokenizer_file
from tableprep.llm.language import LanguageIdentifier
from tableprep.llm.pieces import encode_pieces
from tableprep.llm.pii import PiiTagger, redact_pii
from tableprep.llm.pii_examples import generate_synthetic_examples
from tableprep.llm.simhash import drop_near_duplicates
from tableprep.sources.locations import ManagedFolder, materialize, shared_folder
from tableprep.sources.tables import read_table

log = logging.getLogger(__name__)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no corpus language clearly.

    The language identifier is fitted on rows with a ``lang`` label. If there are none, any text
    containing a letter is kept. Duplicate rows are either all kept or all dropped.
    """
    return LanguageIdentifier.fit(docs).keep_identified(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicates, keeping one row with the smallest ID per group.

    Null and blank texts count as duplicates of each other. A null ID is kept only if its group has
    no non-null ID.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that overlap the ``benchmark`` table.

    Null and empty texts are kept. Each row is checked on its own text, even if its ID is null or
    duplicated.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``.

    All rows are kept, including duplicates. Null text stays null and gets a null ``n_chars``.
    """
    redacted_df = redact_pii(docs, PiiTagger.fit(generate_synthetic_examples(docs)))
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add SentencePiece token IDs, verified with parity and round-trip checks.

    All rows are kept; null and empty texts produce no token IDs. Existing ``ids``, ``n_tokens``,
    ``parity`` and ``round_trip`` columns are overwritten.
    """
    return encode_pieces(docs, tokenizer_file(PIECE_MODEL))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_passages),
    ("pii", redact_personal_data),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.

    Each stage's output is materialized in the shared folder, so losing an executor never recomputes
    an earlier stage. That output is deleted once the next stage completes. Per-stage document
    counts are logged at INFO level.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = ManagedFolder(shared_folder(spark), name)
        docs = materialize(stage(spark, docs, sf_dir), folder)
        if log.isEnabledFor(logging.INFO):
            log.info("%s kept %d documents", name, docs.count())
        if previous_folder is not None:
            previous_folder.remove()
        previous_folder = folder
    return docs
