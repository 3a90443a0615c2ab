"""Predefined jobs that apply each operator to the full ``documents`` table in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tableprep.llm.decontamination import flag_contamination
from tableprep.llm.language import LanguageIdentifier
from tableprep.llm.pieces import encode_pieces
from tableprep.llm.pii import PiiTagger, find_pii
from tableprep.llm.pii_examples import generate_synthetic_examples
from tableprep.llm.pii_patterns import PATTERN_KINDS
from tableprep.llm.quality import score_quality
from tableprep.llm.sharding import assign_shards
from tableprep.llm.simhash import near_duplicate_groups
from tableprep.llm.token_counts import count_tokens
from tableprep.llm.toxicity import score_toxicity
from tableprep.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512
N_SHARDS = 40
SCORE_THRESHOLD = 0.3


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path to a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def piece_ids(
    spark: SparkSession, data_dir: str, *, tokenizers: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids, with parity and round-trip checks."""
    docs = read_table(spark, data_dir, "documents")
    encoded_df = encode_pieces(docs, tokenizer_file(PIECE_MODEL, tokenizers))
    return encoded_df.select("doc_id", "ids", "n_tokens", "parity", "round_trip")


def mixed_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest assigning documents to 40 shards of equal row count, stratified by source.

    ``size`` is the text's byte length plus 16 bytes of record framing; null is treated as empty.
    ``grown_shard`` is null because adding a shard shifts every shard boundary.
    """
    content = F.coalesce("text", F.lit("")).cast("binary")
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (F.octet_length(content).cast("long") + 16).alias("size"),
        F.crc32(content).alias("text_crc32"),
    )
    return assign_shards(records, N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def token_counts(
    spark: SparkSession, data_dir: str, *, tokenizers: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag those exceeding a 512-token context window."""
    docs = read_table(spark, data_dir, "documents")
    counts_df = count_tokens(docs, tokenizer_file(BYTE_TOKENIZER, tokenizers))
    over_limit = F.col("n_tokens") > CONTEXT_TOKENS
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity with evidence, holding out a quarter of the labels for testing."""
    held_out = _in_fold(2, of=4)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    scored_df = score_toxicity(read_table(spark, data_dir, "documents"), labels)
    return scored_df.select("doc_id", held_out, "score", _predicted_label(), "evidence")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality using only positive labels, holding out a fifth for testing."""
    held_out = _in_fold(0, of=5)
    positives = read_table(spark, data_dir, "labels").filter(
        ~held_out & (F.col("quality") == 1)
    )
    scored_df = score_quality(read_table(spark, data_dir, "documents"), positives)
    return scored_df.select(
        "doc_id", held_out, "score", _predicted_label(), "class_prior"
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    held_out = _in_fold(0, of=5)
    docs = read_table(spark, data_dir, "documents")
    predictions = LanguageIdentifier.fit(docs.filter(~held_out)).predict(docs)
    return predictions.select("doc_id", held_out, "lang_pred", "score", "ambiguous")


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a passage from the ``benchmark`` table and locate the match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(docs, benchmark)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document, reported as comma-separated ``kind:start:end`` spans.

    The counts and ``base_sha256`` cover only pattern matches, so retraining the tagger does not
    change them.
    """
    docs = read_table(spark, data_dir, "documents")
    pii_df = find_pii(docs, PiiTagger.fit(generate_synthetic_examples(docs)))
    return pii_df.select(
        "doc_id",
        *(
            _count_spans(kind, "pattern_spans").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(_format_spans("pattern_spans"), 256).alias("base_sha256"),
        _format_spans("spans").alias("spans"),
    )


def _in_fold(fold: int, of: int) -> Column:
    checksum = F.crc32(F.col("doc_id").cast("string"))
    return (checksum % of).eqNullSafe(fold).alias("held_out")


def _predicted_label() -> Column:
    return (F.col("score") >= SCORE_THRESHOLD).cast("int").alias("predicted")


def _count_spans(kind: str, spans_col: str) -> Column:
    return F.size(F.filter(spans_col, lambda span: span["kind"] == kind)).cast("long")


def _format_spans(spans_col: str) -> Column:
    formatted = F.transform(
        spans_col, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(formatted, ",")
