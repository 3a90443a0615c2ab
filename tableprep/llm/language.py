"""Language identification with error-correcting output codes (ECOC).

Each language is assigned a codeword. For each bit, a logistic regression on hashed character
n-grams separates the languages with that bit set from the rest. Prediction uses loss-weighted
decoding: it selects the language whose codeword has the lowest loss, weighting each bit by its
accuracy for that language (Escalera, Pujol and Radeva, 2010). The large Hamming distance between
codewords makes this robust to a few misclassified bits.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tableprep.llm.batches import (
    lengths_to_offsets,
    apply_batch_udf,
    broadcast_to_workers,
    segment_sums,
    with_batch_udf_columns,
)
from tableprep.llm.characters import CharacterBatch, CharacterClass
from tableprep.llm.expressions import column, sanitized_text, deterministic_uniform

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
MIN_MARGIN = 0.2

_PREDICTION_SCHEMA = "lang_pred string, score double, ambiguous boolean"
_LETTER_PATTERN = r"\p{L}"

_MAX_NGRAM_LENGTH = 4
_HASH_BITS = 17
_PADDING_NGRAM_ID = 1 << _HASH_BITS

# Train on passages of this many characters so the classifiers work well on short texts. Longer
# texts use the average margin per passage, which stays low for mixed-language text.
_PASSAGE_LENGTH = 40

_N_TRAINERS = 4
_TRAINING_STEPS = 160
_BATCH_SIZE = 256
_LEARNING_RATE = 0.08
_NGRAM_CHUNK_SIZE = 1 << 14


@dataclass(frozen=True)
class LanguageIdentifier:
    """ECOC classifier with a +1/-1 codeword per language and per-bit weights and reliabilities."""

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        *,
        text: str = "text",
        label: str = "lang",
        examples_per_language: int = 2000,
    ) -> "LanguageIdentifier":
        """Train on at most ``examples_per_language`` distinct texts per language.

        Rows with a null label or no letters are ignored. Four tasks each train on one partition of
        the sample, and their weights are averaged. Raises ``ValueError`` for over 1,000 languages.
        """
        labelled_df = examples.select(
            column(label).cast("string").alias("label"),
            sanitized_text(text).alias("text"),
        ).filter(F.col("label").isNotNull() & F.col("text").rlike(_LETTER_PATTERN))
        counts_df = labelled_df.groupBy("label").agg(F.approx_count_distinct("text"))
        counts = dict(sorted(counts_df.take(MAX_LANGUAGES + 1)))
        if len(counts) > MAX_LANGUAGES:
            raise ValueError(
                f"column {label!r} holds more than {MAX_LANGUAGES} languages"
            )
        code = codewords(len(counts))
        weights = np.zeros((_PADDING_NGRAM_ID + 1, code.shape[1]), np.float32)
        n_correct = 1.0
        n_seen = 2.0
        sample_df = _sample_by_language(labelled_df, counts, examples_per_language)
        models = _train_in_parallel(sample_df, code) if counts else []
        for model in models:
            weights += np.frombuffer(model.weights, np.float32).reshape(
                weights.shape
            ) / len(models)
            n_correct += np.frombuffer(model.right).reshape(code.shape)
            n_seen += np.frombuffer(model.seen)[:, None]
        return cls(
            list(counts), code, weights, np.broadcast_to(n_correct / n_seen, code.shape)
        )

    def predict(
        self, docs: DataFrame, *, text: str = "text", min_lead: float = MIN_MARGIN
    ) -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``ambiguous`` for each full text, without a shuffle.

        Scores sum to 1 across languages. A text is ambiguous if its top two scores differ by less
        than ``min_lead``; ties are broken by language name. Null texts and texts without letters
        get ``und`` with score 0 and are ambiguous, as are all texts if the training set was empty.
        Rows are never added or removed, and existing output columns are replaced.
        """
        return with_batch_udf_columns(
            docs,
            sanitized_text(text),
            partial(self._identify, min_lead),
            _PREDICTION_SCHEMA,
        )

    def keep_identified(
        self, docs: DataFrame, *, text: str = "text", min_lead: float = MIN_MARGIN
    ) -> DataFrame:
        """Filter out ambiguous rows. If the training set was empty, keep all rows with a letter."""
        if not self.languages:
            return docs.filter(sanitized_text(text).rlike(_LETTER_PATTERN))
        identify = partial(self._identify, min_lead)
        prediction = apply_batch_udf(
            docs.sparkSession, sanitized_text(text), identify, _PREDICTION_SCHEMA
        )
        return docs.filter(~prediction["ambiguous"])

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert ``(n_texts, n_bits)`` margins to ``(n_texts, n_languages)`` scores."""
        loss_weights = self.reliability / self.reliability.mean(axis=1, keepdims=True)
        loss = np.logaddexp(0, -margins) @ (loss_weights * (self.codewords > 0)).T
        loss += np.logaddexp(0, margins) @ (loss_weights * (self.codewords < 0)).T
        # Scale by the minimum Hamming distance, as differing bits carry largely redundant evidence.
        odds = np.exp(
            (loss.min(axis=1, keepdims=True) - loss) / minimum_distance(self.codewords)
        )
        return odds / odds.sum(axis=1, keepdims=True)

    def _identify(self, min_lead: float, texts: pa.Array) -> tuple:
        if not self.languages:
            return (
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                np.ones(len(texts), bool),
            )
        characters = CharacterBatch(texts)
        ngrams, bounds = _hash_ngrams(characters)
        scores = self.decode(
            np.array([self._margins(ngrams[:, a:b]) for a, b in bounds])
        )
        sorted_scores = np.sort(np.pad(scores, [(0, 0), (1, 0)]), axis=1)
        has_letter = (
            segment_sums(characters.up_to(CharacterClass.UPPER), characters.bounds) > 0
        )
        return (
            np.where(
                has_letter,
                np.array(self.languages)[scores.argmax(axis=1)],
                UNDETERMINED,
            ),
            sorted_scores[:, -1] * has_letter,
            ~has_letter | (sorted_scores[:, -1] - sorted_scores[:, -2] < min_lead),
        )

    def _margins(self, ngrams: np.ndarray) -> np.ndarray:
        total = np.zeros(self.weights.shape[1])
        length = ngrams.shape[1]
        for start in range(0, length, _NGRAM_CHUNK_SIZE):
            chunk = ngrams[:, start : start + _NGRAM_CHUNK_SIZE].ravel()
            total += np.ones(len(chunk), np.float32) @ self.weights.take(chunk, axis=0)
        return total * _PASSAGE_LENGTH / max(length, _PASSAGE_LENGTH)


def codewords(n_languages: int) -> np.ndarray:
    """Build an exhaustive code for up to six languages, or pick the best of 100 random codes."""
    if n_languages <= 6:
        splits = np.arange(1, max(2, 2**n_languages // 2))
        return (splits >> np.arange(n_languages)[:, None] & 1) * 2.0 - 1
    rng = np.random.default_rng(0)
    balanced_column = np.resize([1.0, -1.0], (n_languages, 1))
    columns = balanced_column.repeat(math.ceil(8 * math.log2(n_languages)), axis=1)
    return max(
        (rng.permuted(columns, axis=0) for _ in range(100)), key=minimum_distance
    )


def minimum_distance(code: np.ndarray) -> float:
    """Return the minimum Hamming distance between any two codewords."""
    distances = (code.shape[1] - code @ code.T) / 2
    return distances[np.triu_indices(len(code), 1)].min(initial=code.shape[1])


def _sample_by_language(
    labelled_df: DataFrame, counts: dict[str, int], limit: int
) -> DataFrame:
    """Sample up to ``limit`` distinct texts per language.

    Each language is downsampled to roughly the limit before it is shuffled to a single partition.
    """
    rate_rows = [
        (name, i, 1.2 * limit / max(n, 1)) for i, (name, n) in enumerate(counts.items())
    ]
    entries = (F.struct(*map(F.lit, row)) for row in rate_rows)
    schema = "array<struct<label: string, language: int, rate: double>>"
    rates_df = labelled_df.sparkSession.range(1).select(
        F.inline(F.array(*entries).cast(schema))
    )
    sample_key = deterministic_uniform(F.col("text"))
    sample_df = labelled_df.join(F.broadcast(rates_df), "label").filter(
        sample_key < F.col("rate")
    )
    row_number = F.row_number().over(Window.partitionBy("language").orderBy(sample_key))
    ranked_df = (
        sample_df.select("language", "text").distinct().withColumn("place", row_number)
    )
    return ranked_df.filter(F.col("place") <= limit)


def _train_in_parallel(sample_df: DataFrame, code: np.ndarray) -> list:
    """Train one model per partition and collect the results.

    The first text of each language is replicated to every partition so each sees all languages.
    """
    all_trainer_ids = F.sequence(F.lit(0), F.lit(_N_TRAINERS - 1))
    trainer_ids = F.when(F.col("place") == 1, all_trainer_ids).otherwise(
        F.array(F.col("place") % _N_TRAINERS)
    )
    broadcast_code = broadcast_to_workers(sample_df.sparkSession, code)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batch_list := list(batches):
            sort_keys = [("language", "ascending"), ("place", "ascending")]
            table = pa.Table.from_batches(batch_list).sort_by(sort_keys)
            model = _train(
                table["text"].combine_chunks(),
                table["language"].to_numpy(),
                broadcast_code.value,
            )
            yield pa.record_batch(
                {name: [values.tobytes()] for name, values in model.items()}
            )

    partitioned_df = sample_df.withColumn(
        "trainer", F.explode(trainer_ids)
    ).repartitionById(_N_TRAINERS, "trainer")
    return partitioned_df.mapInArrow(
        train_partition, "weights binary, right binary, seen binary"
    ).collect()


def _train(
    texts: pa.Array, languages: np.ndarray, code: np.ndarray
) -> dict[str, np.ndarray]:
    """Train with AdaGrad on random passages, sampling all languages with equal probability.

    Accuracy uses progressive validation: each batch is evaluated before it updates the weights.
    """
    ngrams, bounds = _hash_ngrams(CharacterBatch(texts))
    ngrams = np.pad(ngrams, [(0, 0), (0, 1)], constant_values=_PADDING_NGRAM_ID)
    sample_weights = 1 / np.bincount(languages)[languages]
    weights = np.zeros((_PADDING_NGRAM_ID + 1, code.shape[1]), np.float32)
    squared_grad_sum = np.ones_like(weights)
    n_correct = np.zeros(code.shape)
    n_seen = np.zeros(len(code))
    rng = np.random.default_rng(0)
    for _ in range(_TRAINING_STEPS * math.ceil(len(code) / 8)):
        rows = rng.choice(
            len(texts), _BATCH_SIZE, p=sample_weights / sample_weights.sum()
        )
        text_starts, text_ends = bounds[rows].T
        passage_starts = rng.integers(
            text_starts,
            np.maximum(text_starts, text_ends - _PASSAGE_LENGTH),
            endpoint=True,
        )
        positions = passage_starts[:, None] + np.arange(_PASSAGE_LENGTH)
        features = np.hstack(
            ngrams[:, np.where(positions < text_ends[:, None], positions, -1)]
        )
        targets = code[languages[rows]]
        signed_margins = targets * weights[features].sum(axis=1)
        np.add.at(n_correct, languages[rows], signed_margins > 0)
        np.add.at(n_seen, languages[rows], 1)

        errors = targets * np.exp(-np.logaddexp(0, signed_margins))
        feature_ids, inverse = np.unique(features.ravel(), return_inverse=True)
        bit_grads = [
            np.bincount(inverse, error.repeat(features.shape[1])) for error in errors.T
        ]
        gradient = np.column_stack(bit_grads)
        squared_grad_sum[feature_ids] += gradient**2
        weights[feature_ids] += (
            _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum[feature_ids])
        )
        weights[_PADDING_NGRAM_ID] = 0
    return {"weights": weights, "right": n_correct, "seen": n_seen}


def _hash_ngrams(characters: CharacterBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hashes ending at each character (one row per n) and each text's bounds.

    Letters are lowercased, and each run of word separators is collapsed to a single space.
    """
    in_word = characters.up_to(CharacterClass.MARK)
    keep_mask = in_word | np.roll(in_word, 1)
    code_points = np.where(in_word, characters.lower_case(), np.uint32(ord(" ")))[
        keep_mask
    ]
    offsets = lengths_to_offsets(keep_mask)[characters.bounds]
    # Left-pad each text with spaces so n-grams do not cross text boundaries.
    padding = _MAX_NGRAM_LENGTH - 1
    code_points = np.insert(code_points, offsets[:-1].repeat(padding), ord(" "))
    shifts = padding * np.arange(1, len(offsets))

    ngrams = np.empty((_MAX_NGRAM_LENGTH, len(code_points)), np.uint32)
    hashes = np.zeros_like(code_points)
    for lag, row in enumerate(ngrams):
        hashes = (hashes ^ np.roll(code_points, lag)) * 0x9E3779B1
        np.right_shift(hashes, 32 - _HASH_BITS, out=row)
    return ngrams, np.column_stack([offsets[:-1] + shifts, offsets[1:] + shifts])
