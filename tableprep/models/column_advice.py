"""Recommend a preparation step per column from analysts' past choices. No data leaves the cluster.

Each input row describes one table column by ``column_name``, ``data_type`` and ``sample_values``.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F, types as T

from tableprep.functions.columns import (
    DATE,
    NUMERIC,
    TEXT,
    aggregate,
    get_fields_by_name,
    get_fields_by_kind,
    select_columns,
    get_type_kind,
)
from tableprep.functions.dates import parse_date_text
from tableprep.functions.missing import missing_to_null
from tableprep.functions.scaling import MINMAX
from tableprep.functions.sql import Sql, case, literal, quoted, texts
from tableprep.models.token_classifier import TokenClassifier
from tableprep.operators.aggregate import unpivot_values, fill_missing_positions
from tableprep.operators.recommend import EXTRACT
from tableprep.operators.text import STRIP
from tableprep.plans.advisers import override_advice
from tableprep.report import Report
from tableprep.sources.locations import materialize

STEPS = ("dates", "text", "scale", "none")

_WORD_BOUNDARY = r"[^\p{L}]+|(?<=\p{Ll})(?=\p{Lu})"
_WORDS_PATTERN = r"\p{L}[\p{L}\p{M} ]*"
_DIGIT_PATTERN = r"(?!\A0\.)\d"

_NAME_SUFFIX = "substring_index(column_name, '_', -1)"


@dataclass(frozen=True)
class ColumnAdviser:
    """Predicts one of :data:`STEPS` from the words in a column name and its sample patterns."""

    classifier: TokenClassifier

    @classmethod
    def fit(
        cls, choices_df: DataFrame, label_col: str = "chosen_step"
    ) -> "ColumnAdviser":
        """Fit on the rows whose label is in :data:`STEPS`."""
        get_fields_by_name(
            choices_df.schema, ["column_name", "data_type", "sample_values", label_col]
        )
        train_df = choices_df.filter(F.col(label_col).isin(*STEPS))
        return cls(TokenClassifier.fit(train_df, _tokens(), label_col))

    def advise(
        self, metadata_df: DataFrame, output_col: str = "advised_step"
    ) -> DataFrame:
        """Add the recommended step, defaulting to ``none`` if there was no training data."""
        return self.classifier.predict(metadata_df, _tokens(), output_col).fillna(
            "none", subset=output_col
        )


@dataclass(frozen=True)
class LearnedAdviser:
    """Recommends preparation steps from analyst precedents, falling back to the model.

    The text step strips text and the scale step applies min-max scaling. If ``dates_in_text`` is
    false, only date and timestamp columns are eligible for the dates step. Past choices do not
    cover missing values, so imputation stays rule-based.
    """

    model: ColumnAdviser
    precedents: DataFrame
    dates_in_text: bool = True

    @classmethod
    def fit(
        cls,
        choices_df: DataFrame,
        label_col: str = "chosen_step",
        min_cases: int = 10,
        min_agreement: float = 0.8,
        dates_in_text: bool = True,
    ) -> "LearnedAdviser":
        """Fit the model and find precedents.

        A precedent is a step chosen consistently for columns with the same data type and name
        suffix, subject to the ``min_cases`` and ``min_agreement`` thresholds.
        """
        model = ColumnAdviser.fit(choices_df, label_col)
        cases_df = choices_df.selectExpr(
            "data_type", f"{_NAME_SUFFIX} AS ending", f"{quoted(label_col)} AS step"
        )
        valid_count_expr = f"count_if(array_contains({texts(STEPS)}, step))"
        precedent_expr = case(
            (
                f"try_divide(count_if(step = {s}), {valid_count_expr}) >= {literal(min_agreement)}",
                s,
            )
            for s in map(literal, STEPS)
        )
        candidates_df = aggregate(
            cases_df,
            {"precedent": precedent_expr, "n": valid_count_expr},
            ["data_type", "ending"],
        )
        precedents_df = candidates_df.filter(
            f"isnotnull(precedent) AND n >= {int(min_cases)}"
        ).drop("n")
        return cls(model, materialize(precedents_df), dates_in_text)

    def advise(self, step: str, df: DataFrame, rule_advice: Report) -> Report:
        """Recommend ``step`` for the type-eligible columns where it is the predicted choice."""
        if step == "fill":
            return rule_advice
        kinds, action = {
            "dates": ((DATE, TEXT) if self.dates_in_text else (DATE,), EXTRACT),
            "text": ((TEXT,), STRIP),
            "scale": ((NUMERIC,), MINMAX),
        }[step]
        eligible_df = select_columns(
            df, (field.name for field in get_fields_by_kind(df.schema, *kinds))
        )
        metadata_df = describe_columns(eligible_df).withColumn(
            "ending", F.expr(_NAME_SUFFIX)
        )
        predictions_df = self.model.advise(metadata_df)
        overrides = {}
        for row in predictions_df.join(
            self.precedents, ["data_type", "ending"], "left"
        ).collect():
            if (row.precedent or row.advised_step) == step:
                evidence = (
                    f"names ending in {row.ending!r}"
                    if row.precedent
                    else "similar columns"
                )
                overrides[row.column_name] = (
                    action,
                    f"analysts chose this step for {evidence}",
                )
        return override_advice(rule_advice, "learned", overrides)


def describe_columns(df: DataFrame, n_samples: int = 5) -> DataFrame:
    """Describe the numeric, text and date columns in the same format as the training data.

    Each column's values are bucketed by hash, and the value with the minimum hash in each bucket is
    selected. This deterministically samples distinct values from the whole column, however sparse
    or repetitive it is. Only the selected hashes, a few per column, are broadcast.
    """
    fields = get_fields_by_kind(df.schema, NUMERIC, TEXT, DATE)
    unpivoted_df = unpivot_values(
        df, [f"string({missing_to_null(field)})" for field in fields], "string"
    ).dropna()
    hashed_df = unpivoted_df.selectExpr("*", "xxhash64(_position, _value) AS hash")
    bucketed_df = hashed_df.selectExpr(
        "_position", "hash", f"pmod(hash, {int(n_samples)}) AS lot"
    )
    min_hashes_df = aggregate(
        bucketed_df, {"winner": "min(hash)"}, ["_position", "lot"]
    ).select("winner")
    sampled_df = hashed_df.join(
        F.broadcast(min_hashes_df), F.expr("hash = winner"), "left_semi"
    )
    column_samples_df = aggregate(
        sampled_df, {"found": "sort_array(collect_set(_value))"}, ["_position"]
    )
    return fill_missing_positions(column_samples_df, len(fields)).selectExpr(
        f"get({texts(field.name for field in fields)}, _position) AS column_name",
        f"get({texts(_type_name(field.dataType) for field in fields)}, _position) AS data_type",
        "nvl(found, array()) AS sample_values",
    )


def _type_name(data_type: T.DataType) -> str:
    if isinstance(data_type, T.IntegralType):
        return "int"
    return {NUMERIC: "double", TEXT: "string", DATE: "date"}[get_type_kind(data_type)]


def _tokens() -> Sql:
    """Build hashed features: the type, alone and crossed with name words, last word and pattern.

    The feature crosses matter: five digits suggest an amount in a numeric column but a postcode in
    a text column. A column's samples are similar, so their median pattern is representative.
    """
    words = f"array_remove(split(nvl(column_name, ''), {literal(_WORD_BOUNDARY)}), '')"
    samples = "array_compact(nvl(sample_values, array()))"
    patterns = f"sort_array(transform({samples}, text -> {_text_pattern('text')}))"
    features = {
        "named": words,
        "ending in": f"slice(reverse({words}), 1, 1)",
        "like": f"slice({patterns}, int(size({samples}) div 2) + 1, 1)",
    }
    feature_crosses = (
        f"transform({values}, clue -> xxhash64(data_type, {literal(feature_name)}, lower(clue)))"
        for feature_name, values in features.items()
    )
    return " || ".join(["array(xxhash64(data_type))", *feature_crosses])


def _text_pattern(text: Sql) -> Sql:
    """Replace each run of words with ``a`` and each digit with ``9``, except in a leading ``0.``.

    All date strings map to one pattern, so the model generalizes to unseen date and time formats.
    """
    collapsed_text = f"regexp_replace({text}, {literal(_WORDS_PATTERN)}, 'a')"
    pattern = f"regexp_replace({collapsed_text}, {literal(_DIGIT_PATTERN)}, '9')"
    return f"nvl2({parse_date_text(text)}, 'date', {pattern})"
