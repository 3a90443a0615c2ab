"""Impute a categorical text column by predicting it from the other columns."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tableprep.functions.columns import (
    BOOLEAN,
    DATE,
    NUMERIC,
    TEXT,
    add_columns,
    get_fields_by_name,
    get_fields_by_kind,
    select_columns,
    get_type_kind,
)
from tableprep.functions.missing import finite
from tableprep.functions.sql import Sql, array, literal, quoted
from tableprep.models.token_classifier import TokenClassifier, token
from tableprep.operators.profile import profile_numeric
from tableprep.operators.text import drop_null_rows
from tableprep.report import Report

_BINS_PER_STDDEV = 3
_MAX_BINNED_STDDEVS = 4


@dataclass(frozen=True)
class CategoryFill:
    """Imputes ``target`` from binned numeric, day-of-week, text and boolean features."""

    target: str
    features: list[str]
    numbers: Report
    classifier: TokenClassifier

    @classmethod
    def fit(
        cls, df: DataFrame, target: str, exclude: Sequence[str] = ()
    ) -> "CategoryFill":
        """Fit on rows with a non-null target, using all other scalar columns not in ``exclude``."""
        get_fields_by_name(df.schema, target, TEXT)
        get_fields_by_name(df.schema, exclude)
        scalar_fields = get_fields_by_kind(df.schema, NUMERIC, TEXT, DATE, BOOLEAN)
        features = [
            field.name
            for field in scalar_fields
            if field.name not in (target, *exclude)
        ]
        train_df = drop_null_rows(df, target)
        numeric_profile = Report.collect(
            profile_numeric(select_columns(train_df, features))
        )
        classifier = TokenClassifier.fit(
            train_df, _tokens(train_df, features, numeric_profile), target
        )
        return cls(target, features, numeric_profile, classifier)

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_<target>`` and ``filled_<target>``, the target with nulls imputed."""
        prediction_col = f"predicted_{self.target}"
        scored_df = self.classifier.predict(
            df, _tokens(df, self.features, self.numbers), prediction_col
        )
        imputed_expr = f"coalesce({quoted(self.target)}, {quoted(prediction_col)})"
        return add_columns(scored_df, {f"filled_{self.target}": imputed_expr})


def _tokens(df: DataFrame, features: Sequence[str], numeric_profile: Report) -> Sql:
    """Build a SQL array with one token per feature, from its position and discretized value."""
    statistics = numeric_profile.by_column()
    tokens = []
    for position, field in enumerate(get_fields_by_name(df.schema, features)):
        kind = get_type_kind(field.dataType)
        value = quoted(field.name)
        if kind == NUMERIC:
            mean = statistics[field.name]["mean"]
            stddev = statistics[field.name]["stddev"]
            if not stddev:
                continue
            half_range = _MAX_BINNED_STDDEVS * stddev
            n_bins = 2 * _MAX_BINNED_STDDEVS * _BINS_PER_STDDEV
            low = literal(mean - half_range)
            high = literal(mean + half_range)
            value = f"width_bucket({finite(field)}, {low}, {high}, {n_bins})"
        elif kind == DATE:
            value = f"weekday({value})"
        tokens.append(token(literal(position), value))
    return array(tokens, "bigint")
