"""Feature scaling. One scan fits any number of columns, and one projection applies the result.

Null, NaN and infinite values are excluded from the statistics and scale to null.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, functions as F, types as T

from tableprep.functions.columns import (
    NUMERIC,
    add_columns,
    get_fields_by_name,
    select_columns,
    normalize_names,
    project,
    validate_new_column_names,
)
from tableprep.functions.missing import finite_value, missing_to_null
from tableprep.functions.scaling import MINMAX, ZSCORE, Scaler
from tableprep.functions.sql import Sql, literal, quoted
from tableprep.operators.profile import profile_numeric
from tableprep.report import Report

STATISTICS = ("min", "max", "mean", "stddev")

# Above this magnitude, doubles cannot represent fractions and soon lose integer precision too.
LARGE_INTEGER_THRESHOLD = 2**52


def scaled_name(name: str) -> str:
    """Return the default output name for a scaled column."""
    return f"normalized_{name}"


@dataclass(frozen=True)
class FittedScale:
    """The scaler and fitted statistics for each scaled column.

    Very large integers lose precision as doubles. For such columns, an exact integer offset is
    subtracted first, and the statistics are relative to that offset.
    """

    scalers: dict[str, Scaler]
    statistics: dict[str, dict[str, float | None]]
    offsets: dict[str, int]

    @classmethod
    def from_profile(
        cls, df: DataFrame, scalers: Mapping[str, Scaler], profile: Report
    ) -> "FittedScale":
        """Fit from an existing numeric profile, rescanning only columns that need an offset."""
        column_stats = profile.by_column()
        offsets = {
            field.name: int(column_stats[field.name]["mean"])
            for field in get_fields_by_name(df.schema, scalers)
            if _needs_offset(field, column_stats[field.name])
        }
        if offsets:
            centered_df = project(
                df,
                {
                    name: _subtract_offset(quoted(name), offset)
                    for name, offset in offsets.items()
                },
            )
            column_stats |= Report.collect(profile_numeric(centered_df)).by_column()
        statistics = {
            name: {key: column_stats[name][key] for key in STATISTICS}
            for name in scalers
        }
        return cls(dict(scalers), statistics, offsets)

    @classmethod
    def from_json(cls, scalers: Mapping[str, dict], **kwargs: dict) -> "FittedScale":
        """Deserialize the fitted state from plain dictionaries."""
        return cls(
            {name: Scaler(**scaler) for name, scaler in scalers.items()}, **kwargs
        )

    def describe(self, name: str) -> dict[str, float | None]:
        """Return a column's statistics with any offset added back."""
        stats = self.statistics[name]
        offset = self.offsets.get(name)
        if offset is None:
            return stats
        return stats | {key: stats[key] + offset for key in ("min", "max", "mean")}

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``normalized_<column>``. Values outside the fitted range are not clipped."""
        return add_columns(
            df, {scaled_name(name): self.scaled(df, name) for name in self.scalers}
        )

    def scaled(self, df: DataFrame, name: str) -> Sql:
        """Build a column's scaling expression, which is null if there were no values to fit on."""
        (field,) = get_fields_by_name(df.schema, name, NUMERIC)
        return self.of_value(name, quoted(name), field.dataType)

    def of_value(self, name: str, value: Sql, data_type: T.DataType) -> Sql:
        """Scale any numeric expression using the parameters fitted for ``name``."""
        offset = self.offsets.get(name)
        value_expr = (
            finite_value(value, data_type)
            if offset is None
            else _subtract_offset(value, offset)
        )
        scaler = self.scalers[name]
        stat_exprs = {
            key: f"double({literal(x)})" for key, x in self.statistics[name].items()
        }
        return scaler.scale(value_expr, *scaler.origin_and_half_unit(stat_exprs))


def fit_scale(df: DataFrame, methods: Mapping[str, str | Scaler]) -> FittedScale:
    """Fit a scaler to each column in ``methods``."""
    scalers = {name: Scaler.of(method) for name, method in methods.items()}
    get_fields_by_name(df.schema, scalers, NUMERIC)
    profile = Report.collect(profile_numeric(select_columns(df, scalers)))
    return FittedScale.from_profile(df, scalers, profile)


def scale_columns(
    df: DataFrame,
    columns: Sequence[str] | Mapping[str, str | Scaler],
    method: str | Scaler = MINMAX,
) -> DataFrame:
    """Add ``normalized_<column>`` for each column in a list or a column-to-method mapping."""
    if not isinstance(columns, Mapping):
        columns = dict.fromkeys(normalize_names(columns), method)
    return fit_scale(df, columns).apply(df)


def scale_minmax(
    df: DataFrame,
    name: str,
    low: float = 0.0,
    high: float = 1.0,
    output: str | None = None,
) -> DataFrame:
    """Rescale one column linearly to ``[low, high]``."""
    return _scale_column(df, name, Scaler(MINMAX, low, high), output)


def scale_zscore(df: DataFrame, name: str, output: str | None = None) -> DataFrame:
    """Standardize one column to mean 0 and sample standard deviation 1."""
    return _scale_column(df, name, Scaler(ZSCORE), output)


def to_vector(df: DataFrame, columns: str | Sequence[str]) -> DataFrame:
    """Add ``<column>_vector``, an MLlib vector of length one; null where the value is missing."""
    vectors = {}
    for field in get_fields_by_name(df.schema, columns, NUMERIC):
        value = F.expr(f"double({missing_to_null(field)})")
        vector = array_to_vector(F.array(value))
        vectors[f"{field.name}_vector"] = F.when(F.isnotnull(value), vector)
    validate_new_column_names(df.schema, vectors)
    return df.withColumns(vectors)


def _scale_column(
    df: DataFrame, name: str, scaler: Scaler, output: str | None
) -> DataFrame:
    scaled_expr = fit_scale(df, {name: scaler}).scaled(df, name)
    return add_columns(df, {output or scaled_name(name): scaled_expr})


def _needs_offset(field: T.StructField, stats: Mapping[str, float | None]) -> bool:
    """Check for a bigint column whose whole range is large enough to lose precision as doubles."""
    if field.dataType != T.LongType() or not stats["n"]:
        return False
    return (
        stats["min"] > LARGE_INTEGER_THRESHOLD
        or stats["max"] < -LARGE_INTEGER_THRESHOLD
    )


def _subtract_offset(value: Sql, offset: int) -> Sql:
    return f"double(CAST({value} AS decimal(20, 0)) - {literal(offset)})"
