"""Configuration for each preparation step. Unset options default to the step's recommendations.

Options are validated on construction and column names by ``check``, both before any data is read.
``fit`` receives the previous step's output and skips selected columns that have been dropped.
"""

from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import DataFrame, types as T

from tableprep.functions.columns import (
    DATE,
    NUMERIC,
    TEXT,
    get_fields_by_name,
    get_fields_by_kind,
    select_columns,
    normalize_names,
    validate_option,
    validate_new_column_names,
)
from tableprep.functions.dates import (
    DAY_TYPE,
    SATURDAY_SUNDAY,
    validate_feature,
    validate_formats,
)
from tableprep.functions.missing import DEFAULT_THRESHOLD, validate_threshold
from tableprep.functions.scaling import MINMAX, Scaler
from tableprep.functions.text import (
    ASCII_LETTERS_AND_SPACE,
    validate_allowed_characters,
)
from tableprep.operators.dates import (
    FittedDates,
    FittedDuration,
    duration_name,
    feature_name,
)
from tableprep.operators.impute import (
    MODE,
    STRATEGIES,
    FittedFill,
    recommend_fill,
    fit_fill,
)
from tableprep.operators.profile import (
    profile_dates,
    profile_numbers_in_text,
    profile_numeric,
    profile_text,
)
from tableprep.operators.recommend import (
    NONE,
    recommend_dates,
    recommend_numbers,
    recommend_scaling,
    recommend_text,
)
from tableprep.operators.scale import FittedScale, scaled_name
from tableprep.operators.text import BOTH, OPERATIONS, FittedNumbers, FittedText
from tableprep.plans.advisers import RULE_BASED_ADVISER, Adviser, with_rules_source
from tableprep.report import Report

FittedStep = (
    FittedNumbers | FittedFill | FittedDates | FittedDuration | FittedText | FittedScale
)


@dataclass(frozen=True)
class Step(ABC):
    """Base class for step configuration. Columns in ``exclude`` are neither read nor modified."""

    name: ClassVar[str]
    exclude: Sequence[str] = field(default=(), kw_only=True)

    @property
    def chosen(self) -> list[str]:
        """The explicitly selected columns; empty if selection is left to the recommendations."""
        return normalize_names(self.columns or ())

    @abstractmethod
    def check(self, schema: T.StructType) -> dict[str, T.DataType]:
        """Validate column names and types, and return the columns this step may produce."""

    @abstractmethod
    def fit(
        self, df: DataFrame, adviser: Adviser, always_advise: bool
    ) -> tuple[FittedStep, Report]:
        """Resolve unset options and fit. Profile only as needed, unless ``always_advise``."""

    def _still_in(self, df: DataFrame) -> list[str]:
        return [name for name in self.chosen if name in df.columns]

    def _consult(
        self, adviser: Adviser, df: DataFrame, rule_advice_df: DataFrame
    ) -> Report:
        return adviser.advise(
            self.name, df, with_rules_source(Report.collect(rule_advice_df))
        )


@dataclass(frozen=True)
class Numbers(Step):
    """Convert text columns that hold counts to integers, so that stripping does not empty them.

    A column is recommended if 90% of its values are digits, ignoring quotes, commas and spaces.
    Its remaining values become null. Exclude codes whose leading zeros matter.
    """

    name = "numbers"
    columns: Sequence[str] | None = None

    def check(self, schema: T.StructType) -> dict[str, T.DataType]:
        return {
            f.name: T.LongType() for f in get_fields_by_name(schema, self.chosen, TEXT)
        }

    def fit(
        self, df: DataFrame, adviser: Adviser, always_advise: bool
    ) -> tuple[FittedStep, Report]:
        auto_select = self.columns is None
        advice = Report()
        if auto_select or always_advise:
            advice = self._consult(
                RULE_BASED_ADVISER, df, recommend_numbers(profile_numbers_in_text(df))
            )
        return (
            FittedNumbers(
                list(_recommended_actions(advice))
                if auto_select
                else self._still_in(df)
            ),
            advice,
        )


@dataclass(frozen=True)
class Fill(Step):
    """Drop columns whose missing-value ratio exceeds ``threshold`` and impute the rest.

    ``strategy`` is ``mode``, ``min`` or ``max`` for numeric columns; other columns use the mode.
    Set ``include_complete`` when fitting for new data, which may lack values in other columns.
    If ``threshold`` is unset, the adviser chooses it; the rule-based default is 0.8.
    """

    name = "fill"
    threshold: float | None = None
    strategy: str = MODE
    columns: Sequence[str] | None = None
    include_complete: bool = False

    def __post_init__(self) -> None:
        if self.threshold is not None:
            validate_threshold(self.threshold)
        validate_option("fill strategy", self.strategy, STRATEGIES)

    def check(self, schema: T.StructType) -> dict[str, T.DataType]:
        get_fields_by_name(schema, self.chosen)
        return {}

    def fit(
        self, df: DataFrame, adviser: Adviser, always_advise: bool
    ) -> tuple[FittedStep, Report]:
        columns = None if self.columns is None else self._still_in(df)
        threshold = DEFAULT_THRESHOLD if self.threshold is None else self.threshold
        advice = with_rules_source(
            recommend_fill(df, threshold, self.strategy, columns)
        )
        if self.threshold is None:
            advice = adviser.advise(self.name, df, advice)
        return fit_fill(df, advice, self.include_complete)


@dataclass(frozen=True)
class Dates(Step):
    """Extract one feature per date column: year, month, day, hour, minute, second or weekday.

    Date strings are parsed strictly, unless ``formats`` lists the date formats they use.
    """

    name = "dates"
    feature: str = "year"
    columns: Sequence[str] | None = None
    weekend: Collection[int] = SATURDAY_SUNDAY
    formats: Sequence[str] = ()

    def __post_init__(self) -> None:
        validate_feature(self.feature, self.weekend)
        validate_formats(self.formats)

    def check(self, schema: T.StructType) -> dict[str, T.DataType]:
        fields = get_fields_by_name(schema, self.chosen, DATE, TEXT)
        validate_new_column_names(
            schema, (feature_name(f.name, self.feature) for f in fields)
        )
        if self.columns is None:
            fields = get_fields_by_kind(schema, DATE, TEXT)
        data_type = T.StringType() if self.feature == DAY_TYPE else T.IntegerType()
        return {feature_name(f.name, self.feature): data_type for f in fields}

    def fit(
        self, df: DataFrame, adviser: Adviser, always_advise: bool
    ) -> tuple[FittedStep, Report]:
        auto_select = self.columns is None
        advice = Report()
        if auto_select or always_advise:
            advice = self._consult(
                adviser, df, recommend_dates(profile_dates(df, self.formats))
            )
        columns = (
            list(_recommended_actions(advice)) if auto_select else self._still_in(df)
        )
        return (
            FittedDates(columns, self.feature, list(self.weekend), list(self.formats)),
            advice,
        )


@dataclass(frozen=True)
class Duration(Step):
    """Add the number of calendar days from a start column to an end column, given in that order."""

    name = "duration"
    columns: Sequence[str]
    formats: Sequence[str] = ()

    def __post_init__(self) -> None:
        validate_formats(self.formats)
        if len(self.chosen) != 2 or len(self.columns) != 2:
            raise ValueError(
                f"a duration needs exactly two columns, not {self.columns!r}"
            )

    def check(self, schema: T.StructType) -> dict[str, T.DataType]:
        get_fields_by_name(schema, self.chosen, DATE, TEXT)
        new_columns = {duration_name(*self.chosen): T.IntegerType()}
        validate_new_column_names(schema, new_columns)
        return new_columns

    def fit(
        self, df: DataFrame, adviser: Adviser, always_advise: bool
    ) -> tuple[FittedStep, Report]:
        pairs = [self.chosen] if self._still_in(df) == self.chosen else []
        advice = Report()
        if always_advise:
            advice = self._consult(
                RULE_BASED_ADVISER, df, recommend_dates(profile_dates(df, self.formats))
            )
        return FittedDuration(pairs, list(self.formats)), advice


@dataclass(frozen=True)
class Text(Step):
    """Clean text columns with a shared ``operation`` or a per-column mapping of operations.

    The operations are ``drop_nulls``, ``strip`` and ``both``. Stripping removes all characters
    except those in ``keep``.
    """

    name = "text"
    columns: Sequence[str] | Mapping[str, str] | None = None
    operation: str | None = None
    keep: str = ASCII_LETTERS_AND_SPACE

    def __post_init__(self) -> None:
        for operation in _explicit_choices(self.columns, self.operation):
            validate_option("text operation", operation, OPERATIONS)

    def check(self, schema: T.StructType) -> dict[str, T.DataType]:
        validate_allowed_characters(self.keep)
        get_fields_by_name(schema, self.chosen, TEXT)
        return {}

    def fit(
        self, df: DataFrame, adviser: Adviser, always_advise: bool
    ) -> tuple[FittedStep, Report]:
        advice = Report()
        if self.columns is None or always_advise:
            advice = self._consult(
                adviser, df, recommend_text(profile_text(df, self.keep))
            )
        if self.columns is None:
            defaults = _recommended_actions(advice)
        else:
            defaults = dict.fromkeys(self._still_in(df), BOTH)
        return (
            FittedText(
                _resolve_choices(defaults, self.columns, self.operation), self.keep
            ),
            advice,
        )


@dataclass(frozen=True)
class Scale(Step):
    """Scale numeric columns with a shared ``method`` or a per-column mapping of methods.

    A method is ``minmax``, ``zscore`` or a :class:`Scaler` with a custom range.
    """

    name = "scale"
    columns: Sequence[str] | Mapping[str, str | Scaler] | None = None
    method: str | Scaler | None = None

    def __post_init__(self) -> None:
        for method in _explicit_choices(self.columns, self.method):
            Scaler.of(method)

    def check(self, schema: T.StructType) -> dict[str, T.DataType]:
        get_fields_by_name(schema, self.chosen, NUMERIC)
        new_columns = {scaled_name(name): T.DoubleType() for name in self.chosen}
        validate_new_column_names(schema, new_columns)
        return new_columns

    def fit(
        self, df: DataFrame, adviser: Adviser, always_advise: bool
    ) -> tuple[FittedStep, Report]:
        auto_select = self.columns is None
        selected_df = (
            df
            if auto_select or always_advise
            else select_columns(df, self._still_in(df))
        )
        advice = self._consult(
            adviser, selected_df, recommend_scaling(profile_numeric(selected_df))
        )
        defaults = _recommended_actions(advice)
        if not auto_select:
            defaults = {name: defaults.get(name, MINMAX) for name in self._still_in(df)}
        methods = _resolve_choices(defaults, self.columns, self.method)
        scalers = {name: Scaler.of(method) for name, method in methods.items()}
        return FittedScale.from_profile(df, scalers, advice), advice


def _recommended_actions(advice: Report) -> dict[str, str]:
    """Return the recommended action for each column that needs one."""
    return {
        row["column_name"]: row["action"]
        for row in advice.rows
        if row["action"] != NONE
    }


def _explicit_choices(columns: object, step_choice: object) -> list:
    """Return every method or operation that the caller specified."""
    overrides = list(columns.values()) if isinstance(columns, Mapping) else []
    return overrides if step_choice is None else [*overrides, step_choice]


def _resolve_choices(
    defaults: Mapping[str, str], columns: object, step_choice: object
) -> dict:
    """Resolve each column's choice by precedence: column override, step-level choice, default."""
    overrides = columns if isinstance(columns, Mapping) else {}
    return {
        name: overrides.get(name) or step_choice or default
        for name, default in defaults.items()
    }


TYPE_PRESERVING_STEPS = (Fill(), Dates(), Text(), Scale())
ALL_AUTO_STEPS = (Numbers(), *TYPE_PRESERVING_STEPS)
