"""A preparation pipeline that is fitted on one table and can be saved and applied to new data.

The fitted state holds a few values per column, so its size is independent of the row count.
Applying it is a filter and a projection with literals, so it works for both batch and streaming.
"""

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession, types as T

from tableprep.functions.columns import (
    NUMERIC,
    get_fields_by_name,
    get_type_kind,
    normalize_names,
)
from tableprep.operators.dates import FittedDates, FittedDuration
from tableprep.operators.impute import FittedFill
from tableprep.operators.scale import FittedScale
from tableprep.operators.text import FittedNumbers, FittedText
from tableprep.plans.advisers import RULE_BASED_ADVISER, Adviser
from tableprep.plans.steps import (
    ALL_AUTO_STEPS,
    Dates,
    Duration,
    Fill,
    FittedStep,
    Numbers,
    Scale,
    Step,
    Text,
)
from tableprep.report import Report
from tableprep.sources.locations import PathLike
from tableprep.sources.versions import VersionedFolder

log = logging.getLogger(__name__)

_FITTED_CLASS_BY_STEP = {
    Numbers.name: FittedNumbers,
    Fill.name: FittedFill,
    Dates.name: FittedDates,
    Duration.name: FittedDuration,
    Text.name: FittedText,
    Scale.name: FittedScale.from_json,
}

_COLUMN_STATE_SCHEMA = (
    "column_name string, dropped boolean, fill_number double, fill_text string,"
    " min double, max double, mean double, stddev double"
)


@dataclass(frozen=True)
class Stage:
    """A fitted step, with the profile and recommendations it was based on."""

    name: str
    fitted: FittedStep
    advice: Report


@dataclass(frozen=True)
class Preparation:
    """A pipeline of fitted steps, with the types of the input columns it retains."""

    input_types: dict[str, str]
    stages: list[Stage]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        steps: Sequence[Step] = ALL_AUTO_STEPS,
        exclude: Sequence[str] = (),
        always_advise: bool = False,
        adviser: Adviser = RULE_BASED_ADVISER,
    ) -> "Preparation":
        """Fit each step on the previous step's output, leaving excluded columns unchanged.

        Text recommendations skip columns that a date step read or added, since stripping would
        corrupt them. Numeric conversion recommendations skip columns that another step selects as
        text or dates. Listing a column explicitly in the step overrides both rules.
        """
        check_steps(df.schema, steps, exclude)
        types = {field.name: field.dataType.simpleString() for field in df.schema}
        stages, date_columns = [], set()
        non_numeric = {
            n for s in steps if isinstance(s, Dates | Duration | Text) for n in s.chosen
        }
        for step in steps:
            protected = {Text.name: date_columns, Numbers.name: non_numeric}.get(
                step.name, set()
            )
            excluded = {
                *normalize_names(exclude),
                *normalize_names(step.exclude),
                *protected.difference(step.chosen),
            }
            if missing := [name for name in step.chosen if name not in df.columns]:
                log.warning(
                    "the %s step passes over %s: dropped or never made",
                    step.name,
                    missing,
                )
            fitted, advice = step.fit(df.drop(*excluded), adviser, always_advise)
            stages.append(Stage(step.name, fitted, advice))
            df = fitted.apply(df)
            if isinstance(fitted, FittedDates | FittedDuration):
                date_columns.update(fitted.involved())
        return cls({name: types[name] for name in df.columns if name in types}, stages)

    def apply(self, df: DataFrame) -> DataFrame:
        """Transform ``df`` using only the fitted state. Unknown columns pass through unchanged."""
        self.check_input(df.schema)
        for stage in self.stages:
            df = stage.fitted.apply(df)
        return df

    def step_by_step(self, df: DataFrame) -> Iterator[tuple[Stage, DataFrame]]:
        """Apply the stages in order, yielding each stage with its output."""
        self.check_input(df.schema)
        for stage in self.stages:
            df = stage.fitted.apply(df)
            yield stage, df

    def check_input(self, schema: T.StructType) -> None:
        """Raise ``ValueError`` if a retained input column is missing or has a different type."""
        actual_types = {field.name: field.dataType.simpleString() for field in schema}
        mismatches = [
            f"{name!r} must be {expected} but is {actual_types.get(name, 'absent')}"
            for name, expected in self.input_types.items()
            if actual_types.get(name) != expected
        ]
        if mismatches:
            raise ValueError(
                f"the input does not match the fitted state: {'; '.join(mismatches)}"
            )

    def advice(self, step_name: str) -> Report:
        """Return the recommendations of the first stage with the given name."""
        for stage in self.stages:
            if stage.name == step_name:
                return stage.advice
        raise ValueError(f"the preparation has no {step_name!r} step")

    def column_state(self, spark: SparkSession) -> DataFrame:
        """Return the dropped flag, fill value and statistics of each imputed or scaled column."""
        rows_by_column: dict[str, dict[str, Any]] = {}

        def get_or_create_row(name: str) -> dict[str, Any]:
            return rows_by_column.setdefault(
                name, {"column_name": name, "dropped": False}
            )

        converted_columns = set()
        for stage in self.stages:
            if isinstance(stage.fitted, FittedNumbers):
                converted_columns.update(stage.fitted.columns)
            elif isinstance(stage.fitted, FittedFill):
                for name in stage.advice.by_column():
                    get_or_create_row(name)["dropped"] = name in stage.fitted.dropped
                for name, text in stage.fitted.values.items():
                    data_type = T.DataType.fromDDL(self.input_types.get(name, "string"))
                    is_numeric = (
                        get_type_kind(data_type) == NUMERIC or name in converted_columns
                    )
                    get_or_create_row(name).update(
                        {"fill_number": float(text)}
                        if is_numeric
                        else {"fill_text": text}
                    )
            elif isinstance(stage.fitted, FittedScale):
                for name in stage.fitted.scalers:
                    get_or_create_row(name).update(stage.fitted.describe(name))
        return Report(_COLUMN_STATE_SCHEMA, list(rows_by_column.values())).to_frame(
            spark
        )

    def to_json(self) -> dict[str, Any]:
        """Serialize the fitted state to plain dictionaries and lists."""
        return asdict(self)

    @classmethod
    def from_json(cls, state: dict[str, Any]) -> "Preparation":
        """Deserialize a preparation from the output of :meth:`to_json`."""
        stages = [
            Stage(
                s["name"],
                _FITTED_CLASS_BY_STEP[s["name"]](**s["fitted"]),
                Report(**s["advice"]),
            )
            for s in state["stages"]
        ]
        return cls(state["input_types"], stages)

    def save(self, spark: SparkSession, folder: PathLike, **metadata: Any) -> None:
        """Publish the state as a new version. If interrupted, the previous one stays current."""
        with VersionedFolder(spark, folder).publishing(
            preparation=self.to_json(), **metadata
        ):
            pass

    @classmethod
    def load(cls, spark: SparkSession, folder: PathLike) -> "Preparation":
        """Load the current state from a folder written by :meth:`save` or ``prepare_and_save``."""
        return cls.from_json(
            VersionedFolder(spark, folder).current().notes["preparation"]
        )


def check_steps(
    schema: T.StructType, steps: Sequence[Step], exclude: Sequence[str] = ()
) -> None:
    """Validate all steps against a schema, so that a misconfigured step fails before any run."""
    get_fields_by_name(schema, exclude)
    types = {field.name: field.dataType for field in schema}
    for step in steps:
        schema = T.StructType(
            [T.StructField(name, data_type) for name, data_type in types.items()]
        )
        excluded = [
            field.name for field in get_fields_by_name(schema, step.exclude)
        ] + normalize_names(exclude)
        if conflicts := [name for name in step.chosen if name in excluded]:
            raise ValueError(
                f"the {step.name} step names columns that are excluded: {conflicts}"
            )
        types |= step.check(schema)


def check_names(
    types: Mapping[str, T.DataType | None],
    steps: Sequence[Step],
    exclude: Sequence[str] = (),
) -> None:
    """Run :func:`check_steps`, assuming that any unknown types are compatible with the steps."""
    schema = T.StructType()
    for name, data_type in types.items():
        step_names = (
            step.name
            for step in steps
            if name in step.chosen and step.name != Fill.name
        )
        assumed_type = (
            T.DoubleType() if next(step_names, None) == Scale.name else T.StringType()
        )
        schema.add(name, data_type or assumed_type)
    check_steps(schema, steps, exclude)


def fit_or_load(
    df: DataFrame, steps: Sequence[Step], folder: PathLike, exclude: Sequence[str] = ()
) -> Preparation:
    """Fit and save a preparation, or load the one saved by a previous run of the same job.

    This ensures that rows processed before and after a restart share fill values and statistics.
    """
    check_steps(df.schema, steps, exclude)
    config_repr = repr([*steps, normalize_names(exclude)])
    saved = VersionedFolder(df.sparkSession, folder).latest()
    if saved is None:
        preparation = Preparation.fit(df, steps, exclude)
        preparation.save(df.sparkSession, folder, choices=config_repr)
        return preparation
    if saved.notes.get("choices") != config_repr:
        raise ValueError(
            f"{saved.location.path} was fitted with other choices; use a new folder"
        )
    return Preparation.from_json(saved.notes["preparation"])
