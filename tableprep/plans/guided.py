"""Guided preparation: profile a table, then apply the recommended or caller-specified actions."""

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tableprep.functions.dates import SATURDAY_SUNDAY
from tableprep.functions.scaling import Scaler
from tableprep.functions.text import ASCII_LETTERS_AND_SPACE
from tableprep.operators.impute import MODE
from tableprep.operators.recommend import recommend_thresholds
from tableprep.plans.advisers import RULE_BASED_ADVISER, Adviser
from tableprep.plans.preparation import Preparation
from tableprep.plans.steps import (
    ALL_AUTO_STEPS,
    Dates,
    Duration,
    Fill,
    Scale,
    Step,
    Text,
)
from tableprep.report import Report

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PreparationResult:
    """The output table (retained and derived columns only) and the preparation that produced it."""

    table: DataFrame
    preparation: Preparation

    def advice(self, step: str) -> DataFrame:
        """Return a step's profile, with an action and a reason for each column."""
        return self.preparation.advice(step).to_frame(self.table.sparkSession)

    def thresholds(self) -> DataFrame:
        """Return candidate drop thresholds from the existing profile, without rescanning data."""
        return recommend_thresholds(self.advice(Fill.name))

    def report(self) -> str:
        """Format the advice from all steps as a text report."""
        sections = []
        for stage in self.preparation.stages:
            if stage.advice.rows:
                sections.append(f"Advice of the {stage.name} step\n{stage.advice}")
            if stage.name == Fill.name:
                sections.append(
                    f"Thresholds to choose from\n{Report.collect(self.thresholds())}"
                )
        return "\n\n".join(sections)


def prepare(
    df: DataFrame,
    steps: Sequence[Step] = ALL_AUTO_STEPS,
    exclude: Sequence[str] = (),
    always_advise: bool = False,
    adviser: Adviser = RULE_BASED_ADVISER,
) -> PreparationResult:
    """Fit and apply ``steps`` in order.

    By default, the numbers, fill, dates, text and scale steps run with their recommended actions.
    To skip a step, omit it from ``steps``. ``adviser`` can be a ``RuleBasedAdviser``,
    ``LearnedAdviser`` or ``LanguageModelAdviser``; explicit step settings take precedence over it.
    The report is logged at INFO level.
    """
    preparation = Preparation.fit(df, steps, exclude, always_advise, adviser)
    result = PreparationResult(preparation.apply(df), preparation)
    if log.isEnabledFor(logging.INFO):
        log.info("%s", result.report())
    return result


def auto_impute(
    df: DataFrame,
    threshold: float | None = None,
    strategy: str = MODE,
    exclude: Sequence[str] = (),
    adviser: Adviser = RULE_BASED_ADVISER,
) -> PreparationResult:
    """Profile missing values, drop sparse columns and impute the rest."""
    return prepare(
        df, [Fill(threshold, strategy)], exclude, always_advise=True, adviser=adviser
    )


def auto_dates(
    df: DataFrame,
    feature: str = "year",
    columns: Sequence[str] | None = None,
    weekend: Collection[int] = SATURDAY_SUNDAY,
    exclude: Sequence[str] = (),
    adviser: Adviser = RULE_BASED_ADVISER,
    formats: Sequence[str] = (),
) -> PreparationResult:
    """Detect date columns and extract the given feature from each."""
    step = Dates(feature, columns, weekend, formats)
    return prepare(df, [step], exclude, always_advise=True, adviser=adviser)


def auto_duration(
    df: DataFrame, columns: Sequence[str], exclude: Sequence[str] = ()
) -> PreparationResult:
    """Report the detected date columns and add the days between the two given columns."""
    return prepare(df, [Duration(columns)], exclude, always_advise=True)


def auto_text(
    df: DataFrame,
    columns: Sequence[str] | Mapping[str, str] | None = None,
    operation: str | None = None,
    keep: str = ASCII_LETTERS_AND_SPACE,
    exclude: Sequence[str] = (),
    adviser: Adviser = RULE_BASED_ADVISER,
) -> PreparationResult:
    """Profile the text columns, then drop null rows and strip characters as recommended."""
    step = Text(columns, operation, keep)
    return prepare(df, [step], exclude, always_advise=True, adviser=adviser)


def auto_scale(
    df: DataFrame,
    columns: Sequence[str] | Mapping[str, str | Scaler] | None = None,
    method: str | Scaler | None = None,
    exclude: Sequence[str] = (),
    adviser: Adviser = RULE_BASED_ADVISER,
) -> PreparationResult:
    """Profile the numeric columns and add a scaled version of those that need one."""
    return prepare(
        df, [Scale(columns, method)], exclude, always_advise=True, adviser=adviser
    )
