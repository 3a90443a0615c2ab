"""Jobs for model-based imputation and preparation step recommendations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, functions as F

from tableprep.models.category_fill import CategoryFill
from tableprep.models.chained_fill import ChainedFill
from tableprep.models.column_advice import ColumnAdviser, describe_columns
from tableprep.models.numeric_fill import NumericFill
from tableprep.sources.locations import staged
from tableprep.sources.tables import read_table

TRAINING_CUTOFF_DATE = date(2024, 7, 1)


def chained_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each film's missing numeric values from its other numeric columns."""
    films = read_table(spark, data_dir, "films")
    return ChainedFill.fit(films, exclude=["film_id"]).apply(films)


def learned_numeric_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing gross revenue in film updates with a model trained on the films table."""
    model = NumericFill.fit(
        read_table(spark, data_dir, "films"), "gross", exclude=["film_id"]
    )
    imputed = model.apply(read_table(spark, data_dir, "film_updates"))
    return imputed.select("update_id", "gross", "predicted_gross", "filled_gross")


def learned_category_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the projection format of recent screenings with a model trained on earlier ones."""
    history, recent = _split_by_time(
        read_table(spark, data_dir, "screenings"), "reported_at"
    )
    with staged(history.dropna(subset="projection").distinct()) as train_df:
        model = CategoryFill.fit(train_df, "projection", exclude=["screening_id"])
    imputed = model.apply(recent)
    columns = [
        "screening_id",
        "projection",
        "predicted_projection",
        "filled_projection",
    ]
    return imputed.select(*columns).distinct()


def learned_column_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the step for each recent column choice, training on analysts' earlier choices."""
    history, recent = _split_by_time(
        read_table(spark, data_dir, "column_choices"), "asked_at"
    )
    recommendations = ColumnAdviser.fit(history).advise(recent)
    return recommendations.select("choice_id", "chosen_step", "advised_step")


def learned_table_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a preparation step for each film run column based on analysts' past choices."""
    adviser = ColumnAdviser.fit(read_table(spark, data_dir, "column_choices"))
    return adviser.advise(describe_columns(read_table(spark, data_dir, "film_runs")))


def _split_by_time(df: DataFrame, time_column: str) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = F.col(time_column).cast("date") < TRAINING_CUTOFF_DATE
    return df.filter(is_before_cutoff), df.filter(~is_before_cutoff)
