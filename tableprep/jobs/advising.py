"""Read-only jobs that recommend how to prepare the tables."""

from pyspark.sql import DataFrame, SparkSession, functions as F

from tableprep.models import language_model
from tableprep.operators import impact, patterns, profile, recommend
from tableprep.sources.tables import read_table


def recommend_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend whether to impute, drop or keep each ``viewer_surveys`` column."""
    profile_df = profile.profile_missing(read_table(spark, data_dir, "viewer_surveys"))
    return recommend.recommend_imputation(profile_df.drop("missing_pct"))


def recommend_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend drop thresholds for ``films``, with the columns dropped and cells to impute."""
    profile_df = profile.profile_missing(read_table(spark, data_dir, "films"))
    return recommend.recommend_thresholds(profile_df)


def recommend_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend whether and how to scale each numeric column in ``viewer_surveys``."""
    profile_df = profile.profile_numeric(read_table(spark, data_dir, "viewer_surveys"))
    return recommend.recommend_scaling(profile_df)


def recommend_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect date columns in ``film_runs`` and ``reviews``, regardless of column name."""

    def recommend_for_table(table: str) -> DataFrame:
        profile_df = profile.profile_dates(read_table(spark, data_dir, table))
        return recommend.recommend_dates(profile_df).select(
            F.lit(table).alias("table_name"), "*"
        )

    return recommend_for_table("film_runs").union(recommend_for_table("reviews"))


def recommend_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend dropping null rows, stripping characters or both per ``reviews`` text column."""
    return recommend.recommend_text(
        profile.profile_text(read_table(spark, data_dir, "reviews"))
    )


def compare_fill_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how imputation strategies affect the mean and spread of numeric ``films`` columns."""
    return impact.compare_fill_strategies(
        read_table(spark, data_dir, "films").drop("film_id")
    )


def text_cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data loss that cleaning would cause in each ``reviews`` text column."""
    return impact.text_cleaning_impact(read_table(spark, data_dir, "reviews"))


def choose_columns_to_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose ``films`` columns to drop so that removing incomplete rows retains 80% of rows."""
    return patterns.choose_columns_to_drop(read_table(spark, data_dir, "films"))


def language_model_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advice on the catalogue from the session's language model, or from rules if it names none."""
    model = language_model.ChatModel.from_session(spark)
    return language_model.language_model_advice(
        read_table(spark, data_dir, "films"), model
    )
