"""Jobs for exploring a table before preparing it."""

from pyspark.sql import DataFrame, SparkSession

from tableprep.operators import select
from tableprep.sources.tables import read_table


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles and release dates of the first 20 films, ordered by ID."""
    films = read_table(spark, data_dir, "films")
    return select.preview(
        films, ["film_id", "movie_title", "title_date"], order_by="film_id"
    )


def select_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the numeric columns of the screenings table."""
    return select.select_numeric(read_table(spark, data_dir, "screenings"))


def select_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the string columns of the reviews table."""
    return select.select_text(read_table(spark, data_dir, "reviews"))


def filter_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return screenings with missing snack revenue for inspection before imputation."""
    return select.filter_missing(
        read_table(spark, data_dir, "screenings"), "snack_revenue"
    )


def filter_non_alpha(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review headlines containing characters that text cleaning would remove."""
    headlines = read_table(spark, data_dir, "reviews").select("review_id", "headline")
    return select.filter_non_alpha(headlines, "headline")
