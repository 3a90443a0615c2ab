"""Text cleaning jobs."""

from pyspark.sql import DataFrame, SparkSession

from tableprep.functions.text import ANY_LETTERS_DIGITS_AND_SPACE
from tableprep.operators import text
from tableprep.operators.select import select_text
from tableprep.plans import guided
from tableprep.sources.tables import read_table


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop film runs with a null end date, without validating the remaining values."""
    return text.drop_null_rows(read_table(spark, data_dir, "film_runs"), "end_date")


def strip_non_alpha(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove everything except ASCII letters and spaces from long multilingual documents."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return text.strip_non_alpha(documents, "text")


def strip_custom_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove punctuation and symbols from titles, preserving digits and non-ASCII letters."""
    titles = read_table(spark, data_dir, "films").select("film_id", "movie_title")
    return text.strip_non_alpha(
        titles, "movie_title", keep=ANY_LETTERS_DIGITS_AND_SPACE
    )


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop reviews with a null body and strip non-alphabetic characters from the other bodies."""
    reviews = read_table(spark, data_dir, "reviews").select(
        "review_id", "film_id", "body"
    )
    return text.clean_text(reviews, "body")


def clean_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop reviews with a null author or headline, and clean the headline and body text."""
    operations = {"author": "drop_nulls", "headline": "both", "body": "strip"}
    reviews = read_table(spark, data_dir, "reviews").select("review_id", *operations)
    return text.clean_text_columns(reviews, operations)


def auto_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply guided cleaning to review text, excluding ``page_url`` to avoid corrupting URLs."""
    reviews = read_table(spark, data_dir, "reviews")
    text_df = reviews.select("review_id", *select_text(reviews).columns)
    return guided.auto_text(text_df, exclude=["page_url"]).table
