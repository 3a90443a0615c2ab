"""Streaming jobs. Each processes all available input and returns the contents of its sink."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, functions as F

from tableprep.jobs import schemas
from tableprep.operators.csv_records import loaded_rows
from tableprep.operators.impute import KEEP_ALL
from tableprep.plans.preparation import fit_or_load
from tableprep.plans.steps import Dates, Fill, Scale, Text
from tableprep.sources.csv_archive import extract_new_files
from tableprep.sources.locations import PathLike, output_folder
from tableprep.sources.tables import read_table, stream_table
from tableprep.streaming.catalogue import (
    read_catalogue_profile,
    start_catalogue_profile,
)
from tableprep.streaming.profiles import start_column_modes, start_daily_profile
from tableprep.streaming.rows import start_cleaning, start_csv_ingest, start_preparing
from tableprep.streaming.sinks import read_appended, read_summary

HISTORY_CUTOFF_DATE = date(2024, 1, 1)


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, *, output: PathLike | None = None
) -> DataFrame:
    """Append valid rows from incoming CSV exports to a typed table and quarantine the rest."""
    output_dir = output_folder(spark, output, "ingested_films")
    extract_new_files(
        read_table(spark, data_dir, "film_csv_lines"), output_dir / "exports"
    )
    start_csv_ingest(
        spark, output_dir / "exports", schemas.STRICT_FILMS_SCHEMA, output_dir
    ).awaitTermination()
    return loaded_rows(read_appended(spark, output_dir), schemas.STRICT_FILMS_SCHEMA)


def stream_prepare_screenings(
    spark: SparkSession, data_dir: str, *, output: PathLike | None = None
) -> DataFrame:
    """Prepare streaming screenings with steps fitted on historical data, deduplicating by ID."""
    id_columns = ["screening_id", "film_id"]
    columns = [*id_columns, "starts_at", "tickets_sold", "snack_revenue", "projection"]
    steps = [
        Fill(KEEP_ALL, include_complete=True),
        Dates("hour", ["starts_at"]),
        Text({"projection": "strip"}),
        Scale({"tickets_sold": "minmax"}),
    ]
    output_dir = output_folder(spark, output, "streamed_screenings")
    is_before_cutoff = F.col("reported_at").cast("date") < HISTORY_CUTOFF_DATE
    history = (
        read_table(spark, data_dir, "screenings")
        .filter(is_before_cutoff)
        .select(*columns)
    )
    preparation = fit_or_load(history, steps, output_dir / "state", exclude=id_columns)

    screenings = stream_table(
        spark, data_dir, "screenings", schemas.SCREENINGS_SCHEMA
    ).select(*columns)
    start_preparing(
        screenings, preparation, "screening_id", output_dir
    ).awaitTermination()
    return read_appended(spark, output_dir)


def stream_clean_reviews(
    spark: SparkSession, data_dir: str, *, output: PathLike | None = None
) -> DataFrame:
    """Clean streaming reviews and quarantine those missing a headline or body."""
    output_dir = output_folder(spark, output, "streamed_reviews")
    reviews = stream_table(spark, data_dir, "reviews", schemas.REVIEW_TEXTS_SCHEMA)
    start_cleaning(
        reviews, {"headline": "both", "body": "both"}, output_dir
    ).awaitTermination()
    results = read_appended(spark, output_dir)
    return results.select("review_id", "posted_at", "destination", "headline", "body")


def stream_daily_profile(
    spark: SparkSession, data_dir: str, *, output: PathLike | None = None
) -> DataFrame:
    """Profile missing values and ranges per screening day, updating past days with late data."""
    output_dir = output_folder(spark, output, "daily_profile")
    screenings = stream_table(spark, data_dir, "screenings", schemas.SCREENINGS_SCHEMA)
    metric_columns = schemas.SCREENING_METRIC_COLUMNS
    start_daily_profile(
        screenings, "starts_at", metric_columns, output_dir, "show_date"
    ).awaitTermination()
    return read_summary(spark, output_dir)


def stream_column_modes(
    spark: SparkSession, data_dir: str, *, output: PathLike | None = None
) -> DataFrame:
    """Incrementally update the column modes used for imputation as screenings arrive."""
    columns = [
        "screen_no",
        "tickets_sold",
        "ticket_price",
        "occupancy",
        "projection",
        "subtitled",
    ]
    output_dir = output_folder(spark, output, "current_modes")
    screenings = stream_table(spark, data_dir, "screenings", schemas.SCREENINGS_SCHEMA)
    start_column_modes(screenings, columns, output_dir).awaitTermination()
    return read_summary(spark, output_dir)


def stream_catalogue_missing(
    spark: SparkSession, data_dir: str, *, output: PathLike | None = None
) -> DataFrame:
    """Update missing value counts and impute-or-drop recommendations as films are upserted."""
    output_dir = output_folder(spark, output, "catalogue_profile")
    films = read_table(spark, data_dir, "films")
    updates = stream_table(spark, data_dir, "film_updates", schemas.FILM_UPDATES_SCHEMA)
    version_order = schemas.FILM_VERSION_ORDER
    start_catalogue_profile(
        films, updates, "film_id", version_order, output_dir
    ).awaitTermination()
    return read_catalogue_profile(spark, output_dir).drop("reason")
