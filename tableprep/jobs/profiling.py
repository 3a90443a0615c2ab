"""Data quality profiling jobs."""

from pyspark.sql import DataFrame, SparkSession

from tableprep.jobs.schemas import SCREENING_METRIC_COLUMNS, SCREENING_ID_COLUMNS
from tableprep.operators import approximate, impact, modes, patterns, profile
from tableprep.plans.incremental import update_numeric_profile
from tableprep.sources.locations import PathLike, output_folder
from tableprep.sources.monthly import write_month_partitions
from tableprep.sources.tables import read_table
from tableprep.sources.versions import VersionedFolder

PROFILED_TABLES = (
    "films",
    "film_updates",
    "screenings",
    "film_runs",
    "venues",
    "viewers",
    "reviews",
    "viewer_surveys",
)


def profile_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values in each screening column."""
    return profile.profile_missing(read_table(spark, data_dir, "screenings"))


def profile_missing_by_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values by venue and column to find venues that never populate a column."""
    missing_profile = profile.profile_missing(
        read_table(spark, data_dir, "screenings"), by="venue_id"
    )
    return profile.with_sparse_flag(missing_profile.drop("missing_pct"))


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation and range of each numeric screening column."""
    return profile.profile_numeric(read_table(spark, data_dir, "screenings"))


def profile_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and values with non-alphabetic characters in each film run string column."""
    return profile.profile_text(read_table(spark, data_dir, "film_runs"))


def column_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact mode of each screening column."""
    return modes.column_modes(read_table(spark, data_dir, "screenings"))


def column_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum and maximum of each numeric screening column."""
    return profile.column_extremes(read_table(spark, data_dir, "screenings"))


def profile_all_tables(
    spark: SparkSession, data_dir: str, *, output: PathLike | None = None
) -> DataFrame:
    """Profile every column of ``PROFILED_TABLES`` and publish a report replacing the last one."""
    report = profile.profile_tables(
        {t: read_table(spark, data_dir, t) for t in PROFILED_TABLES}
    )
    versioned_folder = VersionedFolder(
        spark, output_folder(spark, output, "table_profiles")
    )
    return versioned_folder.publish(report.drop("n"))


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find screening columns that are missing together, to decide whether to drop or impute."""
    return patterns.missing_patterns(read_table(spark, data_dir, "screenings"))


def profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check film updates for drift that invalidates decisions fitted on the films table."""
    films = read_table(spark, data_dir, "films").drop("film_id")
    return impact.profile_drift(films, read_table(spark, data_dir, "film_updates"))


def incremental_numeric_profile(
    spark: SparkSession, data_dir: str, *, output: PathLike | None = None
) -> DataFrame:
    """Partition screenings by arrival month and merge unprocessed months into the saved profile.

    Later runs query the source only for timestamps outside the existing partitions and skip
    batches that have already been profiled.
    """
    columns = [*SCREENING_METRIC_COLUMNS, "booking_fee"]
    output_dir = output_folder(spark, output, "running_profile")
    screenings = read_table(spark, data_dir, "screenings").select(
        "reported_at", *columns
    )
    write_month_partitions(
        screenings,
        "reported_at",
        output_dir / "batches",
        lambda df: df.drop("reported_at"),
    )
    return update_numeric_profile(
        spark, output_dir / "batches", output_dir / "profile", columns
    )


def approx_column_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the modes of high-cardinality review text, where exact counts are expensive."""
    return approximate.approx_column_modes(read_table(spark, data_dir, "reviews"))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate screening column cardinality to identify IDs and constants, which need no mode."""
    return approximate.approx_distinct_counts(read_table(spark, data_dir, "screenings"))


def approx_numeric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate screening metric quartiles to spot outliers that would distort min-max scaling."""
    screenings = read_table(spark, data_dir, "screenings").drop(*SCREENING_ID_COLUMNS)
    return approximate.approx_numeric_quartiles(screenings)


def sampled_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend imputing or dropping each survey column, using a 10% random sample for speed."""
    return approximate.sampled_missing_profile(
        read_table(spark, data_dir, "viewer_surveys")
    )
