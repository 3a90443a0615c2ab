"""Jobs that drop sparse columns and impute missing values."""

from pyspark.sql import DataFrame, SparkSession

from tableprep.functions.sql import texts
from tableprep.operators import grouped, impute
from tableprep.operators.profile import profile_missing
from tableprep.operators.scale import scale_minmax
from tableprep.operators.select import conform_to_schema, select_numeric
from tableprep.plans import guided
from tableprep.report import Report
from tableprep.sources.locations import PathLike, output_folder
from tableprep.sources.tables import read_table
from tableprep.sources.versions import VersionedFolder


def drop_sparse_columns(
    spark: SparkSession, data_dir: str, *, output: PathLike | None = None
) -> DataFrame:
    """Drop sparse survey columns, write the result and return a summary of the retained columns."""
    surveys = read_table(spark, data_dir, "viewer_surveys")
    profile = Report.collect(profile_missing(surveys)).to_frame(spark)
    versioned_folder = VersionedFolder(
        spark, output_folder(spark, output, "questionnaires")
    )
    published = versioned_folder.publish(
        impute.drop_sparse_columns(surveys, profile=profile)
    )
    return profile.selectExpr(
        "column_name",
        f"int(array_position({texts(published.columns)}, column_name)) AS column_no",
        "n_rows",
        "n_rows - n_missing AS n_present",
    ).filter("column_no > 0")


def impute_non_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute string, date and boolean review columns, leaving numeric and array columns as is."""
    reviews = read_table(spark, data_dir, "reviews").drop(
        "film_id", "viewer_id", "device"
    )
    return impute.impute_non_numeric(reviews)


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each numeric film column with its mode."""
    return impute.impute_numeric(
        select_numeric(read_table(spark, data_dir, "films")), "mode"
    )


def impute_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each numeric viewer column with its minimum."""
    return impute.impute_numeric(
        select_numeric(read_table(spark, data_dir, "viewers")), "min"
    )


def impute_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each screening metric with its maximum."""
    screenings = read_table(spark, data_dir, "screenings").drop("film_id", "venue_id")
    return impute.impute_numeric(select_numeric(screenings), "max")


def impute_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop venue columns over 50% missing and impute the rest, using the minimum for numbers."""
    venues = read_table(spark, data_dir, "venues")
    return conform_to_schema(
        impute.impute_table(venues, threshold=0.5, strategy="min"), venues.schema
    )


def auto_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply guided imputation to screenings with the default settings."""
    screenings = read_table(spark, data_dir, "screenings")
    return conform_to_schema(guided.auto_impute(screenings).table, screenings.schema)


def impute_by_film(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute tickets sold, ticket price and projection format from screenings of the same film."""
    columns = ["tickets_sold", "ticket_price", "projection"]
    screenings = read_table(spark, data_dir, "screenings").select(
        "screening_id", "film_id", *columns
    )
    return grouped.impute_by_group(screenings, "film_id", columns)


def recover_numeric_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, impute and scale ``director_likes``, a numeric string that cleaning would erase."""
    likes = read_table(spark, data_dir, "films").select("film_id", "director_likes")
    recovered = impute.recover_numeric_text(likes, "director_likes")
    return scale_minmax(
        recovered, "director_likes_number", output="normalized_director_likes"
    )
