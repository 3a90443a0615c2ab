"""Jobs that load the film CSV exports, which are archived line by line in ``film_csv_lines``."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tableprep.functions.csv_fields import NUMERIC_AND_DATE_TYPES
from tableprep.jobs.schemas import FILMS_SCHEMA, STRICT_FILMS_SCHEMA
from tableprep.operators import csv_records
from tableprep.sources import csv, csv_archive
from tableprep.sources.locations import (
    Location,
    ManagedFolder,
    PathLike,
    output_folder,
    scratch_folder,
    shared_folder,
)
from tableprep.sources.tables import read_table


@contextmanager
def film_exports(spark: SparkSession, data_dir: str) -> Iterator[Location]:
    """Extract a snapshot of the archive to temporary CSV files that are deleted on exit."""
    with scratch_folder(shared_folder(spark)) as temp_dir:
        csv_archive.extract_files(
            read_table(spark, data_dir, "film_csv_lines"), temp_dir / "exports"
        )
        yield temp_dir / "exports"


def read_csv(
    spark: SparkSession, data_dir: str, *, output: PathLike | None = None
) -> DataFrame:
    """Read all exports into a typed DataFrame with source file names, tolerating ragged rows.

    Each run extracts the archive into a new subfolder of ``output``, which backs the DataFrame.
    """
    export_dir = ManagedFolder(output_folder(spark, output, "film_exports"), "exports")
    csv_archive.extract_files(read_table(spark, data_dir, "film_csv_lines"), export_dir)
    return csv.read_csv(spark, export_dir, FILMS_SCHEMA, with_file_name=True)


def read_csv_validated(
    spark: SparkSession, data_dir: str, *, output: PathLike | None = None
) -> DataFrame:
    """Write valid rows, quarantine invalid lines and return each line's validation outcome."""
    output_dir = output_folder(spark, output, "validated_films")
    with film_exports(spark, data_dir) as export_dir:
        results = csv.load_validated(
            spark, export_dir, STRICT_FILMS_SCHEMA, output_dir, keep_lines=True
        )
    return results.select("file_name", "line_text", "outcome", "bad_column")


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer CSV column types, showing where one malformed value makes a numeric column a string."""
    archive = read_table(spark, data_dir, "film_csv_lines")
    header = csv_archive.first_header(archive)
    records = csv_records.split_lines(csv_archive.data_lines(archive), len(header))
    return csv_records.infer_types(records, header, NUMERIC_AND_DATE_TYPES)


def csv_type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-file and overall column types to find the exports that cause schema drift."""
    lines = csv_archive.data_lines(read_table(spark, data_dir, "film_csv_lines"))
    records = csv_records.split_lines(lines, len(FILMS_SCHEMA))
    return csv_records.type_drift(records, len(FILMS_SCHEMA), NUMERIC_AND_DATE_TYPES)
