"""CSV files archived as one row per line: ``file_name``, ``line_no`` and ``line_text``."""

import csv

from pyspark.sql import DataFrame, functions as F

from tableprep.sources.locations import Location, PathLike, scratch_folder

_DELIVERY = "delivery"
_LEDGER = "_files"


def data_lines(archive_df: DataFrame) -> DataFrame:
    """Return the data lines, skipping headers and empty or space-only lines."""
    return archive_df.filter("line_no <> 1 AND trim(line_text) <> ''").select(
        "file_name", "line_text"
    )


def first_header(archive_df: DataFrame) -> list[str]:
    """Return the column names from the header of the file whose name sorts first."""
    (line,) = (
        archive_df.filter("line_no = 1").agg(F.min_by("line_text", "file_name")).first()
    )
    return next(csv.reader([line or ""]))


def extract_files(
    archive_df: DataFrame, folder: PathLike, lines_per_part: int = 10_000
) -> None:
    """Write each file to a ``file_name=<name>`` partition, repeating its header in every part file.

    Chunks of ``lines_per_part`` lines are assigned to tasks round-robin. A small file stays in a
    single part file, while a very large one is written by all tasks in parallel.
    """
    spark = archive_df.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partition_id = F.expr(
        f"int(pmod(hash(file_name) + line_no div {int(lines_per_part)}, {n_partitions}))"
    )
    lines_df = archive_df.select(
        "file_name", "line_no", "line_text", partition_id.alias("task")
    )

    # Readers treat the first non-blank line as the header, so never write a blank header.
    has_content = F.col("line_text").rlike(r"[^\x00-\x20]")
    header = F.max(F.when((F.col("line_no") == 1) & has_content, F.col("line_text")))
    headers_df = (
        lines_df.groupBy("file_name")
        .agg(
            F.coalesce(header, F.lit('""')).alias("line_text"),
            F.collect_set("task").alias("all"),
        )
        .select(
            "file_name", F.lit(None).alias("line_no"), "line_text", F.explode("all")
        )
    )
    (
        lines_df.filter("line_no <> 1")
        .union(headers_df)
        .repartitionById(n_partitions, "task")
        .sortWithinPartitions("file_name", "line_no")
        .select("file_name", "line_text")
        .write.partitionBy("file_name")
        .text(Location(spark, folder).path)
    )


def extract_new_files(archive_df: DataFrame, landing_path: PathLike) -> None:
    """Extract new files into a stream's landing folder as one atomically published subfolder.

    Each batch records the checksums of its files. A stream cannot retract rows, so a file that has
    changed since it was extracted raises ``ValueError``.
    """
    folder = Location(archive_df.sparkSession, landing_path)
    checksum = F.struct(F.count("*"), F.bit_xor(F.xxhash64("line_no", "line_text")))
    checksums_df = archive_df.groupBy("file_name").agg(
        F.xxhash64(checksum).alias("checksum")
    )
    if previous_batches := list(folder.names(f"{_DELIVERY}=*")):
        ledger_paths = (
            f"{(folder / name / _LEDGER).path}/*.parquet" for name in previous_batches
        )
        ledger_df = archive_df.sparkSession.read.parquet(*ledger_paths).toDF(
            "file_name", "delivered"
        )
        joined_df = checksums_df.join(ledger_df, "file_name", "left")
        first_changed = F.min(
            F.when(F.col("checksum") != F.col("delivered"), F.col("file_name"))
        )
        changed_file, n_new = joined_df.agg(
            first_changed, F.count_if(F.isnull("delivered"))
        ).first()
        if changed_file is not None:
            raise ValueError(
                f"the file {changed_file!r} has changed since it was delivered"
            )
        if not n_new:
            return
        archive_df, checksums_df = (
            df.join(ledger_df, "file_name", "left_anti")
            for df in (archive_df, checksums_df)
        )
    with scratch_folder(folder) as staging_folder:
        extract_files(archive_df, staging_folder)
        checksums_df.write.parquet((staging_folder / _LEDGER).path)
        staging_folder.move_to(folder / f"{_DELIVERY}={len(previous_batches)}")
