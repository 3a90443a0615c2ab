"""Load CSV files as typed tables. Files have a header, RFC 4180 quoting and one record per line.

:class:`~tableprep.sources.csv_files.CsvFiles` defines which lines are data and how fields are
matched across files.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, types as T

from tableprep.functions.columns import add_columns, select_columns
from tableprep.functions.csv_fields import field_name, is_field_name
from tableprep.functions.sql import quoted
from tableprep.operators.csv_records import (
    DESTINATION,
    add_typed_fields,
    infer_types,
    type_masks,
    types_from_masks,
    validate_lines,
)
from tableprep.report import Report
from tableprep.sources.csv_files import BY_NAME, BY_POSITION, CsvFiles
from tableprep.sources.locations import PathLike, staged
from tableprep.sources.tables import file_stream_reader
from tableprep.sources.versions import VersionedFolder


def read_csv(
    spark: SparkSession,
    path: PathLike,
    schema: T.StructType | None = None,
    with_file_name: bool = False,
    headers: str = BY_POSITION,
) -> DataFrame:
    """Load a file or folder as a typed table. Empty fields and type mismatches become null.

    Without a schema, names come from the header and types are inferred, which costs an extra scan.
    Partition columns from subfolders such as ``year=2024`` come last.
    """
    files = CsvFiles(spark, path, headers)
    if schema is None:
        return CsvTable(files).infer_and_read(with_file_name)[0]
    return _to_typed_rows(files.records(schema.names), schema, with_file_name)


class CsvTable:
    """CSV files with column names taken from the header and types inferred from all lines.

    ``declared`` fields override the leading columns or, if the files are matched by name, the
    columns with the same names. Columns beyond ``width`` are ignored even if they are in the
    header. Each read method also returns a report comparing the inferred types with those used;
    where they differ, some values may have been loaded as null.
    """

    def __init__(
        self,
        files: CsvFiles,
        declared: T.StructType | None = None,
        width: int | None = None,
    ):
        self._declared = list(declared or [])
        declared_names, header = [field.name for field in self._declared], files.names
        if files.headers == BY_NAME:
            header = declared_names + [
                name
                for name in header
                if name.lower() not in map(str.lower, declared_names)
            ]
        self._header = header[:width]
        self._undeclared = self._header[len(declared_names) :]
        self._records = files.records(declared_names + self._undeclared)

    def known_types(self) -> dict[str, T.DataType | None]:
        """Map each column to its type, or to ``None`` if the type must be inferred."""
        known_schema = _to_typed_rows(
            self._records, T.StructType(self._declared)
        ).schema
        return dict.fromkeys(self._undeclared) | {
            field.name: field.dataType for field in known_schema
        }

    def infer_and_read(self, with_file_name: bool = False) -> tuple[DataFrame, Report]:
        """Scan the files to infer the schema, and return a DataFrame that reads them again."""
        schema, report = self._settle(infer_types(self._records, self._header))
        validated_columns = [
            field.name
            for field, row in zip(schema, report.rows, strict=False)
            if field.dataType.simpleString() == row["inferred_type"]
        ]
        return (
            _to_typed_rows(self._records, schema, with_file_name, validated_columns),
            report,
        )

    @contextmanager
    def staged(self) -> Iterator[tuple[DataFrame, Report]]:
        """Stage a temporary Parquet copy. If all columns are declared, the CSV is parsed once."""
        if self._undeclared:
            typed_df, report = self.infer_and_read()
            with staged(typed_df) as staged_df:
                yield staged_df, report
            return
        df_with_masks = add_columns(
            self._records, {"_masks": type_masks(len(self._header))}
        )
        with staged(
            _to_typed_rows(df_with_masks, T.StructType(self._declared))
        ) as staged_df:
            _, report = self._settle(
                types_from_masks(staged_df, "_masks", self._header)
            )
            yield staged_df.drop("_masks"), report

    def _settle(self, inferred_types_df: DataFrame) -> tuple[T.StructType, Report]:
        type_report = Report.collect(inferred_types_df)
        fields = list(self._declared)
        rows = sorted(type_report.rows, key=lambda row: row["column_no"])
        for row in rows[len(fields) :]:
            data_type = T.DataType.fromDDL(row["inferred_type"])
            fields.append(T.StructField(row["column_name"], data_type))
        for row, field in zip(rows, fields, strict=False):
            row["loaded_as"] = f"{field.name} {field.dataType.simpleString()}"
        return T.StructType(fields), Report(
            f"{type_report.schema}, loaded_as string", rows
        )


def read_csv_as(
    files: CsvFiles, types: Mapping[str, str], names: Sequence[str] = ()
) -> DataFrame:
    """Load a new batch with known column types, raising ``ValueError`` on any type mismatch.

    Inference on the batch alone might find narrower types, and an invalid value loaded as null
    could be silently imputed. Columns not in ``types`` remain strings. Unless the files are matched
    by name, ``names`` replace the leading header names.
    """
    names = (
        files.names
        if files.headers == BY_NAME
        else [*names, *files.names[len(names) :]]
    )
    fields_ddl = ", ".join(
        f"{quoted(name)} {types.get(name, 'string')}" for name in names
    )
    schema = T.StructType.fromDDL(f"struct<{fields_ddl}>")
    records_df = files.records(names)
    raw_and_typed_df = add_typed_fields(records_df.drop("file_name"), schema)
    mismatch_exprs = [
        f"count({field_name(i)}) - count({quoted(name)})"
        for i, name in enumerate(names)
    ]
    mismatch_counts = (
        raw_and_typed_df.selectExpr(*mismatch_exprs).first() if names else ()
    )
    if errors := [
        f"{n} in {name!r}" for name, n in zip(names, mismatch_counts, strict=True) if n
    ]:
        raise ValueError(
            f"some values do not fit their column's type: {', '.join(errors)}"
        )
    return _to_typed_rows(records_df, schema)


def read_lines(spark: SparkSession, path: PathLike) -> DataFrame:
    """Read lines as ``file_name`` and ``line_text``, skipping headers and space-only lines."""
    return CsvFiles(spark, path).lines().select("file_name", "line_text")


def stream_lines(
    spark: SparkSession, folder: PathLike, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream lines from files as they arrive in a folder, in the format of :func:`read_lines`."""
    lines_df = CsvFiles(spark, folder).lines(file_stream_reader(spark, files_per_batch))
    return lines_df.select("file_name", "line_text")


def load_validated(
    spark: SparkSession,
    path: PathLike,
    schema: T.StructType,
    output: PathLike,
    keep_lines: bool = False,
) -> DataFrame:
    """Write valid rows to ``destination=loaded`` and invalid lines to ``destination=quarantine``.

    Both partitions are written in one pass and published together, so each line is in exactly one.
    Returns the stored data; use ``loaded_rows`` or ``quarantined_lines`` to select a partition.
    """
    validated_df = validate_lines(read_lines(spark, path), schema, keep_lines)
    with VersionedFolder(spark, output).publishing() as version:
        return version.write(validated_df, partition_by=[DESTINATION])


def _to_typed_rows(
    records_df: DataFrame,
    schema: T.StructType,
    with_file_name: bool = False,
    validated_columns: Sequence[str] = (),
) -> DataFrame:
    file_columns = ["file_name"] if with_file_name else []
    extra_columns = [
        name for name in records_df.drop("file_name").columns if not is_field_name(name)
    ]
    raw_df = records_df if with_file_name else records_df.drop("file_name")
    typed_df = add_typed_fields(raw_df, schema, validated_columns)
    return select_columns(typed_df, [*file_columns, *schema.names, *extra_columns])
