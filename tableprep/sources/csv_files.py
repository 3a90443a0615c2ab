"""Read raw lines and untyped fields from CSV files with a header and one record per line.

Large files are split across tasks. Partition directories such as ``year=2024`` each add a column.
A large export may also be a ``file_name=<name>`` directory of part files, each with its own header;
its rows then use that name as their ``file_name``.
"""

import csv
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession, functions as F
from pyspark.sql.streaming import DataStreamReader

from tableprep.functions.columns import validate_option
from tableprep.functions.csv_fields import RFC_4180, field_name
from tableprep.functions.sql import array, literal, quoted, texts
from tableprep.operators.csv_records import split_lines
from tableprep.operators.lookup import lookup_join
from tableprep.sources.locations import Location, PathLike, materialize

BY_POSITION = "position"
BY_NAME = "name"
REQUIRE_SAME_HEADER = "alike"
HEADER_RULES = (BY_POSITION, BY_NAME, REQUIRE_SAME_HEADER)

MAX_DISTINCT_HEADERS = 1000


@dataclass(frozen=True)
class CsvFiles:
    """A CSV file or directory and its read options.

    ``headers`` controls how columns are matched across files: by ``position``; by ``name``
    (case-insensitive, with nulls for missing columns); or ``alike``, which matches by position and
    requires all headers to be the same. The last two scan the start of every file.

    Empty and space-only lines are always skipped. Lines containing only tabs or control characters
    are also skipped unless ``keep_control_lines`` is set.
    """

    spark: SparkSession
    path: PathLike
    headers: str = BY_POSITION
    keep_control_lines: bool = False

    def __post_init__(self) -> None:
        validate_option("header rule", self.headers, HEADER_RULES)

    @cached_property
    def names(self) -> list[str]:
        """Column names from the first file, or from all files when matching by name."""
        if self.headers == BY_NAME:
            unique_names = {}
            for name in (
                name for header in self._all_headers.values() for name in header if name
            ):
                unique_names.setdefault(name.lower(), name)
            return list(unique_names.values())
        if self._first_file is None:
            return []
        return (
            self.spark.read.options(header=True, **RFC_4180)
            .csv(self._first_file)
            .columns
        )

    def lines(
        self, reader: DataFrameReader | DataStreamReader | None = None
    ) -> DataFrame:
        """Return each data line as ``line_text``, with ``file_name`` and the partition columns."""
        return self._lines(reader or self.spark.read, want_headers=False).drop("_file")

    def records(self, names: Sequence[str]) -> DataFrame:
        """Return the fields for the given columns, then ``file_name`` and the partition columns.

        Short lines are padded with nulls and extra fields are ignored. A partition column is
        dropped if a field has the same name.
        """
        if self.headers == REQUIRE_SAME_HEADER:
            self._require_alike()
        by_name = self.headers == BY_NAME
        width = (
            max(map(len, self._all_headers.values()), default=0)
            if by_name
            else len(names)
        )
        fields = [field_name(position) for position in range(max(width, 1))]
        if self.keep_control_lines:
            records = split_lines(self._lines(self.spark.read, False), width).drop(
                "line_text"
            )
        else:
            records = self._parsed(fields, fields if by_name or not names else names)
        if by_name:
            records = self._reordered(records, fields, names)
        return records.drop(
            "_file", *(name for name in names if name.lower() != "file_name")
        )

    def _parsed(self, fields: list[str], expected: Sequence[str]) -> DataFrame:
        """Parse with the expected column names so that Spark warns about mismatched headers."""
        reserved = {"file_name", *self._subfolder_columns}
        names = [
            fields[i] if name.lower() in reserved else name
            for i, name in enumerate(expected)
        ]
        reader = self.spark.read.format("csv").options(header=True, **RFC_4180)
        records = self._load(
            reader, ", ".join(f"{quoted(name)} string" for name in names)
        )
        return records.toDF(*fields, *records.columns[len(fields) :])

    def _lines(
        self, reader: DataFrameReader | DataStreamReader, want_headers: bool
    ) -> DataFrame:
        """Read either the header lines or the data lines as text.

        Spark's CSV reader drops lines of control characters and its text reader has no line
        numbers, so a header is detected as the first line a task reads from a file's first block.
        """

        def filter_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            previous_file = 0
            for batch in batches:
                files, in_first_block = (
                    np.asarray(batch[name]) for name in ("_file", "_at_start")
                )
                is_header = in_first_block & (
                    np.diff(files, prepend=previous_file) != 0
                )
                previous_file = files[-1]
                yield batch.filter(is_header == want_headers)

        lines = self._load(reader.format("text"), "line_text string")
        is_first_block = F.col("_metadata.file_block_start") == 0
        predicate = (F.trim("line_text") != "") & (
            is_first_block | F.lit(not want_headers)
        )
        flagged_df = lines.filter(predicate).withColumn("_at_start", is_first_block)
        return flagged_df.mapInArrow(filter_lines, flagged_df.schema).drop("_at_start")

    def _load(
        self, reader: DataFrameReader | DataStreamReader, schema: str
    ) -> DataFrame:
        if "file_name" in self._subfolder_columns:
            df = reader.schema(f"{schema}, file_name string").load(self._location.path)
            file_name = F.coalesce("file_name", F.lit(""))
        else:
            df = reader.schema(schema).load(self._location.path)
            file_name = F.col("_metadata.file_name")
        return df.withColumns(
            {"file_name": file_name, "_file": F.xxhash64("_metadata.file_path")}
        )

    def _reordered(
        self, records: DataFrame, fields: list[str], names: Sequence[str]
    ) -> DataFrame:
        layouts = []
        for header in self._all_headers.values():
            columns = [name.lower() for name in header]
            positions = (
                columns.index(n.lower()) if n.lower() in columns else None
                for n in names
            )
            layouts.append(array(map(literal, positions), "int"))
        layout = (
            f"int(array_position({texts(self._all_headers)}, line_text)) - 1 AS _layout"
        )
        joined_df = lookup_join(
            records, self._header_lines.selectExpr("_file", layout), "_file"
        )
        packed_df = joined_df.selectExpr(
            f"* EXCEPT (_layout, {', '.join(fields)})",
            f"{array(fields, 'string')} AS _fields",
            f"get({array(layouts, 'array<int>')}, _layout) AS _places",
        )
        exprs = (
            f"get(_fields, _places[{i}]) AS {field_name(i)}" for i in range(len(names))
        )
        return packed_df.selectExpr(*exprs, "* EXCEPT (_fields, _places)")

    def _require_alike(self) -> None:
        variants = {
            tuple(map(str.lower, names)): line
            for line, names in self._all_headers.items()
        }
        if len(variants) > 1:
            raise ValueError(
                f"the files have different headers: {list(variants.values())[:5]}"
            )

    @cached_property
    def _header_lines(self) -> DataFrame:
        headers = self._lines(self.spark.read, want_headers=True)
        return materialize(headers.select("_file", "line_text"))

    @cached_property
    def _all_headers(self) -> dict[str, list[str]]:
        """Distinct header lines mapped to their column names, most frequent first."""
        counts = self._header_lines.groupBy("line_text").count()
        headers = counts.orderBy(F.desc("count"), "line_text").take(
            MAX_DISTINCT_HEADERS + 1
        )
        if len(headers) > MAX_DISTINCT_HEADERS:
            raise ValueError(
                f"the files have over {MAX_DISTINCT_HEADERS} different headers"
            )
        return {line: next(csv.reader([line])) for line, _ in headers}

    @cached_property
    def _location(self) -> Location:
        return Location(self.spark, self.path)

    @cached_property
    def _first_file(self) -> str | None:
        return self._location.first_file()

    @cached_property
    def _subfolder_columns(self) -> set[str]:
        depth = self._location.qualified.count("/")
        partition_dirs = (self._first_file or "").split("/")[depth + 1 : -1]
        return {directory.partition("=")[0].lower() for directory in partition_dirs}
