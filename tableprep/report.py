"""Small, human-readable tables for per-column recommendations and data previews."""

from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tableprep.functions.sql import quoted

_MAX_CELL_WIDTH = 80


@dataclass(frozen=True)
class Report:
    """Collected rows with their schema in DDL form. Prints as a table and can be saved as JSON."""

    schema: str = "column_name string, action string, reason string"
    rows: list[dict[str, Any]] = field(default_factory=list)

    @classmethod
    def collect(cls, df: DataFrame) -> "Report":
        """Collect a result of bounded size, such as a profile, to the driver."""
        schema = ", ".join(
            f"{quoted(f.name)} {f.dataType.simpleString()}" for f in df.schema
        )
        return cls(schema, [row.asDict() for row in df.collect()])

    @classmethod
    def preview(cls, df: DataFrame, rows: int) -> "Report":
        """Collect the first rows of a DataFrame, with all columns cast to string."""
        cast_exprs = (f"string({name}) AS {name}" for name in map(quoted, df.columns))
        return cls.collect(df.selectExpr(*cast_exprs).limit(rows))

    def by_column(self) -> dict[str, dict[str, Any]]:
        """Return the rows of a profile, keyed by column name."""
        return {row["column_name"]: row for row in self.rows}

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Convert the rows to a DataFrame via Arrow, so that reading it needs no Python worker."""
        schema = T.StructType.fromDDL(self.schema)
        return spark.createDataFrame(
            pa.Table.from_pylist(self.rows, to_arrow_schema(schema)), schema
        )

    def __str__(self) -> str:
        if not self.rows:
            return "(no rows)"
        lines = [
            list(self.rows[0]),
            *([_format_cell(v) for v in row.values()] for row in self.rows),
        ]
        widths = [max(map(len, cells)) for cells in zip(*lines, strict=True)]
        lines.insert(1, ["-" * width for width in widths])
        return "\n".join(
            "  ".join(map(str.ljust, line, widths)).rstrip() for line in lines
        )


def _format_cell(value: object) -> str:
    if value is None:
        return "NULL"
    text = " ".join(str(value).splitlines())
    return text if len(text) <= _MAX_CELL_WIDTH else text[: _MAX_CELL_WIDTH - 3] + "..."
