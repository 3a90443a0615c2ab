"""Edge-case variants of the film tables. All values are synthetic test data."""

import math
import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Non-nullable columns per table. These are skipped when injecting nulls and edge-case values.
REQUIRED_COLUMNS = {
    "films": ["film_id"],
    "film_csv_lines": ["line_id", "file_name", "line_no", "line_text"],
    "film_updates": ["update_id", "film_id", "changed_at", "received_at"],
    "screenings": ["screening_id", "reported_at"],
    "film_runs": ["run_id"],
    "venues": ["venue_id"],
    "viewers": ["viewer_id"],
    "reviews": ["review_id"],
    "viewer_surveys": ["response_id"],
    "column_choices": ["choice_id", "asked_at", "column_name", "data_type"],
    "documents": ["doc_id"],
}

_EDGE_CASE_VALUES = {
    pa.int8(): [0, -128, 127],
    pa.int16(): [0, -32768, 32767],
    pa.int32(): [0, -1, -(2**31), 2**31 - 1],
    pa.int64(): [0, -7, 2**62, -(2**62)],
    pa.float32(): [0.0, math.nan, math.inf, -math.inf, 1e30],
    pa.float64(): [0.0, math.nan, math.inf, -math.inf, 1e15, -1e-300],
    pa.decimal128(6, 2): [Decimal("0.00"), Decimal("-9999.99"), Decimal("9999.99")],
    pa.date32(): [
        date(1, 1, 1),
        date(1582, 10, 10),
        date(2018, 11, 4),
        date(9999, 12, 31),
    ],
    pa.timestamp("us"): [
        datetime(2018, 11, 4, 0, 30),
        datetime(1899, 12, 31, 23, 59, 59, 999999),
    ],
    pa.list_(pa.string()): [[], [None], ["é1", None, "é1"]],
    pa.string(): [
        *[
            "",
            " ",
            "nan",
            "NULL",
            "it's",
            "back\\slash",
            "${spark.app.name}",
            "%s",
            "end\n",
        ],
        *["\U0001f600", "￮", "é", "a\x00b", "long " * 100, "٣", "9" * 19, "1,2 3"],
        *[
            "2024-02-29",
            " 2023-02-28T23:59:59.9999999 ",
            "2023-02-29",
            "0000-01-01",
            "2023-01-01\n",
        ],
        *[
            "2023-01-01 24:00",
            "2023-01-01 10:00:60",
            "2023-01-01 10:00Z",
            "\t2023-01-01",
        ],
        *[
            "2021-3-4T05:06-03:30",
            "29/02/2024 23:59:59.5+14:00",
            "20230229",
            "1/2/2023",
            "2023",
        ],
    ],
}

_EDGE_CASE_FIELDS = [
    *[
        "",
        '""',
        " 7",
        "7 ",
        "+7",
        "-0",
        "007",
        '"7"',
        "7.0",
        "7.",
        ".5",
        "1e3",
        "1e",
        "7d",
        "0x7",
    ],
    *[
        "2147483648",
        "-2147483648",
        "9223372036854775808",
        "٣",
        "NaN",
        "nan",
        "Infinity",
    ],
    *["2024-02-29", "2023-02-29", "2024-2-9", "2024-02-29 10:00", "0000-01-01", "null"],
    *['"a,b"', '"a""b"', '""""', '"ends in \\"', "#7", " ", "\t"],
]


def write_hostile_tables(source: Path, target: Path) -> None:
    """Copy the tables with edge-case values and one hot key in ~1/3 of screenings and updates."""
    rng = random.Random(1)
    for name, required in REQUIRED_COLUMNS.items():
        table = pq.read_table(source / f"{name}.parquet")
        rows = table.to_pylist()
        for row in rows:
            for field in table.schema:
                if field.name not in required and rng.random() < 0.04:
                    row[field.name] = rng.choice(
                        [None, *_EDGE_CASE_VALUES.get(field.type, [])]
                    )
            if name in ("screenings", "film_updates") and rng.random() < 1 / 3:
                row["film_id"] = 7
        if name == "screenings":
            rows_by_id = {row["screening_id"]: row for row in rows}
            rows = [rows_by_id[row["screening_id"]] for row in rows] + rows[-1:] * 100
        if name == "film_csv_lines":
            rows += _edge_case_export(rows)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target / f"{name}.parquet"
        )


def write_empty_tables(source: Path, target: Path) -> None:
    """Write empty tables with the source schemas."""
    for name in REQUIRED_COLUMNS:
        pq.write_table(
            pq.read_table(source / f"{name}.parquet")[:0], target / f"{name}.parquet"
        )


def write_null_tables(source: Path, target: Path) -> None:
    """Copy the tables with all nullable columns set to null and all CSV data fields empty."""
    for name, required in REQUIRED_COLUMNS.items():
        table = pq.read_table(source / f"{name}.parquet")
        rows = table.select(required).to_pylist()
        if name == "film_csv_lines":
            rows = [
                row | {"line_text": "," * 17} if row["line_no"] > 1 else row
                for row in rows
            ]
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target / f"{name}.parquet"
        )


def _edge_case_export(archive_rows: list[dict]) -> list[dict]:
    """Build CSV archive rows with edge cases for each type, a repeated header and ragged lines."""
    header = next(row["line_text"] for row in archive_rows if row["line_no"] == 1)
    valid_row = "1,Title,2,3,4,5,6,7,8,9,1,2,3,2020-01-31,4,5.5,2020,Other".split(",")
    lines = [header, header, "", "   ", "\t", " \x01\t", "\ufeff7,a", "7", "," * 30]
    for field in _EDGE_CASE_FIELDS:
        lines.extend(
            ",".join([*valid_row[:i], field, *valid_row[i + 1 :]])
            for i in (0, 1, 3, 13, 15, 17)
        )
    return [
        {
            "line_id": -line_no,
            "file_name": "odd 100%=[é].csv",
            "line_no": line_no,
            "line_text": line,
        }
        for line_no, line in enumerate(lines, start=1)
    ]
