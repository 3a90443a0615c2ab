"""Tests for CSV reading, schema inference and validation. The malformed lines are synthetic."""

import csv
import gzip
import io
import random
from datetime import date, datetime

import pytest
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType

from tableprep.operators.csv_records import (
    loaded_rows,
    quarantined_lines,
    validate_lines,
)
from tableprep.plans.steps import Dates, Text
from tableprep.plans.stored import prepare_csv
from tableprep.sources.csv import CsvTable, load_validated, read_csv, read_lines
from tableprep.sources.csv_archive import extract_files
from tableprep.sources.csv_files import CsvFiles
from tableprep.sources.versions import Version, read_result
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.faults import stopped_at

SCHEMA = StructType(
    [
        StructField("n", IntegerType()),
        StructField("t", StringType()),
        StructField("d", DateType()),
    ]
)


def write(directory, file_name, *lines):
    (directory / file_name).write_text(
        "".join(f"{line}\n" for line in lines), encoding="utf-8"
    )
    return directory


def test_reads_names_from_header_and_widens_type_on_single_mismatch(spark, tmp_path):
    header = "Id,gross,Score,day,Likes,empty,a.b"
    write(tmp_path, "0 empty.csv")
    (tmp_path / "1 unrelated").mkdir()
    write(tmp_path / "1 unrelated", "a.csv", "other,columns")
    write(tmp_path, "a[1].csv", header, "1,5,7,2020-01-31,10,,-2147483648")
    write(tmp_path, "b.csv", header.lower(), '+2,2147483648,NaN,,"""475""","",7')
    write(tmp_path, "c.csv", header)
    df = read_csv(spark, tmp_path)
    assert df.columns == header.split(",")
    assert [
        dtype for _, dtype in df.dtypes
    ] == "int bigint double date string string int".split()
    assert {row[4] for row in df.collect()} == {"10", '"475"'}


def test_infers_timestamps_and_booleans(spark, tmp_path):
    write(
        tmp_path,
        "a.csv",
        "at,ok,mixed",
        "2018-11-04 00:30,TRUE,true",
        "2018-11-05,false,1",
    )
    assert collect_sorted_rows(read_csv(spark, tmp_path)) == [
        (datetime(2018, 11, 4, 0, 30), True, "true"),
        (datetime(2018, 11, 5), False, "1"),
    ]


def test_year_only_and_time_only_timestamps_parse_as_null(spark, tmp_path):
    write(tmp_path, "a.csv", "at", "1970-01-01T01:00:07+01:00", "2020", "10:30")
    df = read_csv(spark, tmp_path, StructType.fromDDL("at timestamp"))
    assert collect_sorted_rows(df.selectExpr("unix_seconds(at)")) == [
        (7,),
        (None,),
        (None,),
    ]


def test_handles_ragged_rows_blank_lines_and_type_mismatches(spark, tmp_path):
    blank_lines = ["", "   ", "\t"]
    lines = [
        "1",
        *blank_lines,
        "2,b,2020-01-01,surplus",
        " 3, c ,2023-02-29",
        '"4","",',
        "n,t,d",
    ]
    write(tmp_path, "a.csv", "n,t,d", *lines)
    assert collect_sorted_rows(read_csv(spark, tmp_path / "a.csv", SCHEMA)) == [
        (1, None, None),
        (2, "b", date(2020, 1, 1)),
        (4, None, None),
        (None, " c ", None),
        (None, "t", None),
    ]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_arbitrary_text_round_trips(spark, tmp_path, quoting):
    rng = random.Random(7)
    alphabet = ',""\\ \t\0#\'aé \U0001f600'
    rows = [
        (
            str(i),
            *("".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(2)),
        )
        for i in range(2_000)
    ]
    rows.append(("long", '"' * 50_000, "x," * 50_000))
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows([("a", "b", "c"), *rows])
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(buffer.getvalue().encode()))
    schema = StructType.fromDDL("a string, b string, c string")
    assert_same_rows(read_csv(spark, tmp_path, schema).collect(), rows)
    validated_df = validate_lines(read_lines(spark, tmp_path), schema)
    assert_same_rows(
        loaded_rows(validated_df, schema).drop("file_name").collect(), rows
    )


def test_every_line_is_loaded_or_quarantined_with_reason(spark, tmp_path):
    invalid_lines = {
        "1,a": ("bad_shape", None),
        "\t": ("bad_shape", None),
        " \x01": ("bad_shape", None),
        "n,t,d": ("bad_type", "n"),
        "1,a,,": ("bad_shape", None),
        '1,"open,': ("bad_shape", None),
        '1,in"side,': ("bad_shape", None),
        '1,"closed"x,': ("bad_shape", None),
        "2147483648,a,2023-02-29": ("bad_type", "n"),
        "1,a,2023-02-29": ("bad_type", "d"),
    }
    source = (
        write(tmp_path, "a.csv", "n,t,d", '1,"a,b",', ",,", *invalid_lines) / "a.csv"
    )
    output = tmp_path / "out"
    with stopped_at(Version, "write", after=True):
        load_validated(spark, source, SCHEMA, output)
    for _ in range(2):
        load_validated(spark, source, SCHEMA, output)
        result_df = read_result(spark, output)
        assert collect_sorted_rows(loaded_rows(result_df, SCHEMA)) == [
            ("a.csv", 1, "a,b", None),
            ("a.csv", None, None, None),
        ]
        expected = [("a.csv", line, *reason) for line, reason in invalid_lines.items()]
        assert_same_rows(quarantined_lines(result_df).collect(), expected)


def test_partial_schema_overrides_inference_for_declared_fields(spark, tmp_path):
    write(tmp_path, "a.csv", "ID,Price", "1,2.5")
    partial_schema = StructType.fromDDL("id string")
    df, report = CsvTable(CsvFiles(spark, tmp_path), partial_schema).infer_and_read()
    assert df.schema.simpleString() == "struct<id:string,Price:double>"
    assert (report.rows[0]["inferred_type"], report.rows[0]["loaded_as"]) == (
        "int",
        "id string",
    )


def test_extracts_large_archived_file_into_parts_with_headers(spark, frame, tmp_path):
    lines = [("007", line_no, f"{line_no},x,") for line_no in range(2, 100)]
    lines += [
        ("007", 1, "n,t,d"),
        ("no header.csv", 2, "5,,"),
        ("", 1, " "),
        ("", 2, "6,,"),
    ]
    random.Random(1).shuffle(lines)
    archive_df = frame("file_name string, line_no int, line_text string", *lines)
    extract_files(archive_df, tmp_path / "files", lines_per_part=10)

    parts = list((tmp_path / "files" / "file_name=007").glob("part-*"))
    assert len(parts) > 1 and all(
        part.read_text().startswith("n,t,d\n") for part in parts
    )
    df = read_csv(spark, tmp_path / "files", SCHEMA, with_file_name=True)
    expected = [
        ("", 6),
        *(("007", line_no) for line_no in range(2, 100)),
        ("no header.csv", 5),
    ]
    assert collect_sorted_rows(df, "file_name", "n") == expected


def test_only_first_line_is_header_regardless_of_input_splits(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", 200)
    setting("spark.sql.files.openCostInBytes", 1)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    for name, n in {"a": 100, "b": 1, "c": 2, "d": 4}.items():
        write(tmp_path, name, *["n,t,d", "\t"] * n)
    counts_df = read_lines(spark, tmp_path).groupBy("file_name").count()
    assert collect_sorted_rows(counts_df) == [("a", 199), ("b", 1), ("c", 3), ("d", 7)]


def test_full_schema_loads_and_infers_in_single_pass(spark, tmp_path):
    write(tmp_path, "a.csv", "n,t,d", "1.5,7,", "\t")
    with CsvTable(
        CsvFiles(spark, tmp_path, keep_control_lines=True), SCHEMA
    ).staged() as loaded:
        df, report = loaded
        assert collect_sorted_rows(df) == [(None, "7", None), (None, None, None)]
    assert [row["inferred_type"] for row in report.rows] == ["string", "int", "string"]


def test_discovers_partition_columns_unless_shadowed_by_csv_field(spark, tmp_path):
    for year, region in ((2023, "north"), (2024, "south")):
        partition_dir = tmp_path / "run=1" / f"year={year}" / f"region={region}"
        partition_dir.mkdir(parents=True)
        write(partition_dir, "a.csv", "n,Region", f"{year % 10},{region[0]}")
    df = read_csv(spark, tmp_path / "run=1")
    assert df.dtypes == [("n", "int"), ("Region", "string"), ("year", "int")]
    assert collect_sorted_rows(df) == [(3, "n", 2023), (4, "s", 2024)]


def test_prepare_csv_infers_and_preserves_zoned_timestamps(spark, tmp_path, setting):
    setting("spark.sql.session.timeZone", "UTC")
    write(tmp_path, "a.csv", "at", "2024-01-05T10:00:00Z", "2024-01-01T01:30:00+02:00")
    steps = [Dates("year"), Dates("hour"), Text()]
    df = prepare_csv(spark, tmp_path / "a.csv", tmp_path / "out", steps).table
    assert df.dtypes[0] == ("at", "timestamp")
    assert collect_sorted_rows(df.selectExpr("string(at)", *df.columns[1:])) == [
        ("2023-12-31 23:30:00", 2023, 23),
        ("2024-01-05 10:00:00", 2024, 10),
    ]


def test_differing_headers_can_be_matched_by_name_or_rejected(spark, tmp_path):
    write(tmp_path, "a.csv", "budget,gross", "1,2")
    write(tmp_path, "b.csv", "budget,gross", "3,4")
    write(tmp_path, "c.csv", '"BUDGET",Gross', "5,6")
    assert read_csv(spark, tmp_path, headers="alike").count() == 3

    write(tmp_path, "d.csv", "note,gross,budget", "x,8,7")
    write(tmp_path, "e.csv", "gross", "9,surplus")
    assert collect_sorted_rows(
        read_csv(spark, tmp_path, headers="name"), "budget", "gross", "note"
    ) == [
        (1, 2, None),
        (3, 4, None),
        (5, 6, None),
        (7, 8, "x"),
        (None, 9, None),
    ]
    with pytest.raises(ValueError, match="different headers"):
        read_csv(spark, tmp_path, headers="alike")
