"""A Parquet table partitioned by month, with resumable writes."""

from collections.abc import Callable, Sequence
from itertools import batched, groupby

from pyspark.sql import DataFrame, SparkSession, types as T

from tableprep.functions.columns import DATE, add_columns, get_fields_by_name
from tableprep.functions.sql import Sql, literal, quoted
from tableprep.sources.locations import Location, PathLike, scratch_folder

MONTH = "month"
MONTHS_PER_PASS = 6

# Spark's directory name for rows whose partition value is null.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def list_month_partitions(spark: SparkSession, path: PathLike) -> list[str]:
    """List the existing month partitions, each as its first day in ``yyyy-MM-dd`` format."""
    return [
        name.partition("=")[2] for name in Location(spark, path).names(f"{MONTH}=*")
    ]


def with_month(df: DataFrame, time_column: str) -> DataFrame:
    """Add a ``month`` column by truncating a date or timestamp to the first day of its month."""
    get_fields_by_name(df.schema, time_column, DATE)
    return add_columns(df, {MONTH: f"trunc(date({quoted(time_column)}), 'month')"})


def month_range_filter(df: DataFrame, time_column: str, months: Sequence[str]) -> Sql:
    """Build a predicate for the given months, using time ranges to allow data skipping."""
    (field,) = get_fields_by_name(df.schema, time_column, DATE)
    column = quoted(field.name)

    def month_start(month: str, offset: int) -> Sql:
        return f"CAST(add_months({literal(month)}, {offset}) AS {field.dataType.simpleString()})"

    predicates = [f"isnull({column})"] if _NULL_PARTITION in months else []
    sorted_months = sorted(set(months) - {_NULL_PARTITION}, key=_month_index)
    for _, group in groupby(
        enumerate(sorted_months), lambda item: _month_index(item[1]) - item[0]
    ):
        consecutive_months = [month for _, month in group]
        start = month_start(consecutive_months[0], 0)
        end = month_start(consecutive_months[-1], 1)
        predicates.append(
            f"(isnotnull({column}) AND {column} >= {start} AND {column} < {end})"
        )
    return f"({' OR '.join(predicates) or 'false'})"


def write_month_partitions(
    df: DataFrame,
    time_column: str,
    path: PathLike,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    months_per_pass: int = MONTHS_PER_PASS,
) -> None:
    """Write a ``month=yyyy-MM-01`` partition for each month of ``time_column`` not yet stored.

    Each pass filters a few months by time range, applies ``transform`` and commits the result, so
    an interruption loses only the current pass. Each partition is staged and then renamed into
    place, making the commit atomic on file systems with atomic renames. Every task writes its own
    files, so there is no shuffle and skewed months do not slow the write.

    Existing partitions are immutable and are not reprocessed. Use :func:`audit_month_partitions`
    to check that they are complete.
    """
    target = Location(df.sparkSession, path)
    is_stored = month_range_filter(
        df, time_column, list_month_partitions(df.sparkSession, target)
    )
    pending_df = with_month(df.filter(f"NOT {is_stored}"), time_column)
    pending_months = (
        pending_df.select(MONTH).distinct().selectExpr(f"string({MONTH})").collect()
    )
    for months in batched(
        sorted(m or _NULL_PARTITION for (m,) in pending_months), months_per_pass
    ):
        batch_df = with_month(
            df.filter(month_range_filter(df, time_column, months)), time_column
        )
        with scratch_folder(target) as staging_dir:
            transform(batch_df).write.partitionBy(MONTH).parquet(staging_dir.path)
            for name in staging_dir.names(f"{MONTH}=*"):
                (staging_dir / name).move_to(target / name)


def audit_month_partitions(
    df: DataFrame,
    time_column: str,
    path: PathLike,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Raise ``ValueError`` if writing a stored month now would give another number of rows."""
    spark = df.sparkSession
    if not (months := list_month_partitions(spark, path)):
        return
    expected_df = transform(
        with_month(df.filter(month_range_filter(df, time_column, months)), time_column)
    )
    expected, actual = (
        dict(table_df.groupBy(MONTH).count().collect())
        for table_df in (
            expected_df,
            read_month_partitions(spark, path, expected_df.schema),
        )
    )
    if changed := [
        str(month) for month, count in expected.items() if count != actual[month]
    ]:
        raise ValueError(
            f"these months were stored with another number of rows: {sorted(changed)}"
        )


def read_month_partitions(
    spark: SparkSession,
    path: PathLike,
    schema: T.StructType | None = None,
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Read the given month partitions (all by default), including the ``month`` column."""
    root = Location(spark, path)
    reader = spark.read.option("basePath", root.path)
    if schema is not None:
        if not root.exists():
            return spark.createDataFrame([], schema)
        reader = reader.schema(schema)
    paths = (
        [root] if months is None else [root / f"{MONTH}={month}" for month in months]
    )
    return reader.parquet(*(location.path for location in paths))


def _month_index(month: str) -> int:
    year, month_number, _ = month.rsplit("-", 2)
    return 12 * int(year) + int(month_number)
