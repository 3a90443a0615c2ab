"""Incrementally maintain the missing-value profile of a table that receives streaming upserts.

An update can fill missing values as well as introduce them, so counts must also be decremented.
For each key, the job stores only its version and one missing-value flag per column. Each batch
looks up the affected keys, scanning only their buckets, and adjusts the counts by the difference
between the old and new flags.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tableprep.functions.columns import aggregate, get_fields_by_name
from tableprep.functions.missing import (
    DEFAULT_THRESHOLD,
    is_missing,
    validate_threshold,
)
from tableprep.functions.sql import array, quoted
from tableprep.operators.aggregate import aggregate_columns
from tableprep.operators.recommend import recommend_imputation
from tableprep.operators.select import conform_to_schema
from tableprep.sources.keyed import KeyedTable
from tableprep.sources.locations import Location, PathLike
from tableprep.sources.versions import Version, read_result
from tableprep.streaming.sinks import for_each_batch

_CATALOGUE = "catalogue"
_PROFILE = "profile"

# Smaller buckets reduce the data scanned per key lookup.
_ROWS_PER_BUCKET = 100_000


def start_catalogue_profile(
    base_df: DataFrame,
    updates_df: DataFrame,
    key: str,
    order_by: Sequence[str],
    output_path: PathLike,
    threshold: float = DEFAULT_THRESHOLD,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish a profile of ``base_df`` with imputation recommendations, refreshed after each batch.

    A key's current row is its latest update by ``order_by``, or its base row if it has no updates.
    Flags and profile are committed together, so replaying a batch is idempotent.
    """
    validate_threshold(threshold)
    spark = base_df.sparkSession
    columns = [name for name in base_df.columns if name != key]
    table_dir = Location(spark, output_path) / _CATALOGUE
    table = KeyedTable(
        spark, table_dir, key, order_by, rows_per_bucket=_ROWS_PER_BUCKET
    )

    def publish_profile(version: Version, counts_df: DataFrame) -> None:
        agg_exprs = {
            "n_rows": "sum(n_rows)",
            "n_missing": "sum(n_missing)",
            "missing_ratio": "try_divide(sum(n_missing), sum(n_rows))",
        }
        profile_df = aggregate(counts_df, agg_exprs, ["column_name"])
        version.write(recommend_imputation(profile_df, threshold), _PROFILE)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous = table.versions.current()
        with table.merging(batch_df, batch=batch_id) as version:
            delta_df = version.read()
            before = table.look_up(delta_df)
            after = table.newest(before.unionByName(delta_df))
            diff = _count_missing(
                _with_weight(after, 1).union(_with_weight(before, -1)), columns
            )
            publish_profile(
                version, diff.union(previous.read(_PROFILE).select(*diff.columns))
            )

    get_fields_by_name(updates_df.schema, [key, *order_by])
    flags_df = _missing_flags(updates_df, [key, *order_by], columns)
    if table.versions.latest() is None:
        with table.starting(
            conform_to_schema(_missing_flags(base_df, [key], columns), flags_df.schema)
        ) as version:
            publish_profile(
                version, _count_missing(_with_weight(version.read(), 1), columns)
            )
    return for_each_batch(flags_df, output_path, interval, upsert_batch)


def read_catalogue_profile(spark: SparkSession, output_path: PathLike) -> DataFrame:
    """Read the profile and imputation recommendations as of the last committed batch."""
    return read_result(spark, Location(spark, output_path) / _CATALOGUE, _PROFILE)


def _missing_flags(
    df: DataFrame, id_columns: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    flags_expr = array(
        map(is_missing, get_fields_by_name(df.schema, columns)), "boolean"
    )
    return df.selectExpr(*map(quoted, id_columns), f"{flags_expr} AS _gaps")


def _with_weight(flags_df: DataFrame, weight: int) -> DataFrame:
    return flags_df.selectExpr("_gaps", f"{weight} AS weight")


def _count_missing(flags_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Aggregate weighted flags into ``n_rows`` and ``n_missing`` per column."""
    agg_exprs = {
        name: ["nvl(sum(weight), 0)", f"nvl(sum(if(_gaps[{i}], weight, 0)), 0)"]
        for i, name in enumerate(columns)
    }
    counts_df = aggregate_columns(flags_df, agg_exprs, "total bigint, n_missing bigint")
    return counts_df.selectExpr("column_name", "total AS n_rows", "n_missing")
