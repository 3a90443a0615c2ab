"""Incrementally update a stored numeric profile without rescanning processed monthly partitions.

The store holds each month's count, mean, standard deviation, min and max. These merge exactly, so
months may arrive out of order, and cumulative statistics are derived from the store alone.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tableprep.functions.columns import NUMERIC, get_fields_by_name, select_columns
from tableprep.functions.missing import non_finite_to_null
from tableprep.functions.statistics import SQUARE_SCALE_FACTOR, SUM_SCALE_FACTOR
from tableprep.operators.profile import profile_numeric_with_missing
from tableprep.report import Report
from tableprep.sources.locations import PathLike
from tableprep.sources.monthly import (
    MONTH,
    read_month_partitions,
    list_month_partitions,
)
from tableprep.sources.versions import VersionedFolder

_MONTHLY_SCHEMA = (
    f"{MONTH} date, column_name string, n_rows bigint, n bigint,"
    " mean double, stddev double, min double, max double"
)


def update_numeric_profile(
    spark: SparkSession,
    source_path: PathLike,
    store_path: PathLike,
    columns: Sequence[str],
) -> DataFrame:
    """Profile unprocessed monthly partitions in ``source_path`` and return the running profile.

    The statistics and the list of processed months are published atomically, so no month is
    counted twice, even if a run is interrupted.
    """
    store = VersionedFolder(spark, store_path)
    latest_version = store.latest()
    if latest_version and latest_version.notes["columns"] != list(columns):
        raise ValueError(
            f"the store profiles other columns: {latest_version.notes['columns']}"
        )
    monthly_df = (
        latest_version.read()
        if latest_version
        else Report(_MONTHLY_SCHEMA).to_frame(spark)
    )
    processed_months = latest_version.notes["months"] if latest_version else []

    if new_months := [
        month
        for month in list_month_partitions(spark, source_path)
        if month not in processed_months
    ]:
        batch_df = read_month_partitions(spark, source_path, months=new_months)
        get_fields_by_name(batch_df.schema, columns, NUMERIC)
        profile = profile_numeric_with_missing(
            select_columns(batch_df, [MONTH, *columns]), by=MONTH
        )
        updated_df = monthly_df.union(profile.select(*monthly_df.columns))
        monthly_df = store.publish(
            updated_df, months=processed_months + new_months, columns=list(columns)
        )
    return running_profile(monthly_df)


def running_profile(monthly_df: DataFrame) -> DataFrame:
    """Compute each column's cumulative profile up to and including each ``batch_month``.

    Uses the parallel variance algorithm of Chan, Golub and LeVeque: each month adds its squared
    deviations plus a term for the difference between its mean and the previous cumulative mean.
    This avoids the precision loss of a raw sum of squares. If the squares overflow, the result is
    computed from scaled-down values instead.
    """
    month_window = Window.partitionBy("column_name").orderBy(MONTH)
    cumulative_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals_df = monthly_df.select(
        "*",
        F.sum("n_rows").over(cumulative_window).alias("all_rows"),
        F.sum("n").over(cumulative_window).alias("all_n"),
        F.sum(F.col("mean") / SUM_SCALE_FACTOR * F.col("n"))
        .over(cumulative_window)
        .alias("all_sum"),
        F.min("min").over(cumulative_window).alias("all_min"),
        F.max("max").over(cumulative_window).alias("all_max"),
    )
    mean = F.when(
        F.expr("all_min < all_max"), F.expr("all_sum / all_n") * SUM_SCALE_FACTOR
    )
    totals_df = totals_df.withColumn("all_mean", mean.otherwise(F.col("all_min")))
    mean_shift_df = totals_df.withColumn(
        "shift", F.col("mean") - F.lag("all_mean").over(month_window)
    )

    def cumulative_stddev(scale_factor: float) -> Column:
        ss_within = F.pow(F.col("stddev") / scale_factor, 2) * (F.col("n") - 1)
        ss_between = F.pow(F.col("shift") / scale_factor, 2) * F.expr(
            "n * try_divide(all_n - n, all_n)"
        )
        ss_total = F.sum(F.zeroifnull(ss_within) + F.zeroifnull(ss_between)).over(
            cumulative_window
        )
        return F.sqrt(F.try_divide(ss_total, F.col("all_n") - 1)) * scale_factor

    stddev_columns = {
        "plain": cumulative_stddev(1.0),
        "huge": cumulative_stddev(SQUARE_SCALE_FACTOR),
    }
    stddev = f"coalesce({non_finite_to_null('plain')}, huge)"
    return mean_shift_df.withColumns(stddev_columns).selectExpr(
        f"{MONTH} AS batch_month",
        "column_name",
        "all_rows AS n_rows",
        "all_n AS n",
        "all_mean AS mean",
        f"CASE WHEN all_min < all_max THEN {stddev} WHEN all_n > 1 THEN 0D END AS stddev",
        "all_min AS min",
        "all_max AS max",
    )
