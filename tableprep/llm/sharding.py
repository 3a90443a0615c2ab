"""Stratified sharding that preserves the corpus's source distribution in every shard.

The rows of each source are shuffled by a seeded hash and ranked. The r-th of n rows is assigned
the fraction (r + phase) / n, which spreads every source evenly over the interval from 0 to 1. All
rows are then sorted by that fraction and split into contiguous shards of equal size.

Neither ranking moves a whole source into one partition. Rows are numbered within small ranges of
the sort order, then offset by the cumulative row count of the preceding ranges.
"""

from pyspark.sql import Column, DataFrame, Window, functions as F

from tableprep.llm.expressions import column, deterministic_uniform
from tableprep.sources.locations import Location, PathLike, materialize

_ROWS_PER_RANGE = 50_000
_MIN_RANGES = 1024
_RANGES_PER_TASK = 256


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    *,
    source: str = "source",
    key: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Add ``shard`` and ``slot`` (the row's consecutive index within its shard), both zero-based.

    Shard sizes differ by at most one row, and any contiguous range of slots matches the overall
    source distribution up to rounding. The result depends on the rows and the seed, not on the
    input partitioning.

    Null sources and keys are treated as ordinary values. Ties on the key are broken by row content,
    and duplicate rows each get their own slot. With fewer rows than shards, some shards are empty.
    Existing ``shard`` and ``slot`` columns are overwritten. All columns pass through two shuffles,
    so select the ones you need first.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    n_rows = max(docs.count(), 1)
    n_ranges = max(_MIN_RANGES, n_rows // _ROWS_PER_RANGE)

    sort_key = deterministic_uniform(F.lit(seed), column(key))
    rows = docs.select(
        F.struct("*").alias("row"),
        F.to_json(F.array(column(source))).alias("stratum"),
        sort_key.alias("draw"),
        F.floor(sort_key * n_ranges).alias("draw_range"),
    )
    shuffle_ranges = _compute_shuffle_ranges(rows)
    # Spark cannot hash maps or variants.
    hashable_columns = [
        name
        for name, dtype in docs.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    content_hash = F.xxhash64(*(F.col("row")[name] for name in hashable_columns))
    rank = F.col("first_rank") + _zero_based_row_number(
        ["stratum", "draw_range"], ["draw", content_hash]
    )
    # Each join shares its shuffle with the window after it, so a broadcast would save nothing.
    joined = rows.join(shuffle_ranges.hint("merge"), ["stratum", "draw_range"])
    ranked = _with_fraction(joined.withColumn("rank", rank), seed, n_ranges)

    fraction_offsets = _compute_fraction_offsets(shuffle_ranges, seed, n_ranges)
    with_offsets = ranked.join(fraction_offsets.hint("merge"), "fraction_range")
    position = F.col("first_position") + _zero_based_row_number(
        ["fraction_range"], ["fraction", "stratum", "rank"]
    )
    shard_start = F.expr(f"(shard * {n_rows}L + {n_shards - 1}) div {n_shards}")
    sharded = (
        with_offsets.select("row", position.alias("position"))
        .withColumn("shard", F.expr(f"int(position * {n_shards} div {n_rows})"))
        .withColumn("slot", F.col("position") - shard_start)
    )
    input_columns = (
        F.col("row")[name].alias(name) for name in docs.drop("shard", "slot").columns
    )
    return sharded.select(*input_columns, "shard", "slot")


def write_shards(sharded: DataFrame, output: PathLike) -> None:
    """Write the result of :func:`assign_shards` to a new directory as Parquet partitioned by shard.

    Large shards are written by multiple tasks. Reading a shard's files in filename order returns
    its rows in slot order.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(
        Location(sharded.sparkSession, output).path
    )


def _compute_shuffle_ranges(rows: DataFrame) -> DataFrame:
    """Compute the row count, first rank and source size for each range of a shuffled source."""
    counts = rows.groupBy("stratum", "draw_range").agg(F.count("*").alias("n"))
    stratum_window = Window.partitionBy("stratum")
    return materialize(
        counts.withColumns(
            {
                "first_rank": F.sum("n").over(stratum_window.orderBy("draw_range"))
                - F.col("n"),
                "stratum_rows": F.sum("n").over(stratum_window),
            }
        )
    )


def _compute_fraction_offsets(
    shuffle_ranges: DataFrame, seed: int, n_ranges: int
) -> DataFrame:
    """Compute the global start position of each fraction range, using only the row counts."""
    all_ranks = F.explode(F.expr("sequence(first_rank, first_rank + n - 1)"))
    # Repartition first, because the small table of counts explodes to one row per document.
    repartitioned = shuffle_ranges.repartition(
        n_ranges // _RANGES_PER_TASK, "stratum", "draw_range"
    )
    fractions = _with_fraction(
        repartitioned.withColumn("rank", all_ranks), seed, n_ranges
    )
    counts = fractions.groupBy("fraction_range").agg(F.count("*").alias("n"))
    offset = F.sum("n").over(Window.orderBy("fraction_range")) - F.col("n")
    return counts.select("fraction_range", offset.alias("first_position"))


def _with_fraction(ranked: DataFrame, seed: int, n_ranges: int) -> DataFrame:
    """Add ``fraction``, the row's relative rank within its source, and ``fraction_range``.

    A pseudorandom phase per source prevents small sources from all clustering at 0.5.
    """
    fraction = (
        F.col("rank") + deterministic_uniform(F.lit(seed), F.col("stratum"))
    ) / F.col("stratum_rows")
    new_columns = {"fraction": fraction, "fraction_range": F.floor(fraction * n_ranges)}
    return ranked.withColumns(new_columns)


def _zero_based_row_number(
    partition_by: list[str], order_by: list[str | Column]
) -> Column:
    return F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by)) - 1
