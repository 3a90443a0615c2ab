"""Incremental upserts of new and updated rows into a prepared table."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, types as T

from tableprep.functions.columns import DATE, NUMERIC, get_fields_by_name
from tableprep.functions.missing import is_missing
from tableprep.functions.sql import Sql, array, literal, quoted
from tableprep.functions.statistics import count_where
from tableprep.functions.values import from_exact_text, to_exact_text
from tableprep.operators.select import conform_to_schema
from tableprep.plans.preparation import fit_or_load
from tableprep.plans.steps import Step
from tableprep.sources.keyed import KeyedTable
from tableprep.sources.locations import Location, PathLike

# Compact only after this fraction has changed, so the cost stays proportional to the updates.
_REWRITE_THRESHOLD_RATIO = 0.1


class _MergeCheckpoint(NamedTuple):
    """The high watermark of the merged updates, and a fingerprint of exactly those updates."""

    until: str | None = None
    fingerprint: str | None = None


def upsert_prepared(
    base_df: DataFrame,
    updates_df: DataFrame,
    output: PathLike,
    steps: Sequence[Step],
    key: str,
    version_order: Sequence[str],
    received: str,
    max_batches: int = 3,
) -> DataFrame:
    """Write the prepared ``base_df``, upsert the prepared ``updates_df``, and return the table.

    The preparation is fitted on ``base_df`` only. An update replaces a whole row if it is newer by
    ``version_order``, which must uniquely identify each version of a key. Updates are merged in up
    to ``max_batches`` batches ordered by ``received``, each committed with its high watermark.
    A rerun, whether after an interruption or with more updates, resumes from that watermark. If
    late updates have arrived behind it, all are merged again, which is safe as merges are
    idempotent.
    """
    order_fields = get_fields_by_name(updates_df.schema, version_order)
    (arrival_field,) = get_fields_by_name(updates_df.schema, received, DATE, NUMERIC)
    id_columns = [key, *version_order]
    folder = Location(base_df.sparkSession, output)
    excluded = [key, *(name for name in version_order if name in base_df.columns)]
    preparation = fit_or_load(base_df, steps, folder / "state", exclude=excluded)
    preparation.check_input(updates_df.schema)

    table = KeyedTable(base_df.sparkSession, folder / "table", key, version_order)
    if table.versions.latest() is None:
        initial_df = preparation.apply(base_df)
        table.start(
            conform_to_schema(
                initial_df, T.StructType([*initial_df.schema, *order_fields])
            )
        )
    last_checkpoint = _MergeCheckpoint(**table.versions.current().notes)
    for batch_df, checkpoint in _pending_batches(
        updates_df, arrival_field, id_columns, last_checkpoint, max_batches
    ):
        table.merge(preparation.apply(batch_df), **checkpoint._asdict())
    table.compact(min_share=_REWRITE_THRESHOLD_RATIO)
    return table.read()


def _pending_batches(
    updates_df: DataFrame,
    arrival_field: T.StructField,
    id_columns: Sequence[str],
    last_checkpoint: _MergeCheckpoint,
    max_batches: int,
) -> Iterator[tuple[DataFrame, _MergeCheckpoint]]:
    """Split the unmerged updates into batches, yielding each with the checkpoint to commit."""
    time_col = quoted(arrival_field.name)
    version_hash = f"xxhash64({', '.join(map(quoted, id_columns))})"

    def arrived_by(until: str | None) -> Sql:
        if until is None:
            return "false"
        return f"(isnotnull({time_col}) AND {time_col} <= {from_exact_text(until, arrival_field.dataType)})"

    def build_fingerprint(until: str) -> Sql:
        included_hash = f"if({arrived_by(until)}, {version_hash}, NULL)"
        return f"concat(count({included_hash}), ':', bit_xor({included_hash}))"

    watermark = last_checkpoint.until
    if (
        watermark is not None
        and updates_df.selectExpr(build_fingerprint(watermark)).first()[0]
        != last_checkpoint.fingerprint
    ):
        watermark = None
    end_times = _batch_end_times(
        updates_df.filter(f"NOT {arrived_by(watermark)}"), arrival_field, max_batches
    )
    fingerprints = (
        updates_df.selectExpr(*map(build_fingerprint, end_times)).first()
        if end_times
        else ()
    )
    for checkpoint in map(_MergeCheckpoint, end_times, fingerprints):
        yield updates_df.filter(
            f"{arrived_by(checkpoint.until)} AND NOT {arrived_by(watermark)}"
        ), checkpoint
        watermark = checkpoint.until


def _batch_end_times(
    updates_df: DataFrame, arrival_field: T.StructField, max_batches: int
) -> list[str]:
    """Return the end times of roughly equal-sized batches, as lossless strings."""
    time_col = quoted(arrival_field.name)
    quantiles = array(
        (literal(i / max_batches) for i in range(1, max_batches + 1)), "double"
    )
    bounds = f"array_union(percentile_approx({time_col}, {quantiles}, {100 * max_batches}), array(max({time_col})))"
    bounds_as_text = (
        f"transform({bounds}, t -> {to_exact_text('t', arrival_field.dataType)})"
    )
    end_times, n_missing = updates_df.selectExpr(
        bounds_as_text, count_where(is_missing(arrival_field))
    ).first()
    if n_missing:
        raise ValueError(
            f"{n_missing} updates have no {arrival_field.name!r}, so they fit no delivery"
        )
    return end_times or []
