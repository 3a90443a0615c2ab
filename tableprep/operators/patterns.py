"""Profile missing-value patterns and choose columns to drop to reach a target row completeness."""

from itertools import batched

from pyspark.sql import DataFrame, functions as F

from tableprep.functions.columns import aggregate, project
from tableprep.functions.missing import is_missing, validate_threshold
from tableprep.functions.sql import Sql, texts
from tableprep.report import Report
from tableprep.sources.locations import staged

_BITS_PER_WORD = 63
_DROPS_SCHEMA = "round_no int, dropped_column string, n_complete bigint, n_rows bigint"


def count_patterns(df: DataFrame) -> DataFrame:
    """Return each distinct set of ``missing`` columns with its row count, ``n_rows``.

    Rows are grouped by a bitmask, which is decoded to column names only after aggregation.
    """
    mask_exprs = {
        f"word_{word_index}": " | ".join(
            f"if({is_missing(f)}, {1 << i}L, 0L)" for i, f in enumerate(batch)
        )
        for word_index, batch in enumerate(batched(df.schema, _BITS_PER_WORD))
    }
    counts = aggregate(project(df, mask_exprs), {"n_rows": "count(*)"}, mask_exprs)
    mask_word = f"array({', '.join(mask_exprs)})[int(i div {_BITS_PER_WORD})]"
    is_bit_set = f"(name, i) -> getbit({mask_word}, i % {_BITS_PER_WORD}) = 1"
    return counts.selectExpr(
        f"filter({texts(df.columns)}, {is_bit_set}) AS missing", "n_rows"
    )


def missing_patterns(df: DataFrame) -> DataFrame:
    """Return each pattern as comma-separated ``missing_columns``, with its row count and share."""
    patterns = count_patterns(df)
    total = patterns.agg(F.sum("n_rows")).scalar()
    return patterns.select(
        F.array_join("missing", ",").alias("missing_columns"),
        F.size("missing").alias("n_columns"),
        "n_rows",
        (F.col("n_rows") / total).alias("row_share"),
    )


def choose_columns_to_drop(df: DataFrame, complete_share: float = 0.8) -> DataFrame:
    """Greedily choose columns to drop until at least ``complete_share`` of the rows are complete.

    Each round picks the column whose removal completes the most rows, breaking ties by highest
    missing count and then by name. Round 0 reports the initial state. The table is scanned once,
    and each round is one aggregation over the pattern counts.
    """
    validate_threshold(complete_share)
    with staged(count_patterns(df)) as patterns:
        n_missing = _count_rows_by_name(
            patterns, "explode(array_prepend(missing, string(NULL)))"
        )
        n_rows = n_missing.pop(None, 0)
        dropped, steps = [], []
        while True:
            n_sole_missing = _count_by_sole_missing_column(patterns, dropped)
            n_complete = n_sole_missing.get(None, 0)
            steps.append(
                {
                    "round_no": len(dropped),
                    "dropped_column": dropped[-1] if dropped else None,
                    "n_complete": n_complete,
                    "n_rows": n_rows,
                }
            )
            if n_rows == 0 or n_complete / n_rows >= complete_share:
                return Report(_DROPS_SCHEMA, steps).to_frame(df.sparkSession)
            remaining = n_missing.keys() - dropped
            dropped.append(
                min(
                    remaining,
                    key=lambda c: (-n_sole_missing.get(c, 0), -n_missing[c], c),
                )
            )


def _count_by_sole_missing_column(
    patterns: DataFrame, dropped: list[str]
) -> dict[str | None, int]:
    """Count rows missing exactly one remaining column, by column. Complete rows have key None."""
    remaining_missing = f"array_except(missing, {texts(dropped)})"
    return _count_rows_by_name(
        patterns.filter(f"size({remaining_missing}) <= 1"),
        f"get({remaining_missing}, 0)",
    )


def _count_rows_by_name(patterns: DataFrame, name_expr: Sql) -> dict[str | None, int]:
    name_counts = patterns.selectExpr(f"{name_expr} AS name", "n_rows")
    return dict(name_counts.groupBy("name").sum("n_rows").collect())
