"""Property-based tests that check operators on generated tables against Python references."""

import statistics
import string
from datetime import date

from hypothesis import given, settings, strategies as st

from tableprep.operators.dates import parse_dates
from tableprep.operators.impute import impute_table
from tableprep.operators.scale import scale_minmax
from tableprep.operators.text import strip_non_alpha
from tests.support.compare import assert_same_rows, collect_column

HYPOTHESIS_SETTINGS = settings(
    max_examples=12, deadline=None, derandomize=True, database=None
)

TEXTS = st.text(st.characters(exclude_categories=["Cs"]), max_size=60)


def low_cardinality_column(value_strategy):
    """Build a strategy that draws 12 values from a small pool to get nulls, duplicates and ties."""
    pools = st.lists(st.none() | value_strategy, min_size=1, max_size=5)
    return pools.flatmap(
        lambda pool: st.lists(st.sampled_from(pool), min_size=12, max_size=12)
    )


@HYPOTHESIS_SETTINGS
@given(
    low_cardinality_column(st.integers(-(2**63), 2**63 - 1)),
    low_cardinality_column(st.floats(width=32)),
    low_cardinality_column(TEXTS),
)
def test_imputation_replaces_only_missing_values_with_smallest_mode(frame, a, b, c):
    def impute_with_mode(values):
        non_missing = [
            value for value in values if value is not None and value == value
        ]
        mode = min(statistics.multimode(non_missing), default=None)
        return [
            value if value in non_missing or not non_missing else mode
            for value in values
        ]

    df = frame("a bigint, b float, c string", *zip(a, b, c, strict=True)).repartition(3)
    expected = zip(*map(impute_with_mode, (a, b, c)), strict=True)
    assert_same_rows(impute_table(df, threshold=1).collect(), expected)


@HYPOTHESIS_SETTINGS
@given(st.lists(TEXTS, min_size=20))
def test_strip_non_alpha_keeps_only_ascii_letters_and_spaces(frame, texts):
    allowed_chars = set(string.ascii_letters + " ")
    expected = ["".join(filter(allowed_chars.__contains__, text)) for text in texts]
    assert (
        collect_column(strip_non_alpha(frame("t string", *texts), "t"), "t") == expected
    )


@HYPOTHESIS_SETTINGS
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=20))
def test_minmax_scaling_preserves_order_and_stays_in_range(frame, numbers):
    scaled = scale_minmax(frame("x double", *sorted(numbers)), "x", -1, 1)
    results = [-1, *collect_column(scaled, "normalized_x"), 1]
    assert all(a <= b for a, b in zip(results, results[1:], strict=False))


def test_parses_valid_calendar_dates_and_returns_null_otherwise(frame):
    def to_date_or_none(*parts):
        try:
            return date(*parts)
        except ValueError:
            return None

    candidates = [
        (y, m, d)
        for y in (0, 1, 1582, 1900, 2000, 2023, 9999)
        for m in range(14)
        for d in range(33)
    ]
    parsed = parse_dates(
        frame("t string", *(f"{y:04}-{m:02}-{d:02}" for y, m, d in candidates)), "t"
    )
    assert collect_column(parsed, "t_parsed") == [
        to_date_or_none(*parts) for parts in candidates
    ]
