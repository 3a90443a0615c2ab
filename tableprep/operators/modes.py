"""Compute exact modes for many columns in one scan.

Spark's built-in ``mode`` gathers all distinct values of a column in one task. This module groups by
(column, value) instead. Partial aggregation combines frequent values before the shuffle, a column's
distinct values are distributed across tasks, and each task emits only its top candidate. Missing
values are ignored, and ties go to the smallest value.
"""

import sys
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, types as T

from tableprep.functions.columns import (
    SCALAR_KINDS,
    TEXT,
    add_columns,
    aggregate,
    get_fields_by_name,
    get_fields_by_kind,
    get_type_kind,
    normalize_names,
    project,
    replace_columns,
)
from tableprep.functions.missing import missing_to_null
from tableprep.functions.sql import Sql, array, case, quoted
from tableprep.functions.values import to_exact_text

LONG_TEXT_BYTES = 128


class Mode(NamedTuple):
    """A column's most frequent value as a lossless string, and its count."""

    text: str
    n: int


class _ModeCandidates(NamedTuple):
    """The frequency and inclusive range of a column's most frequent hashes."""

    n: int
    first_hash: int
    last_hash: int


class ValueCounter:
    """Compute value counts for columns of different types in a single DataFrame.

    Each output row has the column's ``_position``, the count ``_n``, and a few typed slot columns,
    one of which holds the value. The row width therefore does not grow with the input's.
    """

    def __init__(self, fields: Iterable[T.StructField]):
        by_type: dict[T.DataType, list[T.StructField]] = {}
        for field in fields:
            by_type.setdefault(_slot_type(field.dataType), []).append(field)
        self._slot_types = {
            f"_slot_{i}": data_type for i, data_type in enumerate(by_type)
        }
        self._members = dict(zip(self._slot_types, by_type.values(), strict=True))
        self._slot_of = {
            f.name: slot for slot, members in self._members.items() for f in members
        }
        self._fields = [field for members in by_type.values() for field in members]

    def count(
        self, df: DataFrame, by: Sequence[str] = (), weight: str | None = None
    ) -> DataFrame:
        """Count each non-missing value. ``weight`` names an optional frequency weight column."""
        keys = list(map(quoted, by))
        packed, unpacked, offset = [], [], 0
        for slot, members in self._members.items():
            slot_type = self._slot_types[slot].simpleString()
            packed.append(f"{array(map(_to_slot, members), slot_type)} AS {slot}")
            unpacked.append(f"get({slot}, _position - {offset}) AS {slot}")
            offset += len(members)
        cells = (
            df.selectExpr(*keys, *packed, f"{quoted(weight) if weight else 1} AS _n")
            .selectExpr("*", f"explode(sequence(0, {offset - 1})) AS _position")
            .selectExpr(*keys, "_position", *unpacked, "_n")
            .filter(" OR ".join(f"isnotnull({slot})" for slot in self._members))
        )
        return self.add_up(cells, by)

    def add_up(self, counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Sum the counts for each column and value within each ``by`` group."""
        return aggregate(counts, {"_n": "sum(_n)"}, [*by, "_position", *self._members])

    def best(self, counts: DataFrame) -> DataFrame:
        """Keep the row of each column's most frequent value."""
        top_value_expr = f"min(struct(-_n AS rank, {', '.join(self._members)}))"
        slots = (f"_best.{slot}" for slot in self._members)
        ranked = aggregate(counts, {"_best": top_value_expr}, ["_position"])
        return ranked.selectExpr("_position", *slots, "-_best.rank AS _n")

    def mode(self, field: T.StructField) -> Sql:
        """Build an aggregate over value counts that returns the mode in the column's type."""
        slot = self._slot_of[field.name]
        rank = self._only(field, f"struct(-_n, {slot})")
        return _from_slot(f"min({rank}).{slot}", field.dataType)

    def mode_count(self, field: T.StructField) -> Sql:
        """Build an aggregate over value counts that returns the frequency of the column's mode."""
        return f"coalesce(max({self._only(field, '_n')}), 0)"

    def collect(self, counts: DataFrame) -> dict[str, Mode]:
        """Collect one mode per column, omitting columns whose values are all missing."""
        positions_by_expr = defaultdict(list)
        for position, field in enumerate(self._fields):
            value = _from_slot(self._slot_of[field.name], field.dataType)
            positions_by_expr[to_exact_text(value, field.dataType)].append(
                str(position)
            )
        as_text = case(
            (f"_position IN ({', '.join(positions)})", expr)
            for expr, positions in positions_by_expr.items()
        )
        rows = self.best(counts).selectExpr("_position", as_text, "_n").collect()
        return {
            self._fields[position].name: Mode(text, n) for position, text, n in rows
        }

    def _only(self, field: T.StructField, value: Sql) -> Sql:
        return f"if(_position = {self._fields.index(field)}, {value}, NULL)"


def column_modes(
    df: DataFrame, columns: Sequence[str] | None = None, by: str | Sequence[str] = ()
) -> DataFrame:
    """Return one row of modes, or one per group, preserving column names and types."""
    by = normalize_names(by)
    if columns is None:
        fields = [
            f for f in get_fields_by_kind(df.schema, *SCALAR_KINDS) if f.name not in by
        ]
    else:
        fields = get_fields_by_name(df.schema, columns, *SCALAR_KINDS)
    if not fields:
        raise ValueError("there is no column to find the mode of")
    counter = ValueCounter(fields)
    counts = counter.count(df, by)
    candidates = counts if by else counter.best(counts)
    return aggregate(
        candidates, {field.name: counter.mode(field) for field in fields}, by
    )


def fit_modes(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> dict[str, str]:
    """Collect modes as lossless strings, shuffling long strings only if they are mode candidates.

    Long strings are first counted by their 8-byte hashes. A hash's count is an upper bound on the
    count of any string with that hash, so a short value more frequent than every hash must be the
    mode. Otherwise, a second scan counts the full strings for the most frequent hashes.
    """
    text_columns = [
        f.name
        for f in get_fields_by_kind(
            get_fields_by_name(df.schema, columns, *SCALAR_KINDS), TEXT
        )
    ]
    short_text_exprs, hash_exprs = {}, {}
    for name in text_columns:
        short_text_exprs[name] = f"if({_is_long(name)}, NULL, {quoted(name)})"
        # Ties go to the smallest value, so the inverted hashes' mode gives the largest tied hash.
        hash_exprs[f"_hash_of_{name}"] = f"if({_is_long(name)}, {_hash(name)}, NULL)"
        hash_exprs[f"_inverse_of_{name}"] = (
            f"if({_is_long(name)}, ~{_hash(name)}, NULL)"
        )
    hashed = replace_columns(add_columns(df, hash_exprs), short_text_exprs)
    modes = _count_modes(hashed, [*columns, *hash_exprs], weight)

    candidates = {}
    for name in text_columns:
        first = modes.pop(f"_hash_of_{name}", None)
        last = modes.pop(f"_inverse_of_{name}", None)
        if first and (name not in modes or first.n >= modes[name].n):
            candidates[name] = _ModeCandidates(
                first.n, int(first.text), ~int(last.text)
            )
    return {name: mode.text for name, mode in modes.items()} | _resolve_mode_candidates(
        df, candidates, weight
    )


def _resolve_mode_candidates(
    df: DataFrame, candidates: Mapping[str, _ModeCandidates], weight: str | None
) -> dict[str, str]:
    """Compute exact modes for the columns whose mode may be a long string."""
    min_exprs, candidate_exprs = {}, {}
    for name, candidate in candidates.items():
        if candidate.n == 1:
            # All values are unique, so take the minimum without counting.
            min_exprs[name] = f"min(CAST({quoted(name)} AS string))"
        else:
            in_hash_range = f"{_hash(name)} BETWEEN {candidate.first_hash} AND {candidate.last_hash}"
            candidate_exprs[name] = (
                f"if(NOT {_is_long(name)} OR {in_hash_range}, {quoted(name)}, NULL)"
            )
    modes = _count_modes(
        replace_columns(df, candidate_exprs), list(candidate_exprs), weight
    )

    # If a collision inflated the top hash's count, fall back to counting all strings.
    modes |= _count_modes(
        df, [name for name in modes if modes[name].n < candidates[name].n], weight
    )
    min_values = project(df, min_exprs).first().asDict() if min_exprs else {}
    return {name: mode.text for name, mode in modes.items()} | min_values


def _is_long(name: str) -> Sql:
    return f"octet_length({quoted(name)}) > {LONG_TEXT_BYTES}"


def _hash(name: str) -> Sql:
    return f"xxhash64({quoted(name)})"


def _count_modes(
    df: DataFrame, columns: Sequence[str], weight: str | None
) -> dict[str, Mode]:
    if not columns:
        return {}
    counter = ValueCounter(get_fields_by_name(df.schema, columns))
    return counter.collect(counter.count(df, weight=weight))


def _slot_type(data_type: T.DataType) -> T.DataType:
    """Map a type to a shared slot type that preserves its values and their order.

    Fewer slots mean narrower grouping keys, which aggregate faster.
    """
    if isinstance(data_type, T.IntegralType | T.BooleanType | T.DateType):
        return T.LongType()
    fits_double = (
        isinstance(data_type, T.DecimalType)
        and data_type.precision <= sys.float_info.dig
    )
    if fits_double or isinstance(data_type, T.FloatType):
        return T.DoubleType()
    # The default StringType uses binary comparison, regardless of the column's collation.
    return T.StringType() if get_type_kind(data_type) == TEXT else data_type


def _to_slot(field: T.StructField) -> Sql:
    value = missing_to_null(field)
    if isinstance(field.dataType, T.DateType):
        value = f"unix_date({value})"
    return f"CAST({value} AS {_slot_type(field.dataType).simpleString()})"


def _from_slot(value: Sql, data_type: T.DataType) -> Sql:
    if isinstance(data_type, T.DateType):
        return f"date_from_unix_date(int({value}))"
    return f"CAST({value} AS {data_type.simpleString()})"
