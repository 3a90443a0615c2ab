"""Impute, clean and scale values nested in structs and arrays at any depth.

A *leaf* is a scalar struct field or array element, identified by its path. Fitting flattens all
leaves into one table with a column per leaf, so it takes the same two scans for any number of
leaves. Applying rebuilds each nested column in a projection. Maps are left unchanged.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, types as T

from tableprep.functions.columns import (
    NESTED,
    NUMERIC,
    TEXT,
    add_columns,
    get_fields_by_kind,
    get_type_kind,
    replace_columns,
)
from tableprep.functions.missing import nan_to_null
from tableprep.functions.scaling import MINMAX
from tableprep.functions.sql import Sql, literal, quoted
from tableprep.functions.text import ASCII_LETTERS_AND_SPACE, strip
from tableprep.functions.values import from_exact_text
from tableprep.operators.modes import fit_modes
from tableprep.operators.scale import FittedScale, fit_scale, scaled_name


class Leaf(NamedTuple):
    """A nested value's path and type. The path holds field names, with None per array level."""

    path: tuple[str | None, ...]
    data_type: T.DataType

    @property
    def key(self) -> str:
        """The dotted path that uniquely identifies this leaf."""
        return ".".join(quoted(name) for name in self.path if name is not None)

    def each(self, transform: Callable[[Sql], Sql], flat: bool = False) -> Sql:
        """Apply ``transform`` to each leaf value. ``flat`` flattens the enclosing arrays."""

        def build_expr(value: Sql, depth: int) -> Sql:
            if depth == len(self.path):
                return transform(value)
            if self.path[depth] is not None:
                return build_expr(f"{value}.{quoted(self.path[depth])}", depth + 1)
            array_expr = f"transform({value}, _e{depth} -> {build_expr(f'_e{depth}', depth + 1)})"
            return f"nvl(flatten({array_expr}), array())" if flat else array_expr

        return build_expr(quoted(self.path[0]), 1)


@dataclass(frozen=True)
class FittedNested:
    """Fitted modes (as lossless strings) and numeric ranges, indexed by leaf key."""

    fills: dict[str, str]
    scale: FittedScale
    keep: str

    def apply(self, df: DataFrame) -> DataFrame:
        """Impute and clean leaves in place, and add ``normalized_<path>`` for numeric leaves.

        All fields of a null struct are treated as missing. Null and empty arrays are unchanged, and
        other arrays keep their length and order. Non-nested columns are not modified.
        """
        rebuilt_exprs = {
            field.name: self._rebuild(
                quoted(field.name), Leaf((field.name,), field.dataType)
            )
            for field in get_fields_by_kind(df.schema, NESTED)
        }
        scaled_exprs = {
            scaled_name("_".join(filter(None, leaf.path))): self._scaled(leaf)
            for leaf in nested_leaves(df.schema)
            if leaf.key in self.scale.scalers
        }
        return add_columns(replace_columns(df, rebuilt_exprs), scaled_exprs)

    def _scaled(self, leaf: Leaf) -> Sql:
        return leaf.each(
            lambda value: self.scale.of_value(leaf.key, value, leaf.data_type)
        )

    def _rebuild(self, value: Sql, node: Leaf) -> Sql:
        if isinstance(node.data_type, T.ArrayType):
            (child,), element = _children(node), f"_e{len(node.path)}"
            return f"transform({value}, {element} -> {self._rebuild(element, child)})"
        if isinstance(node.data_type, T.StructType):
            fields = (
                f"{literal(name)}, {self._rebuild(f'{value}.{quoted(name)}', child)}"
                for name, child in zip(
                    node.data_type.names, _children(node), strict=True
                )
            )
            struct = f"named_struct({', '.join(fields)})"
            non_array_leaves = (
                leaf
                for leaf in _leaves(node)
                if None not in leaf.path[len(node.path) :]
            )
            is_filled = any(leaf.key in self.fills for leaf in non_array_leaves)
            return struct if is_filled else f"if(isnull({value}), NULL, {struct})"
        if node.key in self.fills:
            fill_expr = from_exact_text(self.fills[node.key], node.data_type)
            value = f"coalesce({nan_to_null(value, node.data_type)}, {fill_expr})"
        return (
            strip(value, self.keep) if get_type_kind(node.data_type) == TEXT else value
        )


def nested_leaves(schema: T.StructType) -> list[Leaf]:
    """Return the leaves of all struct and array columns."""
    nested_fields = get_fields_by_kind(schema, NESTED)
    return [
        leaf
        for field in nested_fields
        for leaf in _leaves(Leaf((field.name,), field.dataType))
    ]


def fit_nested(df: DataFrame, keep: str = ASCII_LETTERS_AND_SPACE) -> FittedNested:
    """Fit each leaf's mode and each numeric leaf's range, counting every array element once."""
    leaves = nested_leaves(df.schema)
    if not leaves:
        return FittedNested({}, FittedScale({}, {}, {}), keep)
    array_exprs = (
        leaf.each(lambda value: f"array({value})", flat=True) for leaf in leaves
    )
    keys = [leaf.key for leaf in leaves]
    flattened = df.selectExpr(f"inline(arrays_zip({', '.join(array_exprs)}))").toDF(
        *keys
    )
    # The mode lies within the range, so imputation does not change the range.
    scale_methods = {
        leaf.key: MINMAX for leaf in leaves if get_type_kind(leaf.data_type) == NUMERIC
    }
    return FittedNested(
        fit_modes(flattened, keys), fit_scale(flattened, scale_methods), keep
    )


def prepare_nested(df: DataFrame, keep: str = ASCII_LETTERS_AND_SPACE) -> DataFrame:
    """Impute every leaf with its mode, clean strings and min-max scale numbers to [0, 1]."""
    return fit_nested(df, keep).apply(df)


def _children(node: Leaf) -> list[Leaf]:
    if isinstance(node.data_type, T.ArrayType):
        return [Leaf((*node.path, None), node.data_type.elementType)]
    if isinstance(node.data_type, T.StructType):
        return [
            Leaf((*node.path, field.name), field.dataType) for field in node.data_type
        ]
    return []


def _leaves(node: Leaf) -> Iterator[Leaf]:
    if get_type_kind(node.data_type) != NESTED:
        yield node
    for child in _children(node):
        yield from _leaves(child)
