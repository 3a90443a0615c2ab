"""Type inference and schema validation for CSV records.

A *lines* DataFrame has ``file_name`` and ``line_text``, without headers or blank lines. A *records*
DataFrame has ``file_name`` and one string column per field, named by
``csv_fields.build_string_schema``.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, functions as F, types as T

from tableprep.functions.columns import (
    add_columns,
    aggregate,
    select_columns,
    project,
    validate_new_column_names,
)
from tableprep.functions.csv_fields import (
    INFERABLE_TYPES,
    RFC_4180,
    field_name,
    compatible_type_mask,
    is_valid_csv_line,
    narrowest_type,
    parse_field,
    build_string_schema,
)
from tableprep.functions.sql import Sql, array, case, literal, quoted, texts
from tableprep.operators.aggregate import unpivot_values, fill_missing_positions

LOADED = "loaded"
BAD_SHAPE = "bad_shape"
BAD_TYPE = "bad_type"

DESTINATION = "destination"
QUARANTINE = "quarantine"


def split_lines(lines: DataFrame, width: int) -> DataFrame:
    """Add each line's first ``width`` fields, unquoted. Empty and missing fields are null."""
    records = lines.withColumn(
        "_record", F.from_csv("line_text", build_string_schema(width), RFC_4180)
    )
    return records.selectExpr(*lines.columns, "_record.*")


def add_typed_fields(
    records: DataFrame, schema: T.StructType, validated_columns: Collection[str] = ()
) -> DataFrame:
    """Parse fields by position and add them as the schema's columns. Invalid values become null."""
    typed_exprs = {
        field.name: parse_field(
            field_name(i), field.dataType, field.name in validated_columns
        )
        for i, field in enumerate(schema)
    }
    return add_columns(records, typed_exprs)


def infer_types(
    records: DataFrame,
    header: Sequence[str],
    candidates: Sequence[str] = INFERABLE_TYPES,
) -> DataFrame:
    """Return each column's value count and the narrowest type compatible with *all* its values."""
    return _resolve_type_names(
        _aggregate_type_masks(records, len(header), candidates), header
    )


def type_masks(width: int) -> Sql:
    """Build a bitmask of compatible types per field, which can be stored instead of its text."""
    fields = array(map(field_name, range(width)), "string")
    return f"transform({fields}, _text -> {compatible_type_mask('_text')})"


def types_from_masks(df: DataFrame, masks_col: str, header: Sequence[str]) -> DataFrame:
    """Like :func:`infer_types`, but use a precomputed :func:`type_masks` column."""
    masks_df = df.selectExpr(f"posexplode({quoted(masks_col)}) AS (_position, types)")
    return _resolve_type_names(_combine_masks(masks_df), header)


def type_drift(
    records: DataFrame, width: int, candidates: Sequence[str] = INFERABLE_TYPES
) -> DataFrame:
    """Compare each column's inferred type per file with its type across all files.

    The records are scanned once. Folder-level types are derived from the per-file types, and are
    safe to broadcast because there is one row per column.
    """
    file_types = _aggregate_type_masks(
        records, width, candidates, by=["file_name"]
    ).filter("n_values > 0")
    folder_types = aggregate(
        file_types, {"folder_types": "bit_and(types)"}, ["_position"]
    )
    return file_types.join(F.broadcast(folder_types), "_position").selectExpr(
        "file_name",
        "_position + 1 AS column_no",
        "n_values",
        f"{narrowest_type('types')} AS file_type",
        f"{narrowest_type('folder_types')} AS folder_type",
        "file_type <> folder_type AS differs",
    )


def validate_lines(
    lines: DataFrame, schema: T.StructType, keep_lines: bool = False
) -> DataFrame:
    """Validate each line against a schema and assign its ``destination``. Supports streaming.

    ``outcome`` is ``bad_shape`` for malformed quoting or a wrong field count, ``bad_type`` with the
    first invalid column in ``bad_column``, or ``loaded``. Loaded rows contain the typed columns and
    retain ``line_text`` only if ``keep_lines`` is set. All other rows are routed to quarantine.
    """
    is_valid = "_shaped AND isnull(_misfit)"
    status_exprs = {
        "outcome": f"if({is_valid}, '{LOADED}', if(_shaped, '{BAD_TYPE}', '{BAD_SHAPE}'))",
        "bad_column": "if(_shaped, _misfit, NULL)",
        DESTINATION: f"if({is_valid}, '{LOADED}', '{QUARANTINE}')",
    }
    validate_new_column_names(schema, status_exprs)
    first_invalid_col = case(
        (f"isnotnull({field_name(i)}) AND isnull({quoted(name)})", literal(name))
        for i, name in enumerate(schema.names)
    )
    typed_df = add_typed_fields(split_lines(lines, len(schema)), schema)
    checks = {
        "_shaped": is_valid_csv_line("line_text", len(schema)),
        "_misfit": first_invalid_col,
    }
    line_expr = "line_text" if keep_lines else f"if({is_valid}, NULL, line_text)"
    value_exprs = {
        name: f"if({is_valid}, {quoted(name)}, NULL)" for name in schema.names
    }
    source_exprs = {"file_name": "file_name", "line_text": line_expr}
    return project(
        add_columns(typed_df, checks), source_exprs | value_exprs | status_exprs
    )


def loaded_rows(validated_df: DataFrame, schema: T.StructType) -> DataFrame:
    """Return the file name and typed columns of the rows that passed validation."""
    loaded_df = validated_df.filter(F.col(DESTINATION) == LOADED)
    return select_columns(loaded_df, ["file_name", *schema.names])


def quarantined_lines(validated_df: DataFrame) -> DataFrame:
    """Return the raw rejected lines with their source file and rejection reason."""
    rejected_df = validated_df.filter(F.col(DESTINATION) == QUARANTINE)
    return rejected_df.select("file_name", "line_text", "outcome", "bad_column")


def _aggregate_type_masks(
    records: DataFrame, width: int, candidates: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return each position's value count and the mask of types compatible with all its values."""
    unpivoted_df = unpivot_values(
        records, [field_name(i) for i in range(width)], "string", keep=by
    )
    masks_df = unpivoted_df.selectExpr(
        *by, "_position", f"{compatible_type_mask('_value', candidates)} AS types"
    )
    return _combine_masks(masks_df, by)


def _combine_masks(masks_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    agg_exprs = {"types": "bit_and(types)", "n_values": "count(types)"}
    return aggregate(masks_df, agg_exprs, [*by, "_position"])


def _resolve_type_names(masks_df: DataFrame, header: Sequence[str]) -> DataFrame:
    return fill_missing_positions(masks_df, len(header)).selectExpr(
        "_position + 1 AS column_no",
        f"get({texts(header)}, _position) AS column_name",
        f"{narrowest_type('types')} AS inferred_type",
        "n_values",
    )
