"""Document fingerprints that support recovering paragraph-level differences.

A fingerprint is an invertible Bloom lookup table (IBLT; Goodrich and Mitzenmacher, 2011). The
64-bit digest of each paragraph is inserted into three cells, and each cell stores only a count and
the XORs of its digests and checksums. Subtracting two IBLTs cancels any number of shared
paragraphs. A pure cell (one with a single digest) can be read directly, and removing that digest
from its other cells exposes more pure cells. If this peeling stalls, it is retried with larger
tables.

A paragraph is a non-blank line with surrounding whitespace stripped. A text is treated as a set of
paragraphs, so order and duplicates are ignored.

All operations are row-level Spark SQL expressions, with no Python UDFs or shuffles. IBLTs are
stored sparsely and built by sorting, so n paragraphs cost O(n log n).
"""

from pyspark.sql import Column, DataFrame, functions as F

from tableprep.llm.expressions import column, let, build_struct

DEFAULT_WIDTH = 16

_N_HASHES = 3
_GROWTH_FACTOR = 4
_MAX_ATTEMPTS = 16
_PEELING_PASSES = 24

_PARAGRAPH_PATTERN = r"\S(?:[^\n]*\S)?"

_DECODE_STATE_SCHEMA = """struct<
    cells: array<struct<cell: long, n: int, digests: long, checksums: long>>,
    removed: array<long>, added: array<long>, width: long, finished: boolean>"""


def fingerprint(text: Column, width: int = DEFAULT_WIDTH) -> Column:
    """Serialize a text's IBLT as a string of at most ``3 * width`` cells, for any text length.

    The format is the width followed by ``;cell:count:digests:checksums`` for each non-empty cell.
    Equal texts have equal fingerprints. Null, empty and blank texts produce only the width.
    """
    cells = F.transform(
        _build_iblt(paragraph_digests(text), F.lit(width).cast("long")),
        lambda c: F.concat_ws(
            ":", c["cell"], c["n"], F.hex(c["digests"]), F.hex(c["checksums"])
        ),
    )
    return F.concat_ws(";", F.lit(str(width)), cells)


def fingerprint_documents(
    docs: DataFrame, *, text: str = "text", width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Add or replace the ``fingerprint`` column. See :func:`fingerprint`."""
    return docs.withColumn("fingerprint", fingerprint(column(text), width))


def compare_fingerprints(old: Column, new: Column) -> Column:
    """Compare two stored fingerprints, returning the same struct as :func:`compare_texts`.

    Decoding is attempted once and nearly always recovers up to ``width`` differences. On failure,
    ``decoded`` is false and ``likeness`` is null. Returns null if either fingerprint is null or the
    widths differ.
    """
    width = _parse_width(old)

    def compare(old_iblt: Column, new_iblt: Column) -> Column:
        n_entries = F.aggregate(old_iblt, F.lit(0), lambda acc, cell: acc + cell["n"])
        decode_state = let(
            lambda w: _decode_iblt(_subtract_iblt(old_iblt, new_iblt), w), width
        )
        return let(
            lambda state: _build_comparison_result(state, n_entries / _N_HASHES),
            decode_state,
        )

    return F.when(
        width == _parse_width(new), let(compare, _parse_cells(old), _parse_cells(new))
    )


def compare_texts(old: Column, new: Column, width: int = DEFAULT_WIDTH) -> Column:
    """Compute the paragraph-level difference between two texts from their IBLTs.

    Returns a struct with the sorted digests of the ``removed`` and ``added`` paragraphs,
    ``likeness`` (Jaccard similarity), ``decoded`` (whether decoding succeeded) and the final
    ``width``, which quadruples on each retry. Null is treated as empty, and two texts without
    paragraphs have a similarity of 1.
    """

    def compare(old_digests: Column, new_digests: Column) -> Column:
        def try_decode(state: Column, iblt_width: Column) -> Column:
            next_state = _decode_iblt(
                _subtract_iblt(
                    _build_iblt(old_digests, iblt_width),
                    _build_iblt(new_digests, iblt_width),
                ),
                iblt_width,
            )
            return F.when(F.size(state["cells"]) == 0, state).otherwise(next_state)

        widths = F.lit(
            [width * _GROWTH_FACTOR**n for n in range(_MAX_ATTEMPTS)]
        ).cast("array<long>")
        initial_state = F.lit(None).cast(_DECODE_STATE_SCHEMA)
        return F.aggregate(
            widths,
            initial_state,
            try_decode,
            lambda state: _build_comparison_result(state, F.size(old_digests)),
        )

    return let(compare, paragraph_digests(old), paragraph_digests(new))


def compare_versions(
    pairs: DataFrame, old: str, new: str, *, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Add or replace ``difference`` by comparing two text columns. See :func:`compare_texts`.

    Rows are compared independently, so duplicates are preserved and empty input gives empty output.
    """
    return pairs.withColumn(
        "difference", compare_texts(column(old), column(new), width)
    )


def paragraph_digests(text: Column) -> Column:
    """Return the distinct XXH64 paragraph digests of a text, for looking up recovered digests."""
    paragraphs = F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(_PARAGRAPH_PATTERN), 0
    )
    return F.array_distinct(
        F.transform(paragraphs, lambda paragraph: F.xxhash64(paragraph))
    )


def _build_cell(
    index: Column, count: Column, digests: Column, checksums: Column
) -> Column:
    return build_struct(cell=index, n=count, digests=digests, checksums=checksums)


def _entries(digests: Column, width: Column, sign: int) -> Column:
    """Build the cell updates that insert or delete each digest, one per subtable."""

    def build_digest_entries(digest: Column) -> Column:
        indices = (
            F.pmod(F.xxhash64(digest, F.lit(n)), width) + width * n
            for n in range(_N_HASHES)
        )
        return F.array(
            *(_build_cell(i, F.lit(sign), digest, F.xxhash64(digest)) for i in indices)
        )

    return F.flatten(F.transform(digests, build_digest_entries))


def _sum_by_cell(entries: Column) -> Column:
    """Aggregate entries by cell index, dropping cells that cancel to zero."""

    def merge_entries(a: Column, b: Column) -> Column:
        digests, checksums = (
            a[name].bitwiseXOR(b[name]) for name in ("digests", "checksums")
        )
        return _build_cell(a["cell"], a["n"] + b["n"], digests, checksums)

    def sum_runs(sorted_entries: Column) -> Column:
        def sum_run(start: Column, end: Column) -> Column:
            tail = F.slice(sorted_entries, start + 2, end - start - 1)
            total = F.aggregate(tail, sorted_entries[start], merge_entries)
            return F.when(end - start == 1, sorted_entries[start]).otherwise(total)

        def get_run_end(entry: Column, i: Column) -> Column:
            return F.when(
                ~entry["cell"].eqNullSafe(F.get(sorted_entries, i + 1)["cell"]), i + 1
            )

        return let(
            lambda ends: F.transform(
                ends,
                lambda end, i: sum_run(F.coalesce(F.get(ends, i - 1), F.lit(0)), end),
            ),
            F.array_compact(F.transform(sorted_entries, get_run_end)),
        )

    sums = let(sum_runs, F.sort_array(entries))
    return F.filter(
        sums, lambda c: (c["n"] != 0) | (c["digests"] != 0) | (c["checksums"] != 0)
    )


def _build_iblt(digests: Column, width: Column) -> Column:
    return _sum_by_cell(_entries(digests, width, 1))


def _subtract_iblt(left: Column, right: Column) -> Column:
    negated = F.transform(
        right, lambda c: _build_cell(c["cell"], -c["n"], c["digests"], c["checksums"])
    )
    return _sum_by_cell(F.concat(left, negated))


def _pure_cell_digests(cells: Column, sign: int) -> Column:
    def is_pure(cell: Column) -> Column:
        return (cell["n"] == sign) & (F.xxhash64(cell["digests"]) == cell["checksums"])

    return F.array_distinct(F.filter(cells, is_pure)["digests"])


def _decode_iblt(difference: Column, width: Column) -> Column:
    """Decode an IBLT by iteratively peeling pure cells. No cells remain on success."""

    def peel_once(state: Column, _: Column) -> Column:
        def peel_digests(removed: Column, added: Column) -> Column:
            inverse_entries = _entries(removed, width, -1), _entries(added, width, 1)
            all_entries = F.concat(state["cells"], *inverse_entries)
            is_stalled = F.size(removed) + F.size(added) == 0
            return build_struct(
                cells=F.when(is_stalled, state["cells"]).otherwise(
                    _sum_by_cell(all_entries)
                ),
                removed=F.concat(state["removed"], removed),
                added=F.concat(state["added"], added),
                width=width,
                finished=is_stalled,
            )

        pure_digests = (_pure_cell_digests(state["cells"], sign) for sign in (1, -1))
        return F.when(state["finished"], state).otherwise(
            let(peel_digests, *pure_digests)
        )

    empty_digests = F.array().cast("array<long>")
    false_lit = F.lit(False)
    initial_state = build_struct(
        cells=difference,
        removed=empty_digests,
        added=empty_digests,
        width=width,
        finished=false_lit,
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_PEELING_PASSES)), initial_state, peel_once
    )


def _build_comparison_result(state: Column, n_old: Column) -> Column:
    decoded = F.size(state["cells"]) == 0
    jaccard = F.try_divide(
        n_old - F.size(state["removed"]), n_old + F.size(state["added"])
    )
    return build_struct(
        removed=F.sort_array(state["removed"]),
        added=F.sort_array(state["added"]),
        likeness=F.when(decoded, F.coalesce(jaccard, F.lit(1.0))),
        decoded=decoded,
        width=state["width"],
    )


def _parse_width(serialized: Column) -> Column:
    return F.substring_index(serialized, ";", 1).cast("long")


def _parse_cells(serialized: Column) -> Column:
    def parse_cell(fields: Column) -> Column:
        digests, checksums = (F.conv(fields[n], 16, -10).cast("long") for n in (2, 3))
        return _build_cell(
            fields[0].cast("long"), fields[1].cast("int"), digests, checksums
        )

    cells = F.regexp_extract_all(serialized, F.lit(";([^;]+)"), 1)
    return F.transform(cells, lambda cell: let(parse_cell, F.split(cell, ":")))
