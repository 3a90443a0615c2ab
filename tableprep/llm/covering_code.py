"""Find all pairs of 64-bit fingerprints within a small Hamming distance using anchor points.

The anchors are the codewords of a Hamming code, which has covering radius 1: every word is within
one bit of exactly one codeword, its home anchor. A fingerprint within d bits of another is thus
within 1 + d bits of the other's home anchor, so replicating each fingerprint to all anchors in that
radius gives the pair a common join key (Afrati et al., 2014).

Codewords are shorter than fingerprints, so each fingerprint is first XOR-folded to the code length.
XOR folding never increases Hamming distance, so no pair is missed.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import xor

from pyspark.sql import Column, DataFrame, functions as F

MAX_DISTANCE = 3

# Comparing a replica with this many fingerprints at an anchor costs about as much as shuffling it.
_FINGERPRINTS_PER_ANCHOR = 128
_HASHED_ROWS_PER_TASK = 2_000_000


@dataclass(frozen=True)
class HammingCode:
    """The perfect code with ``check_bits`` parity checks and ``2**check_bits - 1`` bits."""

    check_bits: int

    @classmethod
    def for_fingerprints(cls, n: int) -> "HammingCode":
        """Choose the cheaper of two codes for ``n`` fingerprints. Both find the same pairs.

        At distance 2, the 31-bit code has a replication factor of 156 and 2**26 anchors. The 63-bit
        code has a replication factor of 652, but enough anchors that none is the home anchor of
        more than 128 fingerprints.
        """
        return cls(5 if n <= _FINGERPRINTS_PER_ANCHOR << 26 else 6)

    @property
    def length(self) -> int:
        """The codeword length in bits."""
        return (1 << self.check_bits) - 1

    def fold(self, fingerprint: Column) -> Column:
        """XOR-fold a 64-bit fingerprint to the code length."""
        chunks = (
            F.shiftrightunsigned(fingerprint, shift)
            for shift in range(0, 64, self.length)
        )
        return reduce(lambda acc, x: acc.bitwiseXOR(x), chunks).bitwiseAND(
            (1 << self.length) - 1
        )

    def offsets(self, word: Column, radius: int) -> Column:
        """Return the XOR masks that map ``word`` to each anchor within ``radius`` bits."""
        masks_by_syndrome = [[] for _ in range(self.length + 1)]
        for n_flips in range(radius + 1):
            for positions in combinations(range(1, self.length + 1), n_flips):
                masks_by_syndrome[reduce(xor, positions, 0)].append(
                    sum(1 << pos - 1 for pos in positions)
                )
        mask_arrays = (
            F.split(F.lit(",".join(map(str, masks))), ",")
            for masks in masks_by_syndrome
        )
        return F.array(*mask_arrays).cast("array<array<long>>")[self._syndrome(word)]

    def _syndrome(self, word: Column) -> Column:
        syndrome = F.lit(0)
        for bit in range(self.check_bits):
            parity_mask = sum(
                1 << pos - 1 for pos in range(1, self.length + 1) if pos >> bit & 1
            )
            syndrome += F.shiftleft(
                F.bit_count(word.bitwiseAND(parity_mask)).bitwiseAND(1), bit
            )
        return syndrome


def find_near_pairs(
    fingerprints: DataFrame, max_distance: int, code: HammingCode | None = None
) -> DataFrame:
    """Return each pair of fingerprints within Hamming distance ``max_distance`` exactly once.

    ``fingerprints`` must be a materialized, single-column DataFrame of distinct values.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the distance must be from 0 to {MAX_DISTANCE} bits")
    n_fingerprints = fingerprints.count()
    code = code or HammingCode.for_fingerprints(n_fingerprints)
    probe_fingerprint, build_fingerprint, word, anchor, home_anchor = map(
        F.col, ("visitor", "resident", "word", "anchor", "home")
    )
    points = fingerprints.toDF("visitor").withColumn(
        "word", code.fold(probe_fingerprint)
    )
    points = points.withColumn("home", word.bitwiseXOR(code.offsets(word, 1)[0]))
    build_side = points.select(
        probe_fingerprint.alias("resident"), home_anchor.alias("anchor")
    )
    # Repartition explicitly, or Spark would size tasks for the input, not the much larger explode.
    n_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    repartitioned = points.repartition(n_partitions, "visitor")
    replicas = repartitioned.withColumn(
        "offset", F.explode(code.offsets(word, 1 + max_distance))
    )
    replicas = replicas.withColumn("anchor", word.bitwiseXOR(F.col("offset")))
    # A near pair matches at both of its home anchors. Keep the lower one to avoid duplicates.
    replicas = replicas.filter(anchor <= home_anchor).select(
        "anchor", "visitor", (anchor < home_anchor).alias("is_away")
    )

    if n_fingerprints <= _HASHED_ROWS_PER_TASK * n_partitions:
        build_side = build_side.hint("shuffle_hash")
    is_near = (
        F.bit_count(probe_fingerprint.bitwiseXOR(build_fingerprint)) <= max_distance
    )
    matches = replicas.join(build_side, "anchor").filter(is_near)
    return matches.filter(
        F.col("is_away") | (build_fingerprint < probe_fingerprint)
    ).select("resident", "visitor")
