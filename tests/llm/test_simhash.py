"""Tests for SimHash deduplication (anchor points, star contraction) against all-pairs search."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from tableprep.llm import jobs
from tableprep.llm.components import connected_components
from tableprep.llm.covering_code import HammingCode, find_near_pairs
from tableprep.llm.simhash import drop_near_duplicates, near_duplicate_groups, simhash
from tests.llm.samples import EDGE_CASE_ROWS, edge_case_texts, random_prose
from tests.support.compare import collect_sorted_rows, run_sql, collect_column

ALL_BITS = 2**64 - 1


def reference_simhash(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def smallest_reachable(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(texts):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    return fingerprints, smallest_reachable(fingerprints, edges)


def test_simhash_matches_reference_implementation():
    for text in [*edge_case_texts(500), "one", "One two", random_prose("long", 70_000)]:
        assert simhash(text.encode()) & ALL_BITS == reference_simhash(text)


@pytest.mark.parametrize(("check_bits", "distance"), [(5, 2), (6, 2), (5, 0), (4, 3)])
def test_finds_each_near_pair_exactly_once(frame, check_bits, distance):
    rng = random.Random(2)
    fingerprints = {0, -1, 2**63 - 1, -(2**63)}
    for base_hash in (0, -1, *(rng.getrandbits(64) for _ in range(12))):
        bit_positions = [0, 31, 62, 63, *rng.sample(range(64), 5)]
        for _ in range(40):
            flipped = base_hash ^ sum(
                1 << n for n in rng.sample(bit_positions, rng.randrange(5))
            )
            fingerprints.add((flipped + 2**63 & ALL_BITS) - 2**63)
    actual = find_near_pairs(
        frame("f long", *fingerprints), distance, HammingCode(check_bits)
    ).collect()
    pairs = combinations(sorted(fingerprints), 2)
    expected = [
        [a, b] for a, b in pairs if ((a ^ b) & ALL_BITS).bit_count() <= distance
    ]
    assert sorted(map(sorted, actual)) == expected


@pytest.mark.parametrize("edges_per_task", [60, 10_000])
def test_connected_components_handles_chains_stars_and_loops(frame, edges_per_task):
    rng = random.Random(3)
    chain = rng.sample(range(-40, 40), 80)
    edges = [*zip(chain, chain[1:], strict=False), *((500, n) for n in range(400, 480))]
    edges += [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(60)]
    rng.shuffle(edges)
    edges_df = frame("a long, b long", *edges, edges[0], (900, 900), (901, None))
    roots = smallest_reachable({node for edge in edges for node in edge}, edges)
    expected = sorted((node, root) for node, root in roots.items() if node != root)
    assert (
        collect_sorted_rows(connected_components(edges_df, edges_per_task)) == expected
    )


def test_job_matches_brute_force(spark, data_dir):
    input_dir = data_dir("sf0.001")
    texts = dict(run_sql("SELECT doc_id, text FROM documents", input_dir).fetchall())
    fingerprints, roots = brute_force_clusters(texts)
    expected = sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", roots[doc_id])
        for doc_id in fingerprints
    )
    assert collect_sorted_rows(jobs.near_duplicates(spark, input_dir)) == expected


def test_removes_transitive_near_duplicates_without_broadcast(
    corpus, monkeypatch, setting
):
    monkeypatch.setattr("tableprep.llm.rows.BROADCAST_ROWS", -1)
    monkeypatch.setattr("tableprep.operators.lookup.size_in_memory", lambda _: 2**40)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    words = random_prose("edited", 700).split()
    texts = [" ".join(words[start : start + 600]) for start in range(60)] + [
        random_prose("other")
    ]
    fingerprints, roots = brute_force_clusters(dict(enumerate(texts)))
    assert len(set(roots.values())) < len(set(fingerprints.values())) / 2
    assert collect_sorted_rows(
        near_duplicate_groups(corpus(*texts)).drop("fingerprint")
    ) == list(roots.items())
    retained_ids = collect_column(drop_near_duplicates(corpus(*texts)), "doc_id")
    assert sorted(retained_ids) == sorted(set(roots.values()))


def test_deduplicates_edge_case_rows(odd_documents):
    deduplicated_df = drop_near_duplicates(odd_documents)
    expected = [
        EDGE_CASE_ROWS[0],
        EDGE_CASE_ROWS[3],
        EDGE_CASE_ROWS[4],
        *EDGE_CASE_ROWS[7:],
    ]
    assert deduplicated_df.columns == odd_documents.columns
    assert Counter(row[:5] for row in deduplicated_df.collect()) == Counter(expected)


def test_grouping_handles_edge_case_rows_and_empty_input(odd_documents, no_documents):
    rows = collect_sorted_rows(
        near_duplicate_groups(odd_documents), "doc_id", "component_id"
    )
    assert [component_id for _, component_id in rows] == [
        1,
        1,
        1,
        4,
        5,
        5,
        5,
        7,
        7,
        8,
        9,
        None,
    ]
    assert near_duplicate_groups(no_documents).collect() == []
