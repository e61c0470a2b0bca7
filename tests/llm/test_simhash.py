"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from starmart.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_spanning_edges,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    make_dataframe,
    mutate_text,
    generate_text,
    with_extra_columns,
)
from tests.support import sort_rows, collect_sorted_rows

UINT64_MASK = 2**64 - 1

CORPUS = [
    *((n, generate_text(n, 40)) for n in range(30)),
    *((100 + n, mutate_text(generate_text(100, 500), n, 1 + n % 4)) for n in range(40)),
    *(
        (200 + n, generate_text(200, 20).upper() if n % 2 else generate_text(200, 20))
        for n in range(40)
    ),
    (300, generate_text(300, 70_000)),
    (301, "two words"),
    *EDGE_CASE_DOCUMENTS,
]


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def group_by_hamming_distance(fingerprints, radius):
    pairs = combinations(set(fingerprints), 2)
    edges = [(a, b) for a, b in pairs if ((a ^ b) & UINT64_MASK).bit_count() <= radius]
    return find_connected_components(fingerprints, edges)


@pytest.fixture(scope="module")
def grouped():
    """Return (row, fingerprint, fingerprints in its group) for each corpus row."""
    fingerprints = [reference_simhash(text) for _, text in CORPUS]
    groups = group_by_hamming_distance(fingerprints, 3)
    assert max(map(len, groups.values())) > 5
    return [
        (row, fingerprint, groups[fingerprint])
        for row, fingerprint in zip(CORPUS, fingerprints, strict=True)
    ]


def test_groups_match_brute_force(cluster_like, grouped):
    def get_min_doc_id(group):
        return min(
            (n for (n, _), _, g in grouped if g == group and n is not None),
            default=None,
        )

    actual = collect_sorted_rows(
        find_near_duplicate_groups(make_documents(cluster_like, CORPUS))
    )
    expected = [
        (row[0], fingerprint, get_min_doc_id(group))
        for row, fingerprint, group in grouped
    ]
    assert sort_rows(
        (n, fingerprint & UINT64_MASK, group_id) for n, fingerprint, group_id in actual
    ) == sort_rows(expected)


def test_deduplication_keeps_only_first_row_per_group(spark, grouped):
    rows_by_group = {
        group: [row for row, _, g in grouped if g == group] for _, _, group in grouped
    }
    first_rows = [sort_rows(rows)[0] for rows in rows_by_group.values()]
    deduplicated = drop_near_duplicates(make_documents(spark, CORPUS))
    assert collect_sorted_rows(deduplicated) == sort_rows(
        with_extra_columns(first_rows)
    )


@pytest.mark.parametrize(
    ("radius", "blocks"), [(0, 4), (1, 4), (2, 4), (3, 4), (3, 64), (4, 4)]
)
def test_spanning_edges_connect_exactly_the_pairs_within_hamming_radius(
    spark, radius, blocks
):
    rng, fingerprints = random.Random(radius), []
    for i in range(120):
        base = rng.getrandbits(64)
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), i % 6))
        fingerprints += [base - 2**63, (base ^ flip_mask) - 2**63]
    df = make_dataframe(spark, zip(fingerprints), pa.schema({"print": pa.int64()}))
    edges = collect_sorted_rows(find_spanning_edges(df, radius, blocks))
    assert find_connected_components(fingerprints, edges) == group_by_hamming_distance(
        fingerprints, radius
    )


def test_dense_group_avoids_quadratic_edge_count(spark):
    n_nodes = 2**11
    edges = collect_sorted_rows(find_spanning_edges(spark.range(n_nodes)))
    assert {node for edge in edges for node in edge} == set(range(n_nodes))
    assert len(edges) < 20 * n_nodes


def test_empty_corpus_produces_no_groups(spark):
    assert (
        collect_sorted_rows(find_near_duplicate_groups(make_documents(spark, []))) == []
    )
