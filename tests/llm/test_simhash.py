"""Tests for SimHash grouping, pigeonhole search and connected components against brute-force references."""

from itertools import combinations, pairwise, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from spendlens.llm import pigeonhole
from spendlens.llm.components import connected_components
from spendlens.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)
from tests.factories import values
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    sort_rows,
    generate_text,
    table,
    words,
)


def reference_fingerprint(text):
    tokens = (text or "").encode().lower().split()
    starts = range(max(len(tokens) - 2, bool(tokens)))
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(tokens[pos : pos + 3]), 42) for pos in starts
    ]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def signed(value):
    return (value + 2**63) % 2**64 - 2**63


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return components


def generate_clustered_fingerprints():
    """Generate random fingerprints, a dense cluster differing in few bits, and random walks of up to two bits per step."""
    rng = Random(0)
    fingerprints = [rng.getrandbits(64) for _ in range(100)]
    fingerprints += [fingerprints[0] ^ rng.getrandbits(12) << 52 for _ in range(300)]
    for _ in range(200):
        fingerprints.append(
            rng.choice(fingerprints[-5:] + fingerprints[:5])
            ^ 1 << rng.randrange(64)
            ^ 1 << rng.randrange(64)
        )
    return sorted(set(map(signed, fingerprints)))


def test_groups_match_brute_force_on_incremental_edits_and_edge_cases():
    tokens, rows = words(400, "drift"), []
    for i in range(30):
        tokens[13 * i] = f"Edit{i}"
        rows.append((100 - i, " ".join(tokens)))
    rows += [
        (1, "one"),
        (2, "One\ttwo"),
        (3, "one two"),
        (4, "a b c d"),
        (5, generate_text(5000, "long")),
        *EDGE_CASE_ROWS,
    ]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = find_connected_components(
        fingerprints,
        [pair for pair in combinations(fingerprints, 2) if distance(*pair) <= 2],
    )
    assert any(
        distance(*pair) > 2
        for members in components.values()
        for pair in combinations(members, 2)
    )

    def get_min_doc_id(simhash):
        ids = [
            doc_id
            for (doc_id, _), other in zip(rows, fingerprints)
            if other in components[simhash] and doc_id is not None
        ]
        return min(ids, default=None)

    actual = values(
        find_near_duplicate_groups(documents(rows)),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert actual == sort_rows(
        (doc_id, simhash, get_min_doc_id(simhash))
        for (doc_id, _), simhash in zip(rows, fingerprints)
    )


def test_single_shingle_fingerprint_matches_spark_xxhash64():
    (row,) = (
        documents([(1, "Éa  B\nc")])
        .select(fingerprint("text"), F.xxhash64(F.lit("Éa b c")))
        .collect()
    )
    assert row[0] == row[1]


def test_keeps_exactly_one_row_per_group():
    docs = documents([(7, "A b c"), (6, "a  b c"), (None, "a b C"), *EDGE_CASE_ROWS])
    deduped_df = drop_near_duplicates(docs)
    assert values(deduped_df, "doc_id") == [None, 6, 901, 904, 904, 905, 906]
    assert_columns_preserved(deduped_df, docs)


@pytest.mark.parametrize(("max_bits", "partitions"), [(2, None), (2, 2), (3, 6)])
def test_near_pairs_match_brute_force(max_bits, partitions):
    fingerprints = generate_clustered_fingerprints()
    pairs_df = pigeonhole.find_near_pairs(
        table(fingerprint=(pa.int64(), fingerprints)), max_bits, partitions
    )
    assert values(pairs_df, "neighbour", "fingerprint") == [
        pair for pair in combinations(fingerprints, 2) if distance(*pair) <= max_bits
    ]


def test_dense_cluster_gets_uneven_thresholds_without_losing_recall():
    fingerprints = generate_clustered_fingerprints()
    fitted_plan = pigeonhole.fit_plan(table(fingerprint=(pa.int64(), fingerprints)), 2)
    assert any(set(range(52, 64)).isdisjoint(bits) for bits in fitted_plan.partitions)
    near_pairs = {
        pair for pair in combinations(fingerprints, 2) if distance(*pair) <= 2
    }
    allocations = set()
    for corpus_size in (10**3, 10**5, 10**9):
        plan = pigeonhole.SearchPlan(
            2, corpus_size, fitted_plan.partitions, fitted_plan.tables
        )
        allocations |= set(
            map(tuple, plan.thresholds(np.array(fingerprints)).T.tolist())
        )
        batches = plan.probes(iter([pa.record_batch({"fingerprint": fingerprints})]))
        probes = {
            probe for batch in batches for probe in zip(*batch.to_pydict().values())
        }
        masks = [signed(sum(1 << bit for bit in bits)) for bits in plan.indexed()]
        assert all(
            any(
                (query, part, other & mask) in probes for part, mask in enumerate(masks)
            )
            for other, query in near_pairs
        )
    assert allocations > {(0, 0, 0, -1), (-1, -1, -1, 2)}


def test_threshold_allocation_has_minimum_cost():
    costs = list(np.random.default_rng(0).random((4, 5, 30)).cumsum(axis=1))
    thresholds, cost = pigeonhole.allocate_thresholds(costs)
    valid_allocations = [
        allocation for allocation in product(range(5), repeat=4) if sum(allocation) == 4
    ]
    totals = [
        sum(part[units] for part, units in zip(costs, allocation))
        for allocation in valid_allocations
    ]
    assert cost == pytest.approx(np.min(totals, axis=0))
    assert cost == pytest.approx(
        sum(
            part[threshold + 1, np.arange(30)]
            for part, threshold in zip(costs, thresholds)
        )
    )
    assert (thresholds.sum(axis=0) == 0).all()


def test_connected_components_on_graph_spanning_multiple_tasks():
    nodes = Random(0).sample(range(-500, 500), 150)
    edges = [
        *pairwise(nodes[:80]),
        *((nodes[80], node) for node in nodes[80:140]),
        *pairwise(nodes[140:] * 2),
    ]
    Random(1).shuffle(edges)
    src, dst = zip(*edges)
    components_df = connected_components(
        table(a=(pa.int64(), src), b=(pa.int64(), dst)), edges_per_task=50
    )
    roots = {
        node: min(members)
        for node, members in find_connected_components(nodes, edges).items()
    }
    assert values(components_df) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
