import random
from itertools import combinations, pairwise, product

import numpy as np
import pytest

from liftledger.llm.components import connected_components
from liftledger.llm.pigeonhole import (
    ProbePlan,
    allocate_thresholds,
    choose_part_count,
    find_hamming_pairs,
    group_correlated_bits,
)
from liftledger.llm.simhash import SimHashDedup
from tests.llm.brute_force import (
    distance,
    reference_simhash,
    reference_connected_components,
    to_signed_int64,
)
from tests.llm.support import documents, sort_rows, make_edge_case_rows, prose
from tests.support import table


def generate_clustered_fingerprints() -> list[int]:
    """Generate tight clusters of fingerprints, plus a skewed group (a third of all values) sharing the low 40 bits."""
    rng = random.Random(0)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(4))]
    flip_masks = {
        centre: [1 << bit for bit in rng.sample(range(64), 12)] for centre in centres
    }
    clustered = [
        centre ^ sum(rng.sample(flip_masks[centre], rng.randint(0, 4)))
        for centre in centres * 90
    ]
    return sorted(
        {
            to_signed_int64(value)
            for value in clustered
            + [rng.getrandbits(24) << 40 | 12345 for _ in range(200)]
        }
    )


@pytest.mark.parametrize(
    "text",
    ["", "One", "TWO  words", "É É É é", "a b c d", "x " * 70_000, prose(1, 300)],
    ids=len,
)
def test_fingerprint_matches_reference(text):
    assert SimHashDedup().fingerprint(text.encode()) == reference_simhash(text)


@pytest.mark.parametrize(
    ("limit", "n_parts", "max_bucket"),
    [(0, None, None), (2, 2, None), (2, 3, 20), (5, None, None)],
)
def test_hamming_pairs_match_brute_force(spark, limit, n_parts, max_bucket):
    hashes = generate_clustered_fingerprints()
    df = find_hamming_pairs(
        table(spark, "fingerprint long", zip(hashes)), limit, n_parts, max_bucket
    )
    assert sorted(map(tuple, df.collect())) == [
        pair for pair in combinations(hashes, 2) if distance(*pair) <= limit
    ]


def test_threshold_allocation_minimizes_cost():
    costs = np.random.default_rng(0).random((3, 4, 50)).cumsum(axis=1)
    for allocation, part_costs in zip(
        allocate_thresholds(costs).T, costs.transpose(2, 0, 1), strict=True
    ):
        candidates = [
            candidate
            for candidate in product(range(4), repeat=3)
            if sum(candidate) == 3
        ]
        assert tuple(allocation) == min(
            candidates, key=lambda candidate: part_costs[range(3), candidate].sum()
        )


def test_thresholds_skip_skewed_part(spark):
    rng = random.Random(1)
    shared_bits = sum(1 << bit for bit in range(0, 64, 3))
    skewed = [to_signed_int64(rng.getrandbits(64) | shared_bits) for _ in range(6_000)]
    uniform = [to_signed_int64(rng.getrandbits(64)) for _ in range(6_000)]
    plan = ProbePlan.fit(table(spark, "fingerprint long", zip(skewed + uniform)), 2)
    assert sorted(plan.parts[0]) == list(range(0, 64, 3))
    skew_thresholds, uniform_thresholds = plan.thresholds(
        np.array([skewed[0], uniform[0]])
    ).T
    assert (
        skew_thresholds[0] == -1
        and sorted(skew_thresholds) == [-1, 0, 1]
        and uniform_thresholds.tolist() == [0, 0, 0]
    )


def test_parts_cover_all_bits_and_widen_with_corpus_size():
    assert sorted(sum(group_correlated_bits(np.zeros((64, 64)), 5), ())) == list(
        range(64)
    )
    assert (choose_part_count(10**6, 2), choose_part_count(10**10, 2)) == (3, 2)


def test_connected_components_on_path_and_star_graphs(spark):
    nodes = random.Random(0).sample(range(-5_000, 5_000), 900)
    edges = [
        *pairwise(nodes[:300]),
        *((nodes[300], leaf) for leaf in nodes[301:800]),
        (nodes[800], nodes[801]),
    ]
    assert dict(
        connected_components(table(spark, "node long, other long", edges)).collect()
    ) == reference_connected_components(edges)


def test_clustering_of_edge_cases_and_near_duplicates_matches_brute_force(spark):
    base_text = prose(30, 3_000)
    rows = make_edge_case_rows() + [
        (30 + i, f"{base_text} {prose(i, 1 + 3 * i)}", "a") for i in range(12)
    ]
    hashes = [(doc_id, reference_simhash(text)) for doc_id, text, _ in rows]
    roots = reference_connected_components(
        [
            (left, right)
            for (_, left), (_, right) in product(hashes, hashes)
            if distance(left, right) <= 2
        ]
    )
    assert len(set(roots.values())) < len(roots)

    def min_doc_id(root: int) -> int | None:
        return min(
            (
                doc_id
                for doc_id, value in hashes
                if roots[value] == root and doc_id is not None
            ),
            default=None,
        )

    docs_df = documents(spark, rows)
    expected = [(doc_id, value, min_doc_id(roots[value])) for doc_id, value in hashes]
    assert sort_rows(SimHashDedup().mark(docs_df)) == sort_rows(expected)
    deduped_df = SimHashDedup().drop_near_copies(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert sort_rows(deduped_df.select("doc_id")) == sort_rows(
        zip(map(min_doc_id, set(roots.values())))
    )


def test_handles_empty_input_and_rejects_invalid_max_distance(spark):
    assert SimHashDedup().mark(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="distance"):
        SimHashDedup(max_distance=64)
