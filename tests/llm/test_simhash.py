"""Check SimHash components against a brute-force comparison of all fingerprint pairs."""

import random
import re
import string
from itertools import combinations

import numpy as np
import pytest
import xxhash

from rolemill.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    find_near_duplicates,
    find_hamming_edges,
)
from rolemill.session import create_local_df
from tests.llm.corpora import documents, edge_case_documents, prose
from tests.rows import values

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER_CASE))
    shingles = (
        [" ".join(words[n : n + 4]) for n in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(nodes: set[int], edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def pairs_within_radius(nodes: set[int], radius: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(nodes, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def brute_force(rows: list[tuple]) -> list[tuple]:
    """Return (doc_id, fingerprint, component_id) for each document by comparing all pairs."""
    hashes = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    nodes = {node for _, node in hashes}
    components = reference_components(nodes, pairs_within_radius(nodes, 4))
    min_ids = {}
    for doc_id, node in sorted(hashes, key=lambda row: (row[0] is None, row[0])):
        min_ids.setdefault(components[node], doc_id)
    return sorted(
        ((doc_id, node, min_ids[components[node]]) for doc_id, node in hashes), key=repr
    )


def test_masks_cover_every_four_bit_difference():
    masks = np.array(covering_masks(-1, 4)).view(np.uint64)
    flips = np.fromiter(
        map(sum, combinations([1 << bit for bit in range(64)], 4)), np.uint64
    )
    assert np.logical_or.reduce([flips & mask == 0 for mask in masks]).all()
    assert len(masks) == 31 and np.bitwise_count(masks).min() >= 32


@pytest.mark.parametrize(
    ("radius", "bucket_size"), [(0, 1), (2, 4), (4, 64), (4, 2048)]
)
def test_hamming_edge_components_match_brute_force_with_skewed_buckets(
    spark, radius, bucket_size
):
    rng = random.Random(radius)

    def flip_bits(node: int, num_bits: int, width: int = 64) -> int:
        return node ^ sum(1 << bit for bit in rng.sample(range(width), num_bits))

    chain = [rng.getrandbits(64)]
    for _ in range(200):
        chain.append(flip_bits(chain[-1], rng.choice([radius, radius, radius + 1])))
    dense_cluster = [
        flip_bits(2**64 - 1, rng.randint(0, 9), width=22) for _ in range(300)
    ]
    nodes = {node - 2**64 * (node >> 63) for node in (0, *chain, *dense_cluster)}
    edges_df = find_hamming_edges(
        create_local_df(spark, zip(nodes), "node long"), radius, bucket_size
    )
    actual = reference_components(nodes, values(edges_df, "node other"))
    assert actual == reference_components(nodes, pairs_within_radius(nodes, radius))


@pytest.fixture(scope="module")
def rows():
    """Return the edge-case documents plus a chain of near-duplicates, each one word apart."""
    words = prose("original", 900).split()
    revisions = []
    for step in range(60):
        words[step * 13] = f"edit{step}"
        revisions.append((1000 - step, " ".join(words)))
    reformatted = revisions[0][1].replace("a", "A").replace(" ", "\t")
    return [*edge_case_documents(), *revisions, (2000, reformatted)]


def test_components_match_brute_force(fragmented, rows):
    actual = values(
        find_near_duplicates(documents(fragmented, rows)),
        "doc_id fingerprint component_id",
    )
    unsigned = sorted(
        ((doc_id, node % 2**64, min_id) for doc_id, node, min_id in actual), key=repr
    )
    assert unsigned == brute_force(rows)
    assert len({row[2] for row in actual}) < len({row[1] for row in actual}) / 2


def test_drop_near_duplicates_keeps_one_row_per_component(cluster_like):
    input_df = documents(cluster_like, edge_case_documents())
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    assert values(deduplicated_df, "doc_id") == [
        None,
        -(2**63),
        1,
        4,
        5,
        6,
        7,
        7,
        2**63 - 1,
    ]


def test_drop_near_duplicates_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
