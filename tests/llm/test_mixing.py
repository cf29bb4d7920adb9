"""Tests for source mixing against reference water-filling and Pareto sampling implementations."""

import itertools
import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rolemill.llm.mixing import allocate_copies, assign_cyclic_weights, mix_documents
from rolemill.session import create_local_df
from tests.llm.corpora import documents, edge_case_documents, prose
from tests.plans import plan_of
from tests.rows import collect_dicts, values


def reference_targets(sizes: dict[str | None, int], cycle=(5, 2, 1)) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: cycle[n % len(cycle)] for n, name in enumerate(names)}
    targets = {}
    while True:
        remaining, uncapped = (
            sum(sizes.values()) - sum(targets.values()),
            weights.keys() - targets.keys(),
        )
        shares = {
            name: remaining * weights[name] / sum(map(weights.get, uncapped))
            for name in uncapped
        }
        capped = {
            name: 3 * sizes[name] for name in uncapped if shares[name] > 3 * sizes[name]
        }
        if not capped:
            return targets | shares
        targets |= capped


def assert_valid_mix(allocations: list[dict]) -> None:
    by_source = defaultdict(list)
    for row in allocations:
        by_source[row["source"]].append(row)
    sizes = {
        name: sum(row["size"] for row in source_rows)
        for name, source_rows in by_source.items()
    }
    for name, target in reference_targets(sizes).items():
        source_rows, rate = by_source[name], target / max(sizes[name], 1)
        for row in source_rows:
            assert (row["source_size"], row["target"]) == (
                sizes[name],
                pytest.approx(target),
            )
            assert math.floor(rate) <= row["copies"] <= math.ceil(rate) <= 3
        allocated_size = sum(row["size"] * row["copies"] for row in source_rows)
        assert (
            abs(allocated_size - target)
            <= max(row["size"] for row in source_rows) / 2 + 1e-6
        )


@pytest.fixture(scope="module")
def rows():
    sources = ["hot"] * 12 + ["Zeta", "alpha", "alpha", "é", "é", "é", None, None]
    regular_rows = [
        (n, prose(n, 1 + n * 7 % 90), sources[n % 20]) for n in range(100, 1500)
    ]
    edge_case_rows = [
        (doc_id, text, "tiny") for doc_id, text in edge_case_documents()[:-1]
    ]
    return [
        *regular_rows,
        *edge_case_rows,
        (8, "", "blank"),
        (*edge_case_documents()[-1], "hot"),
    ]


def run_allocation(input_df) -> list[dict]:
    return collect_dicts(
        allocate_copies(input_df, assign_cyclic_weights(input_df, (5, 2, 1)))
    )


def test_allocations_approximate_capped_targets_regardless_of_partitioning(
    cluster_like, rows
):
    allocations = run_allocation(documents(cluster_like, rows))
    sizes = [
        (n, len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))) for n, text, _ in rows
    ]
    assert Counter((row["doc_id"], row["size"]) for row in allocations) == Counter(
        sizes
    )
    assert_valid_mix(allocations)
    repartitioned_allocations = run_allocation(documents(cluster_like, rows[::-1], 8))
    assert sorted(map(repr, repartitioned_allocations)) == sorted(
        map(repr, allocations)
    )


def test_mix_replicates_complete_rows_as_allocated(spark, rows):
    input_df = documents(spark, rows)
    mixed_df = mix_documents(input_df, assign_cyclic_weights(input_df, (5, 2, 1)))
    expected = Counter()
    for row in run_allocation(input_df):
        expected[row["doc_id"]] += row["copies"]
    assert (
        mixed_df.dtypes == input_df.dtypes
        and Counter(values(mixed_df, "doc_id")) == expected
    )


def test_samples_lowest_pareto_ranks_with_unequal_inclusion_probabilities(spark):
    input_df = documents(spark, [(n, "two words", "only") for n in range(4000)])
    weights_df = create_local_df(
        spark, [("only", 1.0), ("absent", 9.0)], "source string, weight double"
    )
    importance = F.expr("if(doc_id % 2 = 0, 1, 4)")
    result_df = allocate_copies(
        input_df, weights_df, share=1.25, importance=importance, seed=7
    )
    sampled_ids = set(values(result_df.filter("copies = 2"), "doc_id"))

    def compute_rank(doc_id: int, hash_value: int) -> float:
        probability = 0.4 if doc_id % 2 else 0.1
        uniform = hash_value % 2**64 / 2**64
        return uniform / (1 - uniform) / (probability / (1 - probability))

    hashes = values(
        input_df.selectExpr("doc_id", "xxhash64(7, doc_id, text) AS bits"),
        "doc_id bits",
    )
    assert sampled_ids == {
        doc_id
        for doc_id, _ in sorted(hashes, key=lambda row: compute_rank(*row))[:1000]
    }
    assert sum(doc_id % 2 for doc_id in sampled_ids) == pytest.approx(800, abs=40)


def test_allocation_excludes_unweighted_sources_and_respects_cap(spark):
    input_df = documents(spark, [(1, "a b", "wanted"), (2, "word " * 50, "other")])
    weights_df = create_local_df(
        spark, [("wanted", 1.0)], "source string, weight double"
    )
    assert values(allocate_copies(input_df, weights_df), "doc_id target copies") == [
        (1, 6, 3),
        (2, 0, 0),
    ]


def test_assigns_weights_to_many_sources_without_single_partition_shuffle(fragmented):
    names = [*sorted(["", *(f"{'aZé～😀'[n % 5]}{n}" for n in range(3000))]), None]
    weights_df = assign_cyclic_weights(
        documents(fragmented, [(1, "", name) for name in names]), (5, 2, 1)
    )
    assert dict(values(weights_df, "source weight")) == dict(
        zip(names, itertools.cycle((5, 2, 1)))
    )
    assert "SinglePartition" not in plan_of(weights_df)
    assert (
        max(values(weights_df.groupBy(F.spark_partition_id()).count(), "count"))
        < len(names) / 3
    )


def test_empty_input_returns_no_allocations(spark):
    assert run_allocation(documents(spark, [])) == []
