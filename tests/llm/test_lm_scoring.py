"""Tests for n-gram automaton scores against the smoothing formula applied to raw counts."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rolemill.llm.automaton import Smoothing, build_automaton
from rolemill.llm.codecs import from_varints, to_varints
from rolemill.llm.lm_scoring import score_documents
from rolemill.llm.ngram_blocks import Block, build_token_blocks
from tests.llm.corpora import documents, edge_case_documents, prose
from tests.rows import values

COLUMNS = "doc_id n_tokens n_known train_tokens base_score score"
START, END = object(), object()


def tokenize(text: str | None) -> list:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return [START, *re.findall(r"[^\x20\x09-\x0D]+", lowered), END]


def brute_force(rows: list[tuple], is_training, order: int) -> list[tuple]:
    counts = Counter(
        tuple(tokens[start : start + length])
        for tokens in (tokenize(text) for doc_id, text in rows if is_training(doc_id))
        for length in range(1, order + 1)
        for start in range(len(tokens) - length + 1)
    )
    unigrams = {
        ngram: n for ngram, n in counts.items() if len(ngram) == 1 and ngram != (START,)
    }
    total = sum(unigrams.values())

    def compute_probability(ngram: tuple) -> float:
        if len(ngram) == 1:
            return (counts[ngram] + 1) / (total + len(unigrams) + 1)
        if not (context_count := counts[ngram[:-1]]):
            return compute_probability(ngram[1:])
        pseudocount = Smoothing().reserve(context_count)
        return (counts[ngram] + pseudocount * compute_probability(ngram[1:])) / (
            context_count + pseudocount
        )

    def score_document(doc_id: int | None, tokens: list) -> tuple:
        ngrams = [
            tuple(tokens[max(end - order, 0) : end])
            for end in range(2, len(tokens) + 1)
        ]
        n_known = sum(ngram[-1:] in unigrams for ngram in ngrams)
        base_score = math.fsum(
            math.log10(compute_probability(ngram[-1:])) for ngram in ngrams
        )
        score = math.fsum(math.log10(compute_probability(ngram)) for ngram in ngrams)
        return doc_id, len(ngrams), n_known, total, base_score, score

    results = [score_document(doc_id, tokenize(text)) for doc_id, text in rows]
    results.sort(key=lambda row: [(value is not None, value) for value in row])
    return [(*row[:4], *map(pytest.approx, row[4:])) for row in results]


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_scores_match_reference_across_blocks(fragmented, order):
    rows = [
        *edge_case_documents(),
        *((n, prose(n % 150, n % 150)) for n in range(10, 310)),
    ]
    corpus_df = documents(fragmented, rows)
    is_training = F.expr("doc_id % 4 != 0")
    result_df = score_documents(corpus_df, is_training, order, block_bytes=9000)
    expected = brute_force(
        rows, lambda doc_id: doc_id is not None and doc_id % 4, order
    )
    assert values(result_df, COLUMNS) == expected


@pytest.mark.parametrize("block_bytes", [1, 16, 40])
def test_ngrams_are_counted_exactly_once_at_block_boundaries(spark, block_bytes):
    rows = [(1, "a b a b c a b a"), (2, ""), (3, "b a b c"), (4, "a b c a b x")]
    corpus_df = documents(spark, rows, 1)
    result_df = score_documents(
        corpus_df, F.expr("doc_id < 4"), 4, block_bytes=block_bytes
    )
    assert values(result_df, COLUMNS) == brute_force(rows, lambda doc_id: doc_id < 4, 4)


def test_block_size_is_bounded_for_long_documents(spark):
    blocks_df = build_token_blocks(
        documents(spark, [(1, prose(1, 30_000))]), F.lit(True), 2, 8000
    )
    assert values(blocks_df, "size") == [1, *[1000] * 30]


def test_token_probabilities_sum_to_one_in_every_state():
    rng = np.random.default_rng(0)
    # Word 6 is out of vocabulary: it occurs only in the last document, which is held out.
    tokens = np.array([0, *rng.integers(0, 6, 90), 0, 6, 0])
    block = Block(tokens, word_hashes=rng.integers(0, 2**63, 7, np.uint64))
    counts = []
    for length in (1, 2, 3):
        ends, hashes = block.ngrams(length)
        counts.append(
            np.bincount(np.unique(hashes, return_inverse=True)[1], ends <= 91)
        )
    automaton, _ = build_automaton(block, counts, 91 + 6 + 1, Smoothing())
    assert len(automaton.failure_targets) > 20
    for state in range(len(automaton.failure_targets)):
        _, log_probs = automaton.step(np.full(7, state), np.arange(7))
        assert (10**log_probs).sum() == pytest.approx(1)


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 300))))
def test_varints_round_trip_regardless_of_magnitude_and_message_order(count_lists):
    offsets = np.cumsum([0, *map(len, count_lists)])
    messages = to_varints(np.array(sum(count_lists, []), np.int64), offsets)
    assert from_varints(pa.chunked_array([messages[::-1]])).tolist() == sum(
        count_lists[::-1], []
    )


def test_unseen_text_scores_higher_in_training_word_order_than_reversed(spark):
    phrases = [prose(n, 8) for n in range(20)]
    rows = [
        (n, " ".join(phrases[n * step % 20] for step in (1, 3, 7))) for n in range(200)
    ]
    unseen = f"{phrases[5]} {phrases[2]}"
    corpus_df = documents(
        spark, [*rows, (-1, unseen), (-2, " ".join(reversed(unseen.split())))]
    )
    result_df = score_documents(corpus_df, F.expr("doc_id >= 0")).filter("NOT training")
    (_, base_score, reversed_score), (_, _, forward_score) = values(
        result_df, "doc_id base_score score"
    )
    assert reversed_score < base_score < forward_score


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")], [(1, "some words")]])
def test_scores_are_zero_without_training_data(spark, rows):
    result_df = score_documents(documents(spark, rows), F.lit(False))
    assert values(result_df, "n_known train_tokens base_score score") == [
        (0, 0, 0, 0)
    ] * len(rows)
