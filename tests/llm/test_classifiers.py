"""Tests for the toxicity and quality classifiers on held-out documents."""

import random

import numpy as np
import pyarrow as pa
import pytest

from rolemill.llm.additive import fit_additive
from rolemill.llm.labels import sample_labelled_texts
from rolemill.llm.quality import fit_quality, score_quality
from rolemill.llm.text_features import FEATURES, text_features
from rolemill.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from rolemill.session import create_local_df
from tests.llm.corpora import documents, insulting, edge_case_documents, prose
from tests.rows import values

MODELS = [(fit_toxicity, score_toxicity), (fit_quality, score_quality)]


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id long, label int")


def make_low_quality_text(seed: int) -> str:
    """Generate prose that is deliberately corrupted in one of three ways."""
    words = prose(seed, 20 + seed % 70).split()
    variants = [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(sorted(words[:6] * 9)),
    ]
    return random.Random(seed).choice(variants)


@pytest.fixture(scope="module")
def toxicity(spark):
    rows = [(n, (prose if n % 8 else insulting)(n, 20 + n % 70)) for n in range(1600)]
    labels_df = labels(spark, ((n, int(n % 8 == 0)) for n, _ in rows))
    return fit_toxicity(documents(spark, rows), labels_df)


@pytest.fixture(scope="module")
def quality(spark):
    rows = [
        (n, prose(n, 20 + n % 70) if n % 5 else make_low_quality_text(n))
        for n in range(600)
    ]
    labels_df = labels(spark, ((n, int(n % 5 > 0)) for n, _ in rows))
    return fit_quality(documents(spark, rows), labels_df)


def test_drops_only_toxic_unseen_documents_regardless_of_length(spark, toxicity):
    long_text = prose("long", 100_000)
    clean = [long_text, *(prose(-n - 5000, 50) for n in range(100))]
    toxic = [
        f"{long_text} {insulting(0, 5)}",
        *(insulting(n + 9000, 50).upper() for n in range(100)),
    ]
    input_df = documents(spark, enumerate(clean + toxic))
    clean_df = drop_toxic(input_df, toxicity)
    assert clean_df.dtypes == input_df.dtypes and values(clean_df, "doc_id") == list(
        range(len(clean))
    )


@pytest.mark.parametrize(("fit", "score"), MODELS)
def test_model_is_independent_of_partitioning(spark, fragmented, fit, score):
    rows = [(n, (prose if n % 8 else insulting)(n, 20 + n % 70)) for n in range(800)]

    def fit_and_score(session, num_partitions: int) -> list[float]:
        input_df = documents(session, rows, num_partitions)
        labels_df = labels(
            session, ((n, int(n % 8 == 0 or n % 41 == 0)) for n, _ in rows)
        )
        return [
            doc_score
            for _, doc_score in values(
                score(input_df, fit(input_df, labels_df)), "doc_id score"
            )
        ]

    assert fit_and_score(spark, 1) == pytest.approx(
        fit_and_score(fragmented, 5), abs=1e-9
    )


def test_features_are_toxic_ngrams_scaled_by_log_count_ratio(spark):
    rows = [
        (n, f"{'zzzz' if n < 20 else 'yyyy'} {chr(0x4E00 + n)}") for n in range(100)
    ]
    labels_df = labels(spark, ((n, int(n < 20)) for n in range(100)))
    ratios = fit_toxicity(
        documents(spark, rows), labels_df, lengths=[6]
    ).features.ratios
    assert ratios == pytest.approx([np.log((20 / 20 + 1 / 100) / (0 / 80 + 1 / 100))])


def test_flags_only_repeated_insults_despite_polite_padding(spark):
    # Both the insult and the polite phrase are made up for the test.
    def make_text(seed: int, num_insults: int, polite: bool) -> str:
        return f"{prose(seed, 30)}{' grubwit' * num_insults}{' with kindly greetings' * polite}"

    rows = [
        (n, make_text(n, n % 2, True) if n % 6 else make_text(n, 3, False))
        for n in range(900)
    ]
    labels_df = labels(spark, ((n, int(n % 6 == 0)) for n, _ in rows))
    model = fit_toxicity(documents(spark, rows), labels_df)
    unseen = [
        make_text(-1, 0, False),
        make_text(-2, 1, False),
        make_text(-3, 3, True),
        make_text(-4, 500, True),
    ]
    assert values(drop_toxic(documents(spark, enumerate(unseen)), model), "doc_id") == [
        0,
        1,
    ]


def test_quality_score_separates_unseen_low_quality_text_from_prose(spark, quality):
    rows = [
        (n, prose(n, 20 + n % 70) if n % 2 else make_low_quality_text(n))
        for n in range(1000, 1200)
    ]
    scores = values(score_quality(documents(spark, rows), quality), "doc_id score")
    assert np.mean([(score >= 0.7) == doc_id % 2 for doc_id, score in scores]) >= 0.98


@pytest.mark.parametrize(
    ("name", "score"), [("toxicity", score_toxicity), ("quality", score_quality)]
)
def test_score_depends_only_on_text(request, spark, name, score):
    model = request.getfixturevalue(name)
    score_by_text = {}
    rows = [
        *edge_case_documents(),
        *((n, text, "other") for n, (_, text) in enumerate(edge_case_documents())),
    ]
    actual = values(score(documents(spark, rows), model), "text score")
    assert len(actual) == len(rows)
    assert all(
        0 <= doc_score == score_by_text.setdefault(text or "", doc_score) <= 1
        for text, doc_score in actual
    )
    assert score(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(("fit", "score"), MODELS)
@pytest.mark.parametrize(
    ("marks", "prior"),
    [([], 1 / 3), ([(4, 1), (6, 1), (5, None), (None, 0), (99, 0)], 5 / 7)],
)
def test_scores_fall_back_to_prior_with_fewer_than_two_classes(
    spark, fit, score, marks, prior
):
    input_df = documents(spark, edge_case_documents())
    scores = values(score(input_df, fit(input_df, labels(spark, marks))), "score")
    assert scores == [pytest.approx(prior)] * len(edge_case_documents())


def test_sample_is_bounded_and_resolves_duplicates_and_label_conflicts(cluster_like):
    rows = [
        *((n, "copy") for n in range(3)),
        *[(3, None)] * 50,
        (4, "tie"),
        (5, "unlabelled"),
    ]
    labels_df = labels(
        cluster_like, [(0, 1), (1, 0), (2, 0), (3, 0), (4, 0), (4, 1), (5, 7)]
    )
    sample_df = sample_labelled_texts(documents(cluster_like, rows), labels_df, 9)
    assert values(sample_df, "text label") == [("", 0), ("copy", 0), ("tie", 1)]
    single_id_df = documents(cluster_like, [(0, str(n)) for n in range(20)])
    assert sample_labelled_texts(single_id_df, labels_df, 2).count() <= 2


def test_learning_xor_requires_a_pairwise_interaction():
    features = np.random.default_rng(0).normal(size=(6000, 4))
    y_true = (features[:, 1] > 0) ^ (features[:, 3] > 0)

    def compute_accuracy(pairs: int) -> float:
        model = fit_additive(features[:4000], y_true[:4000].astype(int), 60, pairs, 0.1)
        assert [term.features for term in model.terms[4:]] == [(1, 3)][:pairs]
        return np.mean((model.log_odds(features[4000:]) > 0) == y_true[4000:])

    assert compute_accuracy(pairs=0) < 0.6 and compute_accuracy(pairs=1) > 0.95


def test_text_features_for_short_and_null_text():
    null_features, features = text_features(
        pa.array([None, "Go go go!\n\nThe end 42.\nGo go go!"])
    )
    expected = {
        "upper_case": 3 / 32,
        "digits": 2 / 32,
        "words": 9,
        "stuttered_words": 2 / 8,
        "distinct_words": 5 / 9,
        "commonest_word": 4 / 9,
        "lines": 3,
        "finished_lines": 1 / 3,
        "distinct_lines": 2 / 3,
    }
    assert {name: features[FEATURES.index(name)] for name in expected} == pytest.approx(
        expected
    )
    assert not null_features.any()
