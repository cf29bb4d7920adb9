"""Check each corpus query on the sample tables against SQL, brute force or held-out labels."""

import html
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from rolemill.llm import queries, queries_sql
from rolemill.llm.tokens import TOKEN_ID, resolve_tokenizer_path
from tests.llm import test_lm_scoring, test_mixing, test_sharding, test_simhash
from tests.rows import collect_dicts, values
from tests.sql import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def texts(spark, sample_dir) -> dict[int, str]:
    return dict(
        values(queries.read_table(spark, sample_dir, "documents"), "doc_id text")
    )


def fold_of(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def test_packed_segment_checksums_match_token_ids(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER))
    ids = {
        n: np.array([*tokenizer.encode(text).ids, 0], TOKEN_ID)
        for n, text in texts.items()
    }
    segments = collect_dicts(queries.packed_sequences(spark, sample_dir))
    for segment in segments:
        segment_tokens = ids[segment["doc_id"]][segment["start"] :][: segment["length"]]
        assert segment["ids_crc32"] == zlib.crc32(segment_tokens.tobytes())
    total_tokens = sum(segment["length"] for segment in segments)
    assert total_tokens == sum(map(len, ids.values()))
    assert total_tokens >= 0.99 * 1024 * len(
        {segment["sequence_id"] for segment in segments}
    )


def test_page_articles_extracts_article_text_blocks(spark, sample_dir):
    def extract_text(page: str) -> str:
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )

    pages = values(queries.read_table(spark, sample_dir, "pages"), "page_id url html")
    expected = [
        (n, url, extract_text(page), len(extract_text(page))) for n, url, page in pages
    ]
    assert (
        values(queries.page_articles(spark, sample_dir), "page_id url text n_chars")
        == expected
    )


@pytest.mark.parametrize(
    ("query", "label", "fold", "threshold", "accuracy"),
    [
        (queries.toxicity_scores, "toxic", (5, 0), 0.5, 0.93),
        (queries.quality_scores, "quality", (4, 2), 0.7, 0.98),
    ],
)
def test_classifier_meets_balanced_accuracy_on_held_out_labels(
    spark, large_sample_dir, query, label, fold, threshold, accuracy
):
    scores = query(spark, large_sample_dir).toPandas()
    assert scores.held_out.tolist() == [
        fold_of(n, fold[0]) == fold[1] for n in scores.doc_id
    ]
    assert scores.predicted.equals((scores.score >= threshold).astype("int32"))
    labels = queries.read_table(spark, large_sample_dir, "labels").toPandas()
    holdout = scores[scores.held_out].merge(labels)
    assert (holdout.predicted == holdout[label]).groupby(
        holdout[label]
    ).mean().mean() >= accuracy


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_copies, queries_sql.EXACT_DUPLICATES),
        (queries.nearest_vectors, queries_sql.NEAREST_VECTORS),
    ],
    ids=["copies", "vectors"],
)
def test_query_matches_reference_sql(spark, large_sample_dir, query, statement):
    assert_same_rows(
        query(spark, large_sample_dir).toArrow(), run_sql(statement, large_sample_dir)
    )


def test_near_duplicates_match_brute_force(spark, sample_dir, texts):
    reference = test_simhash.brute_force(texts.items())
    expected = [
        (n, f"{bits:016x}", component_id) for n, bits, component_id in reference
    ]
    result_df = queries.near_duplicates(spark, sample_dir)
    assert values(result_df, "doc_id fingerprint component_id") == sorted(expected)


def test_source_mix_meets_targets(spark, sample_dir):
    result = queries.source_mix(spark, sample_dir).toArrow()
    assert_same_rows(result, run_sql(queries_sql.SOURCE_SIZES, sample_dir))
    test_mixing.assert_valid_mix(result.to_pylist())
    assert all(
        row["taken"] == row["size"] * row["copies"] for row in result.to_pylist()
    )


def test_language_model_scores_match_brute_force(spark, sample_dir, texts):
    result_df = queries.language_model_scores(spark, sample_dir)
    reference = test_lm_scoring.brute_force(
        texts.items(), lambda n: fold_of(n, 7) != 2, 3
    )
    expected = [(*row, fold_of(row[0], 7) == 2) for row in reference]
    assert values(result_df, f"{test_lm_scoring.COLUMNS} held_out") == expected


def test_adding_shard_moves_documents_only_to_new_shard(spark, sample_dir, texts):
    result_df = queries.document_shards(spark, sample_dir)
    test_sharding.assert_contiguous_positions(result_df)
    assert values(result_df, "doc_id size text_crc32") == [
        (n, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for n, text in texts.items()
    ]
    assert set(values(result_df, "shard")) == set(range(24))
    assert set(values(result_df.where("shard != grown_shard"), "grown_shard")) == {24}
