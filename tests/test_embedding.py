"""Tests for text chunking, encoders, and the pipelines that maintain the embeddings table."""

import itertools
import os
import sys
from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import strategies as st
from hypothesis import given, settings
from pyspark import TaskContext
from pyspark.errors import PythonException

from rolemill.functions.encoders import (
    HashingEncoder,
    OnnxEncoder,
    SentenceEncoder,
    encode,
)
from rolemill.operators.chunks import split_text
from rolemill.plans import embed
from rolemill.plans.search import run_search, exact_retrieval, searchable_chunks
from rolemill.queries import embedding
from rolemill.queries.search import search_jobs_from_text
from rolemill.rules import ChunkingConfig
from rolemill.schemas import (
    JOB_EMBEDDINGS,
    PROFILES,
    SEARCH_REQUESTS,
    SERVED_JOBS,
    SKILLS,
)
from rolemill.session import create_local_df, session_setting
from rolemill.sources.inputs import open_tables, open_target
from tests.failures import stopping_at_commit
from tests.plans import plan_of, shuffled_columns, written_frames
from tests.rows import (
    PLAIN_TEXT,
    at_hour,
    chunk,
    collect_dicts,
    make_vector,
    make_df,
    job,
    request,
    values,
    write_tables,
)
from tests.tiny_model import write_tiny_model

MODEL = embed.EmbeddingModel("enc-v2")


def collect_chunks(spark, texts: list, chunking: ChunkingConfig) -> list[list[str]]:
    chunks_df = split_text(
        create_local_df(spark, enumerate(texts), "n int, text string"), "text", chunking
    )
    chunks_by_text = [[] for _ in texts]
    for text_index, chunk_index, chunk_text in values(
        chunks_df, "n chunk_index chunk_text"
    ):
        assert chunk_index == len(chunks_by_text[text_index])
        chunks_by_text[text_index].append(chunk_text)
    return chunks_by_text


def collect_embeddings(spark, texts: list, encoder=HashingEncoder()) -> np.ndarray:
    embeddings_df = create_local_df(spark, zip(texts), "text string").select(
        encode("text", encoder)
    )
    return np.array(embeddings_df.toArrow().column(0).to_pylist())


def test_chunking_stops_at_first_window_reaching_end_of_text(spark):
    texts = [
        "😀" * length for length in (0, 1200, 1201, 2250, 2251, 105_150, 67_350, 67_351)
    ]
    lengths = [
        list(map(len, chunks))
        for chunks in collect_chunks(spark, texts, ChunkingConfig())
    ]
    assert lengths[:5] == [[], [1200], [1200, 151], [1200] * 2, [1200, 1200, 151]]
    assert lengths[5:] == [[1200] * 100, [1200] * 64, [1200] * 64 + [151]]


def test_chunking_does_not_truncate_very_long_text(spark):
    text = "é".join(map(str, range(500_000)))
    [[first_chunk, *remaining_chunks]] = collect_chunks(spark, [text], ChunkingConfig())
    assert (
        first_chunk + "".join(chunk_text[150:] for chunk_text in remaining_chunks)
        == text
    )


@settings(max_examples=6, deadline=None, database=None)
@given(
    st.lists(st.text("ab😀 \n\xa0", max_size=30), min_size=20),
    st.integers(1, 5),
    st.integers(0, 4),
)
def test_chunks_match_stripped_non_blank_sliding_windows(spark, texts, step, overlap):
    def split_into_windows(text: str) -> list[str]:
        starts = range(0, max(len(text) - overlap, 1), step)
        return [text[start : start + step + overlap].strip() for start in starts]

    expected = [list(filter(None, split_into_windows(text.strip()))) for text in texts]
    assert (
        collect_chunks(spark, texts, ChunkingConfig(step + overlap, overlap))
        == expected
    )


@pytest.mark.parametrize(("size", "overlap"), [(0, 0), (-1, 0), (5, -1), (5, 5)])
def test_invalid_chunking_config_is_rejected(size, overlap):
    with pytest.raises(ValueError, match="overlap"):
        ChunkingConfig(size, overlap)


def test_embedding_uses_full_text_and_is_independent_of_other_rows(spark):
    texts = [
        "",
        "?!",
        "pear",
        "plum",
        PLAIN_TEXT * 200 + "pear",
        PLAIN_TEXT * 200 + "plum",
    ]
    vectors = collect_embeddings(spark, texts)
    assert np.linalg.norm(vectors, axis=1) == pytest.approx(1)
    assert len(np.unique(vectors[1:], axis=0)) == len(texts) - 1
    assert (
        collect_embeddings(spark, texts[::-1] * 400)[: len(texts)] == vectors[::-1]
    ).all()


def test_queries_are_encoded_like_chunks(spark, tmp_path):
    texts = [None, "　", " pear tree\n"]
    requests = [request(n, query_text=text) for n, text in enumerate(texts)]
    result_df = embedding.embed_queries(
        spark, write_tables(tmp_path, {SEARCH_REQUESTS: requests})
    )
    vector = collect_embeddings(spark, ["pear tree"])[0].tolist()
    assert collect_dicts(result_df) == [
        {"request_id": 2, "query_text": "pear tree", "embedding": vector}
    ]


def test_jobs_with_same_title_have_higher_mean_similarity(spark, sample_dir):
    jobs_df = (
        open_tables(spark, sample_dir).read(SERVED_JOBS).filter("title IS NOT NULL")
    )
    first_chunks_df = embedding.embed_chunks(spark, sample_dir).filter(
        "chunk_index = 0"
    )
    titles, vectors = map(
        np.array,
        zip(*values(first_chunks_df.join(jobs_df, "job_id"), "title embedding")),
    )
    similarity = vectors @ vectors.T
    same_title_mask = titles[:, None] == titles
    assert (
        similarity[np.triu(same_title_mask, 1)].mean()
        > similarity[~same_title_mask].mean()
    )


def test_onnx_encoder_mean_pools_all_tokens_of_long_text(spark, tmp_path):
    vocabulary = ["unknown", "pear", "plum"]
    encoder = OnnxEncoder(
        *write_tiny_model(tmp_path, vocabulary), max_tokens=4, batch_size=2
    )
    vectors = collect_embeddings(
        spark, ["pear", "pear " * 30 + "plum " * 40, "plum quince"] * 8, encoder
    )
    expected = [
        make_vector(0, 1),
        make_vector(0, 0.6, 0.8),
        make_vector(0.5**0.5, 0, 0.5**0.5),
    ]
    assert vectors == pytest.approx(np.array(expected * 8))


def test_sentence_encoder_loads_model_by_name(monkeypatch):
    def make_fake_model(name):
        return SimpleNamespace(
            encode=lambda texts, batch_size: (name, texts, batch_size)
        )

    fake_module = SimpleNamespace(SentenceTransformer=make_fake_model)
    monkeypatch.setitem(sys.modules, "sentence_transformers", fake_module)
    assert SentenceEncoder("small").load()(["pear"]) == ("small", ["pear"], 32)


@pytest.mark.parametrize("vector", [[1.0] * 383, make_vector(), make_vector(np.nan)])
def test_invalid_vectors_fail_run_without_storing_rows(spark, warehouse, vector):
    @dataclass
    class InvalidVectorEncoder:
        def load(self):
            return lambda texts: np.array([vector] * len(texts))

    jobs_df = make_df(spark, SERVED_JOBS, [job()])
    with pytest.raises(PythonException, match="the encoder"):
        embed.embed_pending(
            warehouse,
            jobs_df,
            embed.EmbeddingModel("faulty", InvalidVectorEncoder()),
            at_hour(0),
        )
    assert warehouse.read(JOB_EMBEDDINGS).isEmpty()


def test_task_retry_does_not_duplicate_or_double_count_rows(spark, warehouse):
    @dataclass
    class CrashingEncoder:
        def load(self):
            call_counter = itertools.count()

            def encode_texts(texts):
                if next(call_counter) == 2 and TaskContext.get().attemptNumber() == 0:
                    os._exit(1)
                return np.ones((len(texts), 384))

            return encode_texts

    jobs_df = make_df(spark, SERVED_JOBS, [job(str(n)) for n in range(200)])
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "5"):
        report = embed.embed_pending(
            warehouse,
            jobs_df,
            embed.EmbeddingModel("fragile", CrashingEncoder()),
            at_hour(0),
        )
    ids = values(warehouse.read(JOB_EMBEDDINGS), "embedding_id")
    assert report.chunks_embedded == len(ids) == len(set(ids)) == 200


def test_pending_jobs_are_embedded_once_in_priority_order(spark, stocked):
    warehouse = stocked(
        {JOB_EMBEDDINGS: [chunk(1, "done"), chunk(2, "old", model_name="enc-v1")]}
    )
    job_rows = [
        job("done"),
        job("old", title="QA"),
        job("long", description_text=PLAIN_TEXT * 6),
    ]
    jobs_df = make_df(spark, SERVED_JOBS, job_rows)
    with stopping_at_commit(1):
        embed.embed_pending(warehouse, jobs_df, MODEL, at_hour(1))

    first_report = embed.embed_pending(warehouse, jobs_df, MODEL, at_hour(1), limit=1)
    assert first_report == embed.EmbeddingReport(1, 2, "enc-v2", 384, 1200, 150)
    assert (
        embed.embed_pending(warehouse, jobs_df, MODEL, at_hour(2)).jobs_processed == 1
    )
    version = warehouse.version
    assert (
        embed.embed_pending(warehouse, jobs_df, MODEL, at_hour(3)).chunks_embedded == 0
    )
    assert warehouse.version == version

    embeddings_df = warehouse.read(JOB_EMBEDDINGS)
    assert len(set(values(embeddings_df, "embedding_id"))) == 5
    expected_hours = [("done", 0), ("long", 1), ("long", 1), ("old", 0), ("old", 2)]
    assert values(embeddings_df, "job_id created_at") == [
        (job_id, at_hour(hour)) for job_id, hour in expected_hours
    ]


def test_reembedding_preserves_ids_and_deletes_obsolete_chunks(spark, stocked):
    existing_chunks = [
        chunk(1, "a"),
        chunk(2, "a", chunk_index=5),
        chunk(3, "a", model_name="enc-v1"),
    ]
    warehouse = stocked({JOB_EMBEDDINGS: [*existing_chunks, chunk(4, "b")]})
    jobs_df = make_df(
        spark,
        SERVED_JOBS,
        [job("a", ingested_at=at_hour(1)), job("b", ingested_at=None)],
    )
    assert (
        embed.embed_outdated(warehouse, jobs_df, MODEL, at_hour(2)).chunks_embedded == 1
    )
    assert (
        embed.embed_outdated(warehouse, jobs_df, MODEL, at_hour(3)).chunks_embedded == 0
    )
    remaining_rows = values(warehouse.read(JOB_EMBEDDINGS), "embedding_id created_at")
    assert remaining_rows == [(1, at_hour(2)), (3, at_hour(0)), (4, at_hour(0))]


def test_pruning_removes_invalid_embeddings_and_is_idempotent(spark, stocked):
    invalid_chunks = [
        chunk(2, "x", [], model_name="enc-v1"),
        chunk(3, "x", []),
        chunk(4, "b", make_vector()),
    ]
    warehouse = stocked({JOB_EMBEDDINGS: [chunk(1, "a"), *invalid_chunks]})
    jobs_df = make_df(spark, SERVED_JOBS, [job("a"), job("b")])
    pruned_rows = values(
        embed.prune_vectors(warehouse, jobs_df, "enc-v2"), "embedding_id reason"
    )
    assert pruned_rows == [(2, "old_model"), (3, "orphan"), (4, "bad_vector")]
    assert collect_dicts(
        spark.read.parquet(*warehouse.parts(JOB_EMBEDDINGS).folders())
    ) == [chunk(1, "a")]
    assert embed.prune_vectors(warehouse, jobs_df, "enc-v2").isEmpty()


def test_model_is_loaded_once_per_worker(spark, tmp_path):
    @dataclass
    class LoadTrackingEncoder:
        def load(self):
            with open(tmp_path / "loads", "a") as load_log:
                print(os.getpid(), file=load_log)
            return lambda texts: np.ones((len(texts), 384))

    texts_df = spark.range(0, 200, 1, 50).selectExpr("string(id) AS text")
    texts_df.select(encode("text", LoadTrackingEncoder())).write.format("noop").mode(
        "overwrite"
    ).save()
    worker_pids = (tmp_path / "loads").read_text().split()
    assert len(worker_pids) == len(set(worker_pids))


def test_embedding_and_search_avoid_shuffling_text_and_vectors(large_warehouse):
    jobs_df, requests_df = map(large_warehouse.read, (SERVED_JOBS, SEARCH_REQUESTS))
    with written_frames() as captured_dfs:
        assert embed.embed_pending(
            large_warehouse, jobs_df, MODEL, at_hour(900)
        ).chunks_embedded
    assert not {"chunk_text", "embedding"} & shuffled_columns(
        "".join(map(plan_of, captured_dfs))
    )

    assert embed.embed_outdated(
        large_warehouse, jobs_df, MODEL, at_hour(900)
    ).chunks_embedded
    with written_frames() as captured_dfs:
        retrieve = exact_retrieval(searchable_chunks(large_warehouse, MODEL.name))
        captured_dfs.append(run_search(large_warehouse, requests_df, retrieve).matches)
    shuffled = shuffled_columns("".join(map(plan_of, captured_dfs)))
    assert "job_id" in shuffled and "embedding" not in shuffled


def test_text_search_uses_one_encoder_and_reuses_stored_embeddings(spark, tmp_path):
    encoder = OnnxEncoder(*write_tiny_model(tmp_path, ["unknown", "pear", "plum"]))
    tables = {
        SERVED_JOBS: [
            job(word, description_text=f"{word} " * 99) for word in ("pear", "plum")
        ],
        SEARCH_REQUESTS: [
            request(n, query_text=text, query_embedding=None, top_k="1")
            for n, text in enumerate(["plum", "pear pear plum"])
        ],
        PROFILES: [],
        SKILLS: [],
    }
    input_dir = write_tables(tmp_path / "tables", tables)
    target_dir = str(tmp_path / "lake")
    versions = []
    for _ in range(2):
        matches_df = search_jobs_from_text(spark, input_dir, encoder, target_dir)
        assert values(matches_df, "request_id job_id") == [(0, "plum"), (1, "pear")]
        versions.append(open_target(spark, target_dir).parts(JOB_EMBEDDINGS))
    assert versions[0] == versions[1]
