"""Stage-by-stage test of the corpus pipeline on a synthetic corpus with known bad records."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from rolemill.sources.scratch import materialize
from tests.llm.corpora import documents, insulting, edge_case_documents, prose
from tests.llm.test_packing import assert_round_trip
from tests.rows import collect_dicts, values


def write_corpus(spark, folder, rows: list[tuple], toxic: dict[int, int]) -> str:
    documents(spark, rows).write.parquet(str(folder / "documents.parquet"))
    labels = {
        "doc_id": pa.array(toxic, pa.int64()),
        "toxic": pa.array(toxic.values(), pa.int32()),
    }
    pq.write_table(pa.table(labels), folder / "labels.parquet")
    return str(folder)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    texts = {
        n: (prose if n % 6 else insulting)(n, 30 + n % 50) for n in range(100, 1000)
    }
    original = prose("original", 3000)
    texts |= {
        2000: original,
        2001: original.replace(" ", "\n "),
        2002: f"{original} Signed.",
    }
    rows = [
        *edge_case_documents(),
        *((n, text, "abbbc"[n % 5]) for n, text in texts.items()),
    ]
    folder = write_corpus(
        spark, tmp_path, rows, {n: int(n % 6 == 0) for n in range(100, 800)}
    )
    expected_removals = {
        "toxicity": list(range(102, 1000, 6)),
        "exact_dedup": [None, 2, 6, 6, 2001],
        "simhash_near_dedup": [3, 2002],
    }

    input_df = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, input_df, folder))
        before, after = (
            Counter(values(df, "doc_id text source")) for df in (input_df, output_df)
        )
        assert output_df.dtypes == input_df.dtypes and after.keys() <= before.keys()
        if name in expected_removals:
            removed_ids = (doc_id for doc_id, *_ in (before - after).elements())
            assert Counter(removed_ids) == Counter(expected_removals[name])
        input_df = output_df
    assert {after[row] for row in before} == {0, 1, 2, 3}

    segments = collect_dicts(corpus_pipeline.run(spark, folder))
    assert assert_round_trip(segments, list(after.elements()), 1024) < 0.03


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], {})).isEmpty()
