"""Factories for valid synthetic rows of every table. Tests override only the fields they need."""

import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta, timezone
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from rolemill.schemas import Table

START = datetime(2025, 3, 1, tzinfo=timezone.utc)
PLAIN_TEXT = "We keep a small orchard and need help with the harvest. " * 4
EXTREME_LONGS = (-(2**63), -1, 1, 2**50 + 1, 2**63 - 1)


def at_hour(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def make_vector(*leading: float) -> list[float]:
    """Return the given values zero-padded to the full embedding dimension."""
    return [*map(float, leading), *[0.0] * (384 - len(leading))]


def job(job_id: str = "a", **fields: Any) -> dict:
    return {
        "job_id": job_id,
        "source": "arrayfeed",
        "source_native_id": job_id,
        "source_url": f"https://jobs.example/{job_id}",
        "apply_url": f"https://jobs.example/{job_id}/apply",
        "company": f"Orchard {job_id}",
        "title": "Fruit Picker",
        "location": "Remote",
        "salary_min": 0,
        "salary_max": 0,
        "tags": [],
        "description_text": PLAIN_TEXT,
        "published_at": at_hour(-48),
        "ingested_at": at_hour(-24),
        **fields,
    }


def raw_posting(job_id: str = "a", **fields: Any) -> dict:
    timestamps = {
        "published_at": "2025-01-01T00:00:00Z",
        "ingested_at": "2025-01-02T00:00:00Z",
    }
    return job(job_id, **{"description_html": "", **timestamps, **fields})


def item(native_id: Any, **fields: Any) -> dict:
    """Build an item in the array feed format."""
    return {
        "id": native_id,
        "url": f"https://jobs.example/{native_id}",
        "company": f"Orchard {native_id}",
        "position": "Fruit Picker",
        "description": f"<p>{PLAIN_TEXT}</p>",
        **fields,
    }


def response(
    payload_id: int, body: Any, source: str = "arrayfeed", hour: float = 0
) -> dict:
    """Build a feed payload row, serializing `body` to JSON unless it is a string or None."""
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    return {
        "payload_id": payload_id,
        "source": source,
        "fetched_at": at_hour(hour),
        "body": text,
    }


def chunk(
    embedding_id: int, job_id: str, embedding: list | None = None, **fields: Any
) -> dict:
    return {
        "embedding_id": embedding_id,
        "job_id": job_id,
        "chunk_index": 0,
        "chunk_text": f"passage {embedding_id}",
        "embedding": make_vector(1) if embedding is None else embedding,
        "model_name": "enc-v2",
        "created_at": at_hour(0),
        **fields,
    }


def request(request_id: int = 1, **fields: Any) -> dict:
    return {
        "request_id": request_id,
        "channel": "web",
        "profile_id": 1,
        "query_text": "orchard work",
        "query_embedding": make_vector(1),
        "requested_at": at_hour(0),
        **fields,
    }


def profile(profile_id: int = 1, **fields: Any) -> dict:
    return {
        "profile_id": profile_id,
        "display_name": f"Candidate {profile_id}",
        "target_roles": [],
        "preferred_locations": [],
        "remote_only": False,
        "created_at": at_hour(-500),
        "updated_at": at_hour(-400),
        **fields,
    }


def skill(skill_id: int, profile_id: int, name: str) -> dict:
    return {
        "skill_id": skill_id,
        "profile_id": profile_id,
        "skill_name": name,
        "normalized_skill": name.lower(),
        "created_at": at_hour(-400),
    }


def profile_request(
    request_id: int, action: str | None, body: Any = None, **fields: Any
) -> dict:
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    return {
        "request_id": request_id,
        "ts": at_hour(request_id),
        "action": action,
        "body": text,
        **fields,
    }


def bookmark(saved_job_id: int, profile_id: int, job_id: str, **fields: Any) -> dict:
    keys = {"profile_id": profile_id, "job_id": job_id}
    return {
        "saved_job_id": saved_job_id,
        **keys,
        "notes": None,
        "saved_at": at_hour(-10),
        **fields,
    }


def application(
    application_id: int, profile_id: int, job_id: str, **fields: Any
) -> dict:
    return {
        "application_id": application_id,
        "profile_id": profile_id,
        "job_id": job_id,
        "company_snapshot": "Former company",
        "title_snapshot": "Former title",
        "stage": "applied",
        "follow_up_at": None,
        "created_at": at_hour(-300),
        "updated_at": at_hour(-200),
        **fields,
    }


def note(note_id: int, application_id: int, **fields: Any) -> dict:
    defaults = {"note_text": f"note {note_id}", "created_at": at_hour(-100)}
    return {"note_id": note_id, "application_id": application_id, **defaults, **fields}


def command(
    seq: int, action: str | None, job_id: str | None = "a", **fields: Any
) -> dict:
    return {
        "seq": seq,
        "ts": at_hour(seq),
        "channel": "web",
        "action": action,
        "profile_id": 1,
        "job_id": job_id,
        "stage": None,
        "follow_up_at": None,
        "note": None,
        **fields,
    }


def _to_arrow(table: Table, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema))


def make_df(spark: SparkSession, table: Table, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow(table, rows), table.schema)


def write_file(path: Path, table: Table, rows: Iterable[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow(table, rows), path)
    return str(path)


def write_tables(folder: Path, tables: Mapping[Table, Iterable[dict]]) -> str:
    for table, rows in tables.items():
        write_file(folder / f"{table.export_name}.parquet", table, rows)
    return str(folder)


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC regardless of the system time zone."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, columns: str) -> list:
    """Collect the space-separated columns as sorted tuples, or sorted values for one column."""
    names = columns.split()
    rows = [tuple(row.values()) for row in collect_dicts(df.select(names))]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return rows if len(names) > 1 else [row[0] for row in rows]
