"""Scheduled refresh: curate the feeds, publish gold, and sync the embeddings and vector index."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from rolemill.plans import embed, index
from rolemill.plans.curate import curate_responses
from rolemill.plans.publish import publish_snapshot
from rolemill.schemas import GOLD, OPERATIONAL_TABLES, SERVED_JOBS
from rolemill.sources.warehouse import Warehouse

_PROGRESS_KEY = "refresh"


def refresh_serving(
    warehouse: Warehouse,
    responses: DataFrame,
    run_id: str,
    model: embed.EmbeddingModel,
    now: datetime,
) -> list[str]:
    """Run the pending stages for `run_id` and return their names.

    Each stage is idempotent and reads the previous stage's committed output, so an interrupted
    run can be resumed by rerunning it with the same ID.
    """
    warehouse.create_missing(*OPERATIONAL_TABLES)
    read_served_jobs = partial(warehouse.read, SERVED_JOBS.name)
    stages = {
        "curate": lambda: curate_responses(warehouse, responses, run_id),
        "publish": lambda: publish_snapshot(warehouse, warehouse.read(GOLD)),
        "embed": lambda: embed.sync_vectors(warehouse, read_served_jobs(), model, now),
    }
    if index.indexed_model(warehouse) == model.name:
        stages["index"] = lambda: index.current_index(warehouse, model.name)
    completed = warehouse.marks.get(_PROGRESS_KEY, {}).get(run_id, [])
    pending = [name for name in stages if name not in completed]
    for name in pending:
        stages[name]()
        completed = [*completed, name]
        warehouse.commit(marks={_PROGRESS_KEY: {run_id: completed}})
    return pending
