"""Run a batch of search requests."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from rolemill.operators import chunks, search, skills
from rolemill.plans.index import StoredIndex
from rolemill.rules import AGENT, WEB, Channel
from rolemill.schemas import JOB_EMBEDDINGS, PROFILES, SERVED_JOBS, SKILLS
from rolemill.sources.changes import replace
from rolemill.sources.scratch import materialize
from rolemill.sources.tables import Tables
from rolemill.sources.warehouse import Warehouse

SEARCH_MATCHES = "search_matches"
REJECTED_REQUESTS = "rejected_requests"

# Maps accepted requests to their candidate pools of nearest-neighbor chunks.
Retrieval = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class SearchResults:
    """All `scored` candidate jobs, the `matches` among them, and the `rejected` requests."""

    scored: DataFrame
    matches: DataFrame
    rejected: DataFrame

    def store(self, warehouse: Warehouse) -> None:
        """Overwrite the search matches and rejected requests tables."""
        warehouse.commit(
            replace(SEARCH_MATCHES, self.matches),
            replace(REJECTED_REQUESTS, self.rejected),
        )


def searchable_chunks(tables: Tables, model_name: str) -> DataFrame:
    """Return the model's stored vectors that are eligible for search."""
    return chunks.get_searchable_vectors(
        tables.read(JOB_EMBEDDINGS), tables.read(SERVED_JOBS), model_name
    )


def exact_retrieval(vectors: DataFrame) -> Retrieval:
    """Build a brute-force retriever that compares each request with every vector."""
    return partial(search.exact_pools, vectors=vectors)


def indexed_retrieval(index: StoredIndex, probes: int | None = None) -> Retrieval:
    """Build a retriever that scans the nearest index cells. More `probes` raise recall, up to 100%."""
    probes = index.usual_probes if probes is None else probes
    return partial(search.indexed_pools, index=index, probes=probes)


def run_search(
    tables: Tables, requests: DataFrame, retrieve: Retrieval, channel: Channel = WEB
) -> SearchResults:
    """Validate one channel's requests, retrieve candidate pools, then score and rank the jobs."""
    prepared = search.prepare_requests(requests)
    # Materializing the hits gives Spark size statistics. If they are small, it broadcasts them
    # instead of shuffling the jobs and profiles tables.
    hits = materialize(
        search.best_chunk_per_job(retrieve(search.accepted(prepared, channel)))
    )
    profile_ids = hits.select("profile_id")
    stored_skills = tables.read(SKILLS, matching=profile_ids)
    if channel == AGENT:
        profile_skills = skills.skills_from_normalized_names(stored_skills)
    else:
        profile_skills = skills.skills_from_raw_names(
            tables.read(PROFILES, matching=profile_ids), stored_skills
        )
    jobs = tables.read(SERVED_JOBS.name, matching=hits.select("job_id"))
    scored = search.score_hits(hits, jobs, profile_skills, channel)
    return SearchResults(
        scored, search.rank_matches(scored, channel), search.rejected(prepared, channel)
    )
