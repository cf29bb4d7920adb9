"""Build the bronze, silver and gold layers from feed responses or normalized records."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from rolemill.feeds import FEEDS, Feed
from rolemill.operators import curation
from rolemill.operators.feeds import has_job_items, postings_and_failures
from rolemill.plans.increments import FINISHED_PERIODS
from rolemill.plans.ingest import stage_postings
from rolemill.schemas import BRONZE, GOLD, RAW_POSTINGS, SILVER
from rolemill.sizing import repartition_if_small
from rolemill.sources.catalog import validate_identifier
from rolemill.sources.changes import TableChange, replace
from rolemill.sources.warehouse import Warehouse

LAYER_VIEWS = {"bronze_jobs": BRONZE, "silver_jobs": SILVER, "gold_jobs": GOLD}


class EmptyInputError(ValueError):
    """Raised when a run has no records, to avoid overwriting existing tables with empty ones."""


@dataclass(frozen=True)
class CurationReport:
    """Row counts for a curation run. `low_quality_rows` and `data_ai_rows` count silver rows."""

    run_id: str
    bronze_rows: int
    silver_rows: int
    gold_rows: int
    low_quality_rows: int
    data_ai_rows: int
    gold_table: str


def require_records(records: DataFrame) -> DataFrame:
    """Return `records` unchanged, or raise `EmptyInputError` if it is empty."""
    if records.isEmpty():
        raise EmptyInputError("the input holds no job records")
    return records


def curate_records(
    warehouse: Warehouse,
    records: DataFrame,
    run_id: str,
    *,
    require_relevance: bool = False,
) -> CurationReport:
    """Rebuild bronze, silver and gold from normalized records."""
    validated = require_records(RAW_POSTINGS.conform(records))
    observation = Observation()
    bronze_df = curation.to_bronze(repartition_if_small(validated), run_id).observe(
        observation, F.expr("count(*) AS rows")
    )
    bronze = warehouse.stage(replace(BRONZE, bronze_df))
    return _replace_layers(
        warehouse, run_id, require_relevance, observation.get["rows"], bronze
    )


def curate_to_catalog(
    warehouse: Warehouse, records: DataFrame, database: str, run_id: str
) -> CurationReport:
    """Rebuild the layers and register them in the session catalog under the `LAYER_VIEWS` names.

    The database is created if it does not exist. Downstream SQL views built on those names reflect
    this run and all later runs.
    """
    validate_identifier(database)
    report = curate_records(warehouse, records, run_id)
    warehouse.register_views(database, **LAYER_VIEWS)
    return report


def curate_responses(
    warehouse: Warehouse,
    responses: DataFrame,
    run_id: str,
    *,
    feeds: Sequence[Feed] = FEEDS,
    require_relevance: bool = False,
) -> CurationReport:
    """Rebuild bronze, silver and gold from feed responses, quarantining unreadable responses."""
    if not has_job_items(responses, feeds):
        raise EmptyInputError("the responses hold no job records")
    bronze_df = curation.to_bronze(
        postings_and_failures(repartition_if_small(responses), feeds), run_id
    )
    observed_df = bronze_df.observe(
        observation := Observation(), F.expr("count_if(status = 'ok') AS rows")
    )
    staged = stage_postings(warehouse, responses, observed_df, BRONZE)
    return _replace_layers(
        warehouse, run_id, require_relevance, observation.get["rows"], *staged
    )


def _replace_layers(
    warehouse: Warehouse,
    run_id: str,
    require_relevance: bool,
    bronze_rows: int,
    bronze: TableChange,
    *extra_changes: TableChange,
) -> CurationReport:
    """Build each layer from the previous one's staged files, counting rows on write, and commit."""
    observation = Observation()
    silver_df = curation.to_silver(bronze.rows).observe(
        observation,
        F.expr("count(*) AS silver_rows"),
        F.count_if(curation.is_gold_eligible(require_relevance)).alias("gold_rows"),
        F.expr("count_if(NOT is_high_quality) AS low_quality_rows"),
        F.expr("count_if(is_data_ai_role) AS data_ai_rows"),
    )
    silver = warehouse.stage(replace(SILVER, silver_df))
    gold = replace(GOLD, curation.to_gold(silver.rows, require_relevance))
    # Reset the finished periods: the rebuilt silver table doesn't include previously merged months.
    warehouse.commit(bronze, silver, gold, *extra_changes, marks={FINISHED_PERIODS: {}})
    return CurationReport(
        run_id, bronze_rows, **observation.get, gold_table=warehouse.parts(GOLD).base[0]
    )
