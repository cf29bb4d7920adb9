"""Incrementally merge new records into silver and gold without reprocessing history."""

from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F

from rolemill import rules
from rolemill.functions.postings import dedup_key
from rolemill.functions.times import utc_date
from rolemill.operators import curation
from rolemill.schemas import GOLD, LONG, RAW_POSTINGS, SILVER, STRING, Table
from rolemill.session import create_local_df
from rolemill.sources.changes import TableChange, merge
from rolemill.sources.scratch import materialize
from rolemill.sources.warehouse import Warehouse

CURATION_RUNS = Table(
    "curation_runs",
    dict(
        period=STRING,
        records=LONG,
        inserted=LONG,
        replaced=LONG,
        silver_rows=LONG,
        gold_rows=LONG,
    ),
    key=("period",),
)

UNKNOWN_PERIOD = "unknown"
FINISHED_PERIODS = "curated_periods"


@dataclass(frozen=True)
class _CurationRun:
    """A CURATION_RUNS row: a period's merge metrics and the resulting table row counts."""

    period: str
    records: int
    inserted: int
    replaced: int
    silver_rows: int
    gold_rows: int


def merge_records(
    warehouse: Warehouse, bronze: DataFrame, require_relevance: bool = False
) -> list[TableChange]:
    """Return the silver and gold upserts for a batch of bronze records."""
    silver = warehouse.read(
        SILVER, matching=bronze.select(dedup_key().alias("dedup_key"))
    )
    # Break ties by content hash so that the result doesn't depend on how records are batched.
    updates = curation.silver_updates(
        silver, curation.deduplicate_records(bronze), "content_hash"
    )
    return _build_upserts(warehouse, updates, require_relevance)


def curate_by_month(warehouse: Warehouse, records: DataFrame, run_id: str) -> DataFrame:
    """Merge records into silver and gold in one run per ingestion month, and return all runs.

    Each finished month is recorded with a checksum of its records and skipped on restart, unless
    late-arriving records have changed the checksum. In that case the month is merged again, which
    is idempotent, and its single row accumulates the insert and replace counts of both runs.
    """
    warehouse.create_missing(SILVER, GOLD, CURATION_RUNS)
    month = F.substring(utc_date("ingested_at").cast("string"), 1, len("2025-01"))
    bronze = curation.to_bronze(RAW_POSTINGS.conform(records), run_id).withColumn(
        "period", F.coalesce(month, F.lit(UNKNOWN_PERIOD))
    )
    pending = _unfinished_periods(warehouse, bronze)
    if pending:
        # Deduplicate all months in one pass, partitioned so that each run reads only its own month.
        pending_df = bronze.filter(
            F.col("period").isin([batch.period for batch in pending])
        )
        deduplicated = materialize(
            curation.deduplicate_records(pending_df, "period"), partition_by="period"
        )
        row_counts = [_row_count(warehouse, table) for table in (SILVER, GOLD)]
        for batch in pending:
            run = _run_period(warehouse, batch, deduplicated, *row_counts)
            row_counts = [run.silver_rows, run.gold_rows]
    return warehouse.read(CURATION_RUNS)


def _row_count(warehouse: Warehouse, table: Table) -> int:
    return warehouse.read(table).count() if warehouse.is_written(table) else 0


def _unfinished_periods(warehouse: Warehouse, bronze: DataFrame) -> list[Row]:
    """Return `period`, `records` and `checksum` for each pending period, in processing order."""
    checksum = F.expr(
        "string(sum(CAST(xxhash64(job_id, ingested_at) AS decimal(20)))) AS checksum"
    )
    periods = (
        bronze.groupBy("period").agg(F.expr("count(*) AS records"), checksum).collect()
    )
    finished = warehouse.marks.get(FINISHED_PERIODS, {})
    pending = [
        batch for batch in periods if finished.get(batch.period) != batch.checksum
    ]
    return sorted(
        pending, key=lambda batch: (batch.period != UNKNOWN_PERIOD, batch.period)
    )


def _run_period(
    warehouse: Warehouse,
    batch: Row,
    deduplicated: DataFrame,
    silver_rows: int,
    gold_rows: int,
) -> _CurationRun:
    """Atomically commit one period's upserts, run log entry and checksum."""
    observation = Observation()
    was_not_gold = f"coalesce(beaten_quality, 0) < {rules.GOLD_QUALITY_THRESHOLD}"
    period_df = deduplicated.filter(F.col("period") == batch.period)
    silver = warehouse.read(SILVER, matching=period_df.select("dedup_key"))
    updates = curation.silver_updates(silver, period_df).observe(
        observation,
        F.expr("count_if(beaten_quality IS NULL) AS inserted"),
        F.expr("count(beaten_quality) AS replaced"),
        F.expr(f"count_if(is_high_quality AND {was_not_gold}) AS promoted"),
    )
    upserts = _build_upserts(warehouse, updates, require_relevance=False)
    inserted, replaced, promoted = (
        observation.get[name] for name in ("inserted", "replaced", "promoted")
    )
    row_counts = silver_rows + inserted, gold_rows + promoted
    finished = warehouse.marks.get(FINISHED_PERIODS, {})
    if batch.period in finished:
        previous_run = (
            warehouse.read(CURATION_RUNS)
            .filter(F.col("period") == batch.period)
            .first()
        )
        inserted = inserted + previous_run.inserted
        replaced = replaced + previous_run.replaced
    run = _CurationRun(batch.period, batch.records, inserted, replaced, *row_counts)
    log_entry = merge(
        CURATION_RUNS,
        create_local_df(warehouse.spark, [astuple(run)], CURATION_RUNS.schema),
    )
    marks = {FINISHED_PERIODS: {**finished, batch.period: batch.checksum}}
    warehouse.commit(*upserts, log_entry, marks=marks)
    return run


def _build_upserts(
    warehouse: Warehouse, updates: DataFrame, require_relevance: bool
) -> list[TableChange]:
    silver = warehouse.stage(merge(SILVER, updates))
    # A posting's quality never decreases, so only a loss of relevance can remove it from gold.
    high_quality = silver.rows.filter("is_high_quality")
    return [
        silver,
        merge(
            GOLD,
            high_quality,
            delete_when=~curation.is_gold_eligible(require_relevance),
        ),
    ]
