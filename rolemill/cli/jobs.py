"""Batch subcommands. Each returns its report."""

import inspect

from pyspark.sql import DataFrame

from rolemill import schemas
from rolemill.cli.options import (
    DATABASE_OPTION,
    ENCODER_OPTIONS,
    INPUT_OPTION,
    LANDING_OPTION,
    MODEL,
    MODEL_NAME_OPTION,
    RELEVANCE_OPTION,
    RUN_ID_OPTION,
    TABLE_OPTION,
    TARGET_OPTIONS,
    RunContext,
    instant,
    option,
    subcommand,
    flag_option,
)
from rolemill.learning import match_weights, salary
from rolemill.operators.search import encode_requests
from rolemill.plans import (
    curate,
    embed,
    increments,
    index,
    profiles,
    publish,
    refresh,
    search,
    setup,
    summaries,
    track,
)
from rolemill.queries.catalog import named_queries
from rolemill.queries.common import jobs_and_own_skills
from rolemill.rules import AGENT, WEB
from rolemill.sources import exports
from rolemill.sources.inputs import open_tables
from rolemill.sources.warehouse import Warehouse
from rolemill.streaming.runner import utc_now


@subcommand(
    TARGET_OPTIONS,
    option("--adopt", "folder of <table>.parquet exports to start absent tables from"),
)
def init(run: RunContext) -> list[dict]:
    """Create any missing operational tables."""
    warehouse = run.warehouse
    if run.options.adopt:
        exported_tables = open_tables(run.spark, run.options.adopt)
        warehouse.copy_from(
            exported_tables, *set(exported_tables.names()).difference(warehouse.names())
        )
    return [
        row.asDict() for row in setup.create_operational_tables(warehouse).collect()
    ]


@subcommand(
    TARGET_OPTIONS, INPUT_OPTION, LANDING_OPTION, RUN_ID_OPTION, RELEVANCE_OPTION
)
def curate_feeds(run: RunContext) -> curate.CurationReport:
    """Rebuild the bronze, silver and gold tables from feed responses."""
    run_id = run.options.run_id
    require_relevance = run.options.require_relevance
    return curate.curate_responses(
        run.warehouse, run.responses(), run_id, require_relevance=require_relevance
    )


@subcommand(TARGET_OPTIONS, INPUT_OPTION, RUN_ID_OPTION, RELEVANCE_OPTION)
def curate_postings(run: RunContext) -> curate.CurationReport:
    """Rebuild the bronze, silver and gold tables from normalized records."""
    run_id = run.options.run_id
    require_relevance = run.options.require_relevance
    records = run.input(schemas.RAW_POSTINGS)
    return curate.curate_records(
        run.warehouse, records, run_id, require_relevance=require_relevance
    )


@subcommand(TARGET_OPTIONS, INPUT_OPTION, RUN_ID_OPTION, DATABASE_OPTION)
def curate_to_catalog(run: RunContext) -> curate.CurationReport:
    """Rebuild the layers, registered in the catalog as bronze_jobs, silver_jobs and gold_jobs."""
    records = run.input(schemas.RAW_POSTINGS)
    options = run.options
    return curate.curate_to_catalog(
        run.warehouse, records, options.database, options.run_id
    )


@subcommand(TARGET_OPTIONS, INPUT_OPTION, RUN_ID_OPTION)
def curate_by_month(run: RunContext) -> list[dict]:
    """Incrementally merge new months of normalized records into silver and gold."""
    records = run.input(schemas.RAW_POSTINGS)
    runs = increments.curate_by_month(run.warehouse, records, run.options.run_id)
    return [row.asDict() for row in runs.collect()]


@subcommand(
    TARGET_OPTIONS,
    option("--source", "root of the warehouse that holds gold; by default the target"),
    flag_option(
        "--changes-only", "merge what changed instead of writing a full snapshot"
    ),
)
def publish_gold(run: RunContext) -> dict:
    """Publish gold to the serving table, rejecting ids that appear in more than one gold row."""
    source = Warehouse(
        run.spark, run.options.source or run.options.target, run.options.namespace
    )
    warehouse = run.warehouse
    publish_fn = (
        publish.publish_changes
        if run.options.changes_only
        else publish.publish_snapshot
    )
    publish_fn(warehouse, source.read(schemas.GOLD))
    return {"refused_ids": warehouse.read(publish.REJECTED_IDS).count()}


@subcommand(
    TARGET_OPTIONS,
    MODEL,
    option("--limit", "embed only the most urgent jobs", type=int),
)
def embed_pending(run: RunContext) -> embed.EmbeddingReport:
    """Embed served jobs that have no embeddings for the model yet."""
    warehouse = run.warehouse
    jobs = warehouse.read(schemas.SERVED_JOBS.name)
    return embed.embed_pending(
        warehouse, jobs, run.model(), utc_now(), run.options.limit
    )


@subcommand(TARGET_OPTIONS, MODEL)
def embed_outdated(run: RunContext) -> embed.EmbeddingReport:
    """Re-embed served jobs whose records are newer than their embeddings."""
    warehouse = run.warehouse
    jobs = warehouse.read(schemas.SERVED_JOBS.name)
    return embed.embed_outdated(warehouse, jobs, run.model(), utc_now())


@subcommand(TARGET_OPTIONS, MODEL_NAME_OPTION)
def prune_vectors(run: RunContext) -> dict:
    """Delete vectors that are invalid, come from other models or belong to jobs no longer served."""
    warehouse = run.warehouse
    jobs = warehouse.read(schemas.SERVED_JOBS)
    return _count_by_category(
        embed.prune_vectors(warehouse, jobs, run.options.model_name), "reason"
    )


@subcommand(TARGET_OPTIONS, INPUT_OPTION, LANDING_OPTION, RUN_ID_OPTION, MODEL)
def refresh_serving(run: RunContext) -> dict:
    """Curate, publish and embed. Rerun with the same run id to resume."""
    stages = refresh.refresh_serving(
        run.warehouse, run.responses(), run.options.run_id, run.model(), utc_now()
    )
    return {"stages_run": stages}


@subcommand(TARGET_OPTIONS, MODEL_NAME_OPTION)
def build_index(run: RunContext) -> dict:
    """Build and store an index of the model's searchable vectors."""
    vector_index = index.build_index(run.warehouse, run.options.model_name)
    return {"cells": len(vector_index.cells), "usual_probes": vector_index.usual_probes}


@subcommand(TARGET_OPTIONS, MODEL_NAME_OPTION)
def update_index(run: RunContext) -> dict:
    """Add new vectors to the stored index and remove those that are no longer searchable."""
    vector_index = index.current_index(run.warehouse, run.options.model_name)
    return {
        "chunks": int(vector_index.cells.sizes.sum()),
        "usual_probes": vector_index.usual_probes,
    }


@subcommand(
    TARGET_OPTIONS,
    INPUT_OPTION,
    MODEL_NAME_OPTION,
    option(
        "--channel", "whose requests to answer", choices=("web", "agent"), default="web"
    ),
    flag_option("--indexed", "search the stored index instead of all vectors"),
    option("--probes", "cells of the index that each request looks into", type=int),
    flag_option(
        "--encode", "encode each query's text instead of using its stored vector"
    ),
    ENCODER_OPTIONS,
)
def search_jobs(run: RunContext) -> dict:
    """Process a table of search requests and store the matches and rejected requests."""
    warehouse = run.warehouse
    requests = run.input(schemas.SEARCH_REQUESTS)
    if run.options.encode:
        requests = encode_requests(requests, run.encoder())
    if run.options.indexed:
        vector_index = index.current_index(warehouse, run.options.model_name)
        retrieve = search.indexed_retrieval(vector_index, run.options.probes)
    else:
        vectors = search.searchable_chunks(warehouse, run.options.model_name)
        retrieve = search.exact_retrieval(vectors)
    channel = AGENT if run.options.channel == AGENT.name else WEB
    search.run_search(warehouse, requests, retrieve, channel).store(warehouse)
    output_tables = (search.SEARCH_MATCHES, search.REJECTED_REQUESTS)
    return {table: warehouse.read(table).count() for table in output_tables}


@subcommand(TARGET_OPTIONS, INPUT_OPTION)
def apply_commands(run: RunContext) -> dict:
    """Apply bookmarks, stage transitions and notes to the tracker tables."""
    validated_commands = track.apply_commands(
        run.warehouse, run.input(schemas.TRACKER_COMMANDS)
    )
    return _count_by_category(validated_commands.fillna({"error": "accepted"}), "error")


@subcommand(TARGET_OPTIONS, INPUT_OPTION)
def save_profiles(run: RunContext) -> dict:
    """Upsert profiles from the save requests in the input."""
    upserted = profiles.save_profiles(
        run.warehouse, run.input(schemas.PROFILE_REQUESTS)
    )
    return _count_by_category(
        upserted.selectExpr("if(is_new, 'inserted', 'replaced') AS outcome"), "outcome"
    )


@subcommand(TARGET_OPTIONS, INPUT_OPTION)
def ensure_profiles(run: RunContext) -> dict:
    """Create a profile for each requested display name that does not already have one."""
    resolved = profiles.ensure_profiles(
        run.warehouse, run.input(schemas.PROFILE_REQUESTS)
    )
    return {"created": resolved.filter("creator_id = request_id").count()}


@subcommand(TARGET_OPTIONS, INPUT_OPTION)
def delete_profiles(run: RunContext) -> dict:
    """Delete the requested profiles, cascading to all dependent records."""
    deleted = profiles.delete_profiles(
        run.warehouse, run.input(schemas.PROFILE_REQUESTS)
    )
    return _count_by_category(deleted, "table_name")


@subcommand(TARGET_OPTIONS, INPUT_OPTION, RUN_ID_OPTION)
def summarize_days(run: RunContext) -> dict:
    """Aggregate normalized records into daily summaries for estimation. Idempotent per run id."""
    records = run.input(schemas.RAW_POSTINGS)
    daily_summaries = summaries.summarize_days(
        run.warehouse, records, run.options.run_id
    )
    return {"stored_summaries": daily_summaries.count()}


@subcommand(TARGET_OPTIONS)
def fit_match_weights(run: RunContext) -> dict:
    """Fit and store feature weights for skill overlap and quality from application outcomes."""
    warehouse = run.warehouse
    applications = warehouse.read(schemas.APPLICATIONS)
    jobs, profile_skills = jobs_and_own_skills(warehouse)
    weights = match_weights.fit_match_weights(
        warehouse, applications, jobs, profile_skills
    )
    return dict(weights.select("feature", "weight").collect())


@subcommand(TARGET_OPTIONS)
def estimate_salaries(run: RunContext) -> dict:
    """Fit a salary model and store it along with an estimate for every served job."""
    warehouse = run.warehouse
    salary.estimate_salaries(warehouse, warehouse.read(schemas.SERVED_JOBS))
    return warehouse.read(salary.SALARY_ERROR).first().asDict()


@subcommand(
    TARGET_OPTIONS,
    TABLE_OPTION,
    option("--output", "folder of the export", required=True),
)
def export_json(run: RunContext) -> dict:
    """Export a table as JSON Lines, overwriting any previous export in the output directory."""
    exports.export_json(run.warehouse.read(run.options.table), run.options.output)
    return {"folder": run.options.output}


@subcommand(TARGET_OPTIONS, TABLE_OPTION, DATABASE_OPTION)
def register_view(run: RunContext) -> dict:
    """Register a table as a SQL view in the session catalog, kept up to date across runs."""
    database = run.options.database
    table = run.options.table
    run.warehouse.register_views(database, **{table: table})
    return {"view": f"{database}.{table}"}


@subcommand(TARGET_OPTIONS, TABLE_OPTION)
def compact(run: RunContext) -> dict:
    """Compact a table into one directory and list the directories no table references."""
    warehouse = run.warehouse
    warehouse.compact(run.options.table)
    return {"unused": warehouse.unused_paths()}


@subcommand(
    option("name", "the query", choices=named_queries(), metavar="NAME"),
    option(
        "--tables",
        "a warehouse's namespace folder, or <table>.parquet files",
        required=True,
    ),
    option(
        "--output", "new folder for the result; without it, the first rows are shown"
    ),
    option("--format", "format of the output", default="parquet"),
    option("--model-name", "the vectors' model, for queries that use one"),
    option(
        "--as-of",
        "ISO time, for queries that look at the clock; by default now",
        type=instant,
    ),
    option(
        "--target", "where a query that writes keeps its tables and its rejected rows"
    ),
)
def query(run: RunContext) -> None:
    """Run a named query without modifying its input tables."""
    options = run.options
    query_fn = named_queries()[run.options.name]
    option_values = {**vars(options), "as_of": options.as_of or utc_now()}
    query_params = inspect.signature(query_fn).parameters
    kwargs = {
        name: value
        for name, value in option_values.items()
        if value and name in query_params
    }
    result = query_fn(run.spark, options.tables, **kwargs)
    if options.output:
        result.write.format(options.format).option("header", True).save(options.output)
    else:
        result.show()


def _count_by_category(rows: DataFrame, category_col: str) -> dict[str, int]:
    """Return the row count for each value of a low-cardinality column."""
    return dict(sorted(rows.groupBy(category_col).count().collect()))
