"""Schema definitions for the library's input and operational tables."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
STRING_ARRAY = ArrayType(STRING)
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()
VECTOR = ArrayType(FloatType())

# Composite key for saved jobs and applications.
PROFILE_JOB_KEY = ["profile_id", "job_id"]


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a DataFrame or has the wrong type."""


def struct_of(**fields: DataType) -> StructType:
    """Build a StructType with all fields nullable."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, columns, merge key and non-nullable columns.

    `file_stem` is the table's name in a Parquet export directory, if different from `name`.
    """

    name: str
    columns: dict[str, DataType]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    file_stem: str | None = None

    @property
    def schema(self) -> StructType:
        """The columns as a Spark schema."""
        return struct_of(**self.columns)

    @property
    def export_name(self) -> str:
        """The table name used in export directories and reports."""
        return self.file_stem or self.name

    @property
    def id_column(self) -> str:
        """The first column, which is the row ID in an operational table."""
        return next(iter(self.columns))

    def widened(self, **columns: DataType) -> "Table":
        """Return a copy with additional columns, which are null in rows stored without them."""
        return replace(self, columns={**self.columns, **columns})

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns from `df`, or raise SchemaMismatchError listing all mismatches."""
        actual_types = dict(df.dtypes)
        mismatches = [
            f"{name} should be {data_type.simpleString()} but is {actual_types.get(name, 'missing')}"
            for name, data_type in self.columns.items()
            if actual_types.get(name) != data_type.simpleString()
        ]
        if mismatches:
            raise SchemaMismatchError(
                f"input doesn't fit {self.name}: {'; '.join(mismatches)}"
            )
        return df.selectExpr(*self.columns)


FEED_PAYLOADS = Table(
    "feed_payloads",
    dict(
        payload_id=LONG,
        source=STRING,
        fetched_at=TIMESTAMP,
        search_term=STRING,
        page_number=INT,
        body=STRING,
    ),
    key=("payload_id",),
)

_LISTING_FIELDS = dict(
    job_id=STRING,
    source=STRING,
    source_native_id=STRING,
    source_url=STRING,
    apply_url=STRING,
    company=STRING,
    title=STRING,
    location=STRING,
    salary_min=LONG,
    salary_max=LONG,
    tags=STRING_ARRAY,
)

RAW_POSTINGS = Table(
    "raw_postings",
    dict(
        _LISTING_FIELDS,
        description_html=STRING,
        description_text=STRING,
        published_at=STRING,
        ingested_at=STRING,
    ),
)

SERVED_JOBS = Table(
    "served_jobs",
    dict(
        _LISTING_FIELDS,
        description_text=STRING,
        published_at=TIMESTAMP,
        ingested_at=TIMESTAMP,
    ),
    key=("job_id",),
)

BRONZE = Table(
    "bronze_postings",
    dict(
        RAW_POSTINGS.columns,
        published_at=TIMESTAMP,
        ingested_at=TIMESTAMP,
        run_id=STRING,
    ),
)

_SCORE_FIELDS = dict(
    quality_score=INT,
    relevance_score=INT,
    is_data_ai_role=BOOLEAN,
    quality_flags=STRING_ARRAY,
    extracted_skills=STRING_ARRAY,
)

SILVER = Table(
    "silver_postings",
    dict(
        dedup_key=STRING,
        **BRONZE.columns,
        **_SCORE_FIELDS,
        is_high_quality=BOOLEAN,
        content_hash=LONG,
    ),
    key=("dedup_key",),
)

GOLD = Table(
    "gold_postings",
    dict(dedup_key=STRING, **SERVED_JOBS.columns, **_SCORE_FIELDS, run_id=STRING),
    key=("dedup_key",),
)

SEARCH_REQUESTS = Table(
    "search_requests",
    dict(
        request_id=LONG,
        channel=STRING,
        profile_id=LONG,
        query_text=STRING,
        top_k=STRING,
        query_embedding=VECTOR,
        requested_at=TIMESTAMP,
    ),
    key=("request_id",),
)

PROFILE_REQUESTS = Table(
    "profile_requests",
    dict(request_id=LONG, ts=TIMESTAMP, action=STRING, profile_id=LONG, body=STRING),
)

TRACKER_COMMANDS = Table(
    "tracker_commands",
    dict(
        seq=LONG,
        ts=TIMESTAMP,
        channel=STRING,
        action=STRING,
        profile_id=LONG,
        job_id=STRING,
        stage=STRING,
        follow_up_at=TIMESTAMP,
        note=STRING,
    ),
)

PROFILES = Table(
    "profiles",
    dict(
        profile_id=LONG,
        display_name=STRING,
        headline=STRING,
        target_roles=STRING_ARRAY,
        preferred_locations=STRING_ARRAY,
        remote_only=BOOLEAN,
        min_salary=INT,
        resume_text=STRING,
        created_at=TIMESTAMP,
        updated_at=TIMESTAMP,
    ),
    key=("profile_id",),
    required=(
        "profile_id",
        "display_name",
        "target_roles",
        "preferred_locations",
        "remote_only",
        "created_at",
        "updated_at",
    ),
    file_stem="candidate_profiles",
)

SKILLS = Table(
    "skills",
    dict(
        skill_id=LONG,
        profile_id=LONG,
        skill_name=STRING,
        normalized_skill=STRING,
        created_at=TIMESTAMP,
    ),
    key=("skill_id",),
    required=("skill_id", "profile_id", "skill_name", "normalized_skill", "created_at"),
    file_stem="candidate_skills",
)

JOB_EMBEDDINGS = Table(
    "job_embeddings",
    dict(
        embedding_id=LONG,
        job_id=STRING,
        chunk_index=INT,
        chunk_text=STRING,
        embedding=VECTOR,
        model_name=STRING,
        created_at=TIMESTAMP,
    ),
    key=("job_id", "chunk_index", "model_name"),
    required=(
        "embedding_id",
        "job_id",
        "chunk_index",
        "chunk_text",
        "embedding",
        "model_name",
        "created_at",
    ),
)

SAVED_JOBS = Table(
    "saved_jobs",
    dict(
        saved_job_id=LONG,
        profile_id=LONG,
        job_id=STRING,
        notes=STRING,
        saved_at=TIMESTAMP,
    ),
    key=("profile_id", "job_id"),
    required=("saved_job_id", "profile_id", "job_id", "saved_at"),
)

APPLICATIONS = Table(
    "applications",
    dict(
        application_id=LONG,
        profile_id=LONG,
        job_id=STRING,
        company_snapshot=STRING,
        title_snapshot=STRING,
        stage=STRING,
        follow_up_at=TIMESTAMP,
        created_at=TIMESTAMP,
        updated_at=TIMESTAMP,
    ),
    key=("profile_id", "job_id"),
    required=(
        "application_id",
        "profile_id",
        "job_id",
        "stage",
        "created_at",
        "updated_at",
    ),
    file_stem="job_applications",
)

INTERVIEW_NOTES = Table(
    "interview_notes",
    dict(note_id=LONG, application_id=LONG, note_text=STRING, created_at=TIMESTAMP),
    key=("note_id",),
    required=("note_id", "application_id", "note_text", "created_at"),
)

CONTACTS = Table(
    "contacts",
    dict(
        contact_id=LONG,
        profile_id=LONG,
        job_id=STRING,
        name=STRING,
        company=STRING,
        role=STRING,
        contact_url=STRING,
        notes=STRING,
        created_at=TIMESTAMP,
    ),
    key=("contact_id",),
    required=("contact_id", "profile_id", "name", "created_at"),
)

AGENT_ACTION_LOG = Table(
    "agent_action_log",
    dict(
        action_id=LONG,
        profile_id=LONG,
        tool_name=STRING,
        arguments=STRING,
        result=STRING,
        created_at=TIMESTAMP,
    ),
    key=("action_id",),
    required=("action_id", "tool_name", "arguments", "result", "created_at"),
)

OPERATIONAL_TABLES = (
    PROFILES,
    SKILLS,
    JOB_EMBEDDINGS,
    SAVED_JOBS,
    APPLICATIONS,
    INTERVIEW_NOTES,
    CONTACTS,
    AGENT_ACTION_LOG,
)

INPUT_TABLES = (
    FEED_PAYLOADS,
    RAW_POSTINGS,
    SERVED_JOBS,
    SEARCH_REQUESTS,
    PROFILE_REQUESTS,
    TRACKER_COMMANDS,
    *OPERATIONAL_TABLES,
)
