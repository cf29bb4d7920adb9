"""Business rule constants: keyword lists, penalties, thresholds, weights and limits."""

from dataclasses import dataclass

# Placeholder text in unfinished postings. Phrases match anywhere in a field, suffixes only at the end.
PLACEHOLDER_PHRASES = (
    "your job description here",
    "lorem ipsum",
    "career at",
    "sorry, no results",
    "classic get a job",
)
PLACEHOLDER_SUFFIXES = ("job title", "how apply")

# Minimum field lengths, in characters, to pass the quality checks.
MIN_DESCRIPTION_LENGTH = 180
MIN_TITLE_LENGTH = 4
MIN_COMPANY_LENGTH = 2

# Points deducted per defect from a quality score of 100, and the defects reported as quality flags.
PENALTIES = {
    "short_description": 40,
    "placeholder_title": 35,
    "placeholder_description": 25,
    "short_title": 20,
    "short_company": 20,
    "missing_source_url": 10,
}
FLAGGED_DEFECTS = (
    "short_description",
    "placeholder_title",
    "placeholder_description",
    "missing_source_url",
)

# Minimum quality score for gold, and the stricter minimum for the dashboard's high-quality count.
GOLD_QUALITY_THRESHOLD = 65
DASHBOARD_QUALITY_THRESHOLD = 80

# Title phrases for data and AI roles, relevance points for a match, and the classification threshold.
DATA_ROLE_TITLES = (
    "data engineer",
    "analytics engineer",
    "data platform",
    "data scientist",
    "machine learning",
    "ml engineer",
    "ai engineer",
    "artificial intelligence",
    "business intelligence",
    "bi engineer",
    "etl engineer",
    "database engineer",
    "data architect",
    "data analyst",
    "analytics developer",
)
DATA_ROLE_TITLE_POINTS = 55
DATA_ROLE_RELEVANCE_THRESHOLD = 55

# Relevance points, added at most once per keyword group.
KEYWORD_POINTS = {
    ("python",): 10,
    ("sql",): 10,
    ("spark", "databricks"): 15,
    ("data pipeline", "etl", "elt", "lakehouse"): 10,
}

# The skill dictionary: canonical names mapped to their aliases, in output order.
SKILL_ALIASES = {
    "python": (),
    "sql": (),
    "spark": ("pyspark",),
    "databricks": (),
    "airflow": (),
    "dbt": (),
    "kafka": (),
    "aws": ("amazon web services",),
    "azure": (),
    "gcp": ("google cloud",),
    "snowflake": (),
    "postgres": ("postgresql",),
    "docker": (),
    "kubernetes": ("k8s",),
    "terraform": (),
    "mlflow": (),
    "delta lake": (),
}
KNOWN_SKILLS = tuple(SKILL_ALIASES)

# All application stages, those still awaiting an outcome, and those shown as board columns.
STAGES = ("saved", "applied", "interviewing", "rejected", "offer", "withdrawn")
ACTIVE_STAGES = ("saved", "applied", "interviewing")
BOARD_STAGES = ("saved", "applied", "interviewing", "offer")

# Days of inactivity before an active application is stale, and the maximum a caller may request.
STALE_DAYS = 7
MAX_STALE_DAYS = 90

DEFAULT_PROFILE_ID = 1
DEFAULT_DISPLAY_NAME = "Candidate"

EMBEDDING_DIM = 384


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk size and overlap between consecutive chunks, in characters."""

    size: int = 1200
    overlap: int = 150

    def __post_init__(self) -> None:
        if not 0 <= self.overlap < self.size:
            raise ValueError(f"chunking needs 0 <= overlap < size, not {self}")


@dataclass(frozen=True)
class Weights:
    """Weights of the match score components, in percent."""

    semantic: int
    skills: int
    quality: int


MATCH_WEIGHTS = Weights(semantic=65, skills=25, quality=10)
MATCH_WEIGHTS_WITHOUT_SKILLS = Weights(semantic=85, skills=0, quality=15)

# Default skill overlap for a job that lists no skills.
NEUTRAL_OVERLAP = 0.5


@dataclass(frozen=True)
class Channel:
    """Search result limits, pool sizes and ranking settings for one client type."""

    name: str
    default_results: int
    max_results: int
    chunks_per_result: int
    min_pool: int
    max_pool: int
    weights_without_skills: Weights
    quality_breaks_ties: bool


WEB = Channel(
    "web",
    default_results=8,
    max_results=20,
    chunks_per_result=4,
    min_pool=4,
    max_pool=80,
    weights_without_skills=MATCH_WEIGHTS_WITHOUT_SKILLS,
    quality_breaks_ties=True,
)
AGENT = Channel(
    "agent",
    default_results=5,
    max_results=10,
    chunks_per_result=5,
    min_pool=10,
    max_pool=60,
    weights_without_skills=MATCH_WEIGHTS,
    quality_breaks_ties=False,
)

# Maximum preview lengths, in characters, for result cards and agent results.
CARD_PREVIEW_LENGTH = 650
AGENT_PREVIEW_LENGTH = 700
