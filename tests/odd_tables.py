"""Generate a small version of every input table by randomly sampling edge-case values.

All data is synthetic, and much of it is deliberately malformed. It is also skewed: one posting, one
listing, one vector, one profile and one application each account for a large share of their table.
"""

import json
import math
import random

from rolemill import schemas
from rolemill.rules import STAGES
from rolemill.schemas import Table
from tests import rows
from tests.rows import at_hour

JOB_IDS = [f"arrayfeed:{n}" for n in range(30)] + [
    "Arrayfeed:1",
    "pagedfeed:é",
    "pagedfeed:😀",
]
SERVED_IDS = JOB_IDS[:24] + JOB_IDS[-2:]
PROFILE_IDS = list(range(1, 12))

WORDS = (
    "Python SQL NoSQL PySpark Spark-based sql_server ésql 𝐚sql sql𝐚 (dbt) K8S aws2 ETL Kafka,"
    " lakehouse PostgreSQL docker. 😀azure delta lake Delta Lake data pipeline google cloud orchard"
    " harvest ladder basket"
).split()
SEPARATORS = [" "] * 8 + ["  ", "\n", " \n ", "\t", "\x0b", "\xa0", "\r\n", "/"]
SUFFIXES = [""] * 14 + [
    " Lorem\n ipsum dolor",
    " sorry, no results",
    " JOB  TITLE",
    " job title\n",
    " how apply ",
    " career\xa0at",
]
COMPANIES = [
    None,
    "",
    "X",
    " X ",
    "Acme",
    "ACME ",
    "\tAcme",
    "Ac\xa0me",
    "Émile & Co",
    "SQL Ltd",
]
TITLES = [
    None,
    "",
    "QA",
    "Job Title",
    "job title\n",
    "job  title",
    "Data Engineer",
    "data  engineer",
    "HTML Engineer",
    "Delta  Lake Keeper",
    "Career at sea",
]
LOCATIONS = [None, "", "Remote", "REMOTE ", "Fully remote", "Berlin"]
URLS = [
    None,
    "",
    "ftp://jobs.example",
    " https://jobs.example",
    *["HTTP://jobs.example/1"] * 4,
]
SALARIES = [None, 0, 0, -1, 35, 60_000, 95_000, 1_200_000, 2**40]
TAGS = [
    None,
    [],
    [None],
    ["lake"],
    ["k8s", None, " Git "],
    ["", "Delta\xa0Lake", "git"],
]
TIMESTAMPS = [
    None,
    "",
    "14/02/2025",
    "2025-02-30T10:00:00Z",
    "2025-01-31",
    "2025-01-31T23:30:00-02:00",
    "2025-02-01 00:00:00",
    "2025-03-01T01:00:00.000001+05:30",
    "2025-03-09T10:00:00.25Z",
]
SKILLS = [
    "Python",
    " SQL ",
    "PySpark",
    "Delta\xa0 Lake",
    "delta lake",
    "dbt",
    "Git",
    "\t",
    "Ångström",
]
NOTES = [None, "", "  ", "call back", ' said "yes"\nthen no ']

ITEM_IDS = [None, 0, "0", "", " ", False, *range(1, 9), " 7 ", 10**20]
ITEM_TEXTS = [
    None,
    "",
    " ",
    0,
    False,
    4040,
    "Acme",
    " Data Engineer\xa0",
    "https://jobs.example/2",
]
ITEM_SALARIES = [
    None,
    True,
    False,
    7.9,
    -7.9,
    1e30,
    "1e5",
    " 1_000 ",
    "80,000",
    "12d",
    "nan",
    [1],
]
ITEM_TAGS = [None, "sql", '["sql"]', {"a": 1}, [], [" SQL ", None, "", 7, "SQL"]]
MARKUP = [
    "",
    "<p>",
    "<BR />",
    "<br\n>",
    "&amp;amp;",
    "&lt;b&gt;",
    "&copy 1",
    "&#x41;",
    "&odd;",
    "<>",
]
MALFORMED_BODIES = [
    None,
    "",
    "[{",
    "[1] 2",
    "<html>",
    "null",
    "7",
    "[]",
    "{}",
    '{"results": null}',
]


def make_edge_case_tables(seed: int = 0) -> dict[Table, list[dict]]:
    """Generate all twelve input tables, enforcing only their declared keys and required columns."""
    gen = _RowGenerator(seed)
    return {
        schemas.FEED_PAYLOADS: [gen.response(n) for n in range(40)],
        schemas.RAW_POSTINGS: gen.with_repeats(gen.records(240)),
        schemas.SERVED_JOBS: [gen.served_job(job_id) for job_id in SERVED_IDS],
        schemas.JOB_EMBEDDINGS: [gen.chunk(n) for n in range(90)],
        schemas.SEARCH_REQUESTS: [gen.search_request(n) for n in range(60)],
        schemas.PROFILES: [gen.profile(profile_id) for profile_id in PROFILE_IDS],
        schemas.SKILLS: gen.skills(40),
        schemas.PROFILE_REQUESTS: gen.with_repeats(
            [gen.profile_request(n) for n in range(60)]
        ),
        schemas.SAVED_JOBS: [
            gen.bookmark(n, *pair) for n, pair in enumerate(gen.pairs(80))
        ],
        schemas.APPLICATIONS: [
            gen.application(n, *pair) for n, pair in enumerate(gen.pairs(90))
        ],
        schemas.INTERVIEW_NOTES: [gen.note(n) for n in range(50)],
        schemas.TRACKER_COMMANDS: gen.with_repeats(
            [gen.command(n) for n in range(-5, 500)]
        ),
    }


class _RowGenerator(random.Random):
    def skewed(self, options: list):
        """Choose a random option, returning the first about half of the time."""
        return options[0] if self.random() < 0.5 else self.choice(options)

    def with_repeats(self, records: list[dict]) -> list[dict]:
        with_duplicates = records + self.sample(records, len(records) // 8)
        return self.sample(with_duplicates, len(with_duplicates))

    def some_of(self, **options: list) -> dict:
        return {
            key: self.choice(values)
            for key, values in options.items()
            if self.random() < 0.8
        }

    def text(self) -> str:
        count = self.choice([0, 3, 24, 26, 28, 40, 40, 400])
        words = self.sample(WORDS, 4) + ["delta", "lake"]
        body = "".join(
            self.choice(SEPARATORS) + self.choice(words) for _ in range(count)
        )
        return body + self.choice(SUFFIXES)

    def listing(self) -> dict:
        is_hot_key = self.random() < 0.35
        return {
            "company": "Acme" if is_hot_key else self.choice(COMPANIES),
            "title": "Data Engineer" if is_hot_key else self.choice(TITLES),
            "location": "Remote" if is_hot_key else self.choice(LOCATIONS),
            "source": self.choice(["arrayfeed", "pagedfeed"]),
            "source_url": self.choice(URLS),
            "apply_url": self.choice(URLS),
            "salary_min": self.choice(SALARIES),
            "salary_max": self.choice(SALARIES),
            "tags": self.choice(TAGS),
            "description_text": None if self.random() < 0.1 else self.text(),
        }

    def records(self, count: int) -> list[dict]:
        """Generate raw postings unique on job ID and both timestamps, so dedup has no ties."""
        postings = []
        for n in range(count):
            has_invalid_ts = n < 6
            ingested = (
                TIMESTAMPS[n % 4]
                if has_invalid_ts
                else at_hour(self.randrange(-1400, 700)).isoformat()
            )
            job_id = (
                JOB_IDS[n]
                if has_invalid_ts
                else self.skewed([*JOB_IDS, *[f"once:{n}"] * 30])
            )
            timestamps = {
                "published_at": self.choice(TIMESTAMPS),
                "ingested_at": ingested,
            }
            postings.append(rows.raw_posting(job_id, **self.listing(), **timestamps))
        return postings

    def served_job(self, job_id: str) -> dict:
        timestamps = [None, at_hour(-5), at_hour(5.000001)]
        published = self.choice(timestamps)
        ingested = self.choice(timestamps)
        return rows.job(
            job_id, **self.listing(), published_at=published, ingested_at=ingested
        )

    def item(self, is_paged: bool):
        if self.random() < 0.15:
            return self.choice(
                [None, 3, "x", '{"id": 1}', [], {"legal": None, "id": 1}, {"ID": 1}]
            )
        names = [None, "x", {}, *({"display_name": name} for name in ITEM_TEXTS)]
        return self.some_of(
            id=ITEM_IDS,
            url=ITEM_TEXTS,
            apply_url=ITEM_TEXTS,
            redirect_url=ITEM_TEXTS,
            position=ITEM_TEXTS,
            title=ITEM_TEXTS,
            company=names if is_paged else ITEM_TEXTS,
            location=names if is_paged else ITEM_TEXTS,
            salary_min=ITEM_SALARIES,
            salary_max=ITEM_SALARIES,
            tags=ITEM_TAGS,
            description=[
                None,
                *(self.text().join(self.choices(MARKUP, k=3)) for _ in range(3)),
            ],
        ) | dict.fromkeys(("date", "created"), at_hour(-self.random() * 99).isoformat())

    def response(self, payload_id: int) -> dict:
        source = self.choice(["arrayfeed", "pagedfeed"] * 5 + ["ArrayFeed"])
        items = [self.item(source == "pagedfeed") for _ in range(self.randrange(9))]
        body = {"results": items} if source == "pagedfeed" else items
        text = json.dumps(
            body, indent=self.choice([None, 2]), ensure_ascii=self.random() < 0.5
        )
        payload = self.choice(MALFORMED_BODIES) if self.random() < 0.3 else text
        return rows.response(payload_id, payload, source, hour=self.randrange(12) / 4)

    def vector(self) -> list:
        if self.random() < 0.15:
            invalid = (
                [value, *rows.make_vector(1)[1:]]
                for value in (None, math.nan, -math.inf)
            )
            return self.choice(
                [[], [1.0], rows.make_vector(), rows.make_vector(-0.0), *invalid]
            )
        sampled = rows.make_vector(
            1, *(self.randrange(-512, 512) / 1024 for _ in range(6))
        )
        return self.skewed([rows.make_vector(1, 0.5), sampled, sampled, sampled])

    def chunk(self, n: int) -> dict:
        return rows.chunk(
            3 * n - 10,
            self.skewed(JOB_IDS),
            self.vector(),
            chunk_index=n - 1,
            chunk_text=self.choice(["", " ", "😀" * 700]),
            model_name=self.choice(["enc-v2"] * 6 + ["enc-v1", "ENC-V2"]),
        )

    def search_request(self, request_id: int) -> dict:
        return rows.request(
            request_id,
            channel=self.choice(["web", "agent", "Agent"]),
            profile_id=self.skewed([1, None, -3, 0, 99, *PROFILE_IDS]),
            query_text=self.choice([None, " 　", *[" delta lake ", "sql", "?!"] * 3]),
            top_k=self.choice(
                [None, "3", " +2 ", "0", "-4", "15", "9" * 400, "2.0", ""]
            ),
            query_embedding=None if self.random() < 0.05 else self.vector(),
        )

    def profile(self, profile_id: int) -> dict:
        return rows.profile(
            profile_id,
            display_name=self.choice(["Ada", "ada", "Bo"]),
            target_roles=self.choice([[], [None], ["Data Engineer", ""]]),
            remote_only=self.random() < 0.5,
            min_salary=self.choice([None, -5, 0, 60_000, 100_000]),
        )

    def skills(self, count: int) -> list[dict]:
        pairs = {
            (self.skewed([*PROFILE_IDS[:8], 99]), self.choice(SKILLS))
            for _ in range(count)
        }
        return [rows.skill(n, *pair) for n, pair in enumerate(sorted(pairs))]

    def profile_request(self, request_id: int) -> dict:
        body = self.some_of(
            display_name=[None, "", " ", 7, "Ada", "Ada ", "Cy"],
            headline=[None, "", 7, " Picker "],
            target_roles=[None, "x", [], ["a", None, "b"]],
            remote_only=[None, True, False, "true", 1],
            min_salary=[None, 5, "5", 5.5, 2**31, True],
            skills=[
                None,
                "sql",
                [],
                [" SQL ", "sql", "", None, "Git"],
                ["Éa", "éa", "e  a"],
            ],
        )
        action = self.choice(["save"] * 6 + ["ensure"] * 4 + ["delete", "Save", None])
        return rows.profile_request(
            request_id,
            action,
            self.choice(MALFORMED_BODIES) if self.random() < 0.2 else body,
            ts=at_hour(self.randrange(6)),
            profile_id=self.skewed([1, None, 0, 99, *PROFILE_IDS]),
        )

    def pairs(self, count: int) -> list[tuple[int, str]]:
        profile_ids = [*PROFILE_IDS, 99]
        skewed_pairs = {
            (self.skewed(profile_ids), self.choice(JOB_IDS)) for _ in range(count)
        }
        return sorted(
            skewed_pairs | {(profile_id, JOB_IDS[0]) for profile_id in profile_ids}
        )

    def bookmark(self, saved_job_id: int, profile_id: int, job_id: str) -> dict:
        return rows.bookmark(saved_job_id, profile_id, job_id, notes=self.choice(NOTES))

    def application(self, application_id: int, profile_id: int, job_id: str) -> dict:
        return rows.application(
            application_id,
            profile_id,
            job_id,
            company_snapshot=self.choice(COMPANIES),
            title_snapshot=self.choice(TITLES),
            stage=self.choice([*STAGES, "Applied", "ghosted"]),
            follow_up_at=self.choice(
                [None, at_hour(0), at_hour(0.001), at_hour(-47.9)]
            ),
            created_at=at_hour(self.randrange(-400, 100)),
            updated_at=self.choice(
                [at_hour(-168), at_hour(-168.001), at_hour(-500), at_hour(900)]
            ),
        )

    def note(self, note_id: int) -> dict:
        return rows.note(
            note_id, self.skewed(range(80)), created_at=at_hour(self.randrange(3))
        )

    def command(self, seq: int) -> dict:
        is_hot_key = self.random() < 0.35
        return rows.command(
            seq,
            self.choice(["save", "stage", "stage", "note"] * 4 + ["Save", None]),
            JOB_IDS[0] if is_hot_key else self.choice([None, "gone", *JOB_IDS[:5]]),
            ts=at_hour(24 * self.randrange(30)),
            channel=self.choice(["web", "agent", "agent", "Agent"]),
            profile_id=(
                1 if is_hot_key else self.choice([None, -3, 0, 99, *PROFILE_IDS[:6]])
            ),
            stage=self.choice([*STAGES, " Applied\xa0", "ghosted", None]),
            follow_up_at=self.choice([None, None, None, at_hour(seq)]),
            note=self.choice(NOTES),
        )
