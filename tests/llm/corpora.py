"""Synthetic documents, plus edge-case rows and columns that every operator must handle."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rolemill.session import create_local_df

_SYLLABLES = "ba de ki lo mu ne or pa ri su té va".split()


def prose(seed: object, words: int) -> str:
    """Generate sentences of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1], k=words)
    parts = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) + sep
        for sep in separators
    )
    return "".join(parts).rstrip(" ,.\n").capitalize() + "."


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, empty, blank and very long texts, and duplicate rows and IDs."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\v\f\r"),
        (4, "Word"),
        (5, "ÉCOLE\xa0İ 😀 \x00\x1c two  words\n"),
        *[(6, prose("repeated", 30))] * 3,
        (7, prose("first under one id", 40)),
        (7, prose("second under one id", 40)),
        (None, prose("nameless", 20)),
        (None, None),
        (-(2**63), prose("lowest id", 5)),
        (2**63 - 1, prose("very long", 60_000)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, source]) rows, plus columns whose names may collide."""
    padded_rows = [(*row, None)[:3] for row in rows]
    df = create_local_df(spark, padded_rows, "doc_id long, text string, source string")
    return with_clashing_columns(df).repartition(num_partitions)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns named after operator internals, and a map, which Spark can't compare or hash."""
    names = (
        "size score Kept row row_key label group turn draw copies start rank lane salt content node"
        " target weight block training length ids count _salt"
    )
    return df.selectExpr(
        "*", *(f"'clash' AS {name}" for name in names.split()), "map(1, 2) AS m"
    )


def insulting(seed: object, words: int) -> str:
    """Generate prose containing two made-up insults."""
    rng = random.Random(seed)
    parts = prose(seed, words).split(" ")
    for insult in rng.sample(["grubwit", "snarfhead", "zogface", "dribblejock"], 2):
        parts.insert(rng.randrange(len(parts)), insult)
    return " ".join(parts)
