"""Mix sources to target weights by Pareto order sampling (Rosén, 1997).

Each document first receives its source's guaranteed number of copies. The remainder of the
source's target is filled by a sample with a fixed word count: documents are ranked by the odds of
a random draw divided by the odds of their inclusion probability, and the lowest ranks are selected.

The sampling plan is computed from sizes alone and has one row per source. It is applied with a
lookup join, so the texts are never sorted or grouped by source.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rolemill.llm.corpus import WORD, text_or_empty
from rolemill.operators.skew import join_dimension
from rolemill.operators.windows import OrderedGroups, running_count
from rolemill.sizing import repartition_if_small
from rolemill.sources.scratch import materialize

# Number of rank bands aggregated per source. Only the band containing the cutoff is sorted.
_BANDS = 4096


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `cycle`, in code point order, nulls last.

    Source cardinality can be very high (e.g. one per web host), so large source lists are numbered
    using range partitions.
    """
    sources = materialize(
        documents.select("source").distinct().withColumn("list", F.lit(0))
    )
    order = [
        F.isnull("source").cast("int"),
        F.coalesce(F.col("source").cast("string"), F.lit("")),
    ]
    numbered = OrderedGroups(sources, ["list"], order).measure(
        sources, turn=running_count()
    )
    weight = F.lit(list(map(float, cycle)))[(F.col("turn") - 1) % len(cycle)]
    return numbered.select("source", weight.alias("weight"))


def allocate_copies(
    documents: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    importance: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each document in the mix.

    Returns one row per document: `doc_id`, `source`, `size`, `source_size`, `target` and `copies`.

    Sizes are word counts. A budget of `share` times the total word count is split across sources
    by `weights`. Each target is capped at `max_copies` times the source's size, and the excess is
    redistributed by weight. A source misses its target by at most half its longest document.

    Within a source, the probability of a copy beyond the guaranteed ones is proportional to
    `importance`, a positive expression over the document columns. The default is logarithmic in
    size, which slightly favours longer documents. Nulls and values below 1e-6 are treated as 1e-6.

    Random draws are hashes of seed, id and text, so results are deterministic under any
    partitioning. Duplicate rows share a draw, and rows tied in rank are all selected or all
    skipped. Null is treated as its own source, and sources without a positive weight get no copies.
    Null and empty texts have size 0 and are sampled normally. Other columns are ignored, and empty
    input returns no rows.
    """
    doc_stats = materialize(
        _measure_documents(documents, importance, seed, F.col("doc_id"))
    )
    plan = _build_sampling_plan(doc_stats, weights, share, max_copies)
    return _with_copies(doc_stats, plan).select(
        "doc_id", "group.source", "size", "source_size", "target", "copies"
    )


def mix_documents(
    documents: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    importance: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Replicate each document by its `allocate_copies` count, preserving all columns."""
    df = _measure_documents(documents, importance, seed, F.struct("*").alias("row"))
    doc_stats = materialize(df.drop("row"))
    allocated = _with_copies(
        df, _build_sampling_plan(doc_stats, weights, share, max_copies), doc_stats
    )
    return allocated.select("row", F.expr("explode(array_repeat(0, copies))")).select(
        "row.*"
    )


def _measure_documents(
    documents: DataFrame, importance: Column | None, seed: int, passthrough_col: Column
) -> DataFrame:
    """Compute each document's `group`, `size`, `importance` and uniform `draw` in (0, 1)."""
    size = F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long")
    doc_hash = F.xxhash64(F.lit(seed), F.col("doc_id").cast("long"), text_or_empty())
    weight = F.greatest(
        F.log2(size + 2) if importance is None else importance, F.lit(1e-6)
    )
    return repartition_if_small(documents).select(
        passthrough_col,
        # Structs with null fields compare equal, which makes the join key null-safe.
        F.struct("source").alias("group"),
        size.alias("size"),
        # Use decimals so sums don't depend on aggregation order.
        weight.cast("decimal(18, 6)").alias("importance"),
        ((F.shiftrightunsigned(doc_hash, 12) + 0.5) / 2**52).alias("draw"),
    )


def _build_sampling_plan(
    doc_stats: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's `target`, guaranteed copies (`whole`) and rank cutoff (`cut`)."""
    if share < 0 or max_copies < 1:
        raise ValueError(
            "share must not be negative, and max_copies must be at least 1"
        )
    source_weights = weights.groupBy(F.struct("source").alias("group")).agg(
        F.sum("weight").alias("weight")
    )
    sources = doc_stats.groupBy("group").agg(
        F.expr("sum(size) AS source_size"),
        F.expr("double(sum(size * importance)) AS mass"),
    )
    weighted = sources.join(source_weights, "group", "left").withColumn(
        "weight", F.expr("greatest(double(weight), 0)")
    )
    quotas = materialize(
        _with_targets(materialize(weighted), share, max_copies)
        .withColumn(
            "whole", F.expr("coalesce(int(floor(try_divide(target, source_size))), 0)")
        )
        .withColumn("quota", F.expr("target - whole * source_size"))
        .withColumn("rate", F.expr("coalesce(try_divide(quota, mass), 0)"))
    )
    return materialize(quotas.join(_cuts(doc_stats, quotas), "group", "left"))


def _with_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Add each source's `target` word count using water-filling.

    Words per unit of weight increase until the uncapped sources absorb the remaining budget.
    """
    cap = F.when(F.col("weight") > 0, max_copies * F.col("source_size")).otherwise(0)
    level, prev_uncapped = 0.0, None
    while True:
        below_cap = level * F.col("weight") < cap
        total, capped_total, weight, num_uncapped = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(below_cap, 0).otherwise(cap)),
            F.sum(F.when(below_cap, F.col("weight").cast("decimal(28, 12)"))),
            F.count_if(below_cap),
        ).first()
        if num_uncapped in (0, prev_uncapped):
            return sources.withColumn("target", F.least(level * F.col("weight"), cap))
        level = max((share * total - capped_total) / float(weight), level)
        prev_uncapped = num_uncapped


def _rank() -> Column:
    """Return the Pareto rank: draw odds over inclusion odds, mapped monotonically to [0, 1].

    Documents with an inclusion probability of 1 have rank 0.
    """
    probability = F.least(F.col("rate") * F.col("importance"), F.lit(1.0))
    draw = F.col("draw")
    numerator = draw * (1 - probability)
    return numerator / (numerator + probability * (1 - draw))


def _cuts(doc_stats: DataFrame, quotas: DataFrame) -> DataFrame:
    """Find the rank cutoff at which each source's cumulative word count is closest to its quota."""
    joined = join_dimension(
        doc_stats, quotas.filter("quota > 0"), "group", "inner", salt_by="draw"
    )
    ranked = joined.select("group", "quota", "size", _rank().alias("rank")).withColumn(
        "band", F.floor(F.col("rank") * _BANDS)
    )
    bands = ranked.groupBy("group", "quota", "band").agg(F.sum("size").alias("words"))
    cutoff_bands = materialize(
        bands.withColumn("before", _words_before("band"))
        .filter("before < quota AND quota <= before + words")
        .select("group", "band", "before")
    )
    rank_totals = (
        ranked.join(cutoff_bands, ["group", "band"])
        .groupBy("group", "quota", "band", "before", "rank")
        .agg(F.sum("size").alias("words"))
    )
    is_selected = F.col("before") + _words_before("rank") + F.col("words") / 2 <= F.col(
        "quota"
    )
    return (
        rank_totals.withColumn("taken", F.when(is_selected, F.col("rank")))
        .groupBy("group")
        .agg(F.max("taken").alias("cut"), (F.max("band") / _BANDS).alias("band_start"))
    )


def _words_before(order_col: str) -> Column:
    return F.sum("words").over(Window.partitionBy("group").orderBy(order_col)) - F.col(
        "words"
    )


def _with_copies(
    df: DataFrame, plan: DataFrame, doc_stats: DataFrame | None = None
) -> DataFrame:
    is_selected = (_rank() < F.col("band_start")) | (_rank() <= F.col("cut"))
    with_plan = join_dimension(df, plan, "group", salt_by="draw", sample_from=doc_stats)
    return with_plan.withColumn(
        "copies", F.col("whole") + F.when(is_selected, 1).otherwise(0)
    )
