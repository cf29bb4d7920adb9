"""Queries that run each operator on a full table with its production parameters.

The data directory must contain `documents.parquet` and, for some queries, `labels`, `pages` or
`embeddings`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rolemill.llm.corpus import in_fold, text_or_empty
from rolemill.llm.exact_dedup import find_exact_duplicates
from rolemill.llm.extraction import extract_articles
from rolemill.llm.impact_search import quantize, top_inner_products
from rolemill.llm.lm_scoring import score_documents
from rolemill.llm.mixing import allocate_copies, assign_cyclic_weights
from rolemill.llm.packing import pack_documents
from rolemill.llm.quality import fit_quality, score_quality
from rolemill.llm.sharding import assign_shards, uniform_shard_weights, rendezvous_shard
from rolemill.llm.simhash import find_near_duplicates
from rolemill.llm.tokens import resolve_tokenizer_path
from rolemill.llm.toxicity import fit_toxicity, score_toxicity

TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
SOURCE_WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
NUM_SHARDS = 24
TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.7

# (number of folds, held-out fold) for each model.
TOXICITY_HELD_OUT = (5, 0)
QUALITY_HELD_OUT = (4, 2)
LANGUAGE_HELD_OUT = (7, 2)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    """Read `doc_id` and `label_col` (as `label`) from `labels`, excluding held-out rows."""
    labels = read_table(spark, data_dir, "labels")
    return labels.filter(~held_out).select("doc_id", F.col(label_col).alias("label"))


def piece_report(pieces: DataFrame, *extra_cols: str) -> DataFrame:
    """Return packed pieces with a checksum in place of their token ids, plus any `extra_cols`."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_cols,
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into training sequences and return the position of each piece."""
    documents = read_table(spark, data_dir, "documents")
    tokenizer_path = resolve_tokenizer_path(TOKENIZER, tokenizer_dir)
    return piece_report(pack_documents(documents, tokenizer_path, SEQUENCE_TOKENS))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its character count."""
    articles = extract_articles(read_table(spark, data_dir, "pages"))
    return articles.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, prediction and held-out flag."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(*TOXICITY_HELD_OUT)
    model = fit_toxicity(
        documents, read_training_labels(spark, data_dir, "toxic", held_out)
    )
    return _select_predictions(
        score_toxicity(documents, model), held_out, TOXICITY_THRESHOLD
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept when deduplicating on whitespace-normalized text."""
    duplicates = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    digest = F.lower(F.hex("digest")).alias("text_sha256")
    return duplicates.select("doc_id", "keep_id", "group_size", "kept", digest)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate component."""
    documents = read_table(spark, data_dir, "documents")
    return find_near_duplicates(
        documents, SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    ).selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document adds to the mix, with its source's size and target."""
    documents = read_table(spark, data_dir, "documents")
    weights = assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    return allocate_copies(documents, weights, max_copies=MAX_COPIES).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under unigram and trigram models of the corpus."""
    documents = read_table(spark, data_dir, "documents")
    scores = score_documents(documents, ~in_fold(*LANGUAGE_HELD_OUT))
    held_out = (~F.col("training")).alias("held_out")
    return scores.select(
        "doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbors of every 100th vector by quantized inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 1024).alias("vector"))
    return top_inner_products(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its assignment if one more shard were added."""
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 8).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded_df = assign_shards(
        records, "doc_id", uniform_shard_weights(NUM_SHARDS), ["size", "text_crc32"]
    )
    shard_after_resize = rendezvous_shard(
        F.col("doc_id"), uniform_shard_weights(NUM_SHARDS + 1)
    )
    return sharded_df.withColumn("grown_shard", shard_after_resize)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good quality, prediction and held-out flag."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(*QUALITY_HELD_OUT)
    model = fit_quality(
        documents, read_training_labels(spark, data_dir, "quality", held_out)
    )
    return _select_predictions(
        score_quality(documents, model), held_out, QUALITY_THRESHOLD
    )


def _select_predictions(
    scored_df: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", predicted)
