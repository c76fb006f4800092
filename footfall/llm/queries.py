"""Queries that run each corpus operator on a full input table with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    coalesce,
    col,
    crc32,
    ifnull,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    trim,
)

from footfall.llm.boilerplate import remove_boilerplate
from footfall.llm.decontamination import with_benchmark_matches
from footfall.llm.minhash import SimilarityConfig
from footfall.llm.near_duplicates import find_near_duplicate_groups
from footfall.llm.packing import cut_into_pieces, pack_pieces, estimate_num_shards
from footfall.llm.repeated_passages import remove_repeated_passages
from footfall.llm.similar_vectors import similar_vector_groups
from footfall.llm.surrogates import with_surrogates
from footfall.llm.token_counts import with_token_counts
from footfall.llm.toxicity import ToxicityModel, train_toxicity, with_toxicity
from footfall.llm.url_filter import ALLOW, BLOCK, Rule, with_url_verdicts
from footfall.sources.inputs import input_path

COUNTING_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 4096
TOXIC_SCORE = 0.7

# Use a secret key for real data: anyone with the key can test guessed values against surrogates.
SAMPLE_KEY = "sample key"

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def texts_with_surrogates(
    spark: SparkSession, data_dir: str, key: str = SAMPLE_KEY
) -> DataFrame:
    """Replace PII in each document with surrogates and report the entity count and kinds."""
    pseudonymized = with_surrogates(read_table(spark, data_dir, "documents"), key)
    return pseudonymized.select(
        "doc_id",
        size("surrogates").cast("long").alias("n_entities"),
        col("surrogates.kind").alias("entity_kinds"),
        "text",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard threshold of 0.8 on word bigrams."""
    documents = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(
        documents, SimilarityConfig(shingle_words=2, threshold=0.8)
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context window."""
    model_path = get_tokenizer_path(COUNTING_MODEL, tokenizer_dir)
    return with_token_counts(
        read_table(spark, data_dir, "documents"), model_path
    ).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each piece's position in the training sequences and a checksum of its token IDs."""
    documents = read_table(spark, data_dir, "documents")
    pieces = cut_into_pieces(
        documents, get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    )
    checksummed = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pack_pieces(checksummed, estimate_num_shards(documents))


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word passages and return word counts and a digest of the remaining text."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=35
    )
    normalized_text = trim(
        regexp_replace(ifnull("text", lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with matched item IDs and the minimum distance."""
    documents = read_table(spark, data_dir, "documents")
    return with_benchmark_matches(
        documents, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        array_distinct("leaks.item_id").alias("item_ids"),
        array_min("leaks.distance").alias("min_distance"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained with a third of the labels held out."""
    documents = read_table(spark, data_dir, "documents")
    return with_toxicity(documents, train_toxicity_model(spark, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, with the reason."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return with_url_verdicts(pages, URL_RULES).drop("url")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's neighbour count and cluster at a cosine similarity of 0.9 or more."""
    return similar_vector_groups(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.9
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines that appear in ten or more sources from each document."""
    cleaned = remove_boilerplate(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_removed_lines", "text")


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in `data_dir`, excluding the held-out set."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return train_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from `data_dir` without enforcing a schema."""
    return spark.read.parquet(input_path(data_dir, table))


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file. The directory defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1
