"""Queries that run each operator on a full table in a data directory, with production settings."""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichlake.llm.bpe import Vocabulary, encode_texts
from enrichlake.llm.capture_index import url_ranges
from enrichlake.llm.exact_dedup import find_exact_duplicates
from enrichlake.llm.hamming_search import find_nearest_codes, binary_quantize
from enrichlake.llm.mixing import MixtureConfig, plan_mix
from enrichlake.llm.page_diff import extract_main_text
from enrichlake.llm.quality import classify_quality
from enrichlake.llm.sharding import (
    assign_shards,
    build_uniform_layout,
    shard_for_key,
    with_new_shard,
)
from enrichlake.llm.simhash import SimHashConfig, find_near_duplicates
from enrichlake.llm.warc import WebArchive
from enrichlake.scratch import new_scratch_path
from enrichlake.sources.tables import read_table

NEAR_DEDUP_CONFIG = SimHashConfig(shingle_words=3, max_distance=3)
TRAINING_MIX = MixtureConfig(weights=(5, 2, 1), budget=1.0, max_copies=3)
SHARDS = build_uniform_layout(n_regions=2, n_racks=2, n_shards=4)
TOKENIZER_FILE = "byte_bpe_50k.json"
N_NEIGHBOURS = 10
QUERY_STRIDE = 100


def load_vocabulary(directory: str | None = None) -> Vocabulary:
    """Load the production vocabulary from ``directory``, defaulting to ``$TOKENIZER_DIR``."""
    return Vocabulary.load(
        os.path.join(directory or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the exact duplicate that deduplication retains."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, look up each URL in the capture index, and read its records back."""
    pages = read_table(spark, data_dir, "pages")
    archive = WebArchive(spark, new_scratch_path(spark, "web-archive"))
    archive.write(pages, captured_at=datetime.now(UTC))
    records = archive.read_records(archive.find(url_ranges(pages)))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate group."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), NEAR_DEDUP_CONFIG
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("bigint").alias("n_chars"),
        "partner_path",
        "n_shared_lines",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a classifier trained on weak labels from the same corpus."""
    return classify_quality(read_table(spark, data_dir, "documents"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and decoded text."""
    return tokenize_with_digests(
        read_table(spark, data_dir, "documents"), load_vocabulary()
    ).drop("ids")


def tokenize_with_digests(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's token ``ids``, token count, and digests of the ids and decoded text."""
    return encode_texts(docs, vocabulary, round_trip=True).select(
        "doc_id",
        "ids",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 16 shards, and report its shard after adding a 17th."""
    utf8 = F.coalesce("text", F.lit("")).cast("binary")
    sizes = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(utf8).cast("bigint") + 1).alias("size"),
        F.crc32(utf8).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(sizes, SHARDS).withColumn(
        "grown_shard", shard_for_key(with_new_shard(SHARDS))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    plan = plan_mix(read_table(spark, data_dir, "documents"), TRAINING_MIX)
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 100th embedding by sign-bit Hamming distance."""
    codes = read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), binary_quantize(F.col("embedding")).alias("code")
    )
    neighbours = find_nearest_codes(
        codes, codes.where(F.col("id") % QUERY_STRIDE == 0), N_NEIGHBOURS
    )
    return neighbours.withColumnRenamed("item_id", "vec_id")
