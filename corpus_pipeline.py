"""Corpus pipeline from raw documents to training tokens: filter, deduplicate, mix and tokenize.

Each stage takes the session, the previous stage's output and the data directory. All but the last
preserve the ``documents`` schema. The first stage drops null, empty and blank texts; every stage
accepts null and duplicate ids, duplicate rows, extra columns and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession

from enrichlake.llm.exact_dedup import drop_exact_duplicates
from enrichlake.llm.mixing import mix_sources
from enrichlake.llm.quality import drop_low_quality
from enrichlake.llm.queries import (
    NEAR_DEDUP_CONFIG,
    TRAINING_MIX,
    load_vocabulary,
    tokenize_with_digests,
)
from enrichlake.llm.simhash import drop_near_duplicates
from enrichlake.scratch import materialize
from enrichlake.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on weak labels from the input."""
    return drop_low_quality(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the largest id."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per connected component of SimHash near-duplicates."""
    return drop_near_duplicates(docs, NEAR_DEDUP_CONFIG)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Repeated rows keep their id."""
    return mix_sources(docs, TRAINING_MIX)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Compute token ``ids`` and verification digests for every row, including duplicates."""
    return tokenize_with_digests(docs, load_vocabulary())


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("mix_sources", mix),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
