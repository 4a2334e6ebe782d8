"""Test chunk-based exact deduplication against full-text comparison."""

from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from enrichlake.llm import duckdb_sql, queries
from enrichlake.llm.exact_dedup import (
    ChunkingConfig,
    drop_exact_duplicates,
    find_exact_duplicates,
    find_collision_free_id_bytes,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    collect_without_conflicting_columns,
    generate_text,
)
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    assert_rows,
    configured,
    create_df,
)

CASES = [
    *EDGE_CASE_DOCUMENTS,
    (20, "WORD", "a"),
    (20, "wOrd", "a"),
    (21, "first line\nsecond line\n", "a"),
    (22, "second line\nfirst line\n", "a"),
    (23, "Éa 🙂 ſ\x00İ", "a"),
    (24, LONG_TEXT.encode().upper().decode(), "a"),
]


def normalise_text(text: str | None) -> bytes:
    return (text or "").encode().lower()


def expected_keep_ids(rows) -> dict[bytes, int | None]:
    ids_by_text = defaultdict(set)
    for doc_id, text, _ in rows:
        ids_by_text[normalise_text(text)] |= {doc_id} - {None}
    return {text: max(doc_ids, default=None) for text, doc_ids in ids_by_text.items()}


@pytest.mark.parametrize(
    "chunking", [ChunkingConfig(), ChunkingConfig(min_chars=4, reach=40, id_bytes=1)]
)
def test_duplicate_groups_match_full_text_comparison(spark, chunking):
    keep_ids = expected_keep_ids(CASES)
    group_sizes = Counter(normalise_text(text) for _, text, _ in CASES)
    expected = [
        (
            doc_id,
            keep_ids[text],
            group_sizes[text],
            doc_id == keep_ids[text],
            sha256(text).hexdigest(),
        )
        for doc_id, text in (
            (doc_id, normalise_text(text)) for doc_id, text, _ in CASES
        )
    ]
    assert_rows(
        find_exact_duplicates(create_documents_df(spark, CASES), chunking), expected
    )


@pytest.mark.parametrize("limits", [{}, LARGE_DATA_CONF], ids=["broadcast", "shuffled"])
def test_keeps_exactly_one_row_per_duplicate_group(spark, limits):
    docs = create_documents_df(spark, CASES)
    with configured(spark, limits):
        deduplicated = collect_without_conflicting_columns(
            drop_exact_duplicates(docs), docs
        )
    assert set(deduplicated) <= set(CASES)
    actual = Counter((normalise_text(text), doc_id) for doc_id, text, _ in deduplicated)
    assert actual == Counter(expected_keep_ids(CASES).items())


def test_chunking_is_bounded_lossless_and_stable_under_edits(spark):
    texts = [
        generate_text(4, 5000),
        "A new start. " + generate_text(4, 5000),
        "a🙂" * 20_000,
        "",
    ]
    chunked = create_df(spark, "text string", zip(texts)).select(
        ChunkingConfig().cut(F.col("text"))
    )
    chunks = [doc_chunks for (doc_chunks,) in chunked.collect()]
    assert ["".join(doc_chunks) for doc_chunks in chunks] == texts
    assert max(len(chunk) for doc_chunks in chunks for chunk in doc_chunks) <= 4097
    assert len(set(chunks[0]) & set(chunks[1])) > 0.8 * len(chunks[0])


def test_chunk_id_width_grows_until_collision_free(spark):
    dictionary = spark.range(2000).select(F.col("id").cast("string").alias("chunk"))
    assert find_collision_free_id_bytes(dictionary, 1) == 4


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(create_documents_df(spark, [])).collect() == []


def test_sample_documents_match_duckdb(spark, sample_dir):
    actual = queries.exact_duplicates(spark, sample_dir)
    assert_matches_sql(actual, sample_dir, duckdb_sql.EXACT_DUPLICATES)
