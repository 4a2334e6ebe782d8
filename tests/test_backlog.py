"""Tests for rate-limited streams and streams with missing messages."""

import math
import os
from collections import Counter
from dataclasses import replace
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from enrichlake.operators.ordered import OrderedGroups
from enrichlake.scratch import get_scratch_root
from enrichlake.sources import files
from enrichlake.sources.batch_log import ParquetLog
from enrichlake.streaming.backlog import (
    LEDGER_COLUMNS,
    enrichment_rate_limit,
    process_backlog,
)
from enrichlake.streaming.duckdb_sql import PAIRS_PER_MESSAGE
from enrichlake.streaming.enrichment import start_enrichment
from enrichlake.streaming.portions import make_chunked_writer
from tests.streams import entry
from tests.support import assert_matches_sql, assert_rows, bios, create_df, collect_rows


@pytest.fixture
def people(spark):
    return bios(
        spark, *({"athlete_id": n, "height": f"1{n}0", "weight": "70"} for n in (6, 9))
    )


@pytest.fixture
def ledger(spark, out):
    return ParquetLog(spark, out, LEDGER_COLUMNS)


def test_batches_respect_rate_limit_and_offset_order(spark, odd_dir, as_if_large):
    batched_df = enrichment_rate_limit(spark, odd_dir)
    assert_matches_sql(batched_df.drop("batch_no"), odd_dir, PAIRS_PER_MESSAGE)
    rows = sorted(batched_df.collect())
    sizes = Counter(row.batch_no for row in rows)
    assert sorted(sizes) == list(range(10)) and max(sizes.values()) == math.ceil(
        len(rows) / 10
    )
    in_offset_order = [(row.msg_partition, row.batch_no) for row in rows]
    assert in_offset_order == sorted(in_offset_order)


def collect_micro_batches(messages_df, limit: int, staging_dir: str) -> list[Counter]:
    batches = []
    make_chunked_writer(
        lambda df, _: batches.append(Counter(collect_rows(df))), limit, staging_dir
    )(messages_df, 0)
    return batches


def test_backlog_is_split_exactly_without_ranking_every_message(spark, out):
    ids = [
        (partition, offset)
        for partition in (0, 1)
        for offset in range(20_000)
        if offset % 7
    ]
    messages_df = create_df(
        spark, "msg_partition bigint, msg_offset bigint", reversed(ids)
    )
    with patch.object(OrderedGroups, "of", wraps=OrderedGroups.of) as ranking_spy:
        batches = collect_micro_batches(messages_df, 15_000, out)
    assert batches == [Counter(ids[n : n + 15_000]) for n in range(0, len(ids), 15_000)]
    assert ranking_spy.call_args.args[0].count() < len(ids) / 100


@pytest.mark.parametrize(
    "expected",
    [
        [],
        [[(None, 7), (0, -(2**40))], [(0, -1), (0, 0)], [(0, 2**62), (1, 0)], [(1, 1)]],
        [[(0, 0), (0, 1), (0, 1)], [(0, 2)], [(0, 9000), (0, 9000)]],
        [[(0, None), (0, 0)], [(0, 1)]],
    ],
)
def test_chunks_preserve_order_with_sparse_duplicate_and_null_ids(spark, out, expected):
    messages_df = create_df(
        spark, "msg_partition bigint, msg_offset bigint", sum(expected, [])
    )
    assert collect_micro_batches(messages_df, 2, out) == [
        Counter(ids) for ids in expected
    ]


def test_chunks_exclude_message_timestamps(spark, feed, people, runner, ledger):
    feed.send(entry(1, 6))
    process_backlog(feed.topic, people, lambda *_: None, ledger, 2, runner.checkpoint)
    assert (
        "msg_time"
        not in spark.read.parquet(f"{runner.checkpoint}/taken/0/portions").columns
    )


def test_single_file_is_split_and_retry_resumes_from_failed_chunk(
    feed, people, runner, ledger
):
    feed.send(entry(1, 6), "ping", entry(2, 9), entry(3, 9), entry(4, 6))
    snapshots, failing_batch_ids = [], [1]

    def write_snapshot(snapshot_df, batch_id):
        if batch_id in failing_batch_ids:
            raise OSError(f"down at {failing_batch_ids.pop()}")
        snapshots.append(
            (batch_id, *collect_rows(snapshot_df.select("n_pairs", "avg_height")))
        )

    with pytest.raises(StreamingQueryException, match="down at 1"):
        process_backlog(
            feed.topic, people, write_snapshot, ledger, 2, runner.checkpoint
        )
    process_backlog(feed.topic, people, write_snapshot, ledger, 2, runner.checkpoint)
    assert snapshots == [(0, (1, 160.0)), (1, (3, 180.0)), (2, (4, 175.0))]
    assert_rows(
        ledger.read().select("msg_offset", "batch_id", "n_pairs"),
        [(0, 0, 1), (1, 0, 0), (2, 1, 1), (3, 1, 1), (4, 2, 1)],
    )

    feed.send(entry(5, 6))
    with pytest.raises(StreamingQueryException, match="new checkpoint"):
        start_enrichment(feed.topic, people, write_snapshot, runner).awaitTermination()


def test_run_skips_deleted_messages_and_cleans_up_checkpoint(
    spark, feed, people, ledger
):
    for result_id in range(3):
        feed.send(entry(result_id, 6))
    _, second_file, _ = sorted(
        Path(feed.topic.path).glob("part-*"), key=os.path.getmtime
    )

    def list_checkpoints() -> list[str]:
        return [
            n
            for n in files.list_names(spark, get_scratch_root(spark))
            if "checkpoint" in n
        ]

    initial_checkpoints = list_checkpoints()
    throttled_topic = replace(feed.topic, files_per_batch=1)
    process_backlog(
        throttled_topic,
        people,
        lambda *_: second_file.unlink(missing_ok=True),
        ledger,
        5,
    )
    assert_rows(ledger.read().select("msg_offset", "batch_id"), [(0, 0), (2, 1)])
    assert list_checkpoints() == initial_checkpoints
