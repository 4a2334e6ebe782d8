"""Tests for streaming jobs under restarts, replayed batches, late messages and corrections."""

import random
from collections import Counter
from dataclasses import replace
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from enrichlake.duckdb_sql import MESSAGES
from enrichlake.functions.times import DAY_MICROS, utc_year
from enrichlake.schemas import BIO_CHANGE_COLUMNS, RESULT_COLUMNS
from enrichlake.sources.tables import stream_parquet
from enrichlake.streaming.bootstrap import BootstrappedAverages
from enrichlake.streaming.decoding import start_read_back
from enrichlake.streaming.deduplication import DeduplicatedAverages
from enrichlake.streaming.enrichment import (
    start_enrichment,
    start_refreshing_enrichment,
)
from enrichlake.streaming.frequent_keys import FrequentKeys, stream_frequent_keys
from enrichlake.streaming.lake import LandingLake, TopicLake
from enrichlake.streaming.registrations import PendingBioMatcher
from enrichlake.streaming.replay import YearlyReplay
from enrichlake.streaming.runner import await_all
from enrichlake.streaming.sinks import SnapshotSink
from enrichlake.streaming.standings import AthleteForm, LiveMedalTable
from enrichlake.streaming.upserts import CurrentBios
from enrichlake.streaming.windows import SessionWindows, DailyAverages, SlidingMedalRate
from tests.streams import entry
from tests.support import (
    assert_rows,
    parse_utc,
    bios,
    changes,
    make_message,
    create_messages_df,
    results,
    collect_rows,
    run_sql,
)

TALL_ATHLETE_BIO = {"athlete_id": 1, "height": "190", "weight": "90"}
SHORT_ATHLETE_BIO = {"athlete_id": 2, "height": "160", "weight": "60"}


def test_restart_resumes_aggregation_and_emits_complete_snapshots(
    spark, feed, runner, out
):
    sink = SnapshotSink.under(spark, out)
    bios_df = bios(spark, TALL_ATHLETE_BIO, SHORT_ATHLETE_BIO)
    for batch in ([entry(1, 1), entry(1, 2, sport="Luge")], [entry(2, 2)]):
        feed.send(*batch)
        start_enrichment(feed.topic, bios_df, sink.write, runner).awaitTermination()
    snapshots_df = sink.table.read()
    assert_rows(
        snapshots_df.select("batch_id", "sport", "n_pairs", "avg_height"),
        [
            (0, "Judo", 1, 190.0),
            (0, "Luge", 1, 160.0),
            (1, "Judo", 2, 175.0),
            (1, "Luge", 1, 160.0),
        ],
    )
    assert snapshots_df.select("batch_id", "timestamp").distinct().count() == 2
    assert_rows(sink.topic.read().select("msg_key"), [(None,)] * 4)


def test_files_per_batch_limit_yields_one_snapshot_per_micro_batch(
    spark, feed, runner, out
):
    for result_id in range(3):
        feed.send(entry(result_id, 1))
    sink = SnapshotSink.under(spark, out)
    limited_topic = replace(feed.topic, files_per_batch=2)
    start_enrichment(
        limited_topic, bios(spark, TALL_ATHLETE_BIO), sink.write, runner
    ).awaitTermination()
    assert_rows(sink.table.read().select("batch_id", "n_pairs"), [(0, 2), (1, 3)])


@pytest.mark.parametrize(("middle_size", "n_starts"), [(60, 1), (1, 2)])
def test_yearly_replay_emits_one_batch_per_year(spark, runner, middle_size, n_starts):
    counts_by_year = {2025: 60, 2021: 60, 2022: middle_size}
    years = Counter(counts_by_year).elements()
    archive_df = create_messages_df(
        spark, *(make_message(n, None, f"{y}-01-01") for n, y in enumerate(years))
    )
    batches = []

    def record_batch(batch_df, batch_id):
        batches.append(collect_rows(batch_df.groupBy(utc_year("msg_time")).count()))

    start_query = Mock(
        side_effect=lambda topic: runner.on_rows(topic.stream(), record_batch)
    )
    YearlyReplay(archive_df, min_messages_per_file=20).run(start_query)
    assert batches == [
        [year_and_count] for year_and_count in sorted(counts_by_year.items())
    ]
    assert start_query.call_count == n_starts


def test_sinks_are_consistent_after_recovery_from_partial_write(
    spark, feed, runner, out
):
    sink = SnapshotSink.under(spark, out)
    bios_df = bios(spark, TALL_ATHLETE_BIO, SHORT_ATHLETE_BIO)
    feed.send(entry(1, 1))
    start_enrichment(feed.topic, bios_df, sink.write, runner).awaitTermination()
    feed.send(entry(1, 2))
    failing_sink = replace(
        sink, table=Mock(write=Mock(side_effect=OSError("table is down")))
    )
    with pytest.raises(StreamingQueryException, match="table is down"):
        start_enrichment(
            feed.topic, bios_df, failing_sink.write, runner
        ).awaitTermination()
    start_enrichment(feed.topic, bios_df, sink.write, runner).awaitTermination()

    published_df = sink.topic.read().select("msg_value")
    assert (
        published_df.count(),
        published_df.distinct().count(),
        sink.table.read().count(),
    ) == (3, 2, 2)
    for latest_df in (sink.last_in_topic(), sink.last_in_table()):
        assert_rows(
            latest_df.select("batch_id", "n_pairs", "avg_height"), [(1, 2, 175.0)]
        )


def test_reused_batch_updates_state_only_once(spark, feed, runner, out):
    rates = SlidingMedalRate(spark, out)
    for result_id in (1, 2):
        feed.send(entry(result_id, 1, timestamp="2024-01-01T00:00:00Z"))
        query = rates.start(feed.topic, runner)
        query.awaitTermination()
        assert query.lastProgress["stateOperators"][0]["numRowsUpdated"] == 7


def test_running_stream_picks_up_overwritten_bios(spark, tmp_path, feed, runner, out):
    bios_path = str(tmp_path / "bios")
    sink = SnapshotSink.under(spark, out)
    bios(spark, TALL_ATHLETE_BIO).write.parquet(bios_path)
    feed.send(entry(1, 1))
    live_runner = replace(runner, interval="0 seconds")
    query = start_refreshing_enrichment(
        feed.topic, lambda: spark.read.parquet(bios_path), sink.write, live_runner
    )
    try:
        query.processAllAvailable()
        bios(spark, TALL_ATHLETE_BIO | {"height": "170"}).write.parquet(
            bios_path, mode="overwrite"
        )
        feed.send(entry(2, 1))
        # Wait twice: a trigger that polled just before the send can end the first wait early.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(sink.last_in_table().select("n_pairs", "avg_height"), [(2, 180.0)])


def test_read_back_preserves_number_formatting_and_terminates(spark, feed, runner, out):
    feed.send('{"avg_height":166.50,"avg_weight":7e1,"noc_country":"QAA"}', "ping")
    start_read_back(feed.topic, runner, "parquet", path=out).awaitTermination()
    assert_rows(
        spark.read.parquet(out).select("avg_height", "avg_weight", "country_noc"),
        [("166.50", "7e1", None), (None, None, None)],
    )


def test_resent_messages_are_deduplicated_across_crashes(
    spark, feed, runner, out, drain_with_crashes
):
    bios_df = bios(spark, TALL_ATHLETE_BIO, SHORT_ATHLETE_BIO)
    averages = DeduplicatedAverages(spark, out)
    for batch in ([entry(1, 1)] * 3, [entry(1, 1), entry(None, 2), entry(None, 2)]):
        feed.send(*batch)
        drain_with_crashes(lambda: averages.start(feed.topic, bios_df, runner))
    assert_rows(averages.read().select("n_pairs", "avg_height"), [(2, 175.0)])


def test_correction_retracts_medal_but_stale_message_does_not(
    spark, feed, runner, out, drain_with_crashes
):
    medal_table = LiveMedalTable(spark, out)
    team_entries = [
        entry(1, athlete_id, medal="Gold", country_noc="QAA") for athlete_id in (1, 2)
    ]
    feed.send(
        *team_entries, entry(1, 3, medal="Silver", country_noc="QBB"), time="2024-01-02"
    )
    drain_with_crashes(lambda: medal_table.start(feed.topic, runner))
    assert_rows(medal_table.read(), [("qaa", 1, 0, 0, 1), ("qbb", 0, 1, 0, 1)])

    feed.send(entry(1, 1), entry(1, 3), entry(1, 4, medal="silver "), time="2024-01-03")
    feed.send(entry(1, 2), time="2024-01-01")
    drain_with_crashes(lambda: medal_table.start(feed.topic, runner))
    assert_rows(medal_table.read(), [("qaa", 1, 0, 0, 1), (None, 0, 1, 0, 1)])


def test_athlete_form_emits_only_changed_athletes(
    spark, feed, runner, out, drain_with_crashes
):
    athlete_form = AthleteForm(spark, out)
    may = "2024-05-01T00:00:00Z"
    june = "2024-06-01T00:00:00Z"
    unchanged_entry = entry(1, 2, timestamp=may)
    initial_batch = [
        entry(1, 1, timestamp=may),
        entry(2, 1, timestamp=june, medal="Gold"),
        unchanged_entry,
    ]
    corrected_batch = [
        entry(1, 1, timestamp=may, medal="Gold"),
        entry(2, 1, timestamp=june),
        unchanged_entry,
    ]
    for batch in (initial_batch, corrected_batch):
        feed.send(*batch)
        drain_with_crashes(lambda: athlete_form.start(feed.topic, runner))
    assert_rows(
        athlete_form.changes.read().select(
            "batch_id", "athlete_id", "last_medal_at", "starts_since_medal"
        ),
        [
            (0, 1, parse_utc("2024-06-01"), 0),
            (0, 2, None, 1),
            (1, 1, parse_utc("2024-05-01"), 1),
        ],
    )


def test_late_message_merges_two_session_windows(
    spark, feed, runner, out, drain_with_crashes
):
    sessions = SessionWindows(spark, out)
    for batch_times in (["10:00", "10:20", "10:30:00.000001"], ["10:10"]):
        for time_of_day in batch_times:
            feed.send(None, time=f"2024-01-01T{time_of_day}", msg_key="1")
        drain_with_crashes(lambda: sessions.start(feed.topic, runner))
    assert_rows(
        sessions.read().select("last_time", "n_messages"),
        [
            (parse_utc("2024-01-01T10:20"), 3),
            (parse_utc("2024-01-01T10:30:00.000001"), 1),
        ],
    )


def test_late_and_undated_messages_are_quarantined_with_raw_payload(
    spark, feed, runner, out
):
    daily_averages = DailyAverages(spark, out)
    timestamped_entry = entry(1, 1, timestamp="2024-01-01T00:00:00Z")
    feed.send(timestamped_entry, "ping", time="2024-01-02")
    feed.send(timestamped_entry, time="2024-01-02T00:00:00.000001")
    daily_averages.start(
        feed.topic, bios(spark, TALL_ATHLETE_BIO), runner
    ).awaitTermination()
    assert_rows(daily_averages.read().select("n_pairs"), [(1,)])
    assert_rows(
        daily_averages.set_aside.read().select("msg_value", "reason"),
        [
            ("ping", "no_event_time"),
            (make_message(0, timestamped_entry)["msg_value"], "late"),
        ],
    )


@pytest.mark.parametrize(("watermark", "n_counted"), [(None, 2), ("30 days", 1)])
def test_late_message_is_counted_unless_watermark_has_closed_its_windows(
    spark, feed, runner, out, watermark, n_counted
):
    rates = SlidingMedalRate(spark, out, watermark)
    for day in ("2024-01-10", "2024-06-01", "2024-01-10"):
        feed.send(entry(1, 1, timestamp=f"{day}T00:00:00Z"))
        rates.start(feed.topic, runner).awaitTermination()
    january_df = rates.read().where("window_start < '2024-03-01'")
    assert_rows(january_df.select("n_messages"), [(n_counted,)] * 7)


def test_await_all_stops_remaining_queries_when_one_fails(feed, runner, out):
    feed.send(entry(1, 1))
    live_runner = replace(runner, interval="1 second")
    healthy_query = live_runner.part("healthy").append_to(feed.topic.stream(), out)
    failing_query = live_runner.part("failing").on_rows(
        feed.topic.stream(), Mock(side_effect=OSError("down"))
    )
    with pytest.raises(StreamingQueryException, match="down"):
        await_all([healthy_query, failing_query])
    assert not healthy_query.isActive


def test_late_update_does_not_restore_deleted_athlete(spark, tmp_path, runner, out):
    changelog_path = str(tmp_path / "changes")
    current_bios = CurrentBios(spark, out)
    for change_id, (kind, day) in enumerate(
        [("delete", "2024-02-01"), ("update", "2024-01-01")]
    ):
        change = {
            "change_id": change_id,
            "athlete_id": 1,
            "change_kind": kind,
            "changed_at": parse_utc(day),
        }
        changes(spark, change).write.parquet(changelog_path, mode="append")
        change_stream = stream_parquet(spark, changelog_path, BIO_CHANGE_COLUMNS)
        current_bios.start(
            bios(spark, TALL_ATHLETE_BIO, SHORT_ATHLETE_BIO), change_stream, runner
        ).awaitTermination()
    assert_rows(current_bios.read().select("athlete_id", "change_id"), [(2, None)])


def test_table_rejects_stream_with_different_checkpoint(spark, feed, runner, out):
    feed.send(None, msg_key="1")
    SessionWindows(spark, out).start(feed.topic, runner.part("old")).awaitTermination()
    feed.send(None, msg_key="2")
    with pytest.raises(StreamingQueryException, match="ForeignCheckpoint"):
        SessionWindows(spark, out).start(
            feed.topic, runner.part("new")
        ).awaitTermination()


def test_bootstrap_deduplicates_overlap_and_loads_history_once(
    spark, feed, runner, out, monkeypatch
):
    sink = SnapshotSink.under(spark, out)
    averages = BootstrappedAverages(spark, f"{out}/tables")
    history_df = results(
        spark, entry(1, 1), entry(1, 1), entry(1, 2, sport="Typo"), entry(1, None)
    )

    def run_stream(*input_dfs):
        averages.start(feed.topic, *input_dfs, sink.write, runner).awaitTermination()

    feed.send(entry(1, 1), entry(1, 2), time="2024-01-02")
    run_stream(history_df, bios(spark, TALL_ATHLETE_BIO, SHORT_ATHLETE_BIO))
    feed.send(entry(1, 2, sport="Stale"), entry(2, 2), time="2024-01-01")
    with monkeypatch.context() as patcher, pytest.raises(
        StreamingQueryException, match="down"
    ):
        patcher.setattr(averages.entries, "merge", Mock(side_effect=OSError("down")))
        run_stream(results(spark), bios(spark))
    run_stream(results(spark), bios(spark))
    assert_rows(
        sink.table.read().select("batch_id", "sport", "n_pairs", "avg_height"),
        [
            (0, "Judo", 1, 190.0),
            (0, "Typo", 1, 160.0),
            (1, "Judo", 2, 175.0),
            (2, "Judo", 3, 170.0),
        ],
    )


def test_messages_stay_pending_until_matched_expired_or_released(
    spark, tmp_path, feed, runner, out, drain_with_crashes
):
    changelog_path = str(tmp_path / "changes")
    matcher = PendingBioMatcher(spark, out, patience_micros=DAY_MICROS)

    def register(*registrations):
        inserts = (
            {
                "change_id": athlete_id,
                "athlete_id": athlete_id,
                "change_kind": "insert",
                "changed_at": parse_utc(day),
            }
            for athlete_id, day in registrations
        )
        changes(spark, *inserts).write.parquet(changelog_path, mode="append")
        change_stream = stream_parquet(spark, changelog_path, BIO_CHANGE_COLUMNS)
        drain_with_crashes(
            lambda: matcher.start(
                feed.topic, change_stream, bios(spark, TALL_ATHLETE_BIO), runner
            )
        )
        return matcher.read().select("athlete_id", "change_id")

    feed.send(entry(1, 1), entry(1, 7), entry(1, 8), time="2024-01-01")
    feed.send(entry(2, 9), time="2024-01-09")
    assert_rows(register(), [])
    assert_rows(register((7, "2024-01-02")), [(7, 7)])
    assert_rows(register((7, "2024-01-02"), (8, "2024-01-04")), [(7, 7), (8, None)])
    for _ in range(2):
        matcher.release()
    assert_rows(
        matcher.read().select("athlete_id", "change_id"), [(7, 7), (8, None), (9, None)]
    )


def test_landing_lake_ingests_each_file_once_and_deduplicates_silver(
    spark, tmp_path, runner, out
):
    landing_dir = tmp_path / "landing"
    lake = LandingLake(spark, out)
    landing_dir.mkdir()
    for name, rows in {
        "first": ["1,1,Ana", "1,2"],
        "second": ["1,1, ANA ", "2,pending"],
    }.items():
        (landing_dir / f"{name}.csv").write_text(
            "\n".join([",".join(RESULT_COLUMNS), *rows])
        )
        lake.start(str(landing_dir), runner).awaitTermination()
    assert lake.bronze.read().count() == 4
    assert_rows(
        lake.silver.read().select("result_id", "athlete_id"),
        [(1, 1), (1, 2), (2, None)],
    )


def test_topic_lake_keeps_all_messages_in_bronze_and_deduplicates_silver(
    spark, feed, runner, out
):
    lake = TopicLake(spark, out)
    for batch in ([entry(1, 1)], [entry(1, 1, sport="JUDO "), entry(1, 2)]):
        feed.send(*batch)
        for query in lake.start(
            feed.topic,
            bios(spark, TALL_ATHLETE_BIO, TALL_ATHLETE_BIO, SHORT_ATHLETE_BIO),
            runner,
        ):
            query.awaitTermination()
    assert_rows(lake.bronze.read().select("msg_offset"), [(0,), (1,), (2,)])
    assert_rows(lake.silver.read().select("batch_id", "athlete_id"), [(0, 1), (1, 2)])
    assert_rows(lake.gold.read().select("n_pairs", "avg_height"), [(2, 175.0)])


def test_frequent_keys_summary_stays_within_size_and_error_bounds(
    spark, feed, runner, out
):
    rng = random.Random(3)
    n_counters = 9
    exact_counts = Counter()
    frequent_keys = FrequentKeys(spark, out, counters_per_field=n_counters)
    for hot_key in (1, 2, 1):
        athlete_ids = [rng.choice([hot_key, rng.randint(3, 40)]) for _ in range(200)]
        exact_counts.update(map(str, athlete_ids))
        feed.send(*({"athlete_id": athlete_id} for athlete_id in athlete_ids))
        frequent_keys.start(feed.topic, runner).awaitTermination()
    estimates = {
        row.field_value: row.approx_messages for row in frequent_keys.read(0).collect()
    }
    assert len(estimates) <= n_counters
    assert all(
        0 <= n - estimates.get(key, 0) <= 600 / (n_counters + 1)
        for key, n in exact_counts.items()
    )


def test_frequent_keys_approximate_exact_counts_on_sample_topic(spark, sample_dir):
    sql = f"WITH {MESSAGES} SELECT CAST(athlete_id AS TEXT) AS athlete_id, sport, country_noc"
    fields, rows = run_sql(sample_dir, f"{sql} FROM messages")
    exact_counts = Counter(
        item for row in rows for item in zip(fields, row) if item[1] is not None
    )
    frequent_key_rows = stream_frequent_keys(spark, sample_dir).collect()
    estimates = {(name, value): n for name, value, n in frequent_key_rows}
    assert {
        key for key, n in exact_counts.items() if n >= 0.02 * len(rows)
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert exact_counts[key] >= 0.01 * len(rows)
        assert abs(estimate - exact_counts[key]) <= 0.005 * len(rows)
