"""Tests for streaming inference and model retraining."""

from dataclasses import dataclass, replace
from threading import Event

from pyspark.sql import functions as F

from enrichlake.duckdb_sql import MESSAGES, normalize_text
from enrichlake.schemas import BIOS, RESULT_MESSAGES, RESULTS
from enrichlake.sources.topics import FolderTopic
from enrichlake.streaming import odds
from tests.streams import entry
from tests.support import assert_matches_sql, parse_utc, bios, results


@dataclass(frozen=True)
class BatchTopicStub(FolderTopic):
    def stream(self):
        return self.read()


def test_every_joined_row_is_emitted_even_without_model(spark, odd_dir, as_if_large):
    assert_matches_sql(
        odds.stream_medal_odds(spark, odd_dir).drop("probability"),
        odd_dir,
        f"""WITH {MESSAGES}
        FROM (SELECT msg_partition, msg_offset, athlete_id, {normalize_text("sport")} AS sport,
                  {normalize_text("medal")} AS medal, {normalize_text("sex")} AS sex,
                  {normalize_text("b.country_noc")} AS country_noc,
                  TRY_CAST(height AS DOUBLE) AS height, TRY_CAST(weight AS DOUBLE) AS weight
              FROM messages JOIN athlete_bio b USING (athlete_id))
        WHERE height BETWEEN 100 AND 250 AND weight BETWEEN 25 AND 250""",
    )


def test_retraining_does_not_block_scoring(spark, feed, runner, out, monkeypatch):
    pipeline = odds.MedalPredictionPipeline(spark, out)
    merge_started = Event()
    merge_released = Event()
    original_merge = pipeline.learner.models.merge

    def blocking_merge(*args):
        merge_started.set()
        merge_released.wait(300)
        original_merge(*args)

    def send_and_score(result_id: int) -> int:
        feed.send(entry(result_id, 1))
        # The first call can return early if a trigger polled just before the message was sent.
        scoring_query.processAllAvailable()
        scoring_query.processAllAvailable()
        return (
            pipeline.read().where(F.col("result_id") == result_id).first().model_version
        )

    monkeypatch.setattr(pipeline.learner.models, "merge", blocking_merge)
    history_df = results(spark, entry(1, 1, held_at=parse_utc("2020-01-01")))
    bios_df = bios(spark, {"athlete_id": 1, "height": "180", "weight": "80"})
    live_runner = replace(runner, interval="0 seconds")
    scoring_query, training_query = pipeline.start(
        feed.topic, history_df, bios_df, 2023, live_runner
    )
    try:
        assert send_and_score(2) == 0 and merge_started.wait(300)
        assert send_and_score(3) == 0
        merge_released.set()
        training_query.processAllAvailable()
        training_query.stop()
        assert send_and_score(4) == 2
    finally:
        merge_released.set()
        scoring_query.stop()
        training_query.stop()


def test_online_models_beat_base_rate_on_unseen_data(spark, sample_dir):
    report_df = odds.stream_model_refresh(spark, sample_dir)
    errors_df = report_df.groupBy("batch_id").agg(
        *(
            F.sum(F.col(name) * F.col("n_scored"))
            for name in ("brier_score", "base_brier_score")
        )
    )
    assert errors_df.count() == 3
    assert all(
        model_error < 0.97 * baseline_error
        for _, model_error, baseline_error in errors_df.collect()
    )
    assert report_df.agg(F.max("model_version")).first()[0] == 2
