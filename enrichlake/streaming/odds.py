"""Streaming medal predictions from static or continuously retrained models.

Like the enrichment job, these jobs take the country from the bio and do not deduplicate bios.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from enrichlake.features.examples import athlete_features, won
from enrichlake.functions.text import normalize_text_columns
from enrichlake.functions.times import start_of_year
from enrichlake.models import logistic
from enrichlake.models.medals import SPORT, errors, train
from enrichlake.operators.latest import latest_per_key
from enrichlake.operators.messages import parse_results
from enrichlake.schemas import (
    BIOS,
    GROUP_COLUMNS,
    MEASURES,
    MESSAGE_COLUMNS,
    MESSAGE_ID,
    MESSAGE_ORDER,
    RESULT_FIELDS,
    RESULT_MESSAGES,
    RESULTS,
    select_columns,
)
from enrichlake.scratch import cached, new_scratch_path
from enrichlake.sources.batch_log import BATCH_ID, ParquetLog
from enrichlake.sources.keyed_table import KeyedTable
from enrichlake.sources.tables import read_tables, write_new_table
from enrichlake.sources.topics import Topic, open_archived_topic
from enrichlake.streaming.joined import JoinedStream
from enrichlake.streaming.replay import YearlyReplay
from enrichlake.streaming.runner import BatchWriter, Runner, await_all

_ENTRY_KEYS = ("result_id", "athlete_id")


def build_historical_examples(
    results: DataFrame, athletes: DataFrame, before_year: int
) -> DataFrame:
    """Return the results from before a UTC year, joined with their `athlete_features`."""
    history = results.where(F.col("held_at") < start_of_year(before_year)).dropna(
        subset="sport"
    )
    return history.select("athlete_id", *normalize_text_columns("sport"), won()).join(
        athletes, "athlete_id"
    )


def score_messages(
    topic: Topic, athletes: DataFrame, models: DataFrame
) -> JoinedStream:
    """Return the message stream enriched with `athlete_features` and a medal ``probability``."""
    results = parse_results(topic.stream(), "athlete_id", "sport", "medal").select(
        *MESSAGE_ID, "athlete_id", *normalize_text_columns("sport", "medal")
    )

    def score(examples: DataFrame) -> DataFrame:
        scored = logistic.score(examples, models, SPORT)
        return scored.select(
            *MESSAGE_ID, "athlete_id", *GROUP_COLUMNS, *MEASURES, "probability"
        )

    return JoinedStream(results, athletes, finish=score)


class OnlineMedalPredictor:
    """Scores messages with the latest committed models while a second query retrains them.

    Training uses the latest message for each entry: a redelivery has no effect, and a correction
    retracts the previous outcome from the training cells. Models for the sports in a batch are
    refitted and replaced in a single commit. Scoring never blocks on retraining and picks up the
    new version in its next batch.
    """

    def __init__(self, spark: SparkSession, root: str):
        sport_schema = {"sport": "string"}
        entry_schema = {
            **select_columns(RESULT_FIELDS, *_ENTRY_KEYS, "sport"),
            "won": "int",
            **select_columns(MESSAGE_COLUMNS, *MESSAGE_ORDER),
        }
        cell_schema = {**sport_schema, **logistic.CELL_KEYS, **logistic.CELL_TOTALS}
        model_schema = {
            **sport_schema,
            "model_version": "int",
            **logistic.MODEL_COLUMNS,
        }
        score_schema = {
            **select_columns(model_schema, "model_version", "n_train", "base_rate"),
            "probability": "double",
        }
        self.entries = KeyedTable(spark, f"{root}/entries", entry_schema, _ENTRY_KEYS)
        self.cells = KeyedTable(spark, f"{root}/cells", cell_schema, SPORT)
        self.models = KeyedTable(spark, f"{root}/models", model_schema, SPORT)
        self.odds = ParquetLog(spark, f"{root}/odds", {**entry_schema, **score_schema})

    def train(self, examples: DataFrame) -> None:
        """Fit version 0 of the models, unless models already exist."""
        if not self.models.version:
            self.cells.overwrite(logistic.count_cells(examples, SPORT))
            self.models.overwrite(_fit_versioned_models(self.cells.read(), 0))

    def start_scoring(
        self, topic: Topic, athletes: DataFrame, runner: Runner
    ) -> StreamingQuery:
        """Start scoring messages from an input topic and appending them to ``odds``."""

        def score_batch(examples: DataFrame, batch_id: int) -> None:
            self.odds.write(
                logistic.score(examples, self.models.read(), SPORT), batch_id
            )

        return _stream_examples(topic, athletes).start(
            score_batch, runner.part("scoring")
        )

    def start_learning(
        self, topic: Topic, athletes: DataFrame, runner: Runner
    ) -> StreamingQuery:
        """Start retraining from an input topic. Batch n produces model version n + 1."""
        examples = _stream_examples(topic, athletes)
        upsert_entries = partial(self._revise_entries, examples.joining(self._learn))
        return runner.part("learning").on_rows(examples.stream, upsert_entries)

    def report(self) -> DataFrame:
        """Return error metrics by sport, batch and model version."""
        predictions = self.odds.read().dropna(subset="probability")
        return predictions.groupBy("sport", BATCH_ID, "model_version", "n_train").agg(
            *errors()
        )

    def _revise_entries(
        self, retrain: BatchWriter, batch: DataFrame, batch_id: int
    ) -> None:
        with cached(batch), cached(self.entries.lookup(batch)) as previous:
            with cached(
                latest_per_key(previous.unionByName(batch), _ENTRY_KEYS, MESSAGE_ORDER)
            ) as latest:
                if not self.models.has_applied(batch_id):
                    retracted = previous.withColumn("sign", F.lit(-1))
                    retrain(
                        retracted.unionByName(latest.withColumn("sign", F.lit(1))),
                        batch_id,
                    )
                # Write entries last, so a batch retried before this commit sees the same old rows.
                self.entries.merge(latest, label=batch_id)

    def _learn(self, examples: DataFrame, batch_id: int) -> None:
        with cached(logistic.count_cells(examples, SPORT, F.col("sign"))) as difference:
            self.cells.merge(difference, _merge_cells, batch_id)
            refitted = _fit_versioned_models(
                self.cells.lookup(difference), batch_id + 1
            )
            self.models.merge(
                difference, lambda _stored, _difference: refitted, batch_id
            )


class MedalPredictionPipeline:
    """Runs an `OnlineMedalPredictor` with initial models trained on the source tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.learner = OnlineMedalPredictor(spark, root)

    def start(
        self,
        topic: Topic,
        results: DataFrame,
        bios: DataFrame,
        first_live_year: int,
        runner: Runner,
    ) -> list[StreamingQuery]:
        """Train on results before ``first_live_year`` if no models exist, then consume the topic.

        With ``availableNow``, scoring finishes first so no model is evaluated on its training data.
        """
        athletes = athlete_features(bios)
        self.learner.train(
            build_historical_examples(results, athletes, first_live_year)
        )
        scoring_query = self.learner.start_scoring(topic, athletes, runner)
        if not runner.interval:
            scoring_query.awaitTermination()
        return [scoring_query, self.learner.start_learning(topic, athletes, runner)]

    def read(self) -> DataFrame:
        """Return every scored message with the model version that scored it."""
        return self.learner.odds.read()


def _stream_examples(topic: Topic, athletes: DataFrame) -> JoinedStream:
    results = parse_results(topic.stream(), *_ENTRY_KEYS, "sport", "medal").select(
        *_ENTRY_KEYS, *normalize_text_columns("sport"), won(), *MESSAGE_ORDER
    )
    return JoinedStream(results.dropna(subset=(*_ENTRY_KEYS, "sport")), athletes)


def _merge_cells(stored: DataFrame, difference: DataFrame) -> DataFrame:
    return logistic.add_cells(stored.unionByName(difference), SPORT)


def _fit_versioned_models(cells: DataFrame, version: int) -> DataFrame:
    models = logistic.fit(logistic.with_settings(cells), SPORT)
    return models.withColumn("model_version", F.lit(version))


def stream_medal_odds(
    spark: SparkSession, data_dir: str, first_live_year: int = 2023
) -> DataFrame:
    """Train models on historical results, save them, and score every message in the input topic."""
    results, bios = read_tables(spark, data_dir, RESULTS, BIOS)
    athletes = athlete_features(bios)
    trained_models = train(
        build_historical_examples(results, athletes, first_live_year)
    )
    models = write_new_table(trained_models, new_scratch_path(spark, "medal-models"))
    topic = open_archived_topic(spark, data_dir, RESULT_MESSAGES)
    return score_messages(topic, athletes, models).drain("odds")


def stream_model_refresh(
    spark: SparkSession, data_dir: str, first_live_year: int = 2023
) -> DataFrame:
    """Replay the input topic by year with retraining, and return each version's error metrics."""
    results, bios, messages = read_tables(
        spark, data_dir, RESULTS, BIOS, RESULT_MESSAGES
    )
    pipeline = MedalPredictionPipeline(spark, new_scratch_path(spark, "learning-odds"))
    runner = Runner.from_start(spark)
    for topic in YearlyReplay(messages).year_by_year():
        await_all(pipeline.start(topic, results, bios, first_live_year, runner))
    return pipeline.learner.report()
