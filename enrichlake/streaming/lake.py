"""Streaming ingestion into the medallion layers from a landing folder or the input topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from enrichlake.operators.averages import GOLD_RULES
from enrichlake.operators.cleaning import clean_text, to_silver
from enrichlake.operators.messages import parse
from enrichlake.plans.incremental import silver_results_table
from enrichlake.schemas import (
    AVERAGE_COLUMNS,
    AVG_STATS,
    BIOS,
    GROUP_COLUMNS,
    MEASURES,
    RESULT_COLUMNS,
    RESULT_MESSAGES,
    RESULTS,
    select_columns,
)
from enrichlake.scratch import materialize, new_scratch_path
from enrichlake.sources import landing
from enrichlake.sources.averages_table import AveragesTable
from enrichlake.sources.batch_log import BATCH_ID, ParquetLog
from enrichlake.sources.tables import read_table
from enrichlake.sources.topics import FolderTopic, Topic, open_archived_topic
from enrichlake.streaming.deduplication import start_deduplicated_stream
from enrichlake.streaming.runner import Runner, await_all


class LandingLake:
    """Ingests results from CSV files into bronze and silver as the files arrive.

    The checkpoint tracks processed files, so each is loaded into bronze once. Rows are deduplicated
    across files and runs against the silver table itself, avoiding a second copy in stream state.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.bronze = ParquetLog(spark, f"{root}/bronze/{RESULTS}", RESULT_COLUMNS)
        self.silver = silver_results_table(spark, root)

    def start(
        self, folder: str, runner: Runner, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Start ingesting files from a landing folder."""
        stream = landing.stream_with_schema(
            self.spark, folder, RESULT_COLUMNS, files_per_batch
        )
        return runner.on_rows(stream, self._load)

    def read(self) -> DataFrame:
        """Return the silver results."""
        return self.silver.read()

    def _load(self, batch: DataFrame, batch_id: int) -> None:
        self.bronze.write(batch, batch_id)
        bronze_batch = (
            self.bronze.read().where(F.col(BATCH_ID) == batch_id).drop(BATCH_ID)
        )
        self.silver.insert_missing(to_silver(bronze_batch))


class TopicLake:
    """Builds the bronze, silver and gold layers from the input topic.

    One query copies raw messages to bronze, preserving them beyond the topic's retention period
    even if downstream processing fails. A second reads bronze and writes deduplicated results to
    silver and gold.
    """

    FIELDS = select_columns(
        RESULT_COLUMNS, "result_id", "athlete_id", "sport", "medal", "country_noc"
    )

    def __init__(self, spark: SparkSession, root: str):
        self.bronze = FolderTopic(spark, f"{root}/bronze/{RESULT_MESSAGES}")
        self.silver = ParquetLog(spark, f"{root}/silver/{RESULTS}", self.FIELDS)
        self.gold = AveragesTable(spark, f"{root}/gold/{AVG_STATS}", GOLD_RULES)

    def start(
        self, topic: Topic, bios: DataFrame, runner: Runner
    ) -> list[StreamingQuery]:
        """Start both queries. With ``availableNow``, bronze finishes before silver starts."""
        bronze_query = runner.part("bronze").append_to(topic.stream(), self.bronze.path)
        silver_bios = materialize(
            to_silver(bios).select("athlete_id", "sex", *MEASURES), "bios"
        )
        if not runner.interval:
            bronze_query.awaitTermination()

        def write_batch(new_results: DataFrame, batch_id: int) -> None:
            self.silver.write(new_results, batch_id)
            self.gold.add(new_results, silver_bios, batch_id)

        results = clean_text(
            parse(self.bronze.stream(), self.FIELDS).select(*self.FIELDS)
        )
        return [
            bronze_query,
            start_deduplicated_stream(
                results, write_batch, runner.part("silver-and-gold")
            ),
        ]

    def read(self) -> DataFrame:
        """Return the gold averages."""
        return self.gold.read()


def stream_topic_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the input topic through bronze and silver, and return the gold averages."""
    lake = TopicLake(spark, new_scratch_path(spark, "lake"))
    topic = open_archived_topic(spark, data_dir, RESULT_MESSAGES)
    await_all(
        lake.start(topic, read_table(spark, data_dir, BIOS), Runner.from_start(spark))
    )
    return lake.read().select(*GROUP_COLUMNS, *AVERAGE_COLUMNS)
