"""Helpers for producing input messages in streaming tests."""

from pathlib import Path

from enrichlake.sources.topics import FolderTopic
from tests.support import make_message, create_messages_df


class InputTopic:
    """A file-backed input topic that tests publish messages to."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.topic = FolderTopic(spark, str(folder)).create()
        self.n_sent = 0

    def send(self, *values, time: str = "2024-01-01", **overrides) -> None:
        batch = [
            make_message(offset, value, time, **overrides)
            for offset, value in enumerate(values, self.n_sent)
        ]
        self.n_sent += len(values)
        self.topic.replay(create_messages_df(self.spark, *batch).coalesce(1))


def entry(result_id, athlete_id, **fields) -> dict:
    """Build the payload of a result message."""
    return {"result_id": result_id, "athlete_id": athlete_id, "sport": "Judo", **fields}
