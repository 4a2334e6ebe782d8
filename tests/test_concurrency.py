"""Tests for running Spark actions concurrently."""

import time
from threading import Barrier

import pytest

from enrichlake.concurrency import run_concurrently


def test_actions_run_concurrently_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=30)

    def get_owner() -> str:
        barrier.wait()
        return sc.getLocalProperty("owner")

    sc.setLocalProperty("owner", "nightly")
    try:
        assert run_concurrently(spark, get_owner, get_owner, lambda: 3) == [
            "nightly",
            "nightly",
            3,
        ]
    finally:
        sc.setLocalProperty("owner", None)


def test_error_is_raised_only_after_other_actions_complete(spark):
    completed = []

    def slow_action() -> None:
        time.sleep(0.2)
        completed.append("slow")

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, slow_action)
    assert completed == ["slow"]
