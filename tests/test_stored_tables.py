"""Tests for keyed tables, batch logs and scratch directories."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from enrichlake import scratch
from enrichlake.operators.averages import PairAverages
from enrichlake.sources import keyed_table
from enrichlake.sources.averages_table import AveragesTable, build_signed_changes
from enrichlake.sources.batch_log import ParquetLog
from enrichlake.sources.keyed_table import KeyedTable
from tests.support import (
    INF,
    NAN,
    assert_rows,
    get_final_plan,
    create_df,
    planned_writes,
)

COLUMNS = {"k": "string", "v": "bigint"}


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_df(spark, "k string, v bigint", pairs)


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: KeyedTable(spark, str(tmp_path), COLUMNS, ["k"])


def add(stored, changes):
    return (
        stored.unionByName(changes)
        .groupBy("k")
        .agg(F.sum("v").alias("v"))
        .where("v <> 0")
    )


def test_merge_replaces_all_rows_for_a_key(open_table, rows):
    open_table().overwrite(rows(("a", 1), ("a", 2), (None, 3), ("", 4)))
    open_table().merge(rows(("a", 5), (None, 6), ("new", 7)))
    assert_rows(open_table().read(), [("a", 5), (None, 6), ("", 4), ("new", 7)])


def test_merge_can_empty_a_table(open_table, rows):
    table = open_table()
    table.merge(rows(("a", 1)), add)
    table.merge(rows(("a", -1)), add)
    assert_rows(open_table().read(), [])


def test_merge_is_idempotent_for_repeated_label(open_table, rows):
    for label in (0, 0, 1, 1):
        open_table().merge(rows(("a", 1)), add, label)
    assert_rows(open_table().read(), [("a", 2)])


def test_merge_into_large_table_writes_only_changed_rows(spark, out):
    table = KeyedTable(spark, out, {"k": "bigint", "v": "bigint"}, ["k"])
    table.overwrite(spark.range(200_000).toDF("k").withColumn("v", F.col("k") + 1))
    snapshot_df = table.read()
    changes = create_df(
        spark, "k bigint, v bigint", [(n * 9000, 1) for n in range(19)] + [(None, 1)]
    )
    table.merge(changes, add)

    new_files = set(table.read().inputFiles()) - set(snapshot_df.inputFiles())
    assert (
        spark.read.parquet(*(path for path in new_files if "/rows/" in path)).count()
        == 20
    )
    assert set(snapshot_df.inputFiles()) < set(table.read().inputFiles())
    assert (snapshot_df.count(), table.read().count()) == (200_000, 200_001)
    assert_rows(
        table.lookup(changes),
        [(n * 9000, n * 9000 + 2) for n in range(19)] + [(None, 1)],
    )
    assert "In(k, " in get_final_plan(table.lookup(changes))
    assert "SortMergeJoin" not in get_final_plan(table.read().where("v % 1000 = 0"))


def test_compaction_preserves_deletes_without_rewriting_large_base(
    spark, open_table, rows, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_WRITES", 2)
    table = open_table()
    table.overwrite(spark.range(20_000).selectExpr("string(id) AS k", "id AS v"))
    base_files = set(table.read().inputFiles())
    for change in ([("1", -1), ("2", 5)], [("3", -3)], [("3", 4)]):
        table.merge(rows(*change), add)
    assert_rows(
        open_table().read().where("k RLIKE '^[1-4]$'"), [("2", 7), ("3", 4), ("4", 4)]
    )
    current_files = table.read().inputFiles()
    assert base_files < set(current_files) and len(table.retired_folders()) == 4
    assert not any(
        retired_dir in path
        for retired_dir in table.retired_folders()
        for path in current_files
    )


def test_failed_merge_leaves_table_unchanged(open_table, rows):
    open_table().overwrite(rows(("a", 1)))
    with pytest.raises(Exception, match="broken on purpose"):
        failing_col = F.raise_error("broken on purpose").cast("bigint")
        open_table().merge(
            rows(("a", 2)),
            lambda _, changes: changes.withColumn("v", failing_col),
            label=0,
        )
    assert_rows(open_table().read(), [("a", 1)])
    open_table().merge(rows(("a", 2)), label=0)
    assert_rows(open_table().read(), [("a", 2)])


def test_writer_sees_commits_from_other_writers(open_table, rows):
    first_writer = open_table()
    first_writer.merge(rows(("a", 1)), add)
    open_table().merge(rows(("a", 10)), add)
    first_writer.merge(rows(("a", 100)), add)
    assert_rows(open_table().read(), [("a", 111)])


def test_commit_conflict_fails_slower_writer_without_corrupting_table(open_table, rows):
    def commit_concurrently(stored, changes):
        open_table().merge(rows(("a", 10)))
        return changes

    with pytest.raises(FileExistsError):
        open_table().merge(rows(("a", 1)), commit_concurrently)
    assert_rows(open_table().read(), [("a", 10)])


def test_insert_missing_returns_inserted_rows(open_table, rows):
    table = open_table()
    table.overwrite(rows(("a", 1), (None, None)))
    initial_files = set(table.read().inputFiles())
    assert_rows(
        table.insert_missing(rows(("a", 1), ("a", 2), (None, None))), [("a", 2)]
    )
    assert_rows(table.insert_missing(rows(("a", 2))), [])
    assert initial_files <= set(table.read().inputFiles())


@pytest.fixture
def timed_rows(spark):
    timestamp_col = F.timestamp_micros("t").alias("t")
    return lambda *pairs: create_df(spark, "k bigint, t bigint", pairs).select(
        "k", timestamp_col
    )


@pytest.fixture
def timed_table(spark, out):
    return KeyedTable(spark, out, {"k": "bigint", "t": "timestamp"}, ["k"])


def test_insert_missing_scans_only_the_input_time_range(timed_table, timed_rows):
    timed_table.overwrite(timed_rows(*((1, t) for t in range(10))))
    with planned_writes() as plans:
        inserted_df = timed_table.insert_missing(timed_rows((1, 8), (1, 9), (1, 10)))
    assert_rows(inserted_df.select("k", F.unix_micros("t")), [(1, 10)])
    (plan,) = plans.values()
    assert re.search(
        r"Filter .*t#\d+ >= [^)]*\.000008\).*t#\d+ <= [^)]*\.00001\)", plan
    )


@pytest.mark.parametrize("again", [[], [0], [1, 2], [0, 1, 2, 3, 3, 4]])
def test_insert_missing_skips_existing_rows_with_nulls_and_extreme_values(
    timed_table, timed_rows, again
):
    stored = [
        (None, None),
        (None, 1),
        (0, None),
        (-(2**63), -1),
        (2**63 - 1, 3 * 10**17),
    ]
    timed_table.overwrite(timed_rows(*stored))
    assert_rows(timed_table.insert_missing(timed_rows(*(stored[n] for n in again))), [])


def test_repeated_appends_keep_file_count_bounded(open_table, rows, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_WRITES", 2)
    table = open_table()
    for n in range(4):
        assert_rows(
            table.insert_missing(rows(("a", 0), ("a", n)).distinct()), [("a", n)]
        )
        assert len(table.read().inputFiles()) <= 2
    assert_rows(table.read(), [("a", n) for n in range(4)])


def test_averages_recover_after_retracting_non_finite_or_extreme_values(spark, out):
    retracted_values = {
        "plain": 0.7,
        "nan": NAN,
        "infinite": -INF,
        "absurd": 1e200,
        "large": 1e9,
    }
    facts_df = create_df(
        spark,
        "g string, k string",
        [(g, k) for g in retracted_values for k in (g, "stays")],
    )
    retained_df = create_df(spark, "k string, x double", [("stays", 0.1)])
    retracted_df = create_df(spark, "k string, x double", retracted_values.items())
    averages = AveragesTable(spark, out, PairAverages(["g"], [], "k", ["x"]))
    averages.rebuild(facts_df, retained_df.union(retracted_df))
    averages.revise(
        (facts_df, build_signed_changes(retracted_df, retracted_df.limit(0))),
        (facts_df, retained_df),
    )
    assert_rows(
        averages.read().select("g", "avg_x"),
        [(g, 0.1) for g in retracted_values],
        tolerance=1e-14,
    )


def test_group_average_resets_after_its_only_value_is_retracted(spark, out):
    facts_df = create_df(spark, "g string, k string", [("g", "k")])
    nan_df, null_df, valid_df = (
        create_df(spark, "k string, x double", [("k", x)]) for x in (NAN, None, 5.0)
    )
    averages = AveragesTable(spark, out, PairAverages(["g"], [], "k", ["x"]))
    averages.rebuild(facts_df, nan_df)
    averages.revise(
        (facts_df, build_signed_changes(nan_df, null_df)), (facts_df, null_df)
    )
    averages.add(facts_df, valid_df)
    assert_rows(averages.read().select("n_pairs", "avg_x"), [(2, 5.0)])


def test_log_writes_are_idempotent_per_batch(spark, tmp_path, rows):
    log = ParquetLog(spark, str(tmp_path / "log"), COLUMNS)
    assert_rows(log.read(), [])
    for batch_id in (0, 1, 1):
        log.write(rows(("a", batch_id)), batch_id)
    assert_rows(log.read(), [("a", 0, 0), ("a", 1, 1)])


def test_intermediate_tables_are_written_to_checkpoint_dir(spark, rows):
    checkpoint_uri = Path(spark.conf.get(scratch.CHECKPOINT_DIR)).as_uri()
    assert all(
        f.startswith(checkpoint_uri)
        for f in scratch.materialize(rows(("a", 1)), "t").inputFiles()
    )
