"""Tests for the CLI and deployment configuration."""

from pathlib import Path

import pytest

from enrichlake.catalog import JOBS
from enrichlake.cli import main
from enrichlake.deployment import Deployment, DeploymentError
from enrichlake.live import LIVE_TABLES
from enrichlake.plans import duckdb_sql
from enrichlake.plans.medallion import STAGES, restore_delivery
from enrichlake.schemas import AVERAGE_COLUMNS, GROUP_COLUMNS, RESULT_COLUMNS
from enrichlake.streaming.dead_letters import read_replayed_messages
from tests.streams import entry
from tests.support import (
    assert_matches_sql,
    assert_rows,
    parse_utc,
    bios,
    changes,
    create_df,
    results,
)

EXAMPLE_CONFIG_PATH = str(Path(__file__).parent.parent / "deployment.example.toml")


def write_landing_file(landing_dir: Path, *rows: str) -> str:
    landing_dir.mkdir()
    (landing_dir / "results.csv").write_text(
        "\n".join([",".join(RESULT_COLUMNS), *rows])
    )
    return str(landing_dir)


def test_list_prints_every_job(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


def test_readme_lists_every_job():
    readme = (Path(EXAMPLE_CONFIG_PATH).parent / "README.md").read_text()
    assert [name for name in JOBS if f"| `{name}` |" not in readme] == []


def test_run_writes_job_output_to_new_directory(spark, tiny_dir, out):
    main(["run", "valid_athlete_bio", "--data", tiny_dir, "--output", out])
    assert_matches_sql(spark.read.parquet(out), tiny_dir, duckdb_sql.VALID_ATHLETE_BIO)


def test_lake_stages_can_run_individually(spark, tiny_dir, out):
    restore_delivery(spark, tiny_dir, f"{out}/landing")
    for stage in STAGES:
        main(["lake", "--root", out, "--hop", stage, "--run-id", "monday"])
    gold_df = spark.read.parquet(f"{out}/gold/avg_stats").select(
        *GROUP_COLUMNS, *AVERAGE_COLUMNS
    )
    assert_matches_sql(gold_df, tiny_dir, duckdb_sql.MEDALLION_RUN)


@pytest.mark.parametrize("table", LIVE_TABLES)
def test_follow_populates_each_live_table(spark, tiny_dir, tmp_path, out, table):
    config_path = tmp_path / "deployment.toml"
    config_path.write_text(f"""
        checkpoints = "{tmp_path}/checkpoints"
        landing = "{write_landing_file(tmp_path / "landing", "1,1")}"
        first_live_year = 2023
        results.path = "{tiny_dir}/athlete_event_results.parquet"
        bios.path = "{tiny_dir}/athlete_bio.parquet"
        bio_changes.path = "{tiny_dir}/bio_changes.parquet"
        input_topic.path = "{tiny_dir}/result_messages.parquet"
        output_topic.path = "{tiny_dir}/stats_messages.parquet"
        """)
    main(["follow", table, "--deployment", str(config_path), "--folder", out])
    main(["export", table, "--folder", out, "--output", str(tmp_path / "copy")])
    assert not spark.read.parquet(str(tmp_path / "copy")).isEmpty()


@pytest.mark.parametrize("flags", [[], ["--fixed-bios"]])
def test_enrich_supports_custom_columns(spark, tmp_path, feed, flags):
    offers_df = create_df(
        spark, "item int, brand string, price double", [(1, "b", 3.0), (2, "b", 6.0)]
    )
    offers_df.write.parquet(str(tmp_path / "offers"))
    feed.send(*({"item": item, "shop": 'The "Corner"'} for item in (1, 1, 2, 3)))
    config_path = tmp_path / "deployment.toml"
    config_path.write_text(f"""
        checkpoints = "{tmp_path}/checkpoints"
        bios.path = "{tmp_path}/offers"
        input_topic.path = "{feed.topic.path}"
        output_topic.path = "{tmp_path}/topic"
        output_table.path = "{tmp_path}/table"
        [averages]
        key = "item"
        groups = ["shop", "brand"]
        from_dimension = ["brand"]
        measures = ["price"]
        """)
    main(["enrich", "--deployment", str(config_path), "--lossless", *flags])
    sink = Deployment.load(spark, str(config_path)).snapshot_sink()
    for snapshot_df in (sink.last_in_topic(), sink.last_in_table()):
        assert_rows(
            snapshot_df.select("shop", "brand", "avg_price"),
            [('The "Corner"', "b", 4.0)],
        )


@pytest.mark.parametrize(
    ("command", "n_sent"), [("enrich", 40 + 60), ("bootstrap", 1 + 61)]
)
def test_read_back_exports_every_published_row(
    spark, tmp_path, feed, out, command, n_sent
):
    bios_df = bios(spark, {"athlete_id": 1, "height": "180", "weight": "80"})
    bios_df.write.parquet(f"{tmp_path}/bios")
    results(spark, entry(-1, 1)).write.parquet(f"{tmp_path}/results")
    feed.send(*(entry(n, 1, sport=str(n)) for n in range(60)))
    config_path = tmp_path / "deployment.toml"
    config_path.write_text(f"""
        checkpoints = "{tmp_path}/checkpoints"
        results.path = "{tmp_path}/results"
        bios.path = "{tmp_path}/bios"
        input_topic = {{ path = "{feed.topic.path}", messages_per_batch = 40 }}
        output_topic.path = "{tmp_path}/topic"
        output_table.path = "{tmp_path}/table"
        """)
    main([command, "--deployment", str(config_path)])
    main(
        [
            "read-back",
            "--deployment",
            str(config_path),
            "--output",
            out,
            "--format",
            "json",
        ]
    )
    assert spark.read.json(out).count() == n_sent


def test_recoverable_dead_letters_are_replayed_once(spark, tmp_path, feed, out):
    bios_df = bios(spark, {"athlete_id": 7, "height": "180", "weight": "80"})
    bios_df.write.parquet(str(tmp_path / "bios"))
    # The malformed messages are synthetic test data.
    recoverable = [
        entry(1, 7, athlete_name='Cy "Do" Eff'),
        entry(2, "7", place="=3"),
        entry(3, 7.0),
    ]
    feed.send(
        *recoverable,
        entry(4, 7),
        entry(5, 7.5),
        entry(6, 8),
        '{"athlete_id":7,"sp',
        None,
    )
    config_path = tmp_path / "deployment.toml"
    config_path.write_text(f"""
        checkpoints = "{tmp_path}/checkpoints"
        bios.path = "{tmp_path}/bios"
        input_topic.path = "{feed.topic.path}"
        retry_topic.path = "{tmp_path}/retries"
        """)
    main(["follow", "dead-letters", "--deployment", str(config_path), "--folder", out])
    for _ in range(2):
        main(["replay", "--deployment", str(config_path), "--folder", out])
    replayed_df = read_replayed_messages(
        Deployment.load(spark, str(config_path)).topic("retry_topic")
    )
    assert_rows(
        replayed_df.select(
            "result_id", "athlete_id", "reason", "place", "athlete_name"
        ),
        [
            (1, 7, "broken", None, 'Cy "Do" Eff'),
            (2, 7, "bad_id", "=3", None),
            (3, 7, "bad_id", None, None),
        ],
    )


def test_update_applies_incremental_changes_to_lake(spark, tmp_path, out):
    change = {
        "change_id": 1,
        "athlete_id": 2,
        "changed_at": parse_utc("2024-01-01"),
        "height": "150",
    }
    tables = {
        "results": results(spark, {"athlete_id": 1}),
        "bios": bios(spark, {"athlete_id": 1, "height": "180"}),
        "changes": changes(spark, change),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}")
    update_args = ["update", "--root", f"{tmp_path}/lake"]
    main([*update_args, "--load", f"{tmp_path}/results", f"{tmp_path}/bios"])
    main([*update_args, "--add", write_landing_file(tmp_path / "new", "2,1", "3,1")])
    main([*update_args, "--replace", write_landing_file(tmp_path / "corrected", "1,2")])
    main([*update_args, "--bio-changes", f"{tmp_path}/changes", "--output", out])
    assert_rows(spark.read.parquet(out).select("n_pairs", "avg_height"), [(3, 170.0)])


def test_credentials_are_read_from_environment(spark, monkeypatch):
    monkeypatch.delenv("KAFKA_JAAS_CONFIG", raising=False)
    with pytest.raises(DeploymentError, match="KAFKA_JAAS_CONFIG"):
        Deployment.load(spark, EXAMPLE_CONFIG_PATH)
    # The secret is a dummy test value.
    for name in ("KAFKA_JAAS_CONFIG", "RECORDS_PASSWORD", "SERVING_PASSWORD"):
        monkeypatch.setenv(name, "made-up")
    deployment = Deployment.load(spark, EXAMPLE_CONFIG_PATH)
    assert deployment.topic("input_topic").client["sasl.jaas.config"] == "made-up"
    assert "made-up" not in repr(deployment) + repr(deployment.snapshot_sink())
    with pytest.raises(DeploymentError, match="lacks editions"):
        deployment.source_table("editions")
