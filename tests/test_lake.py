"""Tests for the batch medallion pipeline and incremental lake updates."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from enrichlake import settings
from enrichlake.operators.averages import GOLD_RULES
from enrichlake.operators.cleaning import cast_to_schema, to_silver
from enrichlake.plans.incremental import (
    IncrementalLake,
    merge_contests,
    silver_results_table,
)
from enrichlake.plans.medallion import StageFailedError, Lake
from enrichlake.quality.deliveries import profile_columns, validate_lines
from enrichlake.schemas import AVERAGE_COLUMNS, BIOS, GROUP_COLUMNS, RESULTS
from enrichlake.sources.landing import (
    MissingDeliveryError,
    read_declared,
    read_inferred,
    restore_files,
)
from tests.support import (
    assert_rows,
    parse_utc,
    bios,
    changes,
    configured,
    lines,
    planned_writes,
    results,
    collect_rows,
)

RESULTS_CSV = """athlete_id,sport,medal,country_noc
1,Judo,Gold,QAA
01, JUDO,gold,qaa
2,Judo,,QAA
"""
BIO_CSV = (
    "athlete_id,sex,height,weight\n1,Male,180,80\n2,Male,170,n/a\npending,Male,1,1\n"
)
EXPECTED_GOLD_ROWS = [
    ("judo", "gold", "male", "qaa", 180.0, 80.0),
    ("judo", None, "male", "qaa", 170.0, None),
]


def write_landing_file(root: Path, table: str, content: str) -> str:
    landing_dir = root / "landing" / table
    landing_dir.mkdir(parents=True, exist_ok=True)
    (landing_dir / "delivery.csv").write_text(content)
    return str(landing_dir)


def test_rerun_overwrites_gold_with_single_new_timestamp(spark, tmp_path):
    write_landing_file(tmp_path, RESULTS, RESULTS_CSV)
    write_landing_file(tmp_path, BIOS, BIO_CSV)
    timestamps = []
    for _ in range(2):
        gold_df = Lake.under(spark, str(tmp_path)).run()
        assert_rows(
            gold_df.select(*GROUP_COLUMNS, *AVERAGE_COLUMNS), EXPECTED_GOLD_ROWS
        )
        timestamps += gold_df.select("timestamp").distinct().collect()
    assert len(timestamps) == 2 and timestamps[0] < timestamps[1]


def test_failed_run_stops_and_resumes_without_reloading(spark, tmp_path):
    lake = Lake.under(spark, str(tmp_path))
    run_dir = str(tmp_path / "run")
    write_landing_file(tmp_path, RESULTS, RESULTS_CSV)
    with pytest.raises(StageFailedError) as exc_info:
        lake.run(run_dir)
    assert (exc_info.value.hop, exc_info.value.table) == ("landing_to_bronze", BIOS)
    assert isinstance(exc_info.value.__cause__, MissingDeliveryError)
    assert not (tmp_path / "silver").exists() and not (tmp_path / "gold").exists()

    bronze_files = lake.bronze.read(RESULTS).inputFiles()
    write_landing_file(tmp_path, BIOS, BIO_CSV)
    assert_rows(
        lake.run(run_dir).select(*GROUP_COLUMNS, *AVERAGE_COLUMNS), EXPECTED_GOLD_ROWS
    )
    assert lake.bronze.read(RESULTS).inputFiles() == bronze_files


def test_explicit_schema_produces_same_gold_as_inference(spark, tmp_path):
    schemas = {}
    for table, content in {"starts": RESULTS_CSV, "people": BIO_CSV}.items():
        write_landing_file(tmp_path, table, content)
        header = content.splitlines()[0].split(",")
        schemas[table] = dict.fromkeys(header, "string") | {"athlete_id": "bigint"}
    lake = Lake.under(spark, str(tmp_path))
    lake = replace(
        lake, tables=schemas, facts="starts", dimension="people", infer_types=False
    )
    assert_rows(lake.run().select(*GROUP_COLUMNS, *AVERAGE_COLUMNS), EXPECTED_GOLD_ROWS)


def test_schema_inference_preserves_declared_column_values(spark, tmp_path):
    landing_dir = write_landing_file(
        tmp_path, "t", f"id,height,edition,extra\n5.7,+70,1,1.5\n{2**53 + 1},180,2,2\n"
    )
    df = read_inferred(
        spark, landing_dir, {"id": "bigint", "height": "string", "edition": "bigint"}
    )
    assert_rows(df, [("5.7", "+70", 1, 1.5), (str(2**53 + 1), "180", 2, 2.0)])


@pytest.mark.parametrize("neighbours", [[], ["soon"]])
def test_timestamp_parsing_is_unaffected_by_invalid_rows(spark, tmp_path, neighbours):
    raw_values = [
        "2024-07-14T09:30:00Z",
        "09:30:00",
        "2024-07-14 09:30:00",
        *neighbours,
    ]
    landing_dir = write_landing_file(tmp_path, "t", "\n".join(["at", *raw_values]))
    schema = {"at": "timestamp"}
    expected = [parse_utc("2024-07-14T09:30")] + [None] * (len(raw_values) - 1)
    assert_rows(
        cast_to_schema(read_inferred(spark, landing_dir, schema), schema), zip(expected)
    )


def test_duplicate_line_with_padded_fields_leaves_gold_unchanged(spark, tmp_path):
    header = "athlete_id,is_team,held_at,sport,medal,country_noc"
    held_at = "2024-07-14T09:30Z"
    write_landing_file(
        tmp_path,
        RESULTS,
        f"{header}\n1,False,{held_at}\n2,False,{held_at}\n 2, False,{held_at} \n",
    )
    write_landing_file(tmp_path, BIOS, BIO_CSV)
    assert_rows(Lake.under(spark, str(tmp_path)).run().select("avg_height"), [(175.0,)])


def test_restore_splits_large_file_into_parts_with_headers(spark, tmp_path):
    archive_df = lines(spark, long=["n", *map(str, range(25))])
    restore_files(archive_df, str(tmp_path), {"n": "bigint"}, lines_per_part=10)
    parts = [path.read_text().split() for path in sorted(tmp_path.glob("*/part-*"))]
    assert [part[0] for part in parts] == ["n"] * 3
    assert [int(n) for part in parts for n in part[1:]] == list(range(25))
    assert_rows(read_declared(spark, str(tmp_path), {"n": "bigint"}), zip(range(25)))


def test_restore_keeps_first_row_when_archive_has_no_header(spark, out):
    restore_files(
        lines(spark, f=["n", "1", "2"]).where("line_no > 1"), out, {"n": "bigint"}
    )
    assert_rows(read_inferred(spark, out, {}), [(1,), (2,)])


def test_each_line_is_accepted_or_rejected_with_first_validation_error(spark):
    # The malformed lines are synthetic test data.
    csv_lines = [
        "id,name",
        ' 1 ,"a, \\"b\\""',
        "",
        "2,",
        'x,"open,',
        "x",
        "3,a,",
        "x,a",
        ",a",
        "1.0,a",
    ]
    accepted_df, rejected_df = validate_lines(
        lines(spark, f=csv_lines), {"id": "bigint", "name": "string"}, 1
    )
    assert_rows(accepted_df, [(1, 'a, "b"'), (2, None)])
    reasons = ["open_quote", "field_count", "field_count", "bad_id", "bad_id", "bad_id"]
    assert_rows(
        rejected_df,
        [
            ("f", line_no, reason, csv_lines[line_no - 1])
            for line_no, reason in enumerate(reasons, start=5)
        ],
    )


def test_profile_columns_infers_first_type_matching_all_values(spark):
    csv_lines = [
        "header",
        "1,1,TRUE,2024-01-31,2024,",
        f"1,{2**63},false,2024-01-31T10:00Z,🏅",
    ]
    assert_rows(
        profile_columns(lines(spark, f=csv_lines), dict.fromkeys("abcdef", "string")),
        [
            ("a", "integer", 2, 0, 1, 1),
            ("b", "double", 2, 0, 2, 19),
            ("c", "boolean", 2, 0, 2, 5),
            ("d", "time", 2, 0, 2, 17),
            ("e", "text", 2, 0, 2, 4),
            ("f", "text", 2, 2, 0, None),
        ],
    )


def result(result_id: int, athlete_id: int, sport: str) -> dict:
    return {"result_id": result_id, "athlete_id": athlete_id, "sport": sport}


@pytest.fixture
def lake(spark, tmp_path):
    incremental_lake = IncrementalLake(spark, str(tmp_path))
    judo_results = [result(1, 1, "Judo"), result(1, 2, "Judo")]
    incremental_lake.load(
        results(spark, *judo_results, result(2, 3, "Luge"), result(3, 1, "Polo")),
        bios(
            spark,
            {"athlete_id": 1, "height": "180"},
            {"athlete_id": 2, "height": "NaN", "full_name": "Ana"},
            {"athlete_id": 3, "height": "160"},
        ),
    )
    return incremental_lake


def read_avg_heights(lake):
    gold_df = lake.gold.read()
    recomputed_df = GOLD_RULES.means(
        GOLD_RULES.totals(lake.results.read(), lake.bios.read())
    )
    assert_rows(gold_df.select(*recomputed_df.columns), collect_rows(recomputed_df))
    return gold_df.select("sport", "n_pairs", "avg_height")


def get_gold_timestamp(lake, sport):
    return lake.gold.read().where(f"sport = '{sport}'").first().timestamp


def test_initial_load_accepts_bronze_ids_inferred_as_strings(spark, tmp_path):
    ids = F.explode(F.lit(["1", "pending"]))
    incremental_lake = IncrementalLake(spark, str(tmp_path))
    incremental_lake.load(
        results(spark, {"sport": "Judo"}).withColumn("athlete_id", ids),
        bios(spark, {"height": "180"}).withColumn("athlete_id", ids),
    )
    assert_rows(read_avg_heights(incremental_lake), [("judo", 1, 180.0)])


def test_load_shuffles_each_silver_table_once_and_sorts_files_by_key(spark, out):
    incremental_lake = IncrementalLake(spark, out)
    bronze_df = results(spark, *(result(n * 7 % 20, n, "Judo") for n in range(60)))
    with planned_writes() as plans:
        incremental_lake.load(bronze_df, bios(spark, {"athlete_id": 1}))
    assert [
        plan.count("Exchange") for path, plan in plans.items() if "/silver/" in path
    ] == [1, 1]
    for path in incremental_lake.results.read().inputFiles():
        result_ids = collect_rows(spark.read.parquet(path).select("result_id"))
        assert result_ids == sorted(result_ids)


@pytest.mark.parametrize("max_group_rows", [4, 1000])
def test_to_silver_by_key_deduplicates_with_nulls_and_special_column_names(
    spark, max_group_rows
):
    sports = ["Judo", " JUDO ", "", None, None]
    duplicates = [
        result(key, athlete_id, s)
        for key in (None, 0)
        for athlete_id in (None, 1)
        for s in sports
    ]
    bronze_df = results(
        spark, *duplicates, result(2, 1, "Luge"), result(2, 1, "luge"), {}
    )
    bronze_df = bronze_df.withColumn("odd.`name", F.lit(1))
    with configured(spark, {settings.MAX_GROUP_ROWS: max_group_rows}):
        assert_rows(
            to_silver(bronze_df, "result_id"), collect_rows(to_silver(bronze_df))
        )
        assert_rows(to_silver(results(spark), "result_id"), [])


def test_to_silver_by_key_spreads_hot_key_across_partitions(spark):
    bronze_df = results(spark, *(result(1, n, "Judo") for n in range(200)))
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": False}
    with configured(spark, {settings.MAX_GROUP_ROWS: 20, **no_coalesce_conf}):
        sizes_df = (
            to_silver(bronze_df, "result_id").groupBy(F.spark_partition_id()).count()
        )
        assert max(size for _, size in sizes_df.collect()) < 50


def test_add_results_is_idempotent(spark, lake):
    original_timestamp = get_gold_timestamp(lake, "polo")
    incoming_df = results(
        spark, result(2, 3, " LUGE"), result(4, 1, "Luge"), result(3, 1, "Polo")
    )
    for _ in range(2):
        lake.add_results(incoming_df)
    assert_rows(
        read_avg_heights(lake).where("sport <> 'judo'"),
        [("luge", 2, 170.0), ("polo", 1, 180.0)],
    )
    assert get_gold_timestamp(lake, "polo") == original_timestamp


def test_bio_changes_correct_nan_and_delete_empty_groups(spark, lake):
    original_timestamp = get_gold_timestamp(lake, "polo")
    change_log = [
        {
            "change_id": 1,
            "athlete_id": 2,
            "changed_at": parse_utc("2024-02-01"),
            "height": "190",
        },
        {
            "change_id": 2,
            "athlete_id": 2,
            "changed_at": parse_utc("2024-01-01"),
            "height": "100",
        },
        {
            "change_id": 3,
            "athlete_id": 3,
            "changed_at": parse_utc("2024-01-01"),
            "change_kind": "delete",
        },
    ]
    lake.apply_bio_changes(changes(spark, *change_log))
    assert_rows(read_avg_heights(lake), [("judo", 2, 185.0), ("polo", 1, 180.0)])
    assert get_gold_timestamp(lake, "polo") == original_timestamp
    assert_rows(
        lake.bios.read().select("athlete_id", "full_name"), [(1, None), (2, "ana")]
    )


def test_replace_contests_overwrites_rows_without_duplicating_rejects_on_rerun(
    spark, lake
):
    for _ in range(2):
        lake.replace_contests(
            results(spark, result(1, 3, "Polo"), result(None, 1, "Lost"))
        )
    assert_rows(read_avg_heights(lake), [("luge", 1, 160.0), ("polo", 2, 170.0)])
    assert_rows(spark.read.parquet(lake.rejects_path).select("sport"), [("Lost",)])


def test_silver_rows_are_computed_once_per_write(spark, out):
    silver_table = silver_results_table(spark, out)
    with planned_writes() as plans:
        silver_table.overwrite(to_silver(results(spark, result(1, 1, "Judo"))))
        merge_contests(
            silver_table, results(spark, result(1, 2, "Judo")), f"{out}/rejected"
        )
    base_plan, delta_plan = (
        plan for path, plan in plans.items() if path.endswith("/rows")
    )
    assert "rangepartitioning" not in base_plan
    assert (delta_plan.count("Exchange"), delta_plan.count("InMemoryRelation")) == (
        1,
        1,
    )


@pytest.mark.parametrize(
    ("delivered", "expected"),
    [
        ([], [(1, 1, "judo")]),
        ([(None, 2, "Lost")] * 2, [(1, 1, "judo")]),
        (
            [(1, None, None)] * 2 + [(1, 2, " "), (1, 2, "")],
            [(1, None, None), (1, 2, "")],
        ),
    ],
)
def test_merge_edge_cases_preserve_existing_null_key_rows(
    spark, out, delivered, expected
):
    silver_table = silver_results_table(spark, out)
    silver_table.overwrite(
        results(spark, result(1, 1, "judo"), result(None, 1, "polo"))
    )
    merge_contests(
        silver_table,
        results(spark, *(result(*row) for row in delivered)),
        f"{out}/rejected",
    )
    merged_df = silver_table.read().select("result_id", "athlete_id", "sport")
    assert_rows(merged_df, [*expected, (None, 1, "polo")])


def test_gold_recovers_after_failure_between_silver_and_gold_writes(
    spark, tmp_path, lake
):
    incoming_df = results(spark, result(4, 1, "luge"))
    lake.results.insert_missing(incoming_df)
    restarted_lake = IncrementalLake(spark, str(tmp_path))
    restarted_lake.add_results(incoming_df)
    assert_rows(
        read_avg_heights(restarted_lake).where("sport = 'luge'"), [("luge", 2, 170.0)]
    )
