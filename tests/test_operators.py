"""Tests for the shared operators against hand-computed and brute-force results."""

import random
import statistics
from collections import Counter

import pytest
from hypothesis import given, strategies
from hypothesis import settings as examples
from pyspark.sql import functions as F

from enrichlake import settings
from enrichlake.operators.averages import GOLD_RULES, STREAM_RULES, PairAverages
from enrichlake.operators.cleaning import clean_text, to_silver
from enrichlake.operators.components import connected_components
from enrichlake.operators.joins import fits_broadcast, null_safe_join
from enrichlake.operators.messages import decode, encode
from enrichlake.operators.ordered import (
    OrderedGroups,
    Scan,
    max_aggregate,
    min_aggregate,
    sum_aggregate,
)
from enrichlake.operators.quantiles import compute_medians
from enrichlake.operators.skew import find_hot_keys
from enrichlake.operators.timelines import collapse_runs, join_as_of
from tests.support import (
    NAN,
    assert_rows,
    parse_utc,
    bios,
    configured,
    create_df,
    results,
    collect_rows,
)


@pytest.fixture(
    params=[100_000, 12, 1], ids=["no hot keys", "some hot keys", "all keys hot"]
)
def any_skew(spark, request):
    with configured(spark, {settings.MAX_GROUP_ROWS: request.param}):
        yield


def test_clean_text_handles_special_column_names_and_skips_non_strings(spark):
    df = create_df(spark, "`a.b` string, `c``d` string, n int", [(" A", "B ", 3)])
    assert clean_text(df).dtypes == df.dtypes
    assert_rows(clean_text(df), [("a", "b", 3)])


def test_to_silver_deduplicates_nulls_nans_and_signed_zeros(spark):
    rows = [(None, NAN), (None, NAN), ("A", 0.0), ("a ", -0.0), ("", None), (" ", None)]
    assert_rows(
        to_silver(create_df(spark, "t string, x double", rows)),
        [(None, NAN), ("a", 0.0), ("", None)],
    )


@examples(max_examples=10, deadline=None, database=None)
@given(strategies.lists(strategies.none() | strategies.text(), max_size=30))
def test_to_silver_is_idempotent(spark, texts):
    silver_df = to_silver(create_df(spark, "t string", zip(texts)))
    assert_rows(
        to_silver(create_df(spark, "t string", collect_rows(silver_df))),
        collect_rows(silver_df),
    )


@examples(max_examples=10, deadline=None, database=None)
@given(
    strategies.lists(
        strategies.tuples(
            strategies.integers(-(2**63), 2**63 - 1),
            strategies.none() | strategies.text(),
        ),
        max_size=30,
    )
)
def test_encode_decode_round_trip(spark, rows):
    encoded_df = encode(create_df(spark, "id bigint, name string", rows), "id")
    decoded_df = decode(
        encoded_df.toDF("msg_key", "msg_value"), {"id": "bigint", "name": "string"}
    )
    assert_rows(
        decoded_df.select("msg_key", "id", "name"),
        [(str(i), i, name) for i, name in rows],
    )


def test_stream_and_gold_rules_differ_in_country_source_and_validation(spark):
    athlete_ids = (1, 1, 1, 2, 3, None)
    results_df = results(
        spark, *[{"athlete_id": i, "country_noc": "FOR"} for i in athlete_ids]
    )
    bios_df = bios(
        spark,
        {"athlete_id": 1, "height": "180", "weight": "80", "country_noc": "HOME"},
        {"athlete_id": 2, "height": "160", "weight": "60", "country_noc": "HOME"},
        {"athlete_id": 3, "height": "200", "weight": "n/a", "country_noc": "HOME"},
    )
    stream_df = STREAM_RULES.means(STREAM_RULES.totals(results_df, bios_df))
    assert_rows(stream_df, [(None, None, None, "HOME", 4, 175.0, 75.0)])
    gold_df = GOLD_RULES.means(GOLD_RULES.totals(results_df, bios_df))
    assert_rows(gold_df, [(None, None, None, "FOR", 5, 180.0, 75.0)])


def test_pair_averages_on_custom_columns_avoid_join_explosion(spark):
    rules = PairAverages(["shop", "brand"], ["brand"], key="item", measures=["price"])
    base_df = spark.range(1_000_000).withColumn("item", F.lit(1))
    sales_df = base_df.select("item", F.lit("s").alias("shop"))
    offers_df = base_df.select(
        "item", F.lit("b").alias("brand"), (F.col("id") % 2).alias("price")
    )
    assert_rows(
        rules.means(rules.totals(sales_df, offers_df)), [("s", "b", 10**12, 0.5)]
    )


def test_null_safe_join_matches_null_to_null_but_not_to_empty_string(spark):
    left_df = create_df(spark, "k string", [(None,), ("",), ("a",)])
    right_df = create_df(spark, "k string, v int", [(None, 1), ("a", 2)])
    assert_rows(
        null_safe_join(left_df, right_df, ["k"], "left"),
        [(None, 1), ("", None), ("a", 2)],
    )


def test_fits_broadcast_checks_byte_size_not_just_row_count(spark):
    with configured(spark, {settings.MAX_BROADCAST_BYTES: 1000}):
        assert fits_broadcast(create_df(spark, "t string", [("x",), (None,)]))
        assert not fits_broadcast(create_df(spark, "t string", [("x" * 1000,)]))


def test_find_hot_keys_returns_only_the_skewed_key(spark):
    df = spark.range(600_000).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).alias("k")
    )
    assert_rows(find_hot_keys(df, ["k"]), [(None,)])


def test_find_hot_keys_does_not_limit_key_count(spark):
    with configured(spark, {settings.MAX_GROUP_ROWS: 1}):
        assert find_hot_keys(spark.range(9000), ["id"]).count() == 9000


@pytest.mark.usefixtures("any_skew")
@pytest.mark.parametrize("kind", ["bigint", "double"])
def test_ordered_scan_matches_brute_force(spark, kind):
    rng = random.Random(1)
    keys = ["hot"] * 20 + [None] * 5 + list("abcdefghij")
    step = 1 if kind == "bigint" else 0.25
    rows = [
        (rng.choice(keys), rng.randint(-20, 20) * step, rng.randint(0, 9))
        for _ in range(150)
    ]
    value_col = F.col("v")
    scan = Scan(
        F.col("p"),
        before={
            "sum_before": sum_aggregate(value_col),
            "max_before": max_aggregate(value_col),
        },
        tied={"sum_tied": sum_aggregate(value_col)},
        after={"min_after": min_aggregate(value_col)},
    )

    def compute_expected_row(key, position, value):
        group = [(p, v) for k, p, v in rows if k == key]
        preceding = [v for p, v in group if p < position]
        sum_tied = sum(v for p, v in group if p == position)
        min_after = min((v for p, v in group if p > position), default=None)
        return (
            key,
            position,
            value,
            sum(preceding),
            max(preceding, default=None),
            sum_tied,
            min_after,
        )

    groups = OrderedGroups.of(
        create_df(spark, f"k string, p {kind}, v bigint", rows), ["k"]
    )
    assert_rows(groups.scan(scan).rows(), [compute_expected_row(*row) for row in rows])


@pytest.mark.usefixtures("any_skew")
def test_null_state_ends_a_run_without_starting_a_new_one(spark):
    days = [parse_utc(f"2024-01-0{n}") for n in range(1, 9)]
    states = [None, "a", "a", None, None, "a", "b", "b"]
    df = create_df(
        spark, "k int, t timestamp, s string", [(1, *row) for row in zip(days, states)]
    )
    runs_df = collapse_runs(OrderedGroups.of(df, ["k"]), "t", F.col("s"))
    assert_rows(
        runs_df.select("s", "run_no", "valid_from", "valid_to", "run_length"),
        [
            ("a", 1, days[1], days[3], 2),
            ("a", 2, days[5], days[6], 1),
            ("b", 3, days[6], None, 2),
        ],
    )


@pytest.mark.usefixtures("any_skew")
def test_as_of_join_includes_equal_timestamps_and_breaks_ties(spark):
    noon = parse_utc("1960-01-01T12:00")
    just_before_noon = parse_utc("1960-01-01T11:59:59.999999")
    left_rows = [(1, noon), (1, noon), (1, just_before_noon), (1, None), (None, noon)]
    left_df = create_df(spark, "k int, t timestamp", left_rows)
    event_rows = [(1, noon, 2), (1, noon, 1), (None, noon, 9)]
    events_df = create_df(spark, "k int, e timestamp, n int", event_rows)
    joined_df = join_as_of(left_df, "t", events_df, ["e", "n"], "k", "last")
    expected = [(*row, n) for row, n in zip(left_rows, [2, 2, None, None, None])]
    assert_rows(joined_df.select("k", "t", "last.n"), expected)


@pytest.mark.usefixtures("any_skew")
def test_medians_are_exact(spark):
    rng = random.Random(2)
    groups = {
        size: [rng.randint(0, 40) / 8 for _ in range(size)]
        for size in (1, 2, 3, 50, 51)
    }
    rows = [(size, x) for size, values in groups.items() for x in [*values, None]] + [
        (0, None)
    ]
    medians_df = compute_medians(
        create_df(spark, "k int, x double", rows), ["k"], F.col("x"), "median"
    )
    assert_rows(
        medians_df,
        [(0, None), *((k, statistics.median(xs)) for k, xs in groups.items())],
    )


def test_connected_components_of_long_chain_star_and_isolated_node(spark):
    chain = [(n, n + 1) for n in range(-2999, 0)]
    star = [(1000, leaf) for leaf in range(1001, 1100)]
    edges_df = create_df(spark, "a bigint, b bigint", chain + star + star + [(5, 5)])
    component_by_node = dict(connected_components(edges_df).collect())
    assert all(component_by_node[a] == component_by_node[b] for a, b in chain + star)
    assert sorted(Counter(component_by_node.values()).values()) == [1, 100, 3000]
