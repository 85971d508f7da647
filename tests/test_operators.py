"""Tests for the generic operators, with brute-force reference results for the complex ones."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import groupby, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.made_up import at, on, make_order, make_orders_df
from tests.support import sort_rows, get_physical_plan, rows_of
from tierhouse.operators import joins
from tierhouse.operators.cleanse import conform_types, reject_incomplete, stamp_audit
from tierhouse.operators.components import connected_components
from tierhouse.operators.incremental import (
    affected_partitions,
    get_cutoff_date,
    incremental_slice,
)
from tierhouse.operators.intervals import build_state_intervals
from tierhouse.operators.partitions import (
    Grain,
    add_day_partitions,
    trailing_months,
    select_partition,
)
from tierhouse.operators.ranks import mean_and_median
from tierhouse.operators.versions import deduplicate_latest
from tierhouse.run import RunContext
from tierhouse.sources.literals import literal_table


def collect_order_ids(df):
    return [order_id for (order_id,) in rows_of(df, "order_id")]


def test_stamp_audit_adds_load_timestamp_and_run_id(spark):
    result = stamp_audit(spark.range(2), RunContext("tonight", at("03-31 02:30")))
    assert rows_of(result) == [
        (row_id, at("03-31 02:30"), "tonight") for row_id in (0, 1)
    ]


def test_negative_lookback_is_rejected():
    with pytest.raises(ValueError, match="lookback"):
        RunContext(lookback_days=-1)


def test_reject_incomplete_keeps_nan_and_empty_strings(spark):
    rows = [(1, float("nan"), ""), (2, None, "x"), (3, 1.0, None)]
    df = literal_table(spark, rows, "order_id int, value double, text string")
    assert collect_order_ids(reject_incomplete(df, ["value", "text"])) == [1]


def test_conform_types_casts_invalid_values_to_null(spark):
    rows = [("2024-02-29 10:00", "1.005"), ("soon", "x")]
    df = literal_table(spark, rows, "d string, n string")
    typed_df = conform_types(df, {"d": "date", "n": "decimal(5,2)"})
    assert [(day, str(number)) for day, number in rows_of(typed_df)] == [
        (None, "None"),
        (on("02-29"), "1.01"),
    ]


def test_select_partition_filters_to_one_day(spark):
    df = make_orders_df(
        spark, [make_order(1, "03-07"), make_order(2, "03-08"), make_order(3, None)]
    )
    assert collect_order_ids(select_partition(add_day_partitions(df), 2024, 3, 8)) == [
        2
    ]


def test_trailing_months_crosses_year_boundary():
    assert trailing_months(on("01-31"), 3) == [
        date(2023, 11, 1),
        date(2023, 12, 1),
        on("01-01"),
    ]


def test_deduplicate_latest_breaks_ties_regardless_of_row_order(spark):
    rows = [
        (1, 5, "a"),
        (1, 5, "b"),
        (1, 5, None),
        (1, None, "z"),
        (None, 1, "x"),
        (None, 2, "w"),
    ]
    for input_rows in (rows, rows[::-1] * 2):
        versions = literal_table(spark, input_rows, "k int, updated_at int, v string")
        assert rows_of(deduplicate_latest(versions, ["k"])) == [
            (None, 2, "w"),
            (1, 5, "b"),
        ]


def test_deduplicate_latest_preserves_non_orderable_columns(spark):
    versions = spark.range(4).selectExpr(
        "map('n', id) AS tags", "id % 2 AS k", "id AS updated_at"
    )
    latest = deduplicate_latest(versions, ["k"], tie_breakers=[])
    assert latest.columns == versions.columns
    assert rows_of(latest, "k", "tags.n") == [(0, 2), (1, 3)]


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, [3, 4]),
        ({"align": None}, [4]),
        ({"align": Grain.MONTH}, [2, 3, 4]),
        ({"lookback_days": 20}, [1, 2, 3, 4]),
    ],
)
def test_incremental_slice_aligns_to_partition_boundary(spark, options, expected):
    times = ["02-20", "03-06 23:59", "03-07 08:00", "03-07 12:00", None]
    source = make_orders_df(
        spark, [make_order(key, time) for key, time in enumerate(times, 1)]
    )
    target = make_orders_df(spark, [make_order(9, "03-10 12:00")])
    assert collect_order_ids(incremental_slice(source, target, **options)) == expected


def test_missing_target_loads_all_rows_and_empty_target_uses_default_watermark(spark):
    source = make_orders_df(spark, [make_order(1, None)])
    assert collect_order_ids(incremental_slice(source, None)) == [1]
    assert get_cutoff_date(make_orders_df(spark, []), "updated_at") == date(
        1899, 12, 29
    )


def test_affected_partitions_supports_month_grain(spark):
    source = make_orders_df(
        spark,
        [
            make_order(1, "03-10", dated="01-15"),
            make_order(2, "01-20", dated="01-20"),
            make_order(3, "02-01", dated="02-01"),
            make_order(4, "03-10", dated=None),
        ],
    )
    assert collect_order_ids(
        affected_partitions(source, source, "order_date", grain=Grain.MONTH)
    ) == [1, 2]


@pytest.fixture
def shuffled_joins(spark):
    """Return a session with auto-broadcast joins and shuffle partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_with_mixed_key_types(shuffled_joins, how):
    skewed_df = shuffled_joins.range(0, 900, numPartitions=8).selectExpr(
        "int(CASE id % 3 WHEN 0 THEN 8 WHEN 1 THEN id END) AS k", "id"
    )
    lookup_df = shuffled_joins.range(0, 900, 2).selectExpr("id AS k", "-id AS partner")
    assert rows_of(joins.salted_join(skewed_df, lookup_df, ["k"], how)) == rows_of(
        skewed_df.join(lookup_df, "k", how)
    )


def test_salted_join_distributes_duplicate_rows_across_partitions(shuffled_joins):
    duplicates_df = shuffled_joins.range(0, 1600, numPartitions=16).selectExpr(
        "id DIV 1600 AS k"
    )
    joined_df = joins.salted_join(
        duplicates_df, shuffled_joins.range(5).toDF("k"), ["k"]
    )
    partition_sizes = Counter(joined_df.select(F.spark_partition_id()).collect())
    assert partition_sizes.total() == 1600
    assert max(partition_sizes.values()) <= 400


def test_salted_join_splits_every_key_exceeding_target_partition_size(shuffled_joins):
    shuffled_joins.conf.set("spark.sql.shuffle.partitions", "300")
    # 200 keys hold 0.4% of the rows each, above the target of 0.33% per partition.
    skewed_df = shuffled_joins.range(0, 50_000, numPartitions=10).selectExpr(
        "if(id % 250 < 200, id % 250, id) AS k"
    )
    joined_df = joins.salted_join(skewed_df, shuffled_joins.range(200).toDF("k"), ["k"])
    key_partition_counts = Counter(
        joined_df.select("k", F.spark_partition_id()).collect()
    )
    assert key_partition_counts.total() == 40_000
    assert max(key_partition_counts.values()) < 50_000 / 300


@pytest.mark.parametrize("broadcast_keys", [0, 10])
def test_having_keys_semi_and_anti_joins_are_null_safe(
    spark, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_keys)
    df = spark.range(6).selectExpr("nullif(id % 3, 0) AS k", "id")
    keys_df = df.filter("id IN (0, 1, 4)").select("k")
    assert rows_of(joins.having_keys(df, keys_df), "id") == [(0,), (1,), (3,), (4,)]
    assert rows_of(joins.having_keys(df, keys_df, "left_anti"), "id") == [(2,), (5,)]


def test_large_lookup_table_is_not_broadcast(shuffled_joins):
    df = shuffled_joins.range(3).selectExpr("-id AS other", "id AS code")
    lookup = shuffled_joins.range(1, joins.MAX_BROADCAST_ROWS + 2).selectExpr(
        "id code", "id label"
    )
    joined_df = joins.join_lookup(df, lookup, "code", "left")
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert rows_of(joined_df) == [(-2, 2, 2), (-1, 1, 1), (0, 0, None)]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.randoms(use_true_random=True))
def test_state_intervals_match_reference_implementation(spark, rng):
    histories = {
        key: [
            (at("03-31") + timedelta(minutes=minute), rng.choice(["a", "a", "b", None]))
            for minute in sorted(rng.sample(range(300), rng.randrange(1, 60)))
        ]
        for key in (None, *range(40))
    }
    expected = []
    for key, history in histories.items():
        changes = [
            next(group) for _, group in groupby(history, key=lambda version: version[1])
        ]
        for number, (change, next_change) in enumerate(
            pairwise([*changes, (None, None)]), 1
        ):
            expected.append((key, number, *change, *next_change))

    rows = [
        (key, *version) for key, history in histories.items() for version in history
    ]
    rng.shuffle(rows)
    versions = literal_table(spark, rows, "k int, t timestamp_ntz, s string")
    intervals = build_state_intervals(versions, ["k"], "t", ["s"])
    columns = "k", "version_number", "valid_from", "s", "valid_to", "next_state.s"
    assert rows_of(intervals, *columns) == sort_rows(expected)


def test_medians_are_exact_across_buckets_ties_and_signs(spark):
    rng = random.Random(3)
    groups = {
        group: [rng.choice([7, rng.randrange(-500, 500)]) for _ in range(size)]
        for group, size in [(None, 1), *enumerate(range(2, 60))]
    }
    rows = [
        (group, value) for group, values in groups.items() for value in (*values, None)
    ]
    result = mean_and_median(
        literal_table(spark, rows, "g int, v bigint"), ["g"], "v", 25
    )
    assert rows_of(result) == [
        (
            group,
            len(values),
            pytest.approx(statistics.mean(values)),
            statistics.median(values),
        )
        for group, values in groups.items()
    ]


def test_connected_components_match_bfs_on_chains_stars_and_cycles(spark):
    rng = random.Random(5)
    edges = [*pairwise(rng.sample(range(-100, 100), 200)), *pairwise(range(1000, 1070))]
    edges += [(5000, leaf) for leaf in range(4000, 4400)]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(200)
    ]
    edges += [(7000, 7000), *edges[:20]]

    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    root_by_node = {}
    for start in sorted(neighbours):
        frontier = {start} - root_by_node.keys()
        while frontier:
            root_by_node |= dict.fromkeys(frontier, start)
            frontier = set().union(*map(neighbours.get, frontier)) - root_by_node.keys()

    edges_df = literal_table(spark, [*edges, (None, 1)], "a bigint, b bigint")
    expected = sorted(
        (node, root) for node, root in root_by_node.items() if node != root
    )
    assert rows_of(connected_components(edges_df, "a", "b")) == expected
