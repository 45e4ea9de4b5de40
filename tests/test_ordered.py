"""Tests that sliced windows and salted joins match the standard operations and spread hot keys across partitions."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from nightledger.limits import BROADCAST_ROWS, TASK_ROWS
from nightledger.operators.ordered import KeyOrder, with_preceding_max, with_lead_lag
from nightledger.operators.skew import Lookup, Profile
from nightledger.runtime import materialize
from tests.comparing import to_multiset
from tests.support import create_session, table

ROW_COUNT = 30_000
ORDER = KeyOrder(keys=("key",), columns=("time", "id"), sample_by=("id",))


@pytest.fixture(scope="module")
def many_tasks(spark):
    """Create a session with adaptive execution disabled, so only the operators can balance its 32 shuffle partitions."""
    settings = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    limits = {
        "spark.sql.shuffle.partitions": 32,
        TASK_ROWS.setting: 1_000,
        BROADCAST_ROWS.setting: 0,
    }
    return create_session(spark, settings | limits)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Generate skewed rows: in both the key and time columns, a third share one value and another third are null."""
    rng = random.Random(0)
    keys = [
        rng.choice(["hot", None, str(rng.randrange(3_000))]) for _ in range(ROW_COUNT)
    ]
    times = [rng.choice([500, None, rng.randrange(999)]) for _ in range(ROW_COUNT)]
    return [
        (keys[row_id], times[row_id], row_id, rng.randrange(row_id + 1))
        for row_id in range(ROW_COUNT)
    ]


@pytest.fixture(scope="module")
def skewed(many_tasks, rows):
    return materialize(
        table(many_tasks, "key string, time int, id int, value int", rows)
    )


def sort_and_group_by_key(rows: list[tuple]) -> list[list[tuple]]:
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] or "", row[1] is None, row[1], row[2])
    )
    return [list(group) for _, group in groupby(sorted_rows, key=lambda row: row[0])]


def collect_and_assert_balanced(df) -> list[tuple]:
    rows_with_partition_id = df.withColumn("task", F.spark_partition_id()).collect()
    assert (
        max(to_multiset([row[-1:] for row in rows_with_partition_id]).values())
        < len(rows_with_partition_id) / 10
    )
    return [row[:-1] for row in rows_with_partition_id]


def test_lead_lag_across_slices(skewed, rows):
    result_df = with_lead_lag(
        skewed, ORDER, {"next": ("id", 1), "before_prev": ("id", -2)}, ROW_COUNT
    )
    expected = [
        (
            *row,
            group[index + 1][2] if index + 1 < len(group) else None,
            group[index - 2][2] if index > 1 else None,
        )
        for group in sort_and_group_by_key(rows)
        for index, row in enumerate(group)
    ]
    assert to_multiset(collect_and_assert_balanced(result_df)) == to_multiset(expected)


def test_running_maximum_across_slices(skewed, rows):
    result_df = with_preceding_max(skewed, ORDER, "record", F.col("value"), ROW_COUNT)
    expected = [
        (*row, preceding_max)
        for group in sort_and_group_by_key(rows)
        for row, preceding_max in zip(
            group, [None, *accumulate((row[3] for row in group), max)], strict=False
        )
    ]
    assert to_multiset(collect_and_assert_balanced(result_df)) == to_multiset(expected)


def test_slice_boundaries_are_exact_for_extreme_timestamps_and_special_characters(
    many_tasks,
):
    start_expr = "if(id % 2 = 0, TIMESTAMP_NTZ '0000-12-31 23:00:00', TIMESTAMP_NTZ '9999-12-31 23:00:00')"
    edge_cases_df = many_tasks.range(8_000).select(
        F.lit('"я\\\n').alias("key"),
        "id",
        F.expr(f"{start_expr} + id * INTERVAL 1.000001 SECONDS AS time"),
    )
    result_df = with_lead_lag(edge_cases_df, ORDER, {"next": ("id", 1)}, 8_000)
    assert to_multiset(result_df.select("id", "next")) == to_multiset(
        edge_cases_df.select("id", F.lead("id").over(ORDER.window()))
    )


def test_salted_join_returns_each_match_exactly_once(many_tasks, skewed, rows):
    labels_by_key = {"hot": ["a", "b"], "7": ["c"]}
    lookup_df = table(
        many_tasks,
        "known string, label string",
        [("hot", "a"), ("hot", "b"), ("7", "c"), (None, "d")],
    )
    profile = Profile(skewed, spread_by=["id"])
    result_df = profile.join(skewed, "key", Lookup(lookup_df, "known", max_rows=4))
    assert list(profile.hot_keys("key")) == ["hot"]
    assert to_multiset(collect_and_assert_balanced(result_df)) == to_multiset(
        [
            (*row, label and row[0], label)
            for row in rows
            for label in labels_by_key.get(row[0], [None])
        ]
    )


@pytest.mark.parametrize(
    ("max_rows", "join"), [(100, "BroadcastHashJoin"), (101, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_row_limit(spark, capsys, max_rows, join):
    session = create_session(
        spark, {BROADCAST_ROWS.setting: 100, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    left_df = session.range(10)
    Profile(left_df, ["id"]).join(
        left_df, "id", Lookup(session.range(max_rows).toDF("known"), "known", max_rows)
    ).explain()
    assert join in capsys.readouterr().out
