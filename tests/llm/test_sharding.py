"""Test rendezvous sharding: load balance, minimal data movement on resharding, and slot numbering."""

from collections import defaultdict

import pytest

from nightledger.limits import TASK_ROWS
from nightledger.llm.sharding import assign_shard, with_shards, write_shards
from tests.comparing import to_multiset
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    add_conflicting_columns,
)
from tests.support import create_session


def assert_contiguous_slots(sharded_df) -> None:
    slots_by_shard = defaultdict(list)
    for shard, slot in sharded_df.select("shard", "slot").collect():
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    shard_sizes_df = (
        spark.range(60_000)
        .groupBy(assign_shard("id", {0: 1, 3: 2, 7: 0.5, 9: 2.5}))
        .count()
    )
    assert dict(shard_sizes_df.collect()) == pytest.approx(
        {0: 10_000, 3: 20_000, 7: 5_000, 9: 25_000}, rel=0.04
    )


def test_changing_one_shard_moves_records_only_into_or_out_of_it(spark):
    equal_weights = dict.fromkeys(range(8), 1)
    layouts = {
        "eight": 8,
        "nine": 9,
        "heavier": equal_weights | {2: 2},
        "fewer": dict.fromkeys(equal_weights.keys() - {5}, 1),
    }
    assignments_df = spark.range(30_000).withColumns(
        {name: assign_shard("id", weights) for name, weights in layouts.items()}
    )
    assert to_multiset(assignments_df.filter("eight != nine").select("nine")) == {
        (8,): pytest.approx(30_000 / 9, rel=0.05)
    }
    assert set(
        to_multiset(assignments_df.filter("eight != heavier").select("heavier"))
    ) == {(2,)}
    assert set(
        to_multiset(assignments_df.filter("eight != fewer").select("eight"))
    ) == {(5,)}


@pytest.mark.parametrize(("rows", "shards"), [(60_000, 8), (300, 4_000)])
def test_slots_are_contiguous_and_independent_of_partitioning(
    spark, capsys, rows, shards
):
    single_partition_df, multi_partition_df = (
        with_shards(spark.range(rows, numPartitions=num_partitions), "id", shards)
        for num_partitions in (1, 7)
    )
    assert_contiguous_slots(single_partition_df)
    assert to_multiset(single_partition_df) == to_multiset(multi_partition_df)
    single_partition_df.explain()
    assert "Python" not in capsys.readouterr().out


@pytest.mark.parametrize("task_rows", [50, 500_000])
def test_edge_case_and_heavily_duplicated_rows_get_unique_slots(spark, task_rows):
    rows = [
        *make_edge_case_rows(),
        *[(None, "same")] * 600,
        *((doc_id, "same") for doc_id in range(300)),
    ]
    docs_df = add_conflicting_columns(
        create_documents_df(
            create_session(spark, {TASK_ROWS.setting: task_rows}), rows
        ),
        "shard",
        "slot",
        "_part",
    )
    sharded_df = with_shards(docs_df, "doc_id", 8, tie_break=["text"])
    assert to_multiset(sharded_df.select("doc_id", "text")) == to_multiset(rows)
    assert sharded_df.select("doc_id", "shard").distinct().count() == len(dict(rows))
    assert_contiguous_slots(sharded_df)
    assert_conflicting_columns_preserved(sharded_df, "_part")


def test_write_shards_writes_rows_in_slot_order(spark, tmp_path):
    write_shards(with_shards(spark.range(1_000), "id", 3), str(tmp_path / "shards"))
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            row.slot
            for file in files
            for row in spark.read.parquet(str(file)).collect()
        ]
        assert slots == list(range(len(slots))) and len(slots) > 250


def test_handles_empty_input_and_rejects_invalid_weights(spark):
    assert with_shards(create_documents_df(spark, []), "doc_id", 8).isEmpty()
    for weights in (0, {0: 1, 1: 0}):
        with pytest.raises(ValueError, match="positive"):
            assign_shard("doc_id", weights)
