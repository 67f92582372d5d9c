import random
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from panelwright.llm.frames import content_hash, utf8
from panelwright.llm.sharding import (
    assign_shards,
    partition_by_differencing,
    write_shards,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows, create_df

SCHEMA = "doc_id long, family string, bytes long"


def reference_differencing(sizes: list[int], num_shards: int) -> list[int]:
    partitions = [[size] + [0] * (num_shards - 1) for size in sizes]
    while len(partitions) > 1:
        *partitions, left, right = sorted(
            partitions, key=lambda sums: max(sums) - min(sums)
        )
        partitions.append(
            [
                a + b
                for a, b in zip(sorted(left), sorted(right, reverse=True), strict=True)
            ]
        )
    return sorted(partitions[0])


def get_shard_sizes(sharded_df) -> list[int]:
    """Return the sorted byte sizes of non-empty shards, asserting that slots are contiguous and no group is split."""
    slots_by_shard = defaultdict(list)
    shards_by_group = defaultdict(set)
    shard_sizes = defaultdict(int)
    for shard, slot, group, size in collect_sorted_rows(
        sharded_df, "shard", "slot", "family", "bytes"
    ):
        slots_by_shard[shard].append(slot)
        shards_by_group[group].add(shard)
        shard_sizes[shard] += size or 0
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert all(len(shard_ids) == 1 for shard_ids in shards_by_group.values())
    return sorted(shard_sizes.values())


def test_differencing_balances_textbook_case_better_than_greedy():
    assert sorted(
        np.bincount(partition_by_differencing([8, 7, 6, 5, 4], [0, 0]), [8, 7, 6, 5, 4])
    ) == [14, 16]


@pytest.mark.parametrize("shards", [1, 2, 5, 24])
def test_partition_sums_match_reference_differencing(shards):
    sizes = random.Random(shards).sample(range(1, 10**9), 150)
    assert sorted(
        np.bincount(partition_by_differencing(sizes, [0] * shards), sizes)
    ) == reference_differencing(sizes, shards)


@pytest.mark.parametrize("hot_rows", [0, 300, 2_000])
def test_balances_shards_with_multiple_cells_and_skewed_group(spark, hot_rows):
    rng = random.Random(5)
    rows = [(n, f"own {n}", 8 + int(rng.lognormvariate(4, 1))) for n in range(4_000)]
    rows += [(-n, "hot", 100) for n in range(hot_rows)]
    sharded_df = assign_shards(
        create_df(spark, SCHEMA, rows),
        8,
        group="family",
        size="bytes",
        groups_per_cell=500,
    )
    shard_sizes = get_shard_sizes(sharded_df)
    if hot_rows == 2_000:
        assert shard_sizes.pop() == 200_000
    assert shard_sizes[-1] - shard_sizes[0] <= shard_sizes[0] / 1_000


def test_handles_nulls_ties_duplicates_and_fewer_groups_than_shards(spark):
    rows = [(1, "a", 5), (1, "a", 5), (None, None, 4), (2, None, None), (3, "", 4)]
    docs_df = add_conflicting_columns(
        create_df(spark, SCHEMA, rows), "shard", "slot", "group"
    )
    sharded_df = assign_shards(docs_df, 24, group="family", size="bytes")
    assert_conflicting_columns_preserved(sharded_df)
    assert get_shard_sizes(sharded_df) == [4, 4, 10]
    assert (
        assign_shards(
            create_df(spark, SCHEMA, []), 24, group="family", size="bytes"
        ).collect()
        == []
    )


def test_written_shards_contain_full_texts_in_slot_order(spark, tmp_path):
    texts = ["x" * 3_000_000, None, "", *(f"text {n % 40}" for n in range(100))]
    docs_df = documents(spark, texts).selectExpr("*", "length(text) AS bytes")
    write_shards(
        assign_shards(docs_df, 3, group=content_hash(utf8("text")), size="bytes"),
        str(tmp_path / "out"),
    )
    shards = [
        pq.read_table(sorted(shard_dir.glob("*.parquet")))
        for shard_dir in (tmp_path / "out").glob("shard=*")
    ]
    assert all(shard["slot"].to_pylist() == list(range(len(shard))) for shard in shards)
    assert {
        row["doc_id"]: row["text"] for shard in shards for row in shard.to_pylist()
    } == dict(enumerate(texts))
