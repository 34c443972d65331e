import collections
import functools
import itertools
import random
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from channelscope.llm.queries import document_shards
from channelscope.llm.sharding import assign_shards, plan_shards, write_shards
from channelscope.operators.sizing import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_ROWS, assert_input_columns_preserved
from tests.support import collect_dicts, read_table_rows


def brute_force_min_capacity(sizes, num_shards):
    """Return the minimum possible size of the largest contiguous shard by trying every split point."""
    prefix_sums = list(itertools.accumulate(sizes, initial=0))

    @functools.cache
    def min_capacity(start, shards_left):
        if shards_left == 1:
            return prefix_sums[-1] - prefix_sums[start]
        return min(
            max(
                prefix_sums[split] - prefix_sums[start],
                min_capacity(split, shards_left - 1),
            )
            for split in range(start, len(prefix_sums))
        )

    return min_capacity(0, num_shards)


def sum_shard_sizes(rows):
    totals = collections.Counter()
    for row in rows:
        totals[row["shard"]] += row["size"]
    return totals


def assert_slots_are_contiguous(rows):
    counts = collections.Counter(row["shard"] for row in rows)
    expected = [
        (shard, slot) for shard in range(len(counts)) for slot in range(counts[shard])
    ]
    assert sorted((row["shard"], row["slot"]) for row in rows) == expected


def collect_shard_assignments(spark, rows, num_shards, **options):
    df = create_local_dataframe(
        spark,
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
        "doc_id long, key long, size long",
    )
    return collect_dicts(
        assign_shards(df, num_shards, F.col("key"), F.col("size"), **options)
    )


@pytest.mark.parametrize(
    ("shards", "cells_per_pass"), [(1, 8), (3, 8), (7, 16), (7, 4_096)]
)
def test_capacity_is_minimal_at_any_cell_granularity(spark, shards, cells_per_pass):
    rng = random.Random(shards)
    keys = sorted([-(2**63), 2**63 - 1, *rng.sample(range(-(2**61), 2**61), 120)])
    sizes = [int(rng.paretovariate(1.2) * 10) * rng.choice([0, 1, 1, 1]) for _ in keys]
    df = create_local_dataframe(
        spark, zip(keys, sizes, strict=True), "key long, size long"
    )
    plan = plan_shards(
        df, shards, isolate_outsized=False, cells_per_pass=cells_per_pass
    )
    rows = collect_dicts(df.withColumn("shard", plan.shard_of(F.col("key"))))
    assert (
        plan.capacity
        == max(sum_shard_sizes(rows).values())
        == brute_force_min_capacity(sizes, shards)
    )
    assert [row["shard"] for row in rows] == sorted(row["shard"] for row in rows)


def test_hot_key_gets_dedicated_shard_and_other_shards_stay_balanced(spark):
    rows = collect_shard_assignments(
        spark, [(250, 10)] * 300 + [(key, 10) for key in range(601) if key != 250], 7
    )
    assert sum_shard_sizes(rows) == {**dict.fromkeys(range(6), 1_000), 6: 3_000}
    assert_slots_are_contiguous(rows)


def test_no_shard_stays_empty_while_another_has_two_groups(spark):
    assert sorted(
        sum_shard_sizes(
            collect_shard_assignments(spark, [(key << 58, 1) for key in range(6)], 5)
        ).values()
    ) == [1, 1, 1, 1, 2]


def test_null_keys_and_sizes_count_as_zero_and_extra_shards_stay_empty(spark):
    rows = collect_shard_assignments(
        spark, [(None, 5), (0, None), (0, -9), (2**62, 5)], 4
    )
    assert [row["shard"] for row in sorted(rows, key=lambda row: row["doc_id"])] == [
        0,
        0,
        0,
        1,
    ]


def test_handles_edge_case_rows_column_conflicts_and_empty_input(odd_docs, no_docs):
    result_df = assign_shards(odd_docs, 3, F.xxhash64("text"), F.length("text"))
    rows = collect_dicts(result_df)
    actual = collections.Counter(
        (row["doc_id"], row["text"], row["lang"], row["source"]) for row in rows
    )
    assert actual == collections.Counter(EDGE_CASE_ROWS)
    assert len({(row["text"], row["shard"]) for row in rows}) == len(
        {row["text"] for row in rows}
    )
    assert_slots_are_contiguous(rows)
    assert_input_columns_preserved(result_df, replaced=["shard", "slot"])
    assert (
        assign_shards(no_docs, 3, F.xxhash64("text"), F.length("text")).collect() == []
    )


def test_shards_are_written_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(200), 2, F.xxhash64("id"), F.lit(1), "id"),
        str(tmp_path / "shards"),
    )
    for shard in range(2):
        slots_per_file = [
            pq.read_table(path)["slot"].to_pylist()
            for path in tmp_path.glob(f"shards/shard={shard}/*.parquet")
        ]
        assert all(slots == sorted(slots) for slots in slots_per_file)
        assert sorted(itertools.chain(*slots_per_file)) == list(range(100))


def test_document_shards(spark, medium_dir):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(medium_dir, "documents")
    }
    rows = collect_dicts(document_shards(spark, medium_dir))
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes")
        for doc_id, text in sorted(texts.items())
    ]
    assert (
        sorted(
            (row["doc_id"], row["size"], row["text_crc32"], row["law"]) for row in rows
        )
        == expected
    )
    assert len({(texts[row["doc_id"]], row["shard"]) for row in rows}) == len(
        set(texts.values())
    )
    assert_slots_are_contiguous(rows)
    max_group_size = max(
        copies * (len(text) + 16)
        for text, copies in collections.Counter(texts.values()).items()
    )
    assert (
        len(sum_shard_sizes(rows)) == 40
        and max(sum_shard_sizes(rows).values())
        <= sum_shard_sizes(rows).total() / 40 + max_group_size
    )
