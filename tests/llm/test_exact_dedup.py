import collections
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from channelscope.llm import exact_dedup
from channelscope.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from channelscope.llm.queries import exact_duplicates
from channelscope.sql_definitions import build_sql_definition
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_input_columns_preserved,
    make_documents_df,
    doc_id_sort_key,
)
from tests.support import assert_matches_sql, collect_sorted_tuples


def expected_duplicates(rows):
    groups = collections.defaultdict(list)
    expected = collections.Counter()
    for doc_id, text, *_ in sorted(
        rows, key=lambda row: (-len(row[1] or ""), doc_id_sort_key(row[0]))
    ):
        groups[b"".join((text or "").encode().split())].append(doc_id)
    for content, ids in groups.items():
        digest = hashlib.sha256(content).hexdigest()
        expected.update(
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        )
    return expected


def collect_duplicates(docs):
    return collections.Counter(
        map(tuple, find_exact_duplicates(docs).drop("row_key").collect())
    )


@pytest.fixture
def crowded_rows(setting):
    """Return skewed duplicate groups with a long common prefix, and force many small Arrow batches.

    Group sizes vary, and the largest holds about half the rows.
    """
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rng = random.Random(1)
    suffixes = (rng.choice([0, rng.randrange(120)]) for _ in range(600))
    return [
        (doc_id, "shared heading " * 9 + " " * rng.randrange(3) + str(suffix))
        for doc_id, suffix in enumerate(suffixes)
    ]


def test_merges_groups_across_batches_and_partitions(spark, crowded_rows):
    assert collect_duplicates(
        make_documents_df(spark, crowded_rows)
    ) == expected_duplicates(crowded_rows)


def test_hash_collisions_do_not_merge_or_split_groups(spark, crowded_rows, monkeypatch):
    monkeypatch.setattr(
        exact_dedup.F,
        "xxhash64",
        lambda *columns: F.pmod(F.hash(*columns), F.lit(3)).cast("long"),
    )
    assert collect_duplicates(
        make_documents_df(spark, crowded_rows)
    ) == expected_duplicates(crowded_rows)


def test_skewed_group_is_sorted_across_multiple_partitions(
    spark, crowded_rows, monkeypatch
):
    partition_sizes = []
    original_stage = exact_dedup.stage

    def measure_and_stage(df):
        partition_sizes.extend(
            row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
        )
        return original_stage(df)

    monkeypatch.setattr(exact_dedup, "stage", measure_and_stage)
    find_exact_duplicates(make_documents_df(spark, crowded_rows))
    assert max(partition_sizes) < len(crowded_rows) / 4


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    assert collect_duplicates(odd_docs) == expected_duplicates(EDGE_CASE_ROWS)
    assert drop_exact_duplicates(no_docs).collect() == []


def test_deduplication_keeps_one_unchanged_row_per_group(odd_docs):
    deduped_df = drop_exact_duplicates(odd_docs)
    expected = collections.Counter(
        row[0] for row in expected_duplicates(EDGE_CASE_ROWS) if row[3]
    )
    assert (
        deduped_df.columns == odd_docs.columns
        and collections.Counter(row.doc_id for row in deduped_df.collect()) == expected
    )
    assert_input_columns_preserved(deduped_df)


def test_custom_normalizer_without_preference_keeps_smallest_id(spark):
    docs = make_documents_df(
        spark, [(2, "Text  "), (1, "text"), (1, "text"), (3, "t ext")]
    )
    deduped_df = drop_exact_duplicates(
        docs, normalise=lambda text: F.lower(F.trim(text)), prefer=None
    )
    assert collect_sorted_tuples(deduped_df.select("doc_id", "text")) == [
        (1, "text"),
        (3, "t ext"),
    ]


def test_exact_duplicates_matches_sql_definition(spark, medium_dir):
    assert_matches_sql(
        exact_duplicates(spark, medium_dir),
        medium_dir,
        build_sql_definition("exact_duplicates"),
    )
