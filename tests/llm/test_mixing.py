import collections
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from channelscope.llm.columns import unit_hash
from channelscope.llm.mixing import (
    apply_mix,
    allocate_capped_shares,
    plan_mix,
    repeating_weights,
)
from channelscope.llm.queries import source_mix
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_input_columns_preserved,
    make_documents_df,
    generate_text,
)
from tests.support import collect_dicts, read_table_rows, collect_sorted_tuples


def count_words(text):
    return len((text or "").encode().split())


def sum_by_key(pairs):
    sums = collections.Counter()
    for key, value in pairs:
        sums[key] += value
    return sums


def expected_targets(sizes):
    """Allocate the word budget by weight, capping each source at three epochs and redistributing the excess."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {
        source: index % 3 + 1 for index, source in enumerate(sources)
    }, {}
    while True:
        uncapped = [source for source in sources if source not in capped]
        words_per_weight = (sizes.total() - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if words_per_weight * weights[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: words_per_weight * weights[source] for source in uncapped
            }
        capped |= newly_capped


def assert_meets_targets(plan_rows, sizes):
    targets = expected_targets(sizes)
    assert sum_by_key((row["source"], row["size"]) for row in plan_rows) == sizes
    assert all(
        row["source_size"] == sizes[row["source"]]
        and 0 <= row["taken"] <= 3 * row["size"]
        for row in plan_rows
    )
    assert {row["source"]: row["target"] for row in plan_rows} == pytest.approx(targets)
    sampled_sizes = sum_by_key((row["source"], row["taken"]) for row in plan_rows)
    assert sampled_sizes.total() == sizes.total() and all(
        abs(sampled_sizes[source] - targets[source]) < 1 for source in targets
    )


def test_redistributes_excess_until_no_cap_is_exceeded():
    weights = [Fraction(weight) for weight in (1, 1, 2, 0)]
    assert allocate_capped_shares(Fraction(100), weights, [5, 30, 1_000, 1_000]) == [
        5,
        30,
        65,
        0,
    ]
    assert allocate_capped_shares(Fraction(100), weights, [5, 6, 7, 1_000]) == [
        5,
        6,
        7,
        0,
    ]


def test_samples_each_source_in_hash_order_up_to_budget(spark):
    docs = make_documents_df(
        spark,
        [
            (n, generate_text(1 + n % 9, n), None, "large" if n % 5 else "small")
            for n in range(500)
        ],
    )
    plan_df = plan_mix(docs, {"large": 1, "small": 1}, seed=3)
    rows = collect_dicts(plan_df.orderBy(unit_hash(F.col("row_key"), seed=3)))
    for source in ("large", "small"):
        source_rows = [row for row in rows if row["source"] == source]
        budget = sum(row["taken"] for row in source_rows)
        expected = collections.Counter()
        assert abs(budget - source_rows[0]["target"]) < 1
        for row in source_rows * 3:
            expected[row["id"]] += min(row["size"], budget - expected.total())
        assert {row["id"]: row["taken"] for row in source_rows} == dict(expected)
    assert collect_sorted_tuples(plan_df) == collect_sorted_tuples(
        plan_mix(docs.repartition(3), {"large": 1, "small": 1}, seed=3)
    )
    assert collect_sorted_tuples(plan_df) != collect_sorted_tuples(
        plan_mix(docs, {"large": 1, "small": 1}, seed=4)
    )


def test_mix_repeats_drops_and_truncates_documents(spark):
    docs = make_documents_df(
        spark,
        [(1, " a\tb  c d ", None, "kept"), (2, "e f g h i j k", None, "unlisted")],
    )
    mixed_df = apply_mix(docs, plan_mix(docs, {"kept": 1}))
    assert collect_sorted_tuples(mixed_df.select("doc_id", "text")) == [
        (1, " a\tb  c"),
        (1, " a\tb  c d "),
        (1, " a\tb  c d "),
    ]


def test_handles_edge_cases_and_conflicting_columns(odd_docs):
    plan_df = plan_mix(odd_docs, repeating_weights(1, 2, 3))
    rows = collect_dicts(plan_df)
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert_meets_targets(
        rows, sum_by_key((row[3], count_words(row[1])) for row in EDGE_CASE_ROWS)
    )
    mixed_df = apply_mix(odd_docs, plan_df)
    sampled_sizes = sum_by_key((row["source"], row["taken"]) for row in rows)
    assert mixed_df.columns == odd_docs.columns
    assert (
        sum_by_key((row.source, count_words(row.text)) for row in mixed_df.collect())
        == sampled_sizes
    )
    assert_input_columns_preserved(mixed_df)


def test_handles_empty_input_and_blank_documents(spark, no_docs):
    assert apply_mix(no_docs, plan_mix(no_docs, {})).collect() == []
    plan_df = plan_mix(
        make_documents_df(spark, [(1, None), (2, " ")]), repeating_weights(1)
    )
    assert collect_sorted_tuples(plan_df.drop("row_key")) == [
        (1, None, 0, 0, 0.0, 0),
        (2, None, 0, 0, 0.0, 0),
    ]


def test_source_mix_meets_targets(spark, medium_dir):
    sizes = sum_by_key(
        (row["source"], count_words(row["text"]))
        for row in read_table_rows(medium_dir, "documents")
    )
    assert_meets_targets(collect_dicts(source_mix(spark, medium_dir)), sizes)
