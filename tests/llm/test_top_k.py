import math
import operator
import random

import pytest
from pyspark.sql import functions as F

from channelscope.errors import InputError
from channelscope.llm.queries import nearest_embeddings
from channelscope.llm.top_k import SearchLayout, quantize, top_inner_products
from channelscope.operators.sizing import create_local_dataframe
from channelscope.sql_definitions import build_sql_definition
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_matches_sql, get_physical_plan, collect_sorted_tuples


def make_vectors_df(spark, rows):
    return create_local_dataframe(spark, rows, "vec_id long, embedding array<long>")


def brute_force_top_k(queries, candidates, k):
    neighbors = []
    for query_id, query in sorted(queries):
        scored = sorted(
            (-sum(map(operator.mul, query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        neighbors += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        ]
    return sorted(neighbors)


@pytest.mark.parametrize(("magnitude", "bin_bits"), [(2, 3), (10**4, 16), (2**29, 16)])
def test_tiled_multi_pass_search_is_exact_at_any_magnitude(spark, magnitude, bin_bits):
    rng = random.Random(magnitude)
    rows = [
        (n - 20, [rng.randint(-magnitude, magnitude) for _ in range(4)])
        for n in range(150)
    ]
    layout = SearchLayout(
        query_block_rows=8, candidate_block_rows=40, bin_bits=bin_bits
    )
    result_df = top_inner_products(
        make_vectors_df(spark, rows[::10]),
        make_vectors_df(spark, rows),
        7,
        layout=layout,
    )
    assert collect_sorted_tuples(result_df) == brute_force_top_k(rows[::10], rows, 7)


def test_ties_between_duplicate_vectors_are_broken_by_smallest_id(spark):
    rows = [(n, [3, 3] if n % 3 == 0 else [n % 4, 1]) for n in range(600)]
    result_df = top_inner_products(
        make_vectors_df(spark, rows[:4]),
        make_vectors_df(spark, rows),
        5,
        layout=SearchLayout(4, 100),
    )
    assert collect_sorted_tuples(result_df) == brute_force_top_k(rows[:4], rows, 5)


def test_includes_rows_with_duplicate_ids_and_int8_boundary_values(spark):
    queries = [(1, [127, -128]), (1, [-128, 127]), (7, [1, 1])]
    rows = [(7 if n % 3 == 0 else n, [n - 127, 128 - n]) for n in range(256)]
    result_df = top_inner_products(
        make_vectors_df(spark, queries),
        make_vectors_df(spark, rows),
        6,
        layout=SearchLayout(2, 40, 16),
    )
    assert collect_sorted_tuples(result_df) == brute_force_top_k(queries, rows, 6)


def test_handles_edge_case_rows_and_fewer_candidates_than_k(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, []),
        (3, [-5]),
        (4, [0, 1, 9]),
        (1, [1, 2]),
        (1, [0, 7]),
    ]
    invalid_rows = [(5, None), (6, [1, None]), (None, [9, 9])]
    df = with_conflicting_columns(make_vectors_df(spark, valid_rows + invalid_rows))
    assert collect_sorted_tuples(top_inner_products(df, df, 20)) == brute_force_top_k(
        valid_rows, valid_rows, 20
    )


def test_handles_empty_input_and_self_matches(spark):
    single_row_df = make_vectors_df(spark, [(1, [2])])
    empty_df = make_vectors_df(spark, [])
    for queries, candidates in [
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ]:
        assert top_inner_products(queries, candidates, 3).collect() == []
    assert collect_sorted_tuples(
        top_inner_products(single_row_df, single_row_df, 3, skip_own_id=False)
    ) == [(1, 1, 1, 4)]


def test_raises_when_scores_could_overflow(spark):
    large_values_df = make_vectors_df(spark, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(InputError, match="64 bits"):
        top_inner_products(large_values_df, large_values_df, 1)


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    df = create_local_dataframe(
        spark, [([0.5, -0.001, 0.999, math.nan, -math.inf, None],)], "x array<float>"
    )
    assert df.select(quantize(F.col("x"), 64)).first()[0] == [
        32,
        -1,
        63,
        None,
        None,
        None,
    ]


def test_nearest_embeddings_match_reference_sql(spark, medium_dir):
    result_df = nearest_embeddings(spark, medium_dir)
    assert_matches_sql(
        result_df, medium_dir, build_sql_definition("nearest_embeddings")
    )
    assert "Cartesian" not in get_physical_plan(
        result_df
    ) and "NestedLoop" not in get_physical_plan(result_df)
