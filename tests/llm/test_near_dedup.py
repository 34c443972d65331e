import collections
import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from channelscope.llm import near_dedup
from channelscope.llm.components import connected_components
from channelscope.llm.near_dedup import (
    HOT_BUCKET_SIZE,
    MEMBER_WEIGHT,
    drop_near_duplicates,
    find_near_duplicates,
)
from channelscope.llm.odd_sketch import SimilaritySettings
from channelscope.llm.queries import near_duplicates
from channelscope.operators.sizing import create_local_dataframe
from channelscope.sql_definitions import build_sql_definition
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_input_columns_preserved,
    make_documents_df,
    doc_id_sort_key,
    generate_text,
)
from tests.support import assert_matches_sql


def shingles(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def expected_near_duplicates(rows):
    rows = sorted(rows, key=lambda row: doc_id_sort_key(row[0]))
    sets, roots = [shingles(row[1]) for row in rows], list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if (
            roots[a] != roots[b]
            and sets[a]
            and 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])
        ):
            low, high = sorted((roots[a], roots[b]))
            roots = [low if root == high else root for root in roots]
    return collections.Counter(
        (row[0], len(sets[n]), rows[roots[n]][0], roots[n] == n)
        for n, row in enumerate(rows)
    )


def collect_near_duplicates(docs_df, **options):
    return collections.Counter(
        map(tuple, find_near_duplicates(docs_df, **options).drop("row_key").collect())
    )


def make_numbered_words(prefix, start, end):
    return " ".join(f"{prefix}_{number}" for number in range(start, end))


@pytest.mark.parametrize("crowd_size", [HOT_BUCKET_SIZE, 1])
def test_hard_cases_match_all_pairs_comparison(spark, crowd_size):
    rng = random.Random(3)
    base_words = generate_text(150, 1).split()

    def make_edited_text(num_edits):
        positions = rng.sample(range(len(base_words)), num_edits)
        return " ".join(
            str(rng.random()) if i in positions else word
            for i, word in enumerate(base_words)
        )

    texts = [
        # A dense cluster of near-duplicates, plus more heavily edited copies where only some pairs reach the threshold.
        *(make_edited_text(1) for _ in range(100)),
        *(make_edited_text(rng.randint(4, 8)) for _ in range(80)),
        # Texts that share a passage, with similarities on both sides of the threshold.
        *(
            f"{generate_text(60, 2)} {generate_text(rng.randint(6, 20), 100 + n)}"
            for n in range(80)
        ),
        # A transitive chain whose first and last texts share no shingles.
        *(
            make_numbered_words("chain", start, start + 84)
            for start in range(0, 300, 10)
        ),
        # Pairs exactly at the threshold, and just below it.
        *(
            make_numbered_words(f"at{n}", 0, length)
            for n in range(20)
            for length in (79, 104)
        ),
        *(
            make_numbered_words(f"below{n}", 0, length)
            for n in range(20)
            for length in (78, 104)
        ),
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    assert collect_near_duplicates(
        make_documents_df(spark, rows),
        block_weight=30 * MEMBER_WEIGHT,
        crowd_size=crowd_size,
    ) == expected_near_duplicates(rows)


def test_templated_texts_are_clustered_without_block_search(spark, monkeypatch):
    # The template has 180 shingles, so two texts are near-duplicates if their unique suffixes total 60 words or fewer.
    template = make_numbered_words("template", 0, 184)
    suffix_lengths = [20, *(31 + n % 20 for n in range(400))]
    rows = [
        (-n, f"{template} {make_numbered_words(n, 0, length)}")
        for n, length in enumerate(suffix_lengths)
    ]
    block_counts = []
    find_candidates = near_dedup._suspects

    def spy_find_candidates(blocks_df, settings):
        block_counts.append(blocks_df.count())
        return find_candidates(blocks_df, settings)

    monkeypatch.setattr(near_dedup, "_suspects", spy_find_candidates)
    assignments = collect_near_duplicates(make_documents_df(spark, rows), crowd_size=10)
    assert (
        assignments == expected_near_duplicates(rows)
        and sum(is_kept for *_, is_kept in assignments) == 201
    )
    assert block_counts == [0]


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    assert collect_near_duplicates(odd_docs) == expected_near_duplicates(EDGE_CASE_ROWS)
    assert not collect_near_duplicates(no_docs)


def test_deduplication_keeps_one_unchanged_row_per_cluster(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    expected = collections.Counter(
        row[0] for row in expected_near_duplicates(EDGE_CASE_ROWS) if row[3]
    )
    assert (
        deduplicated_df.columns == odd_docs.columns
        and collections.Counter(row.doc_id for row in deduplicated_df.collect())
        == expected
    )
    assert_input_columns_preserved(deduplicated_df)


@pytest.mark.parametrize(("shared", "max_error"), [(75, 0.04), (95, 0.02)])
def test_sketches_estimate_high_similarities_without_false_negatives(shared, max_error):
    settings, num_pairs = SimilaritySettings(), 500
    texts = [
        make_numbered_words(pair, 0, size + 4).encode()
        for size in (shared, 100)
        for pair in range(num_pairs)
    ]
    summary = settings.summarise(pa.array(texts))
    sketches, buckets = (
        np.array(summary.field(name).to_pylist()).view(np.uint64)
        for name in ("sketch", "buckets")
    )
    distances = np.bitwise_count(sketches[:num_pairs] ^ sketches[num_pairs:]).sum(
        axis=1
    )
    errors = (
        np.array([settings.estimate(distance) for distance in distances]) - shared / 100
    )
    assert abs(errors.mean()) < 0.005 and errors.std() < max_error
    assert distances.max() <= settings.max_sketch_distance
    matching_bands = (buckets[:num_pairs] == buckets[num_pairs:]).sum(axis=1)
    assert matching_bands.min() > 0 and matching_bands.mean() == pytest.approx(
        48 * (shared / 100) ** 5, rel=0.05
    )


def test_contraction_finds_components_of_chain_and_star_graphs(spark):
    chain = list(range(40))
    edges = [
        *itertools.pairwise(chain),
        *((leaf, 999) for leaf in range(100, 300)),
        (-1, -1),
    ]
    labels = dict(
        connected_components(
            create_local_dataframe(spark, edges, "a long, b long"),
            max_links_in_one_task=12,
        ).collect()
    )
    members = collections.defaultdict(set)
    for node, component in labels.items():
        members[component].add(node)
    assert sorted(members.values(), key=len) == [
        {-1},
        set(chain),
        {*range(100, 300), 999},
    ]


def test_near_duplicates_match_reference_sql(spark, medium_dir):
    assert_matches_sql(
        near_duplicates(spark, medium_dir),
        medium_dir,
        build_sql_definition("near_duplicates"),
    )
