import math
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from channelscope.llm.quality import (
    Condition,
    RuleEnsemble,
    RuleFitSettings,
    drop_poor_quality,
    fit_rule_ensemble,
    extract_tree_rules,
    with_quality_score,
)
from channelscope.llm.queries import is_held_out, quality_scores
from channelscope.llm.text_statistics import TextStatistics
from channelscope.operators.sizing import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_input_columns_preserved,
    make_documents_df,
    generate_text,
)
from tests.support import get_physical_plan, collect_dicts, read_table_rows

FAST_FIT_SETTINGS = RuleFitSettings(trees=8, iterations=25, penalty=0.005)
SHORT = Condition("words", "<=", 3.0)
SHOUTED = Condition("upper_case_share", ">", 0.5)
FIXED_ENSEMBLE = RuleEnsemble(1.0, {(SHORT,): -1.5, (SHORT, SHOUTED): -2.0})


def labels(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id long, quality int")


def test_text_statistics_match_hand_computed_values():
    assert TextStatistics.of(b"go go go go\n\nBuy 24$.\ngo go go go") == pytest.approx(
        TextStatistics(
            words=10,
            mean_word_length=2.3,
            short_word_share=0.9,
            repeated_word_share=0.7,
            stutter_share=0.6,
            repeated_trigram_share=3 / 8,
            upper_case_share=1 / 23,
            digit_share=2 / 23,
            punctuation_share=1 / 23,
            symbol_share=1 / 23,
            words_per_line=10 / 3,
            repeated_line_share=1 / 3,
            unfinished_line_share=2 / 3,
        )
    )
    assert set(TextStatistics.of(b"")) == {0}


def test_extracts_one_rule_per_non_root_node():
    debug_string = """DecisionTreeClassificationModel: depth=2
  If (feature 0 <= 3.0)
   If (feature 0 <= 1.0E-4)
    Predict: 0.0
   Else (feature 0 > 1.0E-4)
    Predict: 1.0
  Else (feature 0 > 3.0)
   Predict: 0.0
"""
    has_words = Condition("words", ">", 1e-4)
    assert list(extract_tree_rules(debug_string)) == [
        (SHORT,),
        (("words", "<=", 1e-4),),
        (SHORT, has_words),
        (("words", ">", 3.0),),
    ]


def test_compiled_rules_give_expected_scores_for_edge_case_rows(odd_docs, no_docs):
    scored_df = with_quality_score(
        odd_docs, RuleEnsemble.from_json(FIXED_ENSEMBLE.to_json())
    )
    log_odds = [
        -2.5 if doc_id == 5 else -0.5 if doc_id in (1, 2, 3, 4, 6, 9) else 1.0
        for doc_id, *_ in EDGE_CASE_ROWS
    ]
    assert [row["score"] for row in collect_dicts(scored_df)] == pytest.approx(
        [1 / (1 + math.exp(-z)) for z in log_odds]
    )
    assert_input_columns_preserved(scored_df, replaced=["score"])
    assert with_quality_score(no_docs, FIXED_ENSEMBLE).collect() == []


def test_filter_computes_statistics_once_and_preserves_columns(odd_docs):
    filtered_df = drop_poor_quality(odd_docs, FIXED_ENSEMBLE, 0.3)
    assert filtered_df.columns == odd_docs.columns and [
        row.doc_id for row in filtered_df.collect()
    ] == [row[0] for row in EDGE_CASE_ROWS if row[0] != 5]
    assert get_physical_plan(filtered_df).count(
        "measure("
    ) == 1 and "Exchange" not in get_physical_plan(filtered_df)
    assert_input_columns_preserved(filtered_df)


def test_sparse_ensemble_learns_conjunction_from_bounded_sample(spark):
    rng = random.Random(1)
    cases = [
        (rng.choice([5, 50]), rng.choice([str.upper, str.lower])) for _ in range(400)
    ]
    docs_df = make_documents_df(
        spark,
        [
            (n, convert_case(generate_text(length, n)))
            for n, (length, convert_case) in enumerate(cases)
        ],
    )
    true_labels = [(n, int(case != (5, str.upper))) for n, case in enumerate(cases)]
    settings = RuleFitSettings(
        max_training_rows=200, trees=16, iterations=30, penalty=0.01
    )
    ensemble = fit_rule_ensemble(docs_df, labels(spark, true_labels), settings=settings)
    assert 0 < len(ensemble.weights) < 20 and max(map(len, ensemble.weights)) > 1
    predictions = {
        (row.doc_id, int(row.score >= 0.5))
        for row in with_quality_score(docs_df, ensemble).collect()
    }
    assert len(predictions & set(true_labels)) >= 0.98 * len(true_labels)


def test_fit_handles_invalid_single_class_and_empty_labels(spark, odd_docs, no_docs):
    invalid_labels = [(None, 0), (4, None), (6, 7), (999, 0)]
    single_class_df = labels(spark, [*invalid_labels, (1, 1), (1, 1), (10, 1)])
    assert fit_rule_ensemble(odd_docs, single_class_df) == RuleEnsemble(math.log(4), {})
    empty_model = fit_rule_ensemble(no_docs, labels(spark, []))
    assert {
        row.score for row in with_quality_score(odd_docs, empty_model).collect()
    } == {0.5}
    two_class_model = fit_rule_ensemble(
        odd_docs,
        labels(spark, [*invalid_labels, (1, 0), (2, 0), (8, 1), (10, 1)]),
        settings=FAST_FIT_SETTINGS,
    )
    scores = {
        row.doc_id: row.score
        for row in with_quality_score(odd_docs, two_class_model).collect()
    }
    assert scores[1] == scores[2] < 0.5 < scores[8]


def test_held_out_documents_are_scored_without_label_leakage(
    spark, medium_dir, tmp_path
):
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    labels_df = spark.read.parquet(f"{medium_dir}/labels.parquet")
    flipped_label = F.when(is_held_out(), 1 - labels_df.quality).otherwise(
        labels_df.quality
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    rows = collect_dicts(quality_scores(spark, str(tmp_path)))
    assert len(rows) == len(read_table_rows(medium_dir, "documents"))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in rows
    )
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(medium_dir, "labels")
    }
    held_out_rows = [
        row for row in rows if row["held_out"] and row["doc_id"] in true_labels
    ]
    assert (
        np.mean(
            [row["predicted"] == true_labels[row["doc_id"]] for row in held_out_rows]
        )
        >= 0.93
    )
