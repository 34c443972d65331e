"""Score the feature table with the latest saved model and explain its predictions."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from channelscope.config import LABEL, MAIN_MODEL
from channelscope.functions.rowwise import lookup
from channelscope.models.ensemble import TreeEnsemble
from channelscope.models.inference import (
    validated_inputs,
    log_softmax,
    to_matrix,
    with_probabilities,
)
from channelscope.models.tracking import find_model
from channelscope.operators.sizing import ensure_min_parallelism, create_local_dataframe
from channelscope.operators.splitting import DEFAULT_SEED
from channelscope.plans.scores import filter_labelled_rows
from channelscope.sources.tables import read_tables

TOP_REASONS = 3
# Target size of the hash buckets within which values are permuted.
ROWS_PER_PERMUTATION_GROUP = 2_000


def _load_rows_and_model(
    spark: SparkSession, data_dir: str, model_name: str
) -> tuple[DataFrame, TreeEnsemble]:
    features_df, versions_df = read_tables(
        spark, data_dir, "feature_rows", "model_versions"
    )
    return features_df, find_model(versions_df, model_name)[1]


def _with_class_code(df: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Add ``class_code``, the index of the row's label in the model's classes, or -1 for an unknown label."""
    class_code = lookup(LABEL, {label: code for code, label in enumerate(model.labels)})
    return df.withColumn("class_code", F.coalesce(class_code, F.lit(-1)))


def predict_with_probabilities(
    spark: SparkSession, data_dir: str, model_name: str = MAIN_MODEL
) -> DataFrame:
    """Return the latest model's top two channels and their probabilities for every feature row."""
    features_df, model = _load_rows_and_model(spark, data_dir, model_name)
    return with_probabilities(
        ensure_min_parallelism(features_df, "row_id"), model
    ).select("row_id", "prediction.*")


def _margins_by_round(model: TreeEnsemble, matrix: np.ndarray) -> np.ndarray:
    """Return the cumulative margins after each boosting round, with shape (rows, rounds, classes)."""
    rounds, round_indices = np.unique(model.tree_round, return_inverse=True)
    increments = np.zeros((len(matrix), len(rounds), len(model.labels)))
    increments[:, round_indices, model.tree_class] = model.node_value.take(
        model.walk_all(matrix)[-1]
    )
    return increments.cumsum(axis=1)


def boosting_round_accuracy(
    spark: SparkSession, data_dir: str, model_name: str = MAIN_MODEL
) -> DataFrame:
    """Compute the latest model's holdout accuracy and log loss after each boosting round in a single pass."""
    features_df, model = _load_rows_and_model(spark, data_dir, model_name)
    rounds = np.unique(model.tree_round).astype(np.int32)

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        case_counts = np.zeros(len(rounds), np.int64)
        correct_counts = np.zeros(len(rounds), np.int64)
        loss = np.zeros(len(rounds))
        for batch in batches:
            class_codes = batch[0].to_numpy()
            matrix = to_matrix(batch.columns[1:])
            for chunk in model.chunks(len(matrix)):
                margins = _margins_by_round(model, matrix[chunk])
                actual_codes = class_codes[chunk]
                case_counts += len(actual_codes)
                correct_counts += (margins.argmax(axis=2) == actual_codes[:, None]).sum(
                    axis=0
                )
                loss -= log_softmax(margins)[
                    np.arange(len(actual_codes)), :, actual_codes
                ].sum(axis=0)
        yield pa.record_batch(
            {
                "round_no": rounds,
                "cases": case_counts,
                "hits": correct_counts,
                "loss": loss,
            }
        )

    holdout_df = _with_class_code(
        ensure_min_parallelism(
            features_df.filter(F.col(LABEL).isin(*model.labels)), "row_id"
        ),
        model,
    )
    partial_sums_df = holdout_df.select(
        "class_code", *validated_inputs(features_df, model)
    ).mapInArrow(
        aggregate_partition, "round_no int, cases bigint, hits bigint, loss double"
    )
    curve_df = (
        partial_sums_df.union(
            create_local_dataframe(
                spark,
                [(round_no, 0, 0, 0.0) for round_no in rounds],
                partial_sums_df.schema,
            )
        )
        .groupBy("round_no")
        .agg(
            F.expr("sum(cases) AS holdout_rows"),
            F.expr("try_divide(sum(hits), sum(cases)) AS accuracy"),
            F.expr("try_divide(sum(loss), sum(cases)) AS log_loss"),
        )
    )
    # Safe to collect: the curve has one row per boosting round, regardless of the holdout size.
    points = sorted(curve_df.collect())
    best_point = max(points, key=lambda point: point.accuracy or 0.0)
    return create_local_dataframe(spark, points, curve_df.schema).withColumn(
        "is_best", F.col("round_no") == best_point.round_no
    )


def _compute_feature_contributions(
    model: TreeEnsemble, matrix: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's predicted class and a (rows, features) array of contributions to that class's margin."""
    path = model.walk_all(matrix)
    predicted = model.margins_at(path[-1]).argmax(axis=1)
    row_indices, tree_indices = np.nonzero(model.tree_class == predicted[:, None])
    contributions = np.zeros(matrix.shape)
    for parent_level, child_level in zip(path, path[1:], strict=False):
        parent = parent_level[row_indices, tree_indices]
        child = child_level[row_indices, tree_indices]
        np.add.at(
            contributions,
            (row_indices, model.node_feature[parent]),
            model.node_value[child] - model.node_value[parent],
        )
    return predicted, contributions


def prediction_reasons(
    spark: SparkSession,
    data_dir: str,
    model_name: str = MAIN_MODEL,
    places: int = TOP_REASONS,
) -> DataFrame:
    """Return up to ``places`` features per row with the largest positive contribution to the latest model's prediction.

    Along the decision paths of the predicted channel's trees, each change in node value is attributed to the split feature.
    """
    features_df, model = _load_rows_and_model(spark, data_dir, model_name)
    name_order = np.argsort(model.signature)

    def explain_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = to_matrix(batch.columns[1:])
            predicted = np.empty(len(matrix), int)
            contributions = np.empty(matrix.shape)
            for chunk in model.chunks(len(matrix)):
                predicted[chunk], contributions[chunk] = _compute_feature_contributions(
                    model, matrix[chunk]
                )
            top_features = name_order[
                np.argsort(-contributions[:, name_order], axis=1, kind="stable")[
                    :, :places
                ]
            ]
            top_contributions = np.take_along_axis(contributions, top_features, axis=1)
            row_indices, ranks = np.nonzero(top_contributions > 0)
            yield pa.record_batch(
                {
                    "row_id": batch[0].take(row_indices),
                    "place": (ranks + 1).astype(np.int32),
                    "predicted_label": pa.array(model.labels).take(
                        predicted[row_indices]
                    ),
                    "feature": pa.array(model.signature).take(
                        top_features[row_indices, ranks]
                    ),
                    "contribution": top_contributions[row_indices, ranks],
                }
            )

    return (
        ensure_min_parallelism(features_df, "row_id")
        .select("row_id", *validated_inputs(features_df, model))
        .mapInArrow(
            explain_partition,
            "row_id bigint, place int, predicted_label string, feature string, contribution double",
        )
    )


def with_permuted_column(
    df: DataFrame, column: str, key: str, row_count: int, seed: int
) -> DataFrame:
    """Add ``donor``, a random permutation of the column's values across the whole table.

    A seeded hash assigns rows to small buckets, and values are cyclically shifted by one row within each
    bucket. A row is thus equally likely to receive any other row's value, and no global sort is needed.
    """
    row_hash = F.xxhash64(F.lit(seed), key)
    bucket_window = Window.partitionBy(
        F.pmod(
            row_hash, F.lit(max(1, math.ceil(row_count / ROWS_PER_PERMUTATION_GROUP)))
        )
    ).orderBy(row_hash, key)
    return df.withColumn(
        "donor",
        F.coalesce(
            F.lead(column).over(bucket_window), F.first(column).over(bucket_window)
        ),
    )


def _count_correct_after_permutation(
    model: TreeEnsemble,
    matrix: np.ndarray,
    donor_matrix: np.ndarray,
    class_codes: np.ndarray,
) -> np.ndarray:
    """Count correct predictions with each feature in turn replaced by its values from ``donor_matrix``.

    The last element is the unpermuted baseline. Only decision paths that split on the feature are recomputed.
    """
    path = model.walk_all(matrix)
    leaves = path[-1].ravel()
    margins = model.margins_at(path[-1])
    uses_feature = np.zeros((matrix.shape[1], len(leaves)), bool)
    for nodes in path[:-1]:
        uses_feature[model.node_feature.take(nodes).ravel(), np.arange(len(leaves))] = (
            True
        )
    correct_counts = []
    for feature_index, path_indices in enumerate(map(np.flatnonzero, uses_feature)):
        permuted_matrix = matrix.copy()
        permuted_matrix[:, feature_index] = donor_matrix[:, feature_index]
        row_indices, tree_indices = np.divmod(path_indices, len(model.tree_root))
        new_leaves = model.walk(
            permuted_matrix, row_indices, model.tree_root[tree_indices]
        )[-1]
        leaf_deltas = (
            model.node_value[new_leaves] - model.node_value[leaves[path_indices]]
        )
        margin_deltas = np.bincount(
            row_indices * margins.shape[1] + model.tree_class[tree_indices],
            leaf_deltas,
            margins.size,
        )
        correct_counts.append(
            (
                (margins + margin_deltas.reshape(margins.shape)).argmax(axis=1)
                == class_codes
            ).sum()
        )
    return np.array([*correct_counts, (margins.argmax(axis=1) == class_codes).sum()])


def permutation_importance(
    spark: SparkSession,
    data_dir: str,
    model_name: str = MAIN_MODEL,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute the latest model's holdout accuracy before and after permuting each feature."""
    features_df, model = _load_rows_and_model(spark, data_dir, model_name)
    feature_count = len(model.signature)
    holdout_df = _with_class_code(filter_labelled_rows(features_df), model).withColumn(
        "own", F.array(*validated_inputs(features_df, model))
    )
    holdout_count = holdout_df.count()

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        correct_counts = np.zeros(feature_count + 1, np.int64)
        for batch in batches:
            matrix, donor_matrix = (
                to_matrix([batch[name].flatten()]).reshape(-1, feature_count)
                for name in ("own", "donor")
            )
            class_codes = batch["class_code"].to_numpy()
            for chunk in model.chunks(len(class_codes)):
                correct_counts += _count_correct_after_permutation(
                    model, matrix[chunk], donor_matrix[chunk], class_codes[chunk]
                )
        yield pa.record_batch(
            {
                "feature": model.signature,
                "base": np.full(feature_count, correct_counts[-1]),
                "shuffled": correct_counts[:-1],
            }
        )

    correct_counts_df = (
        with_permuted_column(holdout_df, "own", "row_id", holdout_count, seed)
        .select("class_code", "own", "donor")
        .mapInArrow(aggregate_partition, "feature string, base bigint, shuffled bigint")
        .groupBy("feature")
        .agg(F.sum("base").alias("base"), F.sum("shuffled").alias("shuffled"))
    )
    feature_stats_df = create_local_dataframe(
        spark,
        [
            (name, holdout_count, split_count)
            for name, split_count in zip(
                model.signature, model.split_counts(), strict=True
            )
        ],
        "feature string, holdout_rows bigint, split_count bigint",
    )
    return feature_stats_df.join(correct_counts_df, "feature", "left").selectExpr(
        *feature_stats_df.columns,
        "try_divide(base, holdout_rows) AS base_accuracy",
        "try_divide(shuffled, holdout_rows) AS shuffled_accuracy",
    )
