"""Prepare training data: label encoding, the holdout split and imputed numeric feature vectors."""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelscope.config import LABEL
from channelscope.functions.parsing import nan_to_null
from channelscope.operators.joins import left_join
from channelscope.operators.ranking import build_ordinal_codes
from channelscope.operators.splitting import DEFAULT_SEED, with_split
from channelscope.plans.scores import filter_labelled_rows
from channelscope.session import run_concurrently
from channelscope.sources.schemas import FEATURES
from channelscope.sources.store import publish
from channelscope.sources.tables import read_table
from channelscope.sources.workspace import resolve_output_folder, stage

# Input columns for the classifier. Identifiers and dates are not features.
MODEL_INPUTS = ("city_tier", *FEATURES)
# Weeks on or after this date are excluded from fitting and held out for out-of-time validation.
VALIDATION_START = dt.date(2022, 7, 1)


def read_labelled_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_labelled_rows(read_table(spark, data_dir, "feature_rows"))


def label_codes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode labels from 0 in code point order, add class sizes, and store the mapping as ``label_codes``."""
    class_counts_df = stage(
        read_labelled_feature_rows(spark, data_dir)
        .groupBy(F.col(LABEL).alias("class_label"))
        .count()
    )
    (codes_df, class_count), (labelled_count,) = run_concurrently(
        spark,
        lambda: build_ordinal_codes(class_counts_df, "class_label", "label_code"),
        class_counts_df.agg(F.sum("count")).first,
    )
    mapping_df = class_counts_df.join(codes_df, "class_label").select(
        "class_label",
        "label_code",
        F.col("count").alias("row_count"),
        (F.col("count") / F.lit(labelled_count)).alias("class_share"),
        F.lit(class_count).cast("bigint").alias("class_count"),
    )
    return publish(
        mapping_df, f"{resolve_output_folder(spark, output_dir)}/label_codes"
    )


def holdout_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Create a reproducible random 80/20 split of the labelled rows, stored as ``train_rows`` and ``test_rows``."""
    output_folder = resolve_output_folder(spark, output_dir)
    split_df = with_split(
        read_labelled_feature_rows(spark, data_dir), ["row_id"], seed=seed
    )
    writes = (
        functools.partial(
            publish,
            split_df.filter(F.col("split") == split_name),
            f"{output_folder}/{split_name}_rows",
        )
        for split_name in ("train", "test")
    )
    train_df, test_df = run_concurrently(spark, *writes)
    return train_df.union(test_df).select("row_id", LABEL, "split")


def feature_matrix(
    spark: SparkSession, data_dir: str, fit_before: dt.date = VALIDATION_START
) -> DataFrame:
    """Build a mean-imputed feature vector for every row, for estimators that cannot handle missing values.

    Means, tier codes and label codes are fitted only on the labelled rows before ``fit_before``. The
    tier code is the last element of the vector; a tier unseen during fitting gets the first unused code.
    """
    features_df = (
        read_table(spark, data_dir, "feature_rows")
        .withColumns({name: nan_to_null(name) for name in FEATURES})
        .withColumn(
            "is_fit_row", F.col(LABEL).isNotNull() & (F.col("week_start") < fit_before)
        )
    )
    train_df = features_df.filter("is_fit_row")
    means, (tier_codes_df, tier_count), (label_codes_df, _) = run_concurrently(
        spark,
        train_df.selectExpr(
            *(f"coalesce(avg({name}), 0D) AS {name}" for name in FEATURES)
        ).first,
        lambda: build_ordinal_codes(train_df, "city_tier", "tier_code"),
        lambda: build_ordinal_codes(train_df, LABEL, "label_code"),
    )
    encoded_df = left_join(
        left_join(features_df, tier_codes_df, ["city_tier"]), label_codes_df, [LABEL]
    )
    return encoded_df.fillna({**means.asDict(), "tier_code": tier_count}).select(
        "row_id",
        "is_fit_row",
        F.array(*FEATURES, "tier_code").alias("features"),
        "label_code",
    )
