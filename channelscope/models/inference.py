"""Batch inference for tree models using Arrow UDFs, with no shuffle.

As SQL expressions, hundreds of trees would exceed Spark's method size limit for generated code.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType

from channelscope.errors import ModelError
from channelscope.functions.quoting import identifier
from channelscope.functions.rowwise import category_index
from channelscope.models.ensemble import TreeEnsemble

_RANKED_PREDICTION_SCHEMA = (
    "predicted_label string, predicted_code int, probability double,"
    " runner_up_label string, runner_up_probability double"
)


def numeric_inputs(
    signature: Sequence[str], categories: Mapping[str, Sequence[str]]
) -> list[Column]:
    """Cast features to double. Categorical features are ordinal-encoded, with unseen categories treated as missing."""
    return [
        (
            category_index(name, categories[name]).cast("double").alias(name)
            if name in categories
            else F.expr(f"double({identifier(name)}) AS {identifier(name)}")
        )
        for name in signature
    ]


def validated_inputs(df: DataFrame, model: TreeEnsemble) -> list[Column]:
    """Return the model's ``numeric_inputs``; raise ``ModelError`` if a feature is missing or has the wrong type."""
    column_types = {field.name: field.dataType for field in df.schema}
    invalid_features = [
        name
        for name in model.signature
        if not isinstance(
            column_types.get(name),
            StringType if name in model.categories else (NumericType, BooleanType),
        )
    ]
    if invalid_features:
        raise ModelError(
            f"the table does not match the model's signature in {', '.join(invalid_features)}"
        )
    return numeric_inputs(model.signature, model.categories)


def to_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    """Convert Arrow double columns to a matrix of shape (rows, features), with nulls as NaN."""
    return np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in columns]
    )


def log_softmax(margins: np.ndarray, axis: int = -1) -> np.ndarray:
    shifted = margins - margins.max(axis=axis, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=axis, keepdims=True))


def predicted_label(df: DataFrame, model: TreeEnsemble) -> Column:
    """Return the label of the class with the highest margin. Models in the same projection share their inputs."""

    def predict(*columns: pa.Array) -> pa.Array:
        return pa.array(model.labels).take(
            model.margins(to_matrix(columns)).argmax(axis=1)
        )

    return F.arrow_udf(predict, StringType())(*validated_inputs(df, model))


def with_prediction(df: DataFrame, model: TreeEnsemble) -> DataFrame:
    return df.withColumn("predicted_label", predicted_label(df, model))


def with_probabilities(df: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Add a ``prediction`` struct with the top two labels, their probabilities, and the top label's code."""

    def predict_top_two(*columns: pa.Array) -> pa.Array:
        margins = model.margins(to_matrix(columns))
        order = np.argsort(-margins, axis=1, kind="stable")
        probs = np.exp(np.take_along_axis(log_softmax(margins), order, axis=1))
        labels = pa.array(model.labels)
        has_runner_up = len(model.labels) > 1
        fields = {
            "predicted_label": labels.take(order[:, 0]),
            "predicted_code": pa.array(order[:, 0], pa.int32()),
            "probability": pa.array(probs[:, 0]),
            "runner_up_label": (
                labels.take(order[:, 1])
                if has_runner_up
                else pa.nulls(len(order), pa.string())
            ),
            "runner_up_probability": (
                pa.array(probs[:, 1])
                if has_runner_up
                else pa.nulls(len(order), pa.float64())
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return df.withColumn(
        "prediction",
        F.arrow_udf(predict_top_two, _RANKED_PREDICTION_SCHEMA)(
            *validated_inputs(df, model)
        ),
    )
