from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from channelscope.errors import ModelError
from channelscope.models.ensemble import TreeEnsemble
from channelscope.models.inference import with_prediction
from channelscope.operators.sizing import create_local_dataframe

FEATURES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def sample():
    """Return a noisy three-class dataset with low-cardinality features and informative missing values."""
    rng = np.random.default_rng(7)
    features = rng.integers(-6, 6, (600, 3)).astype(float)
    class_ids = (features + rng.normal(0, 3, features.shape)).argmax(axis=1)
    features[(rng.random(len(class_ids)) < 0.3) & (class_ids > 0), 0] = np.nan
    return features, class_ids


@pytest.fixture(scope="module")
def rows(spark, sample):
    records = [
        (*values, "xyz"[class_id]) for values, class_id in zip(*sample, strict=True)
    ]
    return create_local_dataframe(
        spark, records, "a double, b double, c double, label string"
    )


def compute_gradients_and_hessians(margins, class_ids):
    probabilities = np.exp(margins) / np.exp(margins).sum(axis=1, keepdims=True)
    return probabilities - np.eye(3)[class_ids], 2 * probabilities * (1 - probabilities)


def test_prediction_raises_on_model_signature_mismatch(rows):
    single_leaf_tree = {
        "round_no": 1,
        "class_label": "x",
        "nodes": [{"feature": None, "node_value": 0.0}],
    }
    model = TreeEnsemble.from_trees(FEATURES, [single_leaf_tree])
    with pytest.raises(ModelError, match="signature in a, b"):
        with_prediction(rows.drop("a").withColumn("b", F.lit("text")), model)
