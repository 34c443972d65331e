"""Save and load a model, with its input signature and label names, as a single-row table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import ArrayType, MapType

from channelscope.errors import ModelError
from channelscope.models.ensemble import TreeEnsemble
from channelscope.operators.sizing import create_local_dataframe
from channelscope.sources import filesystem
from channelscope.sources.schemas import TEXT, TREES, record
from channelscope.sources.store import StoredTable

MODEL_SCHEMA = record(
    signature=ArrayType(TEXT),
    labels=ArrayType(TEXT),
    categories=MapType(TEXT, ArrayType(TEXT)),
    trees=TREES,
)


@dataclass(frozen=True)
class FittedModel:
    """A trained model. Trees use the model registry's format, and each label's code is its index in ``labels``."""

    signature: Sequence[str]
    labels: Sequence[str]
    categories: Mapping[str, Sequence[str]]
    trees: Sequence[Mapping]
    training_rows: int

    def ensemble(self) -> TreeEnsemble:
        return TreeEnsemble.from_trees(self.signature, self.trees, self.categories)

    def save(self, spark: SparkSession, path: str) -> None:
        row = (self.signature, self.labels, list(self.categories.items()), self.trees)
        StoredTable(spark, path).replace(
            create_local_dataframe(spark, [row], MODEL_SCHEMA)
        )


def load_signature(spark: SparkSession, path: str) -> list[str] | None:
    """Return the saved model's feature names, or None if there is no model or ``path`` is not addressable."""
    table = StoredTable(spark, path)
    if not filesystem.is_addressable(spark, path) or not table.exists():
        return None
    return table.read().select("signature").first().signature


def load_model(spark: SparkSession, path: str) -> TreeEnsemble:
    table = StoredTable(spark, path)
    if not table.exists():
        raise ModelError(f"no model has been saved at {path}")
    (model_row,) = table.read().toArrow().to_pylist()
    return TreeEnsemble.from_trees(
        model_row["signature"], model_row["trees"], dict(model_row["categories"])
    )
