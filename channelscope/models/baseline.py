"""A linear baseline model for benchmarking the boosted trees."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelscope.config import DEFAULT_RULES, LABEL
from channelscope.errors import NoTrainingRows
from channelscope.functions.quoting import literal
from channelscope.functions.rowwise import category_index
from channelscope.models.binning import level_counts
from channelscope.models.features import read_labelled_feature_rows
from channelscope.operators.sizing import create_local_dataframe
from channelscope.sources.store import publish
from channelscope.sources.workspace import resolve_output_folder

INPUT_COLUMNS = (*DEFAULT_RULES.columns("sales"), *DEFAULT_RULES.columns("frequency"))
# L2 penalty: scales the sum of squared weights added to the mean log loss. Intercepts are not regularized.
WEIGHT_PENALTY = 0.0005


def _fit_softmax(df: DataFrame, labels: list[str]) -> list[tuple[float, list[float]]]:
    """Fit multinomial logistic regression and return the intercept and weights for each class."""
    if len(labels) == 1:
        return [(0.0, [0.0] * len(INPUT_COLUMNS))]
    train_df = df.select(
        array_to_vector(F.array(*INPUT_COLUMNS)).alias("features"),
        category_index(LABEL, labels).cast("double").alias("label"),
    )
    model = LogisticRegression(
        family="multinomial",
        regParam=2 * WEIGHT_PENALTY,
        standardization=False,
        maxIter=1000,
        tol=1e-9,
    ).fit(train_df)
    return list(
        zip(
            model.interceptVector.toArray().tolist(),
            model.coefficientMatrix.toArray().tolist(),
            strict=True,
        )
    )


def softmax_baseline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit softmax regression on sales and purchase frequencies to convergence, and score the training rows.

    Missing inputs are filled with 0. The weights and intercepts are stored as ``softmax_weights``.
    """
    labelled_df = (
        read_labelled_feature_rows(spark, data_dir)
        .select("row_id", LABEL, *INPUT_COLUMNS)
        .fillna(0.0, list(INPUT_COLUMNS))
    )
    labels = sorted(level_counts(labelled_df, LABEL))
    if not labels:
        raise NoTrainingRows(f"no row has a value in {LABEL}")
    params_by_label = dict(zip(labels, _fit_softmax(labelled_df, labels), strict=True))
    weights_df = create_local_dataframe(
        spark,
        [
            (label, intercept, *weights)
            for label, (intercept, weights) in params_by_label.items()
        ],
        ", ".join(
            [
                "class_label string",
                *(f"{name} double" for name in ("intercept", *INPUT_COLUMNS)),
            ]
        ),
    )
    publish(weights_df, f"{resolve_output_folder(spark, output_dir)}/softmax_weights")

    coefficients = literal(
        [[intercept, *weights] for intercept, weights in params_by_label.values()]
    )
    margin_expr = " + ".join(
        f"class[{index}] * {name}" for index, name in enumerate(["1", *INPUT_COLUMNS])
    )
    return (
        labelled_df.withColumn(
            "margins", F.expr(f"transform({coefficients}, class -> {margin_expr})")
        )
        .withColumn(
            "own_margin", F.get("margins", category_index(LABEL, labels).cast("int"))
        )
        .selectExpr(
            "row_id",
            f"{LABEL} AS actual_label",
            "1 / aggregate(margins, 0D, (odds, margin) -> odds + exp(margin - own_margin)) AS actual_probability",
            f"element_at({literal(labels)}, int(array_position(margins, array_max(margins)))) AS predicted_label",
        )
    )
