"""An interpretable quality classifier based on a sparse rule ensemble (RuleFit; Friedman and Popescu, 2008).

Shallow trees are trained on text statistics, and the path to each node becomes a rule. An L1-regularized logistic
regression weights the rules and discards most of them. The remaining rules compile to a single column expression.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelscope.functions.quoting import identifier, literal
from channelscope.llm.columns import quoted_col, unused_column_names
from channelscope.llm.sampling import balanced_sample
from channelscope.llm.text_statistics import TextStatistics, text_statistics
from channelscope.sources.workspace import stage, staging_scope

# Matches a branch in a Spark tree's debug string; the indentation gives its depth.
_BRANCH_PATTERN = re.compile(
    r"^  ( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)


class Condition(NamedTuple):
    statistic: str
    comparison: str
    value: float


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleFitSettings:
    """RuleFit hyperparameters. Training uses at most ``max_training_rows`` labelled documents, sampled by id hash."""

    max_training_rows: int = 20_000
    trees: int = 32
    depth: int = 3
    bins: int = 128
    penalty: float = 0.0005
    iterations: int = 60
    seed: int = 0


def _rule_to_sql(rule: Rule, stats_col: str) -> str:
    return " AND ".join(
        f"{identifier(stats_col)}.{name} {op} {literal(value)}"
        for name, op, value in rule
    )


@dataclass(frozen=True)
class RuleEnsemble:
    """A fitted model whose log-odds of good quality are the intercept plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def score(self, stats_col: str) -> Column:
        """Return the probability of good quality, given the name of a ``text_statistics`` column."""
        terms = [
            f"if({_rule_to_sql(rule, stats_col)}, {literal(weight)}, 0D)"
            for rule, weight in self.weights.items()
        ]
        log_odds = f"aggregate(array({', '.join([literal(self.intercept), *terms])}), 0D, (sum, term) -> sum + term)"
        return F.expr(f"1 / (1 + exp(-{log_odds}))")

    def to_json(self) -> str:
        rules = [
            {"weight": weight, "if": rule} for rule, weight in self.weights.items()
        ]
        return json.dumps({"intercept": self.intercept, "rules": rules})

    @classmethod
    def from_json(cls, text: str) -> RuleEnsemble:
        payload = json.loads(text)
        weights = {
            tuple(Condition(*fields) for fields in rule["if"]): rule["weight"]
            for rule in payload["rules"]
        }
        return cls(payload["intercept"], weights)


def extract_tree_rules(debug_string: str) -> Iterator[Rule]:
    """Yield the path to each tree node as a rule. A deeper bound on a statistic replaces the looser one above it."""
    path: list[Condition] = []
    for indent, feature, comparison, value in _BRANCH_PATTERN.findall(debug_string):
        path[len(indent) :] = [
            Condition(TextStatistics._fields[int(feature)], comparison, float(value))
        ]
        yield tuple(sorted({condition[:2]: condition for condition in path}.values()))


def _sample_training_rows(
    docs: DataFrame, labels: DataFrame, settings: RuleFitSettings
) -> DataFrame:
    """Return the sample's labels and statistics. Ids are sampled first to avoid computing other texts' statistics."""
    labelled = (
        labels.filter("label IN (0, 1)")
        .distinct()
        .join(docs, "id", "semi")
        .withColumn("stratum", F.lit(0))
    )
    sampled_ids = balanced_sample(
        labelled,
        F.struct("id", "label"),
        "stratum",
        settings.max_training_rows,
        settings.seed,
    )
    sample = docs.join(F.broadcast(stage(sampled_ids)), "id")
    with_stats = sample.select(
        "draw", "label", text_statistics("text").alias("statistics")
    ).distinct()
    return stage(
        with_stats.orderBy("draw", "statistics").limit(settings.max_training_rows)
    )


def _build_weighted_examples(sample: DataFrame, feature_exprs: list[str]) -> DataFrame:
    """Count distinct label and feature vector pairs, sorted deterministically and staged for repeated passes."""
    counts = sample.groupBy(
        "label", F.expr(f"array({', '.join(feature_exprs)}) AS features")
    ).count()
    staged = stage(
        counts.coalesce(1).sortWithinPartitions("features", "label")
    ).coalesce(1)
    return staged.withColumn("features", array_to_vector("features"))


def _generate_candidate_rules(
    sample: DataFrame, settings: RuleFitSettings
) -> list[Rule]:
    forest = RandomForestClassifier(
        weightCol="count",
        numTrees=settings.trees,
        maxDepth=settings.depth,
        maxBins=settings.bins,
        seed=settings.seed,
    ).fit(
        _build_weighted_examples(
            sample, [f"statistics.{name}" for name in TextStatistics._fields]
        )
    )
    return sorted(
        {
            rule
            for tree in forest.trees
            for rule in extract_tree_rules(tree.toDebugString)
        }
    )


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    settings: RuleFitSettings = RuleFitSettings(),
) -> RuleEnsemble:
    """Fit an ensemble on documents labelled 0 (poor) or 1 (good), with rules sorted by descending absolute weight.

    Null ids, other labels and labels without a document are ignored, and duplicate rows count once. If the sample
    has only one class or no useful split, the ensemble has no rules and scores every text with the smoothed
    fraction of good labels, which is 0.5 if there are no labels.
    """
    docs = docs.select(
        quoted_col(id_col).alias("id"), quoted_col(text_col).alias("text")
    )
    labels = labels.select(
        quoted_col(id_col).alias("id"),
        quoted_col(label_col).cast("double").alias("label"),
    )
    with staging_scope(docs.sparkSession):
        sample = _sample_training_rows(docs, labels, settings)
        n_negative, n_positive = sample.selectExpr(
            "count_if(label = 0)", "count_if(label = 1)"
        ).first()
        rules = (
            _generate_candidate_rules(sample, settings)
            if n_negative and n_positive
            else []
        )
        if not rules:
            return RuleEnsemble(math.log((n_positive + 1) / (n_negative + 1)), {})
        lasso = LogisticRegression(
            weightCol="count",
            elasticNetParam=1.0,
            regParam=settings.penalty,
            maxIter=settings.iterations,
            standardization=False,
        ).fit(
            _build_weighted_examples(
                sample,
                [f"double({_rule_to_sql(rule, 'statistics')})" for rule in rules],
            )
        )
    rule_weights = sorted(
        zip(rules, lasso.coefficients.toArray().tolist(), strict=True),
        key=lambda pair: -abs(pair[1]),
    )
    return RuleEnsemble(
        lasso.intercept, {rule: weight for rule, weight in rule_weights if weight}
    )


def with_quality_score(
    docs: DataFrame,
    ensemble: RuleEnsemble,
    text_col: str = "text",
    score_col: str = "score",
) -> DataFrame:
    """Add the probability of good quality, computed from the full text alone and without a shuffle.

    Null text is scored as empty text, duplicate rows get the same score, and empty input returns no rows.
    An existing ``score_col`` column is replaced, and all other columns are preserved.
    """
    (stats_col,) = unused_column_names(docs, "statistics")
    with_stats = docs.withColumn(stats_col, text_statistics(text_col))
    return with_stats.withColumn(score_col, ensemble.score(stats_col)).drop(stats_col)


def drop_poor_quality(
    docs: DataFrame, ensemble: RuleEnsemble, min_score: float, text_col: str = "text"
) -> DataFrame:
    """Keep documents that score at least ``min_score``, preserving all input columns regardless of name."""
    (score_col,) = unused_column_names(docs, "score")
    return (
        with_quality_score(docs, ensemble, text_col, score_col)
        .filter(F.col(score_col) >= min_score)
        .drop(score_col)
    )
