"""Text quality classification with a sparse rule ensemble (RuleFit; Friedman and Popescu, 2008).

Shallow trees are trained on statistics of labelled texts. Each path from a root becomes a rule, a
conjunction of threshold conditions. Lasso logistic regression weights the rules and drops most of
them. The rest are compiled into one column expression, so no model is needed at scoring time.
"""

from __future__ import annotations

import math
import operator
import re
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    count_if,
    exp,
    expr,
    lit,
    struct,
)

from veilmart.llm.corpus import bounded_sample
from veilmart.llm.text_statistics import STATISTICS, text_statistics
from veilmart.llm.workers import prepare_workers
from veilmart.storage import materialize, scratch_scope

# Maximum number of labelled documents used to fit the rules.
MAX_TRAINING_ROWS = 50_000
NUM_TREES = 32
TREE_DEPTH = 4
LASSO_PENALTY = 0.002

_BRANCH_PATTERN = re.compile(
    r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)


@dataclass(frozen=True, order=True)
class Condition:
    """A threshold predicate on one statistic: ``>`` if ``above`` is set, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold!r}D"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A classifier whose log odds are the ``intercept`` plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    @classmethod
    def fit(
        cls,
        statistics: DataFrame,
        labels: DataFrame,
        training_rows: int = MAX_TRAINING_ROWS,
        penalty: float = LASSO_PENALTY,
    ) -> RuleEnsemble:
        """Fit ``labels.quality`` on the output of ``compute_text_features``, joined on ``doc_id``.

        Labels other than 0 and 1, and labels without a matching document, are ignored. Duplicate
        rows count once per occurrence. Unless both classes are present, every text scores the
        smoothed positive rate, which is 0.5 if there are no labels.
        """
        prepare_workers(statistics.sparkSession)
        labels = labels.select("doc_id", col("quality").cast("double").alias("label"))
        with scratch_scope():
            labelled = statistics.join(labels.filter(col("label").isin(0, 1)), "doc_id")
            labelled = materialize(labelled, "labelled")
            sample = bounded_sample(labelled, "doc_id", training_rows, labelled.count())
            sample = materialize(sample, "sample")
            num_rows, num_positive = sample.agg(
                count("*"), count_if(col("label") == 1)
            ).first()
            rules = _extract_tree_rules(sample) if 0 < num_positive < num_rows else []
            if not rules:
                return cls(
                    math.log((num_positive + 1) / (num_rows - num_positive + 1)), {}
                )

            indicators = _build_rule_indicators(rules)
            lasso = LogisticRegression(
                elasticNetParam=1.0, regParam=penalty, maxIter=60, tol=1e-5
            )
            model = lasso.fit(
                sample.select("label", array_to_vector(indicators).alias("features"))
            )
        weights = zip(rules, model.coefficients.toArray().tolist())
        return cls(
            model.intercept, {rule: weight for rule, weight in weights if weight}
        )

    def score(self) -> Column:
        """Return the probability of high quality, using the ``compute_text_features`` columns."""
        terms = [
            _rule_to_column(rule).cast("double") * weight
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + exp(-_balanced_sum([lit(self.intercept), *terms])))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = [f"{weight:+.3f} if {_rule_to_sql(rule)}" for rule, weight in ranked]
        return "\n".join([f"{self.intercept:+.3f} always", *lines])


def compute_text_features(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and text statistics, materialized for fitting and scoring."""
    features = docs.select("doc_id", text_statistics().alias("statistics"))
    return materialize(features.select("doc_id", "statistics.*"), "statistics")


def score_quality(
    docs: DataFrame, labels: DataFrame, training_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Fit rules on the labelled documents and return each row's ``doc_id`` and ``score`` in [0, 1].

    Scores depend only on the text, and a null text scores the same as an empty one. Ids may be
    null or duplicated.
    """
    statistics = compute_text_features(docs)
    ensemble = RuleEnsemble.fit(statistics, labels, training_rows)
    return statistics.select("doc_id", ensemble.score().alias("score"))


def _extract_tree_rules(sample: DataFrame) -> list[Rule]:
    """Train a small random forest and return the distinct rules from its root-to-node paths."""
    features = array_to_vector(array(*STATISTICS)).alias("features")
    forest = RandomForestClassifier(
        numTrees=NUM_TREES,
        maxDepth=TREE_DEPTH,
        maxBins=64,
        minInstancesPerNode=2,
        seed=0,
    ).fit(sample.select("label", features))

    rules, path = set(), []
    # Spark exposes tree nodes to Python only through the debug string.
    for indent, feature, sign, threshold in _BRANCH_PATTERN.findall(
        forest.toDebugString
    ):
        condition = Condition(STATISTICS[int(feature)], sign == ">", float(threshold))
        path = [
            *(step for step in path if step[0] < len(indent)),
            (len(indent), condition),
        ]
        rules.add(_simplify_path([condition for _, condition in path]))
    return sorted(rules)


def _build_rule_indicators(rules: list[Rule]) -> Column:
    """Compute 0/1 rule indicators in a UDF, as there are too many rules to compile for one use."""

    def evaluate_rules(statistics: pa.Array) -> pa.Array:
        values = {name: statistics.field(name).to_numpy() for name in STATISTICS}
        indicators = np.ones((len(statistics), len(rules)), np.float32)
        for index, rule in enumerate(rules):
            for condition in rule:
                indicators[:, index] *= (
                    values[condition.statistic] > condition.threshold
                ) == condition.above
        return pa.ListArray.from_arrays(
            np.arange(len(indicators) + 1) * len(rules), indicators.ravel()
        )

    return arrow_udf(evaluate_rules, "array<float>")(struct(*STATISTICS))


def _simplify_path(path: list[Condition]) -> Rule:
    """Keep only the deepest bound per statistic and direction, which is always the tightest."""
    return tuple(sorted({(step.statistic, step.above): step for step in path}.values()))


def _rule_to_sql(rule: Rule) -> str:
    return " AND ".join(map(str, rule))


def _rule_to_column(rule: Rule) -> Column:
    return expr(_rule_to_sql(rule))


def _balanced_sum(terms: list[Column]) -> Column:
    """Sum as a balanced tree, since hundreds of chained additions nest too deeply for the planner."""
    if len(terms) <= 8:
        return reduce(operator.add, terms)
    return _balanced_sum(terms[: len(terms) // 2]) + _balanced_sum(
        terms[len(terms) // 2 :]
    )
