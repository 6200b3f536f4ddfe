"""Decision trees trained by Spark, as SQL expressions or nested Python tuples.

A trained tree is a few nested comparisons. Written out as an expression it
runs inside any other expression, so scoring needs no extra pass and no join.
"""

from __future__ import annotations

import re

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A leaf is its prediction; a split is (feature number, threshold, left, right).
Tree = float | tuple


def fit(learner, labelled: DataFrame, features: list[str], label: str) -> list[Tree]:
    """Train ``learner`` (a tree or forest classifier) and return its trees."""
    rows = VectorAssembler(inputCols=features, outputCol="features").transform(
        labelled.select(*features, F.col(label).cast("double").alias("label")))
    return parse(learner.fit(rows.repartition(1)).toDebugString)


def parse(description: str) -> list[Tree]:
    """The trees in Spark's printed description of a model."""
    lines = iter(re.findall(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)", description))

    def node() -> Tree:
        feature, threshold, prediction = next(lines)
        return float(prediction) if prediction else (int(feature), float(threshold), node(), node())

    trees = []
    while True:
        try:
            trees.append(node())
        except StopIteration:
            return trees


def to_sql(tree: Tree, features: list[str]) -> str:
    """The tree as SQL over expressions for its features."""
    if isinstance(tree, float):
        return f"{tree}D"
    feature, threshold, left, right = tree
    return f"if({features[feature]} <= {threshold}D, {to_sql(left, features)}, {to_sql(right, features)})"


def predict(tree: Tree, row) -> float:
    """The tree's prediction for one row of feature values."""
    while isinstance(tree, tuple):
        feature, threshold, left, right = tree
        tree = left if row[feature] <= threshold else right
    return tree
