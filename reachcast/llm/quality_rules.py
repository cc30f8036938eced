"""Score text quality by an ensemble of readable rules.

Shallow trees over text statistics suggest rules ("few distinct words and many symbols"), a
lasso logistic regression keeps and weighs the useful ones, and the result is a plain column
expression that Spark compiles.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachcast.llm.labels import training_texts
from reachcast.session import materialize

# Labelled documents the rules are fitted on, about; chosen evenly by text.
MAX_TRAINING = 30_000
Rule = tuple[tuple[int, str, float], ...]


def text_statistics(text: Column) -> Column:
    """An array of figures of a whole text, none of them null."""
    text = F.coalesce(text, F.lit(""))
    share = lambda pattern: F.regexp_count(text, F.lit(pattern)) / F.greatest(F.length(text),
                                                                             F.lit(1))
    words = F.split(F.trim(text), r"\s+")
    return F.array(
        F.log1p(F.length(text)),
        F.length(text) / F.size(words),
        F.size(F.array_distinct(words)) / F.size(words),
        share(r"\p{Lu}"),
        share(r"[0-9]"),
        share(r"[^\p{L}\p{N}\s.,]"),
        share(r"(?<!\S)(\S+)\s+\1(?!\S)"),
        share(r"\n"),
        share(r"[.,]"))


def _paths(tree: str) -> set[Rule]:
    """The conditions from the root to every node of a tree printed by ``toDebugString``."""
    paths, path = set(), []
    for line in tree.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if found:
            depth, feature, sign, bound = found.groups()
            path = [p for p in path if p[0] < len(depth)]
            path.append((len(depth), (int(feature), sign, float(bound))))
            paths.add(tuple(sorted({p[1] for p in path})))
    return paths


def _holds(rule: Rule, statistics: Column) -> Column:
    return reduce(Column.__and__, [statistics[n] <= bound if sign == "<=" else statistics[n] > bound
                                   for n, sign, bound in rule])


def fit_rules(training: DataFrame) -> tuple[dict[Rule, float], float]:
    """Rules with their weights, and the intercept, from ``text`` and ``label`` (0 or 1).

    Fitted on about ``MAX_TRAINING`` rows, chosen by hash. Without both labels there is no rule.
    """
    share = MAX_TRAINING / max(MAX_TRAINING, training.count())
    rows = materialize(
        training.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))
        .select("label", text_statistics(F.col("text")).alias("statistics"))
        .withColumn("features", array_to_vector("statistics")), "text-statistics")
    if rows.select("label").distinct().count() < 2:
        return {}, 0.0
    forest = RandomForestClassifier(numTrees=20, maxDepth=4, subsamplingRate=0.5, seed=7,
                                    featureSubsetStrategy="0.6", minInstancesPerNode=5).fit(rows)
    rules = sorted(set().union(*[_paths(tree.toDebugString) for tree in forest.trees]))
    if not rules:
        return {}, 0.0
    held = rows.select("label", array_to_vector(F.array(
        *[_holds(rule, F.col("statistics")).cast("double") for rule in rules])).alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=0.001, standardization=False,
                               maxIter=60).fit(held)
    weights = {rule: float(w) for rule, w in zip(rules, lasso.coefficients) if abs(w) > 1e-6}
    return weights, float(lasso.intercept)


def score_quality(docs: DataFrame, labels: DataFrame, score: str = "score") -> DataFrame:
    """``docs`` with a column ``score``: 0 to 1, higher where label 1 is likelier.

    ``labels`` has ``doc_id`` and ``quality`` (1 or 0; rows with anything else are ignored).
    Labels of held-out documents are never read. Scores depend on the whole text alone; a
    null text is scored like an empty one. Without labels of both kinds, every score is 0.5.
    A column of the score's name is replaced; all others stay.
    """
    weights, intercept = fit_rules(training_texts(docs, labels, "quality"))
    kept = [docs[c] for c in docs.columns if c != score]
    found = docs.select(*kept, text_statistics(docs["text"]).alias("_statistics"))
    total = reduce(Column.__add__, [F.when(_holds(rule, F.col("_statistics")), w).otherwise(0.0)
                                    for rule, w in weights.items()], F.lit(intercept))
    return found.withColumn(score, 1 / (1 + F.exp(-total))).drop("_statistics")
