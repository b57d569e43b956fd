"""Quality classifier made of weighted rules over text statistics.

A random forest is fitted to the labelled documents; every path from a root to
a node becomes a conjunctive rule such as ``symbol_share > 0.3 AND
word_length <= 5.1``. A logistic regression with a lasso penalty picks and
weighs the rules. The few that stay are compiled into one column expression, so
scoring runs inside Spark's generated code.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stemtally.llm.text import let, words
from stemtally.operators.materialize import materialized

TREES = 16
DEPTH = 3
LASSO = 0.0005
THRESHOLD = 0.3

FEATURES = ("n_words", "word_length", "symbol_share", "shouted_share", "same_word_share", "dup_line_share", "line_words")
SPLIT = re.compile(r"^( *)(If|Else) \(feature (\d+) (<=|>) ([-\d.E]+)\)$")
Rule = tuple[tuple[str, str, float], ...]


def statistics(text: Column) -> Column:
    """Struct of the features of a text, all doubles."""

    def share(part: Column, whole: Column) -> Column:
        return part.cast("double") / F.greatest(whole, F.lit(1))

    def of(w: Column, lines: Column) -> Column:
        n = F.size(w)
        same = F.size(F.filter(w, lambda x, i: (i > 0) & (x == F.get(w, i - 1))))
        return F.struct(
            n.cast("double").alias("n_words"),
            share(F.length(F.array_join(w, "")), n).alias("word_length"),
            share(F.regexp_count(text, F.lit(r"[#*$%&|<>]")), n).alias("symbol_share"),
            share(F.regexp_count(text, F.lit("[A-Z]{2,}")), n).alias("shouted_share"),
            share(same, n).alias("same_word_share"),
            share(F.size(lines) - F.size(F.array_distinct(lines)), F.size(lines)).alias("dup_line_share"),
            share(n, F.size(lines)).alias("line_words"),
        )

    return let(words(text), lambda w: let(F.split(text, "\n"), lambda lines: of(w, lines)))


def tree_rules(description: str) -> list[Rule]:
    """The distinct paths of the trees in a Spark forest's description."""
    path: list[tuple[int, tuple[str, str, float]]] = []
    found: dict[Rule, None] = {}
    for line in description.splitlines():
        if m := SPLIT.match(line):
            indent = len(m[1])
            path = [step for step in path if step[0] < indent]
            path.append((indent, (FEATURES[int(m[3])], m[4], float(m[5]))))
            found[tuple(condition for _, condition in path)] = None
        elif line.lstrip().startswith("Tree"):
            path = []
    return list(found)


def holds(rule: Rule) -> Column:
    """1.0 where all conditions of a rule are met, else 0.0."""
    met = F.lit(True)
    for feature, sign, cut in rule:
        met &= F.col(feature) <= cut if sign == "<=" else F.col(feature) > cut
    return met.cast("double")


def fit_rules(labelled: DataFrame, label: str, seed: int = 7) -> tuple[float, list[tuple[float, Rule]]]:
    """Intercept and weighted rules fitted to a table with the features and a
    0/1 ``label``. Without both labels there is nothing to tell apart: no
    rules, and the intercept of a score near the only label, or 0.5."""
    labelled = materialized(labelled.select(F.col(label).cast("double").alias("label"), *FEATURES))
    share = labelled.agg(F.avg("label")).first()[0]
    if share is None or share in (0.0, 1.0):
        return (0.0 if share is None else 8.0 * share - 4.0), []
    forest = RandomForestClassifier(
        numTrees=TREES, maxDepth=DEPTH, seed=seed, featureSubsetStrategy="0.6", featuresCol="features"
    )
    table = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(labelled)
    rules = tree_rules(forest.fit(table).toDebugString)
    names = [f"rule_{i}" for i in range(len(rules))]
    met = labelled.select("label", *[holds(rule).alias(name) for name, rule in zip(names, rules)])
    met = materialized(VectorAssembler(inputCols=names, outputCol="features").transform(met).select("label", "features"))
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=LASSO, standardization=False, maxIter=60).fit(met)
    return fitted.intercept, [(w, rule) for w, rule in zip(fitted.coefficients.toArray().tolist(), rules) if w]


def rule_score(intercept: float, weighted: list[tuple[float, Rule]]) -> Column:
    """Probability of label 1, as an expression over the features."""
    total = F.lit(float(intercept))
    for weight, rule in weighted:
        total += F.lit(float(weight)) * holds(rule)
    return 1 / (1 + F.exp(-total))


def score_quality(docs: DataFrame, labels: DataFrame, held_out: Column, label: str = "quality") -> DataFrame:
    """(doc_id, held_out, score, predicted) of every row of ``docs``.

    ``held_out`` says, of a row of ``docs``, whether its label must not be
    learned from. A null text has the statistics of an empty one. Documents
    with several or null labels count once per label, or not at all.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = materialized(
        docs.select("doc_id", held_out.alias("held_out"), statistics(text).alias("found")).select(
            "doc_id", "held_out", "found.*"
        )
    )
    known = labels.select("doc_id", F.col(label).alias("label")).where("label is not null")
    model = fit_rules(found.where("not held_out").join(known, "doc_id"), "label")
    scored = found.select("doc_id", "held_out", rule_score(*model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
