"""A quality classifier of short rules.

Paths of small decision trees over text statistics become conjunctive rules. A logistic
regression with an absolute penalty weighs them and drops most. What remains is a sum of
conditions that people can read and that Spark evaluates as a column expression.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice
from operator import and_, eq

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import read_table, text_of, written
from tidemark.llm.texts import slices

TRAINING_ROWS = 20_000  # labelled documents that are fitted at most, chosen by a hash of their id
TREES, DEPTH, PENALTY = 20, 3, 0.001
THRESHOLD = 0.3
HELD_OUT = 5  # one document in so many is kept from training

#: Statistics of a text and the bytes that they count, as a share of all its bytes.
BYTES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "exclamations": b"!?",
    "stops": b".,;:",
    "breaks": b"\n",
}
STATISTICS = ["n_words", "word_bytes", "distinct_words", "doubled_words", *BYTES]
_COUNTED = np.array([np.isin(np.arange(256), list(b)) for b in BYTES.values()], np.int64).T


def _describe(text: str) -> list[float]:
    """The statistics of one text, 0 where there is nothing to divide by. Words lie between
    white space; ``doubled_words`` equal the word before them."""
    words, body = text.split(), text.encode()
    n, size = max(len(words), 1), max(len(body), 1)
    shares = np.bincount(np.frombuffer(body, np.uint8), minlength=256) @ _COUNTED / size
    return [len(words), len(body) / n, len(set(words)) / n, sum(map(eq, words, islice(words, 1, None))) / n, *shares.tolist()]


def with_statistics(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's id, as ``doc_id``, and the statistics of its whole text; null is empty."""
    body = docs.select(F.col(f"`{id_col}`").alias("doc_id"), text_of(f"`{text}`").alias("body"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(batch.column("body")):
                values = np.array([_describe(t) for t in texts], float).T
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(start, len(texts)), *map(pa.array, values)], ["doc_id", *STATISTICS])

    kind = body.schema["doc_id"].dataType.simpleString()
    return body.mapInArrow(describe, f"doc_id {kind}, " + ", ".join(f"{s} double" for s in STATISTICS))


@dataclass(frozen=True)
class Rule:
    """Holds where every condition does: a statistic, ``<=`` or ``>``, and a value."""

    conditions: tuple[tuple[str, str, float], ...]

    def column(self) -> Column:
        return reduce(and_, [F.col(s) <= v if sign == "<=" else F.col(s) > v for s, sign, v in self.conditions])

    def __str__(self) -> str:
        return " and ".join(f"{s} {sign} {v:g}" for s, sign, v in self.conditions)


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; the score is the probability of label 1."""

    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        total = sum((F.when(rule.column(), w).otherwise(0.0) for rule, w in self.weights.items()), F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def tree_rules(tree: str) -> list[Rule]:
    """The path to every node of a decision tree but the root, from its printed form."""
    path: dict[int, tuple[str, str, float]] = {}
    rules = []
    for indent, feature, sign, value in re.findall(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", tree, re.M):
        path = {depth: c for depth, c in path.items() if depth < len(indent)}
        path[len(indent)] = (STATISTICS[int(feature)], sign, float(value))
        rules.append(Rule(tuple(sorted(path.values()))))
    return rules


def fit(training: DataFrame, trees: int = TREES, depth: int = DEPTH, penalty: float = PENALTY) -> RuleEnsemble:
    """An ensemble from written rows with the statistics and a ``label`` of 0 or 1. Without rows
    of both labels it gives everyone the share of label 1, or a half without any rows."""
    counts = {r["label"]: r["count"] for r in training.groupBy("label").count().collect()}
    if len(counts) < 2:
        share = min(max(next(iter(counts), 0.5), 1e-3), 1 - 1e-3)
        return RuleEnsemble(float(np.log(share / (1 - share))), {})
    vectors = VectorAssembler(inputCols=STATISTICS, outputCol="statistics").transform(training)
    forest = RandomForestClassifier(featuresCol="statistics", numTrees=trees, maxDepth=depth, subsamplingRate=0.5, seed=7).fit(vectors)
    rules = list(dict.fromkeys(rule for tree in forest.trees for rule in tree_rules(tree.toDebugString)))
    fired = training.select("label", *[r.column().cast("double").alias(f"r{k}") for k, r in enumerate(rules)])
    marked = VectorAssembler(inputCols=fired.columns[1:], outputCol="rules").transform(fired)
    lasso = LogisticRegression(featuresCol="rules", elasticNetParam=1.0, regParam=penalty, maxIter=50).fit(marked)
    return RuleEnsemble(lasso.intercept, {r: float(w) for r, w in zip(rules, lasso.coefficients) if w})


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text", label: str = "quality", rows: int = TRAINING_ROWS) -> RuleEnsemble:
    """An ensemble from at most ``rows`` of the labelled documents. Labels other than 0 and 1 are
    passed over."""
    known = labels.where(F.col(f"`{label}`").isin(0, 1)).select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{label}`").cast("double").alias("label"))
    chosen = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows))
    texts = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text}`").alias("text")).join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi")
    return fit(written(with_statistics(texts).join(chosen, "doc_id"), "training"))


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept from training."""
    return F.crc32(F.col(id_col).cast("string")) % HELD_OUT == 0


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of good quality, learnt from the labels of those not held out."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = fit_quality(docs, labels.where(~held_out()))
    return with_statistics(docs).select("doc_id", held_out().alias("held_out"), model.score().alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int")
    )
