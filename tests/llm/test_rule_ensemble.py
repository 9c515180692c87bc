"""The rule ensemble: statistics against plain counts, paths of a printed tree, held-out accuracy."""

from __future__ import annotations

import random

import pytest

from tidemark.llm import rule_ensemble as rules


def made_up(n: int = 600) -> list[tuple]:
    """Invented texts: running words are good, repeated words and symbols are not."""
    draw = random.Random(6)
    rows = []
    for k in range(n):
        words = ["".join(draw.choices("etaoinshrdlu", k=draw.randint(2, 8))) for _ in range(draw.randint(30, 300))]
        kind = k % 4
        text = " ".join(words if kind < 2 else [w for w in words[:20] for _ in range(9)] if kind == 2 else [w + "&&&" for w in words])
        rows.append((k, text, int(kind < 2)))
    return rows


@pytest.fixture(scope="module")
def tables(spark):
    rows = made_up()
    odd = [(9001, None), (9002, ""), (9003, " \n "), (9004, "x" * 300_000), (None, "no id here"), (5, rows[5][1])]
    docs = spark.createDataFrame([(*r, 1, "x") for r in [(k, t) for k, t, _ in rows] + odd], "doc_id long, text string, label int, score string")
    labels = spark.createDataFrame([(k, q) for k, _, q in rows] + [(9001, None), (9002, 7), (None, 1), (3, 1)], "doc_id long, quality int")
    return docs, labels, {k: q for k, _, q in rows}


def test_statistics_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, "A a a, B!\n9 #"), (3, " ")], "doc_id long, text string")
    got = {r.doc_id: r.asDict() for r in rules.with_statistics(docs).collect()}
    assert set(got[1].values()) == {1, 0.0} and got[3]["n_words"] == 0
    want = {"n_words": 6, "distinct_words": 1, "doubled_words": 0, "capitals": 2 / 13, "digits": 1 / 13, "symbols": 1 / 13,
            "exclamations": 1 / 13, "stops": 1 / 13, "breaks": 1 / 13, "word_bytes": 13 / 6, "doc_id": 2}
    assert got[2] == pytest.approx(want)


def test_paths_of_a_printed_tree():
    tree = """DecisionTreeClassificationModel: depth=2, numNodes=5
  If (feature 0 <= 3.5)
   If (feature 4 <= 1.0E-4)
    Predict: 0.0
   Else (feature 4 > 1.0E-4)
    Predict: 1.0
  Else (feature 0 > 3.5)
   Predict: 1.0
"""
    a, b = ("n_words", "<=", 3.5), ("capitals", "<=", 1e-4)
    assert [set(r.conditions) for r in rules.tree_rules(tree)] == [{a}, {a, b}, {a, ("capitals", ">", 1e-4)}, {("n_words", ">", 3.5)}]


def test_unseen_documents_are_told_apart(spark, tables):
    docs, labels, quality = tables
    model = rules.fit_quality(docs, labels.where(~rules.held_out()))
    assert 0 < len(model.weights) < 100
    scored = rules.with_statistics(docs).select("doc_id", rules.held_out().alias("unseen"), model.score().alias("score")).collect()
    assert len(scored) == docs.count() and all(0 <= r.score <= 1 for r in scored)
    right = [(r.score >= 0.5) == quality[r.doc_id] for r in scored if r.unseen and r.doc_id in quality]
    assert len(right) > 80 and sum(right) >= 0.97 * len(right)


def test_without_labels_or_with_one_kind(spark, tables):
    docs, labels, _ = tables
    one = rules.fit_quality(docs, labels.where("quality = 1"))
    none = rules.fit_quality(docs, labels.where("quality > 9"))
    empty = rules.with_statistics(docs.limit(0)).select(none.score())
    got = rules.with_statistics(docs).select(one.score().alias("a"), none.score().alias("b")).distinct().collect()
    assert empty.count() == 0 and len(got) == 1 and got[0].a > 0.99 and got[0].b == 0.5


def test_labelled_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    scored = rules.quality_scores(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out").collect()
    right = [r.predicted == r.quality for r in scored]
    assert sum(right) >= 0.98 * len(right)
