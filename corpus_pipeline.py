"""Preparing a text corpus for training: filter, clean, deduplicate, pack.

Every stage takes (spark, docs, folder) and returns a table that is written before the next
stage reads it. All stages but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.best_fit import SEQUENCE, pack_texts
from tidemark.llm.common import read_table, written
from tidemark.llm.line_spread import remove_widespread_lines
from tidemark.llm.near_copies import without_near_copies
from tidemark.llm.quality_rules import kept_documents
from tidemark.llm.texts import vocabulary_file

MOST_DOCUMENTS = 48  # of a sequence
MOST_ATTENTION = int(0.9 * SEQUENCE**2)  # sum of squared lengths of a sequence; a longer piece stands alone


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the standard quality policy."""
    return kept_documents(docs)


def without_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that many sources share."""
    return remove_widespread_lines(docs).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return without_near_copies(docs)


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' pieces with their places in training sequences. Few documents share a
    sequence, and long ones get short company, which bounds the cost of attention."""
    return pack_texts(docs, vocabulary_file("word_bpe_49k.json"), most_docs=MOST_DOCUMENTS, most_attention=MOST_ATTENTION)


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_boilerplate),
    ("near dedup", one_of_each),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
