"""Exact duplicate documents by progressive refinement.

Documents are compared by length first, then by a hash of their first characters; only
groups that still have several members are read and hashed in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import read_table, small_side, text_of, written

PREFIX_CHARS = 256


def normalised(text: str = "text") -> Column:
    """The text with each run of ASCII white space replaced by one space; null is empty."""
    return F.regexp_replace(text_of(text), r"[\x20\x09-\x0D]+", " ")


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text: str = "text", prefix_chars: int = PREFIX_CHARS) -> DataFrame:
    """Groups of two or more documents with equal normalised text.

    Returns ``digest`` (SHA-256, hex), ``keep_id`` (smallest id) and ``group_size``. Null
    and empty texts are equal to each other. A row repeated with its id counts again.
    """
    body = docs.select(F.col(id_col).alias("id"), normalised(text).alias("body"))
    length, prefix = F.length("body"), F.xxhash64(F.substring("body", 1, prefix_chars))
    outline = written(body.select(length.alias("length"), prefix.alias("prefix")), "outlines")

    shared_lengths = outline.groupBy("length").count().where("count > 1").select("length")
    shared = written(
        outline.join(shared_lengths, "length", "left_semi").groupBy("length", "prefix").count().where("count > 1").drop("count"),
        "prefixes",
    )
    keys, small = small_side(shared)
    read = body.withColumns({"length": length, "prefix": prefix})
    digest = F.sha2("body", 256).alias("digest")
    if small:  # the filter runs where the text is read, so only surviving texts are hashed
        full = read.join(keys, ["length", "prefix"], "left_semi").select("id", digest)
    else:  # the join has to shuffle: send digests, never texts
        full = read.select("id", "length", "prefix", digest).join(keys, ["length", "prefix"], "left_semi")
    groups = full.groupBy("digest").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
    return written(groups.where("group_size > 1"), "copies")


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text: str = "text", prefix_chars: int = PREFIX_CHARS) -> DataFrame:
    """One row per document: its id, ``keep_id`` (the smallest id with an equal text),
    ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.

    Rows that repeat an id share its decision. An empty table gives an empty result.
    """
    groups, _ = small_side(copy_groups(docs, id_col, text, prefix_chars))
    marked = docs.select(F.col(id_col).alias("doc_id"), F.sha2(normalised(text), 256).alias("digest")).join(groups, "digest", "left")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return marked.select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), F.col("digest").alias("text_sha256"),
    )


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return mark_copies(read_table(spark, folder, "documents"))
