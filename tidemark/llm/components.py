"""Connected components of links that are too many for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import written

TASK_LINKS = 500_000  # links that one task joins: a few MB


def _join_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The smallest reachable node of each node, by halving paths until nothing changes."""
    ends = [(b.column("a").to_numpy(), b.column("b").to_numpy()) for b in batches]
    if not ends:
        return
    nodes, place = np.unique(np.concatenate([x for pair in zip(*ends) for x in pair]), return_inverse=True)
    a, b = place.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        least = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], least)
        np.minimum.at(root, root[b], least)
        while (root != root[root]).any():
            root = root[root]
    tied = np.flatnonzero(root != np.arange(len(nodes)))
    yield pa.RecordBatch.from_arrays([pa.array(nodes[tied]), pa.array(nodes[root[tied]])], ["node", "root"])


def _is_forest_of_stars(links: DataFrame) -> bool:
    """Whether every node hangs on one centre that hangs on nothing."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("below"), F.lit(0).alias("above")).unionAll(
        links.select("b", F.lit(0), F.lit(1))
    )
    tied = ends.groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above"))
    return tied.where("below > 1 OR below = 1 AND above = 1").isEmpty()


def components(links: DataFrame, task_links: int = TASK_LINKS) -> DataFrame:
    """``node`` and ``root``, the smallest node that it reaches, for all nodes but the roots.

    ``links`` has the numbers ``a`` and ``b`` of linked nodes. Up to ``task_links`` of them
    are joined in one task. Beyond that, every round ties the
    neighbours of a node to the smallest of them, first the larger ones, then the smaller;
    the number of rounds grows with the logarithm of the longest path. Rows never exceed
    the links, and minima are combined before shuffles, so that a hot node is no burden.
    """
    links = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "links")
    if links.count() <= task_links:
        return written(links.coalesce(1).mapInArrow(_join_links, "node long, root long"), "roots")
    links = links.distinct()
    while not _is_forest_of_stars(links):
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = links.select(F.col("b").alias("a"), F.col("a").alias("b")).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = written(larger.distinct(), "links")
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = written(smaller.unionAll(least.select("a", F.col("least").alias("b"))).distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
