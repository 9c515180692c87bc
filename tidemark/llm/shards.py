"""Shards of near equal size by sampled splitters.

Rows are ordered by a hash of their text and dealt into ranges whose boundaries are the
quantiles of a size-weighted sample; ranges that turn out too full are divided again.
Exact sums over the ranges then place the shard boundaries, so the sample decides only
how the work is spread.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import read_table, text_of, written

SHARDS = 24
RANGE_ROWS = 1_000_000  # rows that one task sorts
PER_RANGE = 32  # sampled keys for each range
LARGE = 50  # records above a shard's share divided by this are placed one by one


def _ranges(rows: DataFrame, count: int, rows_total: int, bytes_total: int) -> np.ndarray:
    """Sorted boundaries of about ``count`` ranges with equal shares of rows and bytes."""
    weight = F.col("size") / max(1, bytes_total) + 1 / max(1, rows_total)
    sample = rows.where(F.rand(7) < weight / 2 * count * PER_RANGE).select("place").toPandas()["place"]
    keys = np.sort(sample.to_numpy(dtype="S32"))
    splitters = keys[PER_RANGE::PER_RANGE]
    limit = 4 * max(1.0, rows_total / count)
    while True:
        sizes = _in_range(rows, splitters).groupBy("range").count().where(F.col("count") > limit)
        full = {r["range"]: r["count"] for r in sizes.collect()}
        if not full:
            return splitters
        inside = _in_range(rows, splitters).where(F.col("range").isin(list(full)))
        more = inside.where(F.rand(11) < PER_RANGE * count / max(1, rows_total)).select("place").toPandas()["place"]
        grown = np.unique(np.concatenate([splitters, np.sort(more.to_numpy(dtype="S32"))[:: PER_RANGE // 2]]))
        if len(grown) == len(splitters):  # rows equal in text and id can't be divided
            return splitters
        splitters = grown


def _in_range(rows: DataFrame, splitters: np.ndarray) -> DataFrame:
    held = rows.sparkSession.sparkContext.broadcast(splitters)

    @F.pandas_udf("long")
    def number(places: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for p in places:
            yield pd.Series(np.searchsorted(held.value, p.to_numpy(dtype="S32"), side="right"))

    return rows.withColumn("range", number("place"))


def _place_large(sizes: list[int], shards: int) -> list[tuple[int, int]]:
    """The emptiest shard for each record, the largest first, and its slot there."""
    held, taken, out = np.zeros(shards), [0] * shards, []
    for s in sizes:
        at = int(held.argmin())
        out.append((at, taken[at]))
        held[at] += s
        taken[at] += 1
    return out


def shard(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text: str = "text", range_rows: int = RANGE_ROWS) -> DataFrame:
    """One row per document: id, ``size`` (UTF-8 bytes plus 8), ``text_crc32``, ``shard`` and
    ``slot``, its place in the shard, counted from 0 without gaps.

    Shards have near equal bytes. Records larger than a fiftieth of a shard, of which
    there are at most fifty for each shard, go to the emptiest shards first; the ranges of
    all others fill what is left. A null text counts as empty. Equal texts lie side by side.
    """
    spark = docs.sparkSession
    body = docs.select(F.col(id_col).alias("doc_id"), text_of(text).alias("body"), F.monotonically_increasing_id().alias("row"))
    hexed = lambda c: F.lpad(F.hex(c), 16, "0")
    rows = written(
        body.select(
            "doc_id", (F.octet_length("body") + 8).cast("long").alias("size"), F.crc32("body").alias("text_crc32"),
            F.concat(hexed(F.xxhash64("body")), hexed(F.xxhash64("row"))).alias("place"),
        ),
        "records",
    )
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    share = total / shards
    large = rows.where(F.col("size") > share / LARGE).orderBy(F.desc("size"), "place").select("size", "place").collect()
    chosen = _place_large([r["size"] for r in large], shards)
    own = F.broadcast(spark.createDataFrame(
        [(r["place"], *c) for r, c in zip(large, chosen)], "place string, shard int, slot long"
    ))
    alone = rows.join(own, "place").select("doc_id", "size", "text_crc32", "shard", "slot")

    taken = np.array([c[0] for c in chosen], int)
    held = np.bincount(taken, weights=[r["size"] for r in large], minlength=shards)
    number = np.bincount(taken, minlength=shards)
    rest = rows.where(F.col("size") <= share / LARGE)
    free = np.maximum(share - held, 0)
    ends = np.cumsum(free * ((total - held.sum()) / max(1.0, free.sum())))[:-1]

    splitters = _ranges(rest, max(8 * shards, count // range_rows), count, total)
    ranged = _in_range(rest, splitters)
    sums = ranged.groupBy("range").agg(F.sum("size").alias("bytes")).toPandas().sort_values("range")
    sums["before"] = sums["bytes"].cumsum() - sums["bytes"]
    before = F.broadcast(spark.createDataFrame(list(zip(sums["range"].tolist(), sums["before"].tolist())), "range long, before long"))
    inside = Window.partitionBy("range").orderBy("place")
    middle = F.col("before") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2

    @F.pandas_udf("int")
    def shard_at(position: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(ends, position.to_numpy(), side="right"))

    placed = written(
        ranged.join(before, "range").withColumn("middle", middle).withColumn("shard", shard_at("middle"))
        .withColumn("at", F.row_number().over(Window.partitionBy("range", "shard").orderBy("place")) - 1),
        "placed",
    )
    # slots go on from range to range: at most a row for each range and each boundary
    parts = placed.groupBy("shard", "range").count().toPandas().sort_values(["shard", "range"])
    parts["first"] = parts.groupby("shard")["count"].cumsum() - parts["count"] + [int(number[s]) for s in parts["shard"]]
    first = F.broadcast(spark.createDataFrame(
        list(zip(parts["shard"].tolist(), parts["range"].tolist(), parts["first"].tolist())), "shard int, range long, first long"
    ))
    dealt = placed.join(first, ["shard", "range"]).select("doc_id", "size", "text_crc32", "shard", (F.col("at") + F.col("first")).alias("slot"))
    return dealt.unionByName(alone)


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes."""
    rows = shard(read_table(spark, folder, "documents"))
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
