"""Removal of boilerplate lines that stand on many sites.

The sites of every distinct line are counted by HyperLogLog sketches, which merge in the
aggregation whatever the number of rows of a line. Lines whose estimate is too close to
the threshold get an exact count.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import read_table, small_side, text_of, written

MIN_SITES = 10
LOG_REGISTERS = 10


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _lines(docs: DataFrame, id_col: str, text: str, site: str) -> DataFrame:
    """A row for every line with a letter or digit: its key, site, document and a hash of the text.
    The hash tells apart rows that share an id."""
    body = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"), text_of(text).alias("body")
    )
    lines = F.filter(F.split("body", "\n"), lambda x: x.rlike(r"[\p{L}\p{N}]"))
    keys = F.array_distinct(F.transform(lines, _key))
    return body.select("id", "site", F.xxhash64("body").alias("version"), F.explode(keys).alias("line"))


def widespread_lines(lines: DataFrame, min_sites: int = MIN_SITES, log_registers: int = LOG_REGISTERS) -> DataFrame:
    """Keys of lines on at least ``min_sites`` sites, with the smallest id that has each."""
    error = 3 * 1.04 / 2 ** (log_registers / 2)
    spread = written(
        lines.groupBy("line")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(log_registers))).alias("sites"), F.min("id").alias("first_id"))
        .where(F.col("sites") >= min_sites * (1 - error)),
        "spread",
    )
    sure = F.col("sites") > min_sites * (1 + error)
    near, _ = small_side(spread.where(~sure).select("line"))
    exact = lines.join(near, "line", "left_semi").select("line", "site").distinct().groupBy("line").count()
    confirmed = exact.where(F.col("count") >= min_sites).select("line")
    return spread.where(sure).select("line", "first_id").unionByName(spread.where(~sure).join(confirmed, "line", "left_semi").select("line", "first_id"))


def _finder(boilerplate: DataFrame) -> Callable[..., Column]:
    """A function of a text's line keys and its document's id: the places of lines to remove."""
    rows = boilerplate.select("line", F.col("first_id").cast("string")).toPandas().sort_values("line")
    held = boilerplate.sparkSession.sparkContext.broadcast((rows["line"].to_numpy(), rows["first_id"].to_numpy(dtype=object)))

    @F.pandas_udf("array<int>")
    def places(keys: pd.Series, ids: pd.Series) -> pd.Series:
        lines, first = held.value
        sizes = keys.map(len).to_numpy()
        every = np.concatenate(keys.to_numpy())
        at = np.searchsorted(lines, every).clip(max=len(lines) - 1)
        hits = np.flatnonzero(lines[at] == every)
        owner = np.repeat(np.arange(len(keys)), sizes)[hits]
        gone = first[at[hits]] != ids.to_numpy(dtype=object)[owner]
        inside = hits[gone] - (np.cumsum(sizes) - sizes)[owner[gone]]
        ends = np.searchsorted(owner[gone], np.arange(1, len(keys)))
        return pd.Series(np.split(inside.astype(np.int32), ends))

    return places


def _without_listed(docs: DataFrame, boilerplate: DataFrame, id_col: str, text: str) -> DataFrame:
    """Removal where the text is read, for a list of lines that every task can hold."""
    lines = F.split(F.col(text), "\n")
    if boilerplate.isEmpty():
        return docs.withColumn("n_removed_lines", F.lit(0).cast("long"))
    keys = F.coalesce(F.transform(lines, _key), F.array().cast("array<long>"))
    found = docs.withColumn("__places", _finder(boilerplate)(keys, F.col(id_col).cast("string")))
    kept = F.filter(lines, lambda x, k: ~F.array_contains("__places", k))
    return found.withColumns({
        "n_removed_lines": F.size("__places").cast("long"),
        text: F.when(F.size("__places") == 0, F.col(text)).otherwise(F.array_join(kept, "\n")),
    }).drop("__places")


def remove_widespread_lines(
    docs: DataFrame, min_sites: int = MIN_SITES, id_col: str = "doc_id", text: str = "text", site: str = "source"
) -> DataFrame:
    """All rows and columns, the text without its boilerplate lines, and ``n_removed_lines``.

    A line is compared without outer spaces, however short it is; lines without any letter or
    digit, such as rules and blank lines, stay. The document with the smallest id keeps it,
    so that no text leaves the corpus altogether. Null sites count as one site; a null text
    stays null; documents stay even if nothing is left of them.
    """
    lines = _lines(docs, id_col, text, site)
    boilerplate, small = small_side(written(widespread_lines(lines, min_sites), "boilerplate"))
    if small:
        return _without_listed(docs, boilerplate, id_col, text)
    hits = (
        lines.join(boilerplate, "line").where(~F.col("id").eqNullSafe(F.col("first_id")))
        .groupBy("id", "version").agg(F.collect_set("line").alias("__lines")).withColumnsRenamed({"id": "__id", "version": "__version"})
    )
    hits, _ = small_side(written(hits, "removals"))
    same = F.col(id_col).eqNullSafe(F.col("__id")) & (F.xxhash64(text_of(text)) == F.col("__version"))
    split = F.split(F.col(text), "\n")
    kept = F.filter(split, lambda x: ~F.array_contains(F.col("__lines"), _key(x)))
    left = docs.join(hits, same, "left").withColumns({
        "n_removed_lines": F.when(F.col("__lines").isNull(), 0).otherwise(F.size(split) - F.size(kept)).cast("long"),
        text: F.when(F.col("__lines").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n")),
    })
    return left.drop("__id", "__version", "__lines")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that ten or more sources share."""
    cleaned = remove_widespread_lines(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "source", "text", "n_removed_lines")
