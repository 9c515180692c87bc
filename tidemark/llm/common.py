"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import work_dir

BROADCAST_ROWS = 100_000  # narrow rows: a few MB on every executor
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_of(name: str = "text") -> Column:
    """The text column with null read as empty."""
    return F.coalesce(F.col(name), F.lit(""))


def computed_once(column: Column) -> Column:
    """``column``, evaluated where it stands.

    The optimizer copies deterministic columns into later filters and lambda functions,
    where an array would be rebuilt for each of its elements; the row number stops that.
    """
    return F.when(F.monotonically_increasing_id() >= 0, column)


def written(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once into Parquet in the session's shared folder and read it back.

    The files survive lost executors and cut the lineage; row counts of the result come
    from file footers.
    """
    spark = df.sparkSession
    path = work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_side(table: DataFrame, max_rows: int = BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """A written table of narrow rows, hinted for broadcast if it has at most ``max_rows``
    rows, and whether it was; beyond that the planner's shuffle join splits hot keys."""
    small = table.count() <= max_rows
    return (F.broadcast(table) if small else table), small
