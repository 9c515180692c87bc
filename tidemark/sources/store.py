"""The stored position table.

Layout: ``<root>/p_start=<key>/p_end=<key>/part-*.parquet`` where a key is the long
``yyyyMMddHHmmss`` of a bound. Storing both bounds lets hourly and daily partitions
live in one dataset; a time filter turned into a bounds predicate prunes folders.

A table only ever gains files. Jobs that change stored reports write the changed partitions
to a table of their own and leave the old one as it is. Folders whose names start with ``_``
are invisible to readers.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.timeparts import from_partition_key, partition_key, time_of_key
from tidemark.schema import STORED_SCHEMA, TABLE_COLUMNS, TABLE_SCHEMA
from tidemark.session import Storage

_FOLDER_SCHEMA = T.StructType(
    STORED_SCHEMA.fields + [T.StructField("p_start", T.LongType()), T.StructField("p_end", T.LongType())]
)


def bound(df: DataFrame, name: str) -> Column:
    """A partition bound as a time: stored as one, or as the key in the folder names of a
    partitioned table. Filters on it choose the folders that are read."""
    key = isinstance(df.schema[name].dataType, T.LongType)
    return (from_partition_key(F.col(name)) if key else F.col(name).try_cast("timestamp_ntz")).alias(name)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The stored reports at ``path``: a partitioned table, or a snapshot kept as plain
    Parquet with ``p_start``/``p_end`` columns."""
    df = spark.read.parquet(path)
    present = set(df.columns)

    def column(f: T.StructField) -> Column:
        if f.name not in present:
            return F.lit(None).cast(f.dataType).alias(f.name)
        return bound(df, f.name) if f.name in ("p_start", "p_end") else F.col(f.name).try_cast(f.dataType).alias(f.name)

    return df.select(*[column(f) for f in TABLE_SCHEMA.fields])


def _bounds_of(folder: str):
    """Bounds of a ``.../p_start=<key>/p_end=<key>`` folder, or None."""
    parts = folder.rstrip("/").split("/")
    if len(parts) < 2 or not parts[-2].startswith("p_start=") or not parts[-1].startswith("p_end="):
        return None
    return (time_of_key(int(parts[-2].split("=", 1)[1])), time_of_key(int(parts[-1].split("=", 1)[1])))


def to_folder_keys(df: DataFrame) -> DataFrame:
    return df.withColumn("p_start", partition_key(F.col("p_start"))).withColumn(
        "p_end", partition_key(F.col("p_end"))
    )


class PositionTable:
    """A partitioned Parquet position table at ``root``."""

    def __init__(self, spark: SparkSession, root: str, max_records_per_file: int = 2_000_000):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = Storage(spark, self.root)
        self.max_records_per_file = max_records_per_file

    # -- reading ------------------------------------------------------------
    def read(self, bounds=None) -> DataFrame:
        """All rows, or those of the given partitions, whose folders alone are read."""
        self.fs.mkdirs(self.root)
        folders = [self.root]
        if bounds is not None:
            paths = self.partition_paths()
            folders = [paths[b] for b in sorted(map(tuple, bounds)) if b in paths]
            if not folders:
                return self.read().where(F.lit(False))
        return self._read(folders)

    def read_files(self, files) -> DataFrame:
        """The rows of the given data files."""
        return self._read(sorted(files)) if files else self.read().where(F.lit(False))

    def _read(self, paths: list[str]) -> DataFrame:
        df = self.spark.read.schema(_FOLDER_SCHEMA).option("basePath", self.root).parquet(*paths)
        return df.select(
            *[F.col(c) for c in TABLE_COLUMNS[:-2]],
            from_partition_key(F.col("p_start")).alias("p_start"),
            from_partition_key(F.col("p_end")).alias("p_end"),
        )

    def partition_paths(self) -> dict[tuple[dt.datetime, dt.datetime], str]:
        """Partition bounds to folder, from one listing of data files (no data is read)."""
        out = {}
        for path, is_dir, _ in self.fs.glob(f"{self.root}/p_start=*/p_end=*/*.parquet"):
            if is_dir:
                continue
            folder = path.rsplit("/", 1)[0]
            b = _bounds_of(folder)
            if b is not None:
                out[b] = folder
        return out

    def partitions(self) -> list[tuple[dt.datetime, dt.datetime]]:
        return sorted(self.partition_paths())

    def partitions_df(self) -> DataFrame:
        rows = self.partitions()
        schema = "p_start timestamp_ntz, p_end timestamp_ntz"
        return self.spark.createDataFrame(rows, schema)

    def file_stats(self) -> DataFrame:
        """Per partition: data files and their bytes, from one listing."""
        stats: dict = {}
        for path, is_dir, size in self.fs.glob(f"{self.root}/p_start=*/p_end=*/*.parquet"):
            b = None if is_dir else _bounds_of(path.rsplit("/", 1)[0])
            if b is not None:
                n, total = stats.get(b, (0, 0))
                stats[b] = (n + 1, total + size)
        rows = [(b[0], b[1], n, total) for b, (n, total) in sorted(stats.items())]
        return self.spark.createDataFrame(
            rows, "p_start timestamp_ntz, p_end timestamp_ntz, files long, bytes long"
        )

    def files(self) -> set[str]:
        """The data files, from one listing."""
        return {path for path, is_dir, _ in self.fs.glob(f"{self.root}/p_start=*/p_end=*/*.parquet") if not is_dir}

    # -- writing ------------------------------------------------------------
    def _layout(self, df: DataFrame, spatial: bool = False) -> DataFrame:
        """Cluster rows by partition for the write.

        The rebalance hint lets adaptive execution split a partition too large for one
        task (a busy hour) and merge small ones, without a sampling pass; rows are
        then sorted by partition and by Z-order (spatial) or key inside each task. The
        bounds already are folder keys, so that the writer finds its order and does not
        sort again.
        """
        from tidemark.functions.geometry import z_order

        laid = to_folder_keys(df).hint("rebalance", "p_start", "p_end")
        if spatial:
            laid = laid.withColumn("_z", z_order(F.col("longitude"), F.col("latitude")))
            return laid.sortWithinPartitions("p_start", "p_end", "_z", "mmsi", "datetime").drop("_z")
        return laid.sortWithinPartitions("p_start", "p_end", "mmsi", "datetime")

    def append(self, df: DataFrame, spatial: bool = False, fill: Callable[[DataFrame], DataFrame] | None = None) -> None:
        """Append rows (with their bounds) as new files; existing files are untouched.

        ``fill`` derives columns from others of the same row. It is applied as the rows are
        written, so that what it adds is neither moved nor sorted.
        """
        self.fs.mkdirs(self.root)
        out = self._layout(df.select(*TABLE_COLUMNS), spatial)
        if fill is not None:
            out = fill(out)
        writer = out.write.option("maxRecordsPerFile", self.max_records_per_file).partitionBy("p_start", "p_end")
        writer.mode("append").parquet(self.root)

    @classmethod
    def create(cls, spark: SparkSession, root: str, rows: DataFrame, spatial: bool = False) -> "PositionTable":
        """A new table at ``root`` holding ``rows`` under their own bounds."""
        table = cls(spark, root)
        table.append(rows, spatial)
        return table
