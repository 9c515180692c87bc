"""The raw report feed and corrections, read with fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.schema import FEED_SCHEMA, FIX_SCHEMA, STORED_FIELDS


def _select_schema(df: DataFrame, schema) -> DataFrame:
    cols = []
    present = set(df.columns)
    for f in schema.fields:
        if f.name in present:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """The feed as received: ``msg_id, received_at`` and the report columns as sent."""
    return _select_schema(spark.read.parquet(path), FEED_SCHEMA)


def read_fixes(spark: SparkSession, path: str) -> DataFrame:
    return _select_schema(spark.read.parquet(path), FIX_SCHEMA)


def conform(feed: DataFrame) -> DataFrame:
    """Cast reports to the stored column types.

    Every stored column is produced, NULL when the input lacks it. A value that the
    stored type cannot represent (an mmsi beyond the int range, text that is not a
    number) becomes NULL and sets ``conform_ok`` to false. Other columns of the input
    (``msg_id``, ``received_at``) are kept in front. No trimming or range checks.
    """
    present = set(feed.columns)
    extra = [c for c in feed.columns if c not in dict(STORED_FIELDS)]
    out, checks = [], []
    for name, dtype in STORED_FIELDS:
        if name in present:
            cast = F.col(name).try_cast(dtype)
            checks.append(F.col(name).isNull() | cast.isNotNull())
            out.append(cast.alias(name))
        else:
            out.append(F.lit(None).cast(dtype).alias(name))
    ok = F.lit(True)
    for c in checks:
        ok = ok & c
    return feed.select(*[F.col(c) for c in extra], *out, ok.alias("conform_ok"))
