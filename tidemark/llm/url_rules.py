"""URL allow and block rules by hashed expressions.

A rule is a host and a path prefix, written together (``example.org/es/``). Each URL is
expanded into the expressions that could name it: every suffix of its host with every
prefix of its path that is as long as some rule's path. Short hash prefixes find the
candidates, full digests confirm them, and the longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import LOWER, UPPER, read_table, small_side, written

#: Rules of the production list: verdict, host and path prefix.
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
SHORT = 8  # hex digits of a digest that the join compares


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, URL, group), F.lit(""))


def _digest(expression: Column) -> Column:
    return F.sha2(expression, 256)


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url: str = "url", default: str = "allow") -> DataFrame:
    """One row per page: id, ``host``, ``path``, the ``rule`` that decides and its ``verdict``.

    ``rules`` has verdict, host and path. A rule fits its host and all subdomains if the
    path starts with the rule's path. Of fitting rules the longest wins; of equal rules
    with different verdicts, block wins. Without a rule, ``rule`` is null and the verdict
    is ``default``. A null URL, or one without ``://``, has an empty host and path.
    """
    listed = written(
        rules.select("verdict", F.concat("host", "path").alias("rule"), F.length("path").alias("path_length")).where("rule IS NOT NULL"),
        "rules",
    )
    # as many lengths as the longest path has characters at most, however many rules there are
    lengths = sorted(r[0] for r in listed.select("path_length").distinct().collect())
    names = listed.withColumn("digest", _digest(F.col("rule"))).withColumn("short", F.substring("digest", 1, SHORT)).drop("path_length")
    names = small_side(names)[0]

    parts = pages.select(
        F.col(id_col).alias("page_id"), F.translate(_part(F.col(url), 1), UPPER, LOWER).alias("host"), _part(F.col(url), 2).alias("path")
    )
    places = parts.select("host", "path").where("host <> ''").distinct()
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    fitting = F.filter(F.array(*[F.lit(n) for n in lengths]).cast("array<int>"), lambda n: n <= F.length("path"))
    prefixes = F.transform(fitting, lambda n: F.substring(F.col("path"), F.lit(1), n))
    expanded = (
        places.withColumn("suffix", F.explode(suffixes)).withColumn("prefix", F.explode(prefixes))
        .withColumn("full", _digest(F.concat("suffix", "prefix"))).withColumn("short", F.substring("full", 1, SHORT))
    )
    best = F.max(F.struct(F.length("rule").alias("size"), (F.col("verdict") == "block").alias("blocks"), "rule", "verdict"))
    decided = (
        expanded.join(names, "short").where(F.col("full") == F.col("digest"))
        .groupBy("host", "path").agg(best.alias("best")).select("host", "path", "best.rule", "best.verdict")
    )
    found, _ = small_side(written(decided, "verdicts"))
    return parts.join(found, ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page judged by the production rules."""
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    return judge_urls(read_table(spark, folder, "pages"), rules)
