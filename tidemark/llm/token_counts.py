"""Token counts by pre-token frequencies.

Each distinct pre-token is tokenized once, for its number of pieces. The numbers are
joined to every document's pre-token frequencies and summed; ids are never kept. The most
widespread pre-tokens are joined where the text is read; only rare ones are shuffled.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import read_table, text_of, written
from tidemark.llm.texts import slices, units, vocabulary_file

COMMON_UNITS, COMMON_BYTES = 200_000, 64  # pre-tokens that every task holds at most, and their longest
HELD_UNITS = 400_000  # distinct pre-tokens that a task gathers before it passes them on


def _vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: Counter = Counter()

    def flush():
        out = pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["unit", "docs"])
        seen.clear()
        return out

    for batch in batches:
        for _, part in slices(batch.column(0)):
            for text in part:
                seen.update(set(units(text)))
            if len(seen) > HELD_UNITS:
                yield flush()
    if seen:
        yield flush()


def _piece_counter(path: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        for batch in batches:
            found = tokenizer.encode_batch_fast(batch.column(0).to_pylist(), add_special_tokens=False)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([len(e) for e in found], pa.int64())], ["unit", "docs", "pieces"])

    return count


def _frequencies(common):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = common.value
        for batch in batches:
            for start, part in slices(batch.column("body")):
                known, rare, times = [], [], []
                for text in part:
                    seen = Counter(units(text))
                    rest = [u for u in seen if u not in pieces]
                    rare.append(rest)
                    times.append([seen.pop(u) for u in rest])
                    known.append(sum([pieces[u] * n for u, n in seen.items()]))
                cut = batch.slice(start, len(part))
                yield pa.RecordBatch.from_arrays(
                    [cut.column("row"), cut.column("doc_id"), cut.column("n_bytes"), pa.array(known, pa.int64()),
                     pa.array(rare, pa.list_(pa.string())), pa.array(times, pa.list_(pa.int64()))],
                    ["row", "doc_id", "n_bytes", "known", "units", "times"],
                )

    return count


def _most_widespread(pieces: DataFrame, most: int) -> DataFrame:
    """At most ``most`` short pre-tokens, those in the most documents. They are told by a level
    of spread, so that nothing else leaves the executors."""
    short = pieces.where(F.octet_length("unit") <= COMMON_BYTES).withColumn("level", F.floor(F.log2("docs") * 16))
    sizes = sorted(short.groupBy("level").count().collect(), reverse=True)
    taken = [r["level"] for r, held in zip(sizes, accumulate(r["count"] for r in sizes)) if held <= most]
    return short.where(F.col("level") >= min(taken)).select("unit", "pieces") if taken else short.where("false").select("unit", "pieces")


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text: str = "text", common_units: int = COMMON_UNITS) -> DataFrame:
    """One row per document: its id, ``n_bytes`` (UTF-8) and ``n_tokens``, as the byte-level
    tokenizer in the file ``tokenizer`` gives for the whole text without added tokens.

    Null and empty texts have 0 of both. Repeated rows each get their row.
    """
    spark = docs.sparkSession
    body = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), text_of(text).alias("body")
    ).withColumn("n_bytes", F.octet_length("body").cast("long"))
    seen = body.select("body").mapInArrow(_vocabulary, "unit string, docs long").groupBy("unit").agg(F.sum("docs").alias("docs"))
    pieces = written(seen.mapInArrow(_piece_counter(tokenizer), "unit string, docs long, pieces long"), "pieces")

    common = spark.sparkContext.broadcast({r[0]: r[1] for r in _most_widespread(pieces, common_units).collect()})
    id_type = body.schema["doc_id"].dataType.simpleString()
    counted = written(
        body.mapInArrow(_frequencies(common), f"row long, doc_id {id_type}, n_bytes long, known long, units array<string>, times array<long>"),
        "frequencies",
    )
    rare = counted.select("row", F.explode(F.arrays_zip("units", "times")).alias("u")).select("row", "u.*")
    sums = rare.withColumnRenamed("units", "unit").join(pieces, "unit").groupBy("row").agg(F.sum(F.col("times") * F.col("pieces")).alias("more"))
    return counted.join(sums, "row", "left").select(
        "doc_id", "n_bytes", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_tokens")
    )


def token_counts(spark: SparkSession, folder: str, limit: int = 512) -> DataFrame:
    """Every document's tokens, and whether they exceed a context of ``limit``."""
    counts = count_tokens(read_table(spark, folder, "documents"), vocabulary_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
