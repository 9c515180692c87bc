"""Whitening of embeddings from exact second moments.

Entries are quantised to integers. Each dimension's integers, shifted to start at zero, are
cut into bit planes and packed across rows into machine words. The popcount of two planes'
common bits, weighted by their places, gives the sum of products exactly, whatever the
order in which tasks add up. Only the matrix of dimension by dimension reaches the driver,
where it is centred as integers before its eigenvectors are taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import read_table

SCALE = 256  # integers of one unit of an entry
COMPONENTS = 4
ROWS = 8192  # rows whose bit planes are counted together
DIGIT, DIGITS = 40, 4  # Spark adds sums as four digits of 40 bits, so that longs hold them
MASK = (1 << DIGIT) - 1


def quantised(vector: str) -> Column:
    """``floor(SCALE * entry)`` of every entry; null for vectors that are null or empty or hold a
    null or non-finite entry. Entries beyond the range of a long count as its limits."""
    entry = F.col(vector)
    finite = F.forall(entry, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = F.transform(entry, lambda c: F.floor(c.cast("double") * SCALE))
    return F.when(finite & (F.size(entry) > 0), whole)


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def cross_products(x: np.ndarray) -> np.ndarray:
    """Sums over the rows of ``x`` (integers) of the products of every two columns, exactly, as
    Python integers."""
    low = x.min(axis=0)
    shifted = x.astype(np.uint64) - low.astype(np.uint64)  # right also where the range exceeds a long
    pad = -len(x) % 64
    planes, dims, places = [], [], []
    for d, top in enumerate(shifted.max(axis=0)):
        for b in range(int(top).bit_length()):
            bits = (shifted[:, d] >> np.uint64(b)).astype(np.uint8) & 1
            planes.append(np.packbits(np.pad(bits, (0, pad))).view(np.uint64))
            dims.append(d)
            places.append(b)
    n, size = len(x), x.shape[1]
    products = np.zeros((size, size), object)
    words, dims, places = np.array(planes, np.uint64).reshape(len(planes), (len(x) + pad) // 64), np.array(dims, int), np.array(places, int)
    for k in range(len(words)):
        common = np.bitwise_count(words[k:] & words[k]).sum(axis=1, dtype=np.int64)
        weighted = common.astype(object) << (places[k:] + places[k]).astype(object)
        np.add.at(products[dims[k]], dims[k:], weighted)
    # a plane met itself once, and every later plane of its own dimension once instead of twice
    upper = np.triu(products, 1)
    own = products.diagonal() * 2 - [
        sum(int(c) << (2 * int(p)) for c, p in zip(np.bitwise_count(words[dims == d]).sum(axis=1), places[dims == d])) for d in range(size)
    ]
    products = upper + upper.T
    products[np.arange(size), np.arange(size)] = own
    sums = np.array([int(s) for s in shifted.astype(object).sum(axis=0)], object)
    low = low.astype(object)
    return products + np.outer(low, sums) + np.outer(sums, low) + n * np.outer(low, low)


def _moments(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, products = 0, np.zeros(size, object), np.zeros((size, size), object)
        for batch in batches:
            every = _matrix(batch.column(0), size)
            for start in range(0, len(every), ROWS):
                x = every[start:start + ROWS]
                n += len(x)
                sums += x.astype(object).sum(axis=0)
                products += cross_products(x)
        if n:
            upper = np.triu_indices(size)
            values = np.concatenate([[n], sums, products[upper]])
            digits = [(values >> DIGIT * k) & MASK for k in range(DIGITS - 1)] + [values >> DIGIT * (DIGITS - 1)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(values)), pa.int64()), *[pa.array(d, pa.int64()) for d in digits]],
                ["entry", *[f"d{k}" for k in range(DIGITS)]],
            )

    return run


@dataclass(frozen=True)
class Moments:
    """Number of vectors, their sums per dimension, and the sums of products, as exact integers."""

    n: int
    sums: np.ndarray
    products: np.ndarray

    def covariance(self) -> np.ndarray:
        """Centred as integers, so that only the last division rounds."""
        centred = self.n * self.products - np.outer(self.sums, self.sums)
        return np.array([[v / self.n**2 for v in row] for row in centred.tolist()], float)


def moments(vectors: DataFrame, size: int) -> Moments:
    """Moments of a column of integer vectors of ``size`` entries each."""
    digits = [f"d{k}" for k in range(DIGITS)]
    parts = vectors.mapInArrow(_moments(size), "entry long, " + ", ".join(f"{d} long" for d in digits))
    rows = sorted(parts.groupBy("entry").agg(*[F.sum(d) for d in digits]).collect())
    values = np.array([sum(int(v) << DIGIT * k for k, v in enumerate(r[1:])) for r in rows] or [0] * (1 + size + size * (size + 1) // 2), object)
    products = np.zeros((size, size), object)
    products[np.triu_indices(size)] = values[1 + size:]
    return Moments(int(values[0]), values[1:1 + size], products + np.triu(products, 1).T)


def _apply(m: Moments, directions: np.ndarray, scales: list[float | None], explained: list[float], error: float | None):
    size, parts = len(m.sums), len(scales)
    reach = max([abs(int(s)) for s in m.sums], default=0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"), size)
            most = m.n * int(np.abs(x.astype(float)).max(initial=0)) + reach
            narrow = 2 * size * most**2 < 2**63
            centred = m.n * (x if narrow else x.astype(object)) - m.sums.astype(np.int64 if narrow else object)
            deviation = (centred * centred).sum(axis=1).tolist()
            centre = centred.astype(float) / m.n
            values = [pa.array(centre @ directions[:, k] / s) if s else pa.nulls(len(x), pa.float64()) for k, s in enumerate(scales)]
            of = np.tile(np.arange(parts), len(x))
            at = np.arange(len(x)).repeat(parts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(at)),
                 pa.array(of + 1, pa.int32()),
                 pa.array(np.full(len(at), m.n), pa.int64()),
                 pa.array([Decimal(d) if d < 10**38 else None for d in deviation], pa.decimal128(38, 0)).take(pa.array(at)),
                 pa.concat_arrays(values).take(pa.array(of * len(x) + at)),
                 pa.array(np.array(explained, float)[of]),
                 pa.array([error] * len(at), pa.float64())],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return run


def whiten(vectors: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Every usable vector's coordinates on the leading principal components, each with variance 1.

    Returns ``vec_id, component`` (from 1, by falling variance), ``n`` (distinct vectors, which
    alone are fitted), ``deviation`` (squared distance from the mean, times ``n`` squared, exact;
    null from 38 digits on), ``whitened``, ``explained`` (the component's share of the variance)
    and ``identity_error`` (largest departure of the result's covariance from the identity).

    Vectors that are null or empty or have null or non-finite entries are left out, and so are
    those of another length than most. Repeated rows each get their rows. A component without
    variance, as in a table with one vector, has null ``whitened``. An empty table gives no rows.
    """
    usable = vectors.select(F.col(f"`{id_col}`").alias("vec_id"), quantised(f"`{vector}`").alias("x")).where(F.col("x").isNotNull())
    kind = usable.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    lengths = usable.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], schema)
    size = lengths["size"]
    usable = usable.where(F.size("x") == size)
    m = moments(usable.select("x").distinct(), size)
    covariance = m.covariance()
    variances, directions = np.linalg.eigh(covariance)
    leading = np.argsort(-variances, kind="stable")[:components]
    total = np.trace(covariance)
    some = [variances[k] > 1e-12 * total for k in leading]
    scales = [float(np.sqrt(variances[k])) if s else None for k, s in zip(leading, some)]
    kept = directions[:, leading[some]] / np.sqrt(variances[leading[some]])
    error = float(np.abs(kept.T @ covariance @ kept - np.eye(kept.shape[1])).max()) if any(some) else None
    explained = [float(variances[k] / total) if s else 0.0 for k, s in zip(leading, some)]
    return usable.mapInArrow(_apply(m, directions[:, leading], scales, explained, error), schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The table's embeddings on their four leading components."""
    return whiten(read_table(spark, folder, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("long"))
