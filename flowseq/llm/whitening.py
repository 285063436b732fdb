"""Whitening of embeddings with an exact covariance from bit planes.

Entries become whole numbers.  A block of rows is turned on its side: each bit of each
dimension becomes a row of machine words with one bit for every vector.  The number of
bits that two such planes share, weighted by their places, adds up to the exact sum of
products of two dimensions.  Blocks subtract their smallest entries first, so that few
planes are needed, and add them back afterwards.  Sums over all blocks are whole numbers
of any length, centred as such before they become the matrix whose eigenvectors whiten
the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 1024
OFFSET = 100_000
# Larger entries count as this one, so that all whole numbers fit 64 bits.
LARGEST = 2.0 ** 40
BLOCK_ROWS = 1 << 14
_LOW_BITS = 32


@dataclass(frozen=True)
class Whitener:
    """A fitted transformation: centre with sums over ``n`` vectors, project, scale."""

    n: int
    sums: list[int]
    axes: np.ndarray        # one column for each component, by falling eigenvalue
    eigenvalues: np.ndarray
    trace: float

    def offsets(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whole numbers ``y`` and ``r`` with ``n * x - sums = n * y - r`` and ``0 <= r < n``."""
        base = np.array([s // self.n for s in self.sums], dtype=np.int64)
        return vectors - base, np.array([s % self.n for s in self.sums], dtype=np.int64)

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        """Whitened values; NaN for components without variance."""
        y, r = self.offsets(vectors)
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(self.eigenvalues > 0, (y - r / self.n) @ self.axes / np.sqrt(self.eigenvalues), np.nan)

    def deviations(self, vectors: np.ndarray) -> list[int | None]:
        """Exact sums over dimensions of ``(n * x - sums) ** 2``; None beyond 64 bits."""
        y, r = self.offsets(vectors)
        reach = self.n * (int(np.abs(y).max(initial=0)) + 1)
        if reach * reach * len(r) < 1 << 63:
            return ((self.n * y - r) ** 2).sum(axis=1).tolist()
        wide = ((self.n * y.astype(object) - r) ** 2).sum(axis=1)
        return [int(d) if d < 1 << 63 else None for d in wide]


def whole_numbers(batch: pa.RecordBatch, dims: int) -> tuple[pa.Array, np.ndarray]:
    """Ids and whole-number vectors of the rows with ``dims`` finite entries."""
    ids, vectors = batch.column(0), batch.column(1)
    fits = pc.fill_null(pc.equal(pc.list_value_length(vectors), dims), False)
    ids, vectors = ids.filter(fits), vectors.filter(fits)
    entries = pc.cast(vectors.flatten(), pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, dims)
    finite = np.isfinite(entries).all(axis=1)
    entries = np.clip(entries[finite], -LARGEST, LARGEST)
    return ids.filter(pa.array(finite)), np.floor(entries * SCALE).astype(np.int64) + OFFSET


def plane_products(vectors: np.ndarray) -> np.ndarray:
    """Exact sums over rows of the products of every two dimensions, as Python integers."""
    rows, dims = vectors.shape
    lowest = vectors.min(axis=0)
    shifted = (vectors - lowest).T
    bits = max(1, int(shifted.max()).bit_length())
    padded = np.zeros((dims, -(-rows // 64) * 64), np.uint8)
    planes = np.empty((bits, dims, padded.shape[1] // 64), np.uint64)
    for bit in range(bits):
        padded[:, :rows] = (shifted >> bit) & 1
        planes[bit] = np.packbits(padded, axis=1).view(np.uint64)
    products = np.zeros((dims, dims), dtype=object)
    for a in range(bits):
        for b in range(a, bits):
            shared = np.stack([np.bitwise_count(plane & planes[b]).sum(axis=1, dtype=np.int64) for plane in planes[a]])
            products += (shared if a == b else shared + shared.T).astype(object) << (a + b)
    sums, lowest = shifted.sum(axis=1).astype(object), lowest.astype(object)
    return products + np.outer(lowest, sums) + np.outer(sums, lowest) + rows * np.outer(lowest, lowest)


def _blocks(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[np.ndarray]:
    waiting, rows = [], 0
    for batch in batches:
        _, vectors = whole_numbers(batch, dims)
        waiting.append(vectors)
        rows += len(vectors)
        if rows >= BLOCK_ROWS:
            yield np.concatenate(waiting)
            waiting, rows = [], 0
    if rows:
        yield np.concatenate(waiting)


def exact_sums(vectors: DataFrame, dims: int) -> tuple[int, np.ndarray, np.ndarray]:
    """The number of usable vectors, their sums and their sums of products, all exact."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, dims):
            table = np.zeros((dims + 1, dims + 1), dtype=object)   # the last row and column hold sums and the row count
            table[:dims, :dims] = plane_products(block)
            table[dims, :dims] = table[:dims, dims] = block.astype(object).sum(axis=0)
            table[dims, dims] = len(block)
            i, j = np.triu_indices(dims + 1)
            yield pa.RecordBatch.from_pydict({"i": pa.array(i, pa.int32()), "j": pa.array(j, pa.int32()),
                                              "high": pa.array([int(v) >> _LOW_BITS for v in table[i, j]], pa.int64()),
                                              "low": pa.array([int(v) & ((1 << _LOW_BITS) - 1) for v in table[i, j]], pa.int64())})

    parts = vectors.mapInArrow(run, "i int, j int, high long, low long")
    wide = [F.sum(F.col(c).cast("decimal(20,0)")).alias(c) for c in ("high", "low")]
    total = np.zeros((dims + 1, dims + 1), dtype=object)
    for row in parts.groupBy("i", "j").agg(*wide).collect():
        total[row["i"], row["j"]] = total[row["j"], row["i"]] = (int(row["high"]) << _LOW_BITS) + int(row["low"])
    return total[dims, dims], total[dims, :dims], total[:dims, :dims]


def fit_whitener(vectors: DataFrame, dims: int, components: int) -> Whitener | None:
    """Eigenvectors of the exact covariance of all usable vectors; None without any."""
    n, sums, products = exact_sums(vectors, dims)
    if not n:
        return None
    centred = n * products - np.outer(sums, sums)
    covariance = np.array([[c / (n * n) for c in row] for row in centred.tolist()], dtype=float)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    trace = float(np.trace(covariance))
    axes = axes * np.where(axes[np.abs(axes).argmax(axis=0), np.arange(axes.shape[1])] < 0, -1.0, 1.0)
    return Whitener(n, sums.tolist(), axes, np.where(values > trace * dims * np.finfo(float).eps, values, 0.0), trace)


def identity_error(vectors: DataFrame, dims: int, whitener: Whitener) -> float | None:
    """Largest absolute entry of the whitened values' covariance minus the identity; None without variance."""
    used = whitener.eigenvalues > 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((used.sum(), used.sum()))
        for batch in batches:
            white = whitener.whiten(whole_numbers(batch, dims)[1])[:, used]
            total += white.T @ white
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_pydict({"i": pa.array(i.ravel(), pa.int32()), "j": pa.array(j.ravel(), pa.int32()),
                                          "total": pa.array(total.ravel(), pa.float64())})

    if not used.any():
        return None
    entries = vectors.mapInArrow(run, "i int, j int, total double").groupBy("i", "j").agg(F.sum("total").alias("total")).collect()
    return max(abs(row["total"] / whitener.n - (row["i"] == row["j"])) for row in entries)


def whiten_embeddings(embeddings: DataFrame, components: int = 8) -> DataFrame:
    """Whitened leading components of every embedding, one row for each vector and component.

    Reads ``vec_id`` and ``embedding``; an entry ``c`` becomes the whole number
    ``floor(1024 * c) + 100000``.  Columns: ``vec_id``, ``component`` from 1, the number of
    vectors ``n``, ``deviation`` (the exact sum over dimensions of ``(n * x - sum) ** 2``,
    null if beyond 64 bits), ``whitened``, ``explained`` (the component's share of the
    variance) and ``identity_error``, which measures all whitened values together.

    Null vectors and vectors with null or non-finite entries give no rows, nor do empty
    ones and those of another length than most (of the longer, if two lengths are as
    frequent).  Repeated rows each count.  A component without variance has null in
    ``whitened``.  An empty table gives no rows.
    """
    vectors = embeddings.select("vec_id", F.col("embedding").cast("array<double>"))
    lengths = vectors.groupBy(F.size("embedding").alias("dims")).count().filter("dims > 0")
    common = lengths.orderBy(F.desc("count"), F.desc("dims")).first()
    dims = common["dims"] if common else 0
    whitener = fit_whitener(vectors, dims, components) if dims else None
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if whitener is None:
        return vectors.sparkSession.createDataFrame([], schema)
    error = identity_error(vectors, dims, whitener)
    width = len(whitener.eigenvalues)
    explained = whitener.eigenvalues / whitener.trace if whitener.trace else np.zeros(width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, numbers = whole_numbers(batch, dims)
            rows = len(numbers)
            place = pa.array(np.repeat(np.arange(rows), width))
            yield pa.RecordBatch.from_pydict({
                "vec_id": ids.take(place),
                "component": pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), rows)),
                "n": pa.array(np.full(rows * width, whitener.n, np.int64)),
                "deviation": pa.array(whitener.deviations(numbers), pa.int64()).take(place),
                "whitened": pa.array(whitener.whiten(numbers).ravel(), from_pandas=True),
                "explained": pa.array(np.tile(explained, rows)),
                "identity_error": pa.array([error] * (rows * width), pa.float64())})

    return vectors.mapInArrow(run, schema)
