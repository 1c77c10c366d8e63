"""PCA whitening of embeddings, using an exact covariance that is independent of partitioning.

Vectors are quantized to integers. Each task computes cross-products from bit planes, and both the
Spark aggregation and the mean centering use integer arithmetic. Only the final matrix passed to the
eigensolver is rounded, which avoids catastrophic cancellation for vectors far from the origin.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, covar_pop, forall, max_by, size, struct
from pyspark.sql.types import StructType

from lastro.llm.bit_planes import cross_products
from lastro.llm.frames import AliasedFrame

_BLOCK_ENTRIES = 1 << 20
_MAX_GRID_VALUE = 2**61
_DEVIATION_DIGITS = 38

# Partial sums are split into 32-bit limbs so that Spark can add them as longs without overflow.
_LIMB_BITS = 32
_LIMB_COLUMNS = [f"digit_{n}" for n in range(5)]


@dataclass(frozen=True)
class Quantizer:
    """Validates the vectors in `column` and quantizes element c to `floor(scale * c) + offset`.

    A vector is dropped if it is null or empty, if its length differs from `dimensions`, or if any
    element is null, non-finite or greater than 2**61 in magnitude after scaling.
    """

    column: str
    dimensions: int
    scale: int
    offset: int

    def usable(self, source: AliasedFrame) -> DataFrame:
        """Return the valid rows, with `vector` as an array of doubles."""
        df = _filter_finite_vectors(source, self.column, self.scale)
        return df.filter(size("vector") == self.dimensions)

    def blocks(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        """Yield bounded slices of valid rows, each with a matrix of its quantized row vectors."""
        for batch in batches:
            n_rows = max(_BLOCK_ENTRIES // self.dimensions, 1)
            for start in range(0, batch.num_rows, n_rows):
                block = batch.slice(start, n_rows)
                vectors = (
                    block["vector"].flatten().to_numpy().reshape(-1, self.dimensions)
                )
                yield block, np.floor(vectors * self.scale).astype(
                    np.int64
                ) + self.offset


@dataclass(frozen=True)
class WhiteningModel:
    """A PCA whitening model fitted to `n` quantized vectors.

    `sums` holds their per-dimension totals, and `components` has one unit vector per column.
    """

    grid: Quantizer
    n: int
    sums: np.ndarray
    eigenvalues: np.ndarray
    components: np.ndarray
    total_variance: float

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return [float(value) / self.total_variance for value in self.eigenvalues]

    def apply(self, df: DataFrame) -> DataFrame:
        """Return the valid rows with `whitened`, their PCA coordinates in standard deviations.

        `deviation` is the quantized vector's exact squared distance from the mean, times n squared,
        or null if it exceeds 38 digits. Duplicate rows are kept. Other columns pass through,
        including nulls, unless they have one of these two names. No shuffle is required.
        """
        source = AliasedFrame(df)
        added_ddl = f"whitened array<double>, deviation decimal({_DEVIATION_DIGITS}, 0)"
        schema = StructType(
            source.rows.schema.fields + StructType.fromDDL(added_ddl).fields
        )
        projection = self.components / np.sqrt(self.eigenvalues)
        whiten = partial(
            _whiten_batches,
            grid=self.grid,
            n=self.n,
            sums=self.sums,
            projection=projection,
        )
        whitened = self.grid.usable(source).mapInArrow(whiten, schema)
        return source.restore(whitened, "whitened", "deviation")


def fit_whitening(
    df: DataFrame,
    n_components: int,
    column: str = "embedding",
    scale: int = 1024,
    offset: int = 100_000,
    dimensions: int | None = None,
) -> WhiteningModel:
    """Fit up to `n_components` to all valid vectors, in descending order of population variance.

    `Quantizer` defines which vectors are valid. `dimensions` defaults to the most common vector
    length, taking the largest on a tie. Duplicate rows are all counted. Zero-variance directions
    cannot be scaled to unit variance and are dropped, so empty or constant input has no components.
    Signs are chosen so that each component's largest-magnitude element is positive. Components with
    equal variance are ordered by the eigensolver.
    """
    source = AliasedFrame(df)
    if dimensions is None:
        lengths = (
            _filter_finite_vectors(source, column, scale)
            .groupBy(size("vector").alias("length"))
            .count()
        )
        dimensions = (
            lengths.agg(max_by("length", struct("count", "length"))).first()[0] or 1
        )
    quantizer = Quantizer(column, dimensions, scale, offset)

    moments = _compute_moments(quantizer.usable(source).select("vector"), quantizer)
    n, sums = moments[0, 0], moments[0, 1:]
    centered = n * moments[1:, 1:] - np.outer(sums, sums)
    covariance = (centered / max(n * n, 1)).astype(float)

    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    has_variance = eigenvalues > eigenvalues[-1] * dimensions * np.finfo(float).eps
    top_indices = np.flatnonzero(has_variance)[::-1][:n_components]
    signs = np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0), np.arange(dimensions)]
    )
    return WhiteningModel(
        quantizer,
        n,
        sums,
        eigenvalues[top_indices],
        (eigenvectors * signs)[:, top_indices],
        float(covariance.trace()),
    )


def identity_error(whitened: DataFrame, n_components: int) -> float:
    """Return the maximum absolute error between the `whitened` covariance and the identity."""
    if not n_components:
        return 0.0

    def compute_abs_error(i: int, j: int) -> Column:
        return F.abs(covar_pop(col("whitened")[i], col("whitened")[j]) - int(i == j))

    pairs = combinations_with_replacement(range(n_components), 2)
    return max(
        value or 0.0
        for value in whitened.agg(*(compute_abs_error(*pair) for pair in pairs)).first()
    )


def _filter_finite_vectors(source: AliasedFrame, column: str, scale: int) -> DataFrame:
    df = source.rows.withColumn("vector", source[column].cast("array<double>"))
    is_in_range = forall("vector", lambda x: F.abs(x) <= _MAX_GRID_VALUE / scale)
    return df.filter(is_in_range & (size("vector") > 0))


def _compute_moments(vectors: DataFrame, grid: Quantizer) -> np.ndarray:
    """Compute the cross-product matrix, prepending 1 to each vector to get the count and sums."""
    schema = ", ".join(f"{name} long" for name in ("cell", *_LIMB_COLUMNS))
    partial_sums = vectors.mapInArrow(
        partial(_compute_partition_moments, grid=grid), schema
    )
    # Collects one row per pair of dimensions, regardless of the number of vectors.
    totals = (
        partial_sums.groupBy("cell")
        .agg(*(F.sum(name).alias(name) for name in _LIMB_COLUMNS))
        .toArrow()
    )
    limbs = (totals[name].to_numpy().astype(object) for name in _LIMB_COLUMNS)
    cells = sum(limb << (_LIMB_BITS * i) for i, limb in enumerate(limbs))
    moments = np.zeros((grid.dimensions + 1,) * 2, object)
    row, column = np.divmod(totals["cell"].to_numpy(), len(moments))
    moments[row, column] = moments[column, row] = cells
    return moments


def _compute_partition_moments(
    batches: Iterable[pa.RecordBatch], grid: Quantizer
) -> Iterator[pa.RecordBatch]:
    moments = sum(
        cross_products(np.insert(x, 0, 1, axis=1)) for _, x in grid.blocks(batches)
    )
    if not np.ndim(moments):
        return
    row, column = np.triu_indices(len(moments))
    limbs = [
        moments[row, column] >> (_LIMB_BITS * i) for i in range(len(_LIMB_COLUMNS))
    ]
    limbs[:-1] = (limb % (1 << _LIMB_BITS) for limb in limbs[:-1])
    columns = [row * len(moments) + column, *(limb.astype(np.int64) for limb in limbs)]
    yield pa.record_batch(columns, ["cell", *_LIMB_COLUMNS])


def _whiten_batches(
    batches: Iterable[pa.RecordBatch],
    grid: Quantizer,
    n: int,
    sums: np.ndarray,
    projection: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    for block, x in grid.blocks(batches):
        # Subtract the integer part of the mean exactly, so only its fractional part is rounded.
        shifted = x - (sums // n).astype(np.int64)
        remainder = (sums % n).astype(np.int64)
        whitened = (shifted - remainder / n) @ projection
        offsets = np.arange(len(x) + 1, dtype=np.int32) * whitened.shape[1]
        block = block.drop_columns(["vector"])
        block = block.append_column(
            "whitened", pa.ListArray.from_arrays(offsets, whitened.ravel())
        )
        yield block.append_column(
            "deviation", _sum_squared_deviations(shifted, remainder, n)
        )


def _sum_squared_deviations(
    shifted: np.ndarray, remainder: np.ndarray, n: int
) -> pa.Array:
    """Sum `(n * shifted - remainder) ** 2` per row, using Python ints where int64 may overflow."""
    max_abs = int(np.abs(shifted).max())
    dtype = np.int64 if max_abs * max(max_abs, n) * len(remainder) < 2**63 else object
    shifted = shifted.astype(dtype)
    squares = (shifted * shifted).sum(axis=1)
    cross_terms = shifted @ remainder.astype(dtype)
    deviations = n * n * squares.astype(object) - 2 * n * cross_terms.astype(object)
    deviations += sum(value * value for value in remainder.tolist())
    nullable_deviations = np.where(deviations < 10**_DEVIATION_DIGITS, deviations, None)
    return pa.array(nullable_deviations, pa.decimal128(_DEVIATION_DIGITS, 0))
