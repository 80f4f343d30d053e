"""Whiten embeddings using a covariance matrix that is exact up to the final division.

Entries are quantised to integers ``x``. For ``n`` distinct vectors with sum ``S``, the centred
values ``n * x - S`` are also integers. Sums of squares are computed for each dimension and each
pairwise sum, and the polarisation identity, ``2 cov(a, b) = var(a + b) - var(a) - var(b)``, gives
the off-diagonal entries. With no intermediate rounding, these differences lose no precision and
the result is independent of partitioning.

Null vectors and vectors with null or non-finite entries are dropped. Short or empty vectors are
zero-padded. Vectors are deduplicated for fitting, but every duplicate is whitened.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.llm.batches import limit_arrow_batch_size, with_struct_fields
from airside.storage import exists, materialize, read_text, write_text

SCALE = 256

# Arbitrary-precision integers are split into limbs of LIMB_BITS bits. The product of two pairwise
# limb sums takes 50 bits, so ROWS_PER_BATCH such products can be summed without overflowing a long.
LIMB_BITS = 24
ROWS_PER_BATCH = 2048

_DECIMAL_LIMIT = 10**38


@dataclass(frozen=True)
class Centroid:
    """The exact mean of a set of vectors, stored as their ``count`` and per-dimension ``sums``."""

    count: int
    sums: tuple[int, ...]

    def offsets(self, vectors: pa.ListArray) -> Iterator[np.ndarray]:
        """Yield ``n * x - S`` in batches, with one row per dimension and one column per vector."""
        for start in range(0, len(vectors), ROWS_PER_BATCH):
            values = _to_matrix(vectors[start : start + ROWS_PER_BATCH], len(self.sums))
            upper_bound = self.count * _max_abs(values) + max(
                map(abs, self.sums), default=0
            )
            dtype = np.int64 if upper_bound < 2**63 else object
            yield self.count * values.astype(dtype) - np.array(self.sums, dtype)[
                :, None
            ]


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening model. All values are in units of ``1 / scale``.

    Each row of ``axes`` is a unit eigenvector of ``covariance``, in descending order of
    ``eigenvalues``. ``identity_error`` is the maximum absolute difference between the measured
    covariance of the whitened training vectors and the identity matrix.
    """

    scale: int
    centre: Centroid
    covariance: np.ndarray
    eigenvalues: np.ndarray
    axes: np.ndarray
    identity_error: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.eigenvalues / np.trace(self.covariance)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model at full precision to a new JSON file on any file system Spark supports."""
        if exists(spark, path):
            raise FileExistsError(path)
        write_text(spark, path, json.dumps(asdict(self), default=np.ndarray.tolist))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        """Load a saved model, so that new vectors are projected onto the same axes."""
        if (text := read_text(spark, path)) is None:
            raise FileNotFoundError(path)
        saved = json.loads(text)
        centroid = Centroid(saved["centre"]["count"], tuple(saved["centre"]["sums"]))
        covariance, axes = (
            np.reshape(saved[name], (len(saved[name]), len(centroid.sums)))
            for name in ("covariance", "axes")
        )
        eigenvalues = np.array(saved["eigenvalues"])
        return cls(
            saved["scale"],
            centroid,
            covariance,
            eigenvalues,
            axes,
            saved["identity_error"],
        )


def fit_whitening(
    vectors: DataFrame, components: int | None = None, scale: int = SCALE
) -> Whitening:
    """Fit the top ``components`` (default: all) to the distinct quantised ``embedding`` values.

    Zero-variance directions are excluded, so fewer than two distinct vectors yield no components.
    Each axis is oriented so that its largest-magnitude entry is positive. Only per-dimension and
    per-pair aggregates are collected to the driver.
    """
    distinct = (
        vectors.filter(_is_finite_embedding())
        .select(_quantise_embedding(scale).alias("x"))
        .distinct()
    )
    train_df = materialize(distinct, "vectors")
    limit_arrow_batch_size(vectors.sparkSession)
    centroid = _compute_centroid(train_df)
    covariance = _compute_covariance(train_df, centroid)

    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    tolerance = np.trace(covariance) * len(covariance) * np.finfo(float).eps
    top_indices = np.flatnonzero(eigenvalues > tolerance)[::-1][:components]
    eigenvalues = eigenvalues[top_indices]
    axes = eigenvectors.T[top_indices]
    for axis in axes:
        axis *= np.sign(axis[np.abs(axis).argmax()])
    error = _identity_error(
        train_df, centroid, _build_projection_matrix(centroid, eigenvalues, axes)
    )
    return Whitening(scale, centroid, covariance, eigenvalues, axes, error)


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Keep rows with a valid ``embedding`` and add ``whitened``, with one value per component.

    Also adds ``deviation``, the exact sum of ``(n * x - S) ** 2``, which is null if it exceeds 38
    digits. Entries beyond the model's dimensions are ignored.
    """
    centroid = model.centre
    projection = _build_projection_matrix(model.centre, model.eigenvalues, model.axes)

    @F.arrow_udf("whitened array<double>, deviation decimal(38, 0)")
    def project(batch: pa.Array) -> pa.Array:
        whitened, deviations = [], []
        for offsets in centroid.offsets(batch):
            whitened.extend((projection @ offsets.astype(float)).T)
            deviations.extend(
                _sums_of_squares([limb.T for limb in _split_into_limbs(offsets)])
            )
        in_range = [total if total < _DECIMAL_LIMIT else None for total in deviations]
        fields = pa.array(whitened, pa.list_(pa.float64())), pa.array(
            in_range, pa.decimal128(38)
        )
        return pa.StructArray.from_arrays(fields, ["whitened", "deviation"])

    limit_arrow_batch_size(vectors.sparkSession)
    # The UDF is deterministic; the flag prevents Spark from re-evaluating it for a filter.
    projected = project.asNondeterministic()(_quantise_embedding(model.scale))
    return with_struct_fields(vectors.filter(_is_finite_embedding()), projected)


def _is_finite_embedding() -> Column:
    # Spark orders NaN above infinity, so this also rejects NaN.
    return F.forall("embedding", lambda entry: F.abs(entry) < math.inf)


def _quantise_embedding(scale: int) -> Column:
    """Multiply each entry by ``scale`` and floor it to a long, clamping on overflow."""
    return F.transform("embedding", lambda entry: F.floor(entry.cast("double") * scale))


def _compute_centroid(train_df: DataFrame) -> Centroid:
    # Prepend 1 so that the first sum is the row count.
    entries = train_df.select(F.posexplode(F.array_prepend("x", 1)))
    totals = entries.groupBy("pos").agg(F.sum(F.col("col").cast("decimal(28, 0)")))
    count, *sums = [int(total) for _, total in sorted(totals.collect())] or [0]
    return Centroid(count, tuple(sums))


def _compute_covariance(train_df: DataFrame, centroid: Centroid) -> np.ndarray:
    """Compute each covariance from the variances of two dimensions and of their sum."""
    i, j = np.triu_indices(len(centroid.sums))
    squares = _sum_centred_squares(train_df, centroid, len(i))
    diagonal = squares[i == j]
    doubled = np.where(i == j, 2 * squares, squares - diagonal[i] - diagonal[j])
    covariance = np.zeros((len(diagonal), len(diagonal)))
    covariance[i, j] = covariance[j, i] = doubled / (2 * centroid.count**3)
    return covariance


def _sum_centred_squares(
    train_df: DataFrame, centroid: Centroid, n_cells: int
) -> np.ndarray:
    """Compute the centred sum of squares for each dimension and each pairwise sum of dimensions."""

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_cells, object)
        for batch in batches:
            for limbs in map(_split_into_limbs, centroid.offsets(batch["x"])):
                rows = (
                    [_pair_sums(limb[i:]) for limb in limbs]
                    for i in range(len(centroid.sums))
                )
                totals += np.concatenate([_sums_of_squares(row) for row in rows])
        for index, limb in enumerate(_split_into_limbs(totals)):
            columns = {
                "cell": np.arange(n_cells),
                "place": np.full(n_cells, index),
                "limb": limb,
            }
            yield pa.record_batch(columns)

    squares = np.zeros(n_cells, object)
    if n_cells:
        partial_sums = train_df.mapInArrow(
            sum_batches, "cell bigint, place bigint, limb bigint"
        )
        summed = partial_sums.groupBy("cell", "place").sum("limb")
        cells, limb_indices, limbs = map(np.array, summed.toArrow())
        np.add.at(
            squares,
            cells,
            limbs.astype(object) << (LIMB_BITS * limb_indices).astype(object),
        )
    return squares


def _identity_error(
    train_df: DataFrame, centroid: Centroid, projection: np.ndarray
) -> float:
    size = len(projection)
    if not size:
        return 0.0

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        products = np.zeros((size, size))
        for batch in batches:
            for offsets in centroid.offsets(batch["x"]):
                whitened = projection @ offsets.astype(float)
                products += whitened @ whitened.T
        yield pa.record_batch(
            {"cell": np.arange(size * size), "product": products.ravel()}
        )

    identity = (F.col("cell") % (size + 1) == 0).cast("int")
    errors = (
        train_df.mapInArrow(sum_outer_products, "cell bigint, product double")
        .groupBy("cell")
        .agg(F.abs(F.sum("product") / centroid.count - identity).alias("error"))
    )
    return pc.max(errors.toArrow()["error"]).as_py()


def _build_projection_matrix(
    centroid: Centroid, eigenvalues: np.ndarray, axes: np.ndarray
) -> np.ndarray:
    """Build the matrix that maps centred values ``n * x - S`` to whitened values."""
    return axes / (centroid.count * np.sqrt(eigenvalues))[:, None]


def _to_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    has_value = np.arange(max(dimensions, lengths.max())) < lengths[:, None]
    matrix = np.zeros(has_value.shape, np.int64)
    matrix[has_value] = vectors.flatten().to_numpy()
    return np.ascontiguousarray(matrix.T[:dimensions])


def _pair_sums(rows: np.ndarray) -> np.ndarray:
    """Add the first row to each subsequent row, leaving the first row unchanged."""
    sums = rows + rows[0]
    sums[0] = rows[0]
    return sums


def _max_abs(values: np.ndarray) -> int:
    return max(int(values.max(initial=0)), -int(values.min(initial=0)))


def _split_into_limbs(values: np.ndarray) -> list[np.ndarray]:
    """Split integers into limbs, least significant first. The last limb carries the sign."""
    top_index = _max_abs(values).bit_length() // LIMB_BITS
    lower_limbs = (
        (values >> LIMB_BITS * i) & (2**LIMB_BITS - 1) for i in range(top_index)
    )
    return [
        limb.astype(np.int64)
        for limb in (*lower_limbs, values >> LIMB_BITS * top_index)
    ]


def _sums_of_squares(limbs: list[np.ndarray]) -> np.ndarray:
    """Return the exact sum of squares of each row, as Python integers."""
    return sum(
        np.einsum("ij,ij->i", left, right).astype(object)
        << LIMB_BITS * (left_index + right_index)
        for (left_index, left), (right_index, right) in product(
            enumerate(limbs), repeat=2
        )
    )
