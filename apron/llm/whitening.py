"""Whitening: vectors as a few uncorrelated components of unit variance.

Means and covariance are summed over all vectors by Spark; only matrices of the vectors'
width reach the driver. There a contour integral projects onto the eigenvalues of an
interval: its quadrature solves the covariance, shifted by complex numbers, for a block of
vectors, and a Rayleigh-Ritz step extracts the components. The signs of the pivots of a
shifted covariance count how many eigenvalues an interval holds, so none can be missed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Components kept at most.
COMPONENTS = 8
#: Nodes of the quadrature on the upper half of the contour.
_NODES = 8
#: Variances below this share of the total are rounding errors.
_NOTHING = 1e-13


@dataclass(frozen=True)
class Whitening:
    """Fitted over `n` vectors with these `sums`: unit `components` as rows, their `variances`, and the `total` variance."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float


def _above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed `shift`: as many as it has positive pivots after the shift."""
    left = matrix - shift * np.eye(len(matrix))
    tiny = np.finfo(float).eps * max(np.abs(left).max(), np.finfo(float).tiny)
    found = 0
    while len(left):
        pivot = left[0, 0] if abs(left[0, 0]) > tiny else tiny
        found += pivot > 0
        left = left[1:, 1:] - np.outer(left[1:, 0], left[0, 1:] / pivot)
    return found


def _interval(matrix: np.ndarray, wanted: int) -> tuple[float, float, int]:
    """An interval with the `wanted` largest eigenvalues, and how many it holds: more only if they can't be told apart."""
    bound = np.abs(matrix).sum(1).max() * 1.01
    low, high = -bound, bound
    inside = len(matrix)
    while inside > wanted and high - low > 1e-12 * bound:
        middle = (low + high) / 2
        above = _above(matrix, middle)
        if above >= wanted:
            low, inside = middle, above
        else:
            high = middle
    # Away from the last eigenvalue inside, as far as no other one comes in.
    steps = bound / 4.0 ** np.arange(1, 20)
    low = next((low - step for step in steps if _above(matrix, low - step) == inside), low)
    return low, bound, inside


def _in_interval(matrix: np.ndarray, low: float, high: float, inside: int) -> tuple[np.ndarray, np.ndarray]:
    """The `inside` eigenvalues between `low` and `high`, falling, and their unit eigenvectors as columns."""
    size = len(matrix)
    centre, radius = (low + high) / 2, (high - low) / 2
    angles = np.pi * (np.arange(_NODES) + 0.5) / _NODES
    scale = np.abs(matrix).max()
    # Neighbours outside the interval fade slowly, so the block has room for some of them.
    block = np.random.default_rng(0).normal(size=(size, min(size, 2 * inside + 8)))
    for _ in range(60):
        projected = np.zeros_like(block)
        for angle in angles:
            turn = radius * np.exp(1j * angle)
            projected += (turn * np.linalg.solve((centre + turn) * np.eye(size) - matrix, block)).real / _NODES
        basis, _ = np.linalg.qr(projected)
        values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
        block = (basis @ turned)[:, ::-1]
        values = values[::-1]
        missed = np.abs(matrix @ block[:, :inside] - block[:, :inside] * values[:inside]).max()
        if missed <= 1e-14 * size * scale:
            break
    if np.count_nonzero(values > low) != inside:
        raise ArithmeticError(f"{np.count_nonzero(values > low)} of {inside} eigenvalues found")
    return values[:inside], block[:, :inside]


def principal_components(covariance: np.ndarray, wanted: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The `wanted` largest eigenvalues, falling, and their unit eigenvectors as rows; without directions that have no variance."""
    total = np.trace(covariance)
    wanted = min(wanted, len(covariance))
    if not wanted or total <= 0:
        return np.zeros(0), np.zeros((0, len(covariance)))
    scaled = covariance / total
    values, vectors = _in_interval(scaled, *_interval(scaled, wanted))
    some = values[:wanted] > _NOTHING
    return values[:wanted][some] * total, vectors.T[:wanted][some]


def _vectors(column: pa.ListArray, width: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the rows whose vectors are whole, finite and `width` wide, and these vectors."""
    sizes = column.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(sizes == width)
    values = column.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    found = values.reshape(len(rows), width)
    finite = np.isfinite(found).all(1)
    return rows[finite], found[finite]


def _sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Number of vectors of the commonest width (the greatest, if tied), and their sums."""

    def add_up(batches):
        found = {}
        for batch in batches:
            column = batch.column(0)
            for width in set(column.value_lengths().drop_null().to_pylist()) - {0}:
                _, values = _vectors(column, width)
                n, sums = found.get(width, (0, 0))
                found[width] = n + len(values), sums + values.sum(0)
        for width, (n, sums) in found.items():
            columns = [pa.array([width] * width, pa.int32()), pa.array(range(width), pa.int32()), pa.array([n] * width, pa.int64()), pa.array(sums)]
            yield pa.RecordBatch.from_arrays(columns, names=["width", "at", "n", "value"])

    parts = vectors.mapInArrow(add_up, "width int, at int, n long, value double")
    # One row for each entry of a vector.
    rows = parts.groupBy("width", "at").agg(F.sum("n").alias("n"), F.sum("value").alias("value")).where("n > 0")
    found = rows.orderBy("width", "at").toPandas()
    if not len(found):
        return 0, np.zeros(0)
    n, width = max(zip(found["n"], found["width"]))
    return int(n), found.loc[found["width"] == width, "value"].to_numpy()


def _covariance(vectors: DataFrame, n: int, centre: np.ndarray) -> np.ndarray:
    """Covariance (divisor n) of the vectors as wide as `centre`, which is taken off before they are multiplied."""
    width = len(centre)
    names = [f"c{i}" for i in range(width)]

    def add_up(batches):
        found = np.zeros((width, width))
        for batch in batches:
            _, values = _vectors(batch.column(0), width)
            values = values - centre
            found += values.T @ values
        yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int32()), *map(pa.array, found)], names=["at", *names])

    schema = T.StructType([T.StructField("at", T.IntegerType()), *(T.StructField(c, T.DoubleType()) for c in names)])
    rows = vectors.mapInArrow(add_up, schema).groupBy("at").agg(*(F.sum(c).alias(c) for c in names))
    found = rows.orderBy("at").toPandas()[names].to_numpy() / n
    return (found + found.T) / 2


def fit_whitening(docs: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """Means and principal components of all vectors in column `vector`, an array of numbers.

    Null vectors, vectors with a null or non-finite entry, and vectors of another width than the
    commonest take no part.
    """
    vectors = docs.select(F.col(f"`{vector}`").cast("array<double>").alias("vector"))
    n, sums = _sums(vectors)
    if not n:
        return Whitening(0, sums, np.zeros((0, 0)), np.zeros(0), 0.0)
    covariance = _covariance(vectors, n, sums / n)
    variances, found = principal_components(covariance, components)
    return Whitening(n, sums, found, variances, float(np.trace(covariance)))


def whiten(docs: DataFrame, fitted: Whitening, keep: list[str], vector: str = "embedding") -> DataFrame:
    """`keep` columns and `whitened`, an array with one value per component, for every vector that `fit_whitening` takes.

    Over the fitted vectors, the values of a component have mean 0 and variance 1, and those of
    two components are uncorrelated. Repeated rows stay; an empty table gives an empty one, and
    vectors without any variance give empty arrays.
    """
    width, centre = len(fitted.sums), fitted.sums / max(1, fitted.n)
    weights = (fitted.components / np.sqrt(fitted.variances)[:, None]).T

    def project(batches):
        for batch in batches:
            rows, values = _vectors(batch.column(batch.num_columns - 1), width)
            found = (values - centre) @ weights if len(weights) else np.zeros((len(rows), 0))
            edges = np.arange(len(rows) + 1, dtype=np.int32) * found.shape[1]
            kept = [column.take(pa.array(rows)) for column in batch.columns[:-1]]
            lists = pa.ListArray.from_arrays(pa.array(edges), pa.array(found.ravel()))
            yield pa.RecordBatch.from_arrays([*kept, lists], names=schema.names)

    schema = T.StructType([docs.schema[c] for c in keep]).add("whitened", T.ArrayType(T.DoubleType()))
    columns = [F.col(f"`{c}`") for c in keep]
    return docs.select(*columns, F.col(f"`{vector}`").cast("array<double>").alias("__vector")).mapInArrow(project, schema)


def whitening_error(whitened: DataFrame) -> float:
    """Largest difference of the covariance of `whitened` arrays from the identity; 0 without any."""
    vectors = whitened.select("whitened")
    n, sums = _sums(vectors)
    if not n:
        return 0.0
    return float(np.abs(_covariance(vectors, n, sums / n) - np.eye(len(sums))).max())
