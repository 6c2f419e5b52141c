"""Whitening of embeddings: project them on their strongest components, each scaled to unit variance.

The components are the leading eigenvectors of the covariance, found by the
Jacobi-Davidson method without ever forming that matrix. Spark only multiplies:
each pass over the vectors returns the covariance times a block of directions.
A small search space on the driver, whose size depends on the dimensions alone,
yields the best pairs in it (Rayleigh-Ritz). Pairs whose residual has fallen to
rounding are locked; for the others the projected correction equations are
solved roughly by MINRES, all columns in one pass per step, and the corrections
widen the search space.

Entries count on a grid: x = floor(64 * c) + 1,000,000. Sums over x are exact, and
vectors are centred before they are multiplied, so the offset costs no digits.

Defined cases: rows are left out if their vector is null or empty, holds a null,
an entry that is not finite or one of 10^12 or more, or has another length than
most vectors. Repeated rows count as often as they occur. A component without
variance has whitened null and explained 0. A deviation beyond a long is null.
With no vectors, or fewer than two different ones, nothing fails.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRID, OFFSET, LARGEST = 64, 1_000_000, 1e12
COMPONENTS = 32
#: Steps of MINRES for each correction, each one pass over the vectors.
INNER_STEPS = 3
_EPS = np.finfo(float).eps


def grid_vectors(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the usable vectors of a batch, and their entries on the grid as longs."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.array(column.value_lengths().fill_null(-1), dtype=np.int64)
    at = np.flatnonzero(lengths == width)
    entries = column.take(pa.array(at)).flatten()
    x = np.array(entries.cast(pa.float64()).fill_null(np.nan), dtype=float).reshape(len(at), width)
    usable = (np.abs(x) < LARGEST).all(axis=1)
    return at[usable], np.floor(GRID * x[usable]).astype(np.int64) + OFFSET


@dataclass
class Grid:
    """What centring needs: vectors n, sums of each dimension, and its mean as a long plus a rest below one."""

    n: int
    sums: np.ndarray
    centre: np.ndarray
    rest: np.ndarray

    @classmethod
    def of(cls, n: int, sums: list[int]) -> Grid:
        centre = [round(s / n) for s in sums]
        rest = [(s - n * c) / n for s, c in zip(sums, centre)]
        return cls(n, np.array(sums, dtype=object), np.array(centre, dtype=np.int64), np.array(rest))

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.centre) - self.rest

    def deviation(self, x: np.ndarray) -> list[int | None]:
        """Exact sums of (n * x - sum)^2 over the dimensions."""
        near = x - self.centre
        over = np.array(self.sums - self.n * self.centre.astype(object), dtype=object)
        largest = self.n * (int(np.abs(near).max(initial=0)) + 1)
        if largest**2 * x.shape[1] < 2**63:
            return ((self.n * near - over.astype(np.int64)) ** 2).sum(axis=1).tolist()
        exact = ((self.n * near.astype(object) - over) ** 2).sum(axis=1)
        return [int(v) if v < 2**63 else None for v in exact]


def vector_width(vectors: DataFrame, vector_col: str) -> int:
    """The most frequent length of the vectors, the larger of equally frequent ones; 0 without any."""
    sizes = vectors.where(F.size(vector_col) > 0).groupBy(F.size(vector_col).alias("w")).count()
    top = sizes.orderBy(F.desc("count"), F.desc("w")).first()
    return top["w"] if top else 0


def _summed(vectors: DataFrame, vector_col: str, width: int, part: Callable[[np.ndarray], np.ndarray], kind: str) -> dict:
    """Add up what `part` makes of the vectors of each batch, cell by cell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            _, x = grid_vectors(batch.column(0), width)
            if len(x):
                value = part(x)
                total = value if total is None else total + value
        if total is not None:
            total = total.ravel()
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "value"])

    cells = vectors.select(vector_col).mapInArrow(run, f"cell long, value {kind}")
    if kind == "long":
        cells = cells.withColumn("value", F.col("value").cast("decimal(38,0)"))
    return dict(cells.groupBy("cell").agg(F.sum("value")).collect())


def measure(vectors: DataFrame, vector_col: str, width: int) -> Grid | None:
    """Count the usable vectors and add up each dimension exactly."""
    sums = _summed(vectors, vector_col, width, lambda x: np.append(x.sum(axis=0), len(x)), "long") if width else {}
    if not sums:
        return None
    return Grid.of(int(sums[width]), [int(sums[i]) for i in range(width)])


def covariance_product(vectors: DataFrame, vector_col: str, grid: Grid) -> Callable[[np.ndarray], np.ndarray]:
    """The function that multiplies the covariance with a block of directions, in one pass over the vectors."""
    width = len(grid.centre)

    def times(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            y = grid.centred(x)
            return y.T @ (y @ block)

        cells = _summed(vectors, vector_col, width, part, "double")
        return np.array([cells[i] for i in range(block.size)]).reshape(block.shape) / grid.n

    return times


def _beside(block: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The part of the block outside the basis, as orthonormal columns; what lies within it is dropped."""
    for _ in range(2):
        block = block - basis @ (basis.T @ block)
        block = block / np.maximum(np.linalg.norm(block, axis=0), 1e-300)
    u, s, _ = np.linalg.svd(block, full_matrices=False)
    new = u[:, s > 1e-8]
    new = new - basis @ (basis.T @ new)
    return np.linalg.qr(new)[0]


def minres(times: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of `times(t) = right`, each column by its own MINRES, all in one product per step."""
    size = np.linalg.norm(right, axis=0)
    v, v_old = right / np.maximum(size, 1e-300), np.zeros_like(right)
    d, d_old, t = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    zero, one = np.zeros(right.shape[1]), np.ones(right.shape[1])
    beta, c, c_old, s, s_old, rest = zero, one, one, zero, zero, size.copy()
    for _ in range(steps):
        w = times(v) - beta * v_old
        alpha = (v * w).sum(axis=0)
        w -= alpha * v
        beta_new = np.linalg.norm(w, axis=0)
        # the two earlier rotations, then the one that removes beta_new
        far, near, diagonal = s_old * beta, c * c_old * beta + s * alpha, c * alpha - s * c_old * beta
        length = np.maximum(np.hypot(diagonal, beta_new), 1e-300)
        c_old, s_old, c, s = c, s, diagonal / length, beta_new / length
        d, d_old = (v - near * d - far * d_old) / length, d
        t += c * rest * d
        rest = -s * rest
        v, v_old, beta = w / np.maximum(beta_new, 1e-300), v, beta_new
    return t


def leading_pairs(
    times: Callable[[np.ndarray], np.ndarray], width: int, wanted: int, inner_steps: int = INNER_STEPS, most_rounds: int = 200
) -> tuple[np.ndarray, np.ndarray]:
    """The `wanted` largest eigenvalues of the symmetric matrix that `times` applies, and their unit eigenvectors.

    Ends when each residual is down to rounding, or the search space has become the whole space.
    """
    wanted = min(wanted, width)
    block, most = min(width, wanted + 8), min(width, 4 * wanted + 16)
    basis = np.linalg.qr(np.random.default_rng(7).standard_normal((width, block)))[0]
    image = times(basis)
    for _ in range(most_rounds):
        small = basis.T @ image
        values, turns = np.linalg.eigh((small + small.T) / 2)
        values, turns = values[::-1], turns[:, ::-1]
        ritz, ritz_image = basis @ turns, image @ turns
        top = slice(0, wanted)
        residual = ritz_image[:, top] - ritz[:, top] * values[top]
        size = np.linalg.norm(residual, axis=0)
        open_ = np.flatnonzero(size > 4 * width * _EPS * max(values[0], 0.0))
        if not len(open_) or basis.shape[1] == width:
            return values[top], _fixed_signs(ritz[:, top])
        if basis.shape[1] + len(open_) > most:
            # keep the best pairs; those already locked are among them
            keep = max(wanted, min(block, most - len(open_)))
            basis, image = ritz[:, :keep], ritz_image[:, :keep]
        # all wanted pairs, locked ones included, are projected out of the corrections
        known, shifts = ritz[:, top], values[open_]

        def projected(t: np.ndarray) -> np.ndarray:
            t = t - known @ (known.T @ t)
            t = times(t) - shifts * t
            return t - known @ (known.T @ t)

        new = _beside(minres(projected, -residual[:, open_], inner_steps), basis)
        if new.shape[1] < min(len(open_), width - basis.shape[1]):
            more = np.random.default_rng(basis.shape[1]).standard_normal((width, len(open_) - new.shape[1]))
            new = np.hstack((new, _beside(more, np.hstack((basis, new)))))
        new = new[:, : width - basis.shape[1]]
        basis, image = np.hstack((basis, new)), np.hstack((image, times(new)))
    raise RuntimeError(f"{len(open_)} components did not reach double precision in {most_rounds} rounds")


def _fixed_signs(vectors: np.ndarray) -> np.ndarray:
    """Each column with its largest entry positive."""
    largest = vectors[np.abs(vectors).argmax(axis=0), np.arange(vectors.shape[1])]
    return vectors * np.where(largest < 0, -1.0, 1.0)


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector and component, the components numbered from 1 by falling variance.

    n: usable vectors; deviation: exact sum over dimensions of (n * x - sum of x)^2;
    whitened: the centred vector on the component, over the component's standard
    deviation; explained: its share of the variance; identity_error: how far any
    entry of the whitened vectors' covariance is from the identity matrix.
    """
    id_type = vectors.schema[id_col].dataType.simpleString()
    schema = (
        f"`{id_col}` {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
    width = vector_width(vectors, vector_col)
    grid = measure(vectors, vector_col, width)
    if grid is None:
        return vectors.sparkSession.createDataFrame([], schema)
    times = covariance_product(vectors, vector_col, grid)
    values, directions = leading_pairs(times, width, components)
    varied = values > width * _EPS * max(values[0], 0.0)
    scale = np.where(varied, 1 / np.sqrt(np.where(varied, values, 1.0)), np.nan)
    known = directions[:, varied] * scale[varied]
    identity_error = float(np.abs(known.T @ times(known) - np.eye(known.shape[1])).max()) if varied.any() else 0.0
    trace = _summed(vectors, vector_col, width, lambda x: np.array([(grid.centred(x) ** 2).sum()]), "double")[0] / grid.n
    explained = np.where(varied, values / trace if trace else 0.0, 0.0)
    scaled, count = directions * scale, len(values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, x = grid_vectors(batch.column(1), width)
            whitened = (grid.centred(x) @ scaled).ravel()
            rows = np.repeat(np.arange(len(x)), count)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(at[rows])),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(rows), grid.n)),
                    pa.array(grid.deviation(x), pa.int64()).take(pa.array(rows)),
                    pa.array(whitened, mask=np.isnan(whitened)),
                    pa.array(np.tile(explained, len(x))),
                    pa.array(np.full(len(rows), identity_error)),
                ],
                [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return vectors.select(id_col, vector_col).mapInArrow(run, schema)


def whitened_embeddings(spark, folder: str) -> DataFrame:
    """All usable embeddings on their 32 strongest components, whitened."""
    return whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
