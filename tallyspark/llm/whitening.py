"""Whitening of embeddings along their leading principal components.

Spark reduces the embeddings to one covariance matrix. Its leading eigenvalues
are then isolated by slicing the spectrum: a symmetric factorisation of the
matrix less a shift tells how many eigenvalues lie above the shift. Inside its
slice each eigenvector is found by Rayleigh quotient iteration, and two more
counts confirm its number.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.store import written

# Entries are kept as whole numbers of this fraction of one.
STEPS = 256
# Diagonal pivots are taken while they reach this share of the largest entry, (1 + sqrt(17)) / 8.
PIVOT = 0.6403882032022076
# Relative distance below which two eigenvalues count as equal.
SAME = 1e-13


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are greater than ``shift``.

    ``matrix - shift`` is factorised as L D L' with pivots of size one or two.
    By Sylvester's law D has as many positive eigenvalues.
    """
    a = matrix - shift * np.eye(len(matrix))
    positive = 0
    while len(a):
        diagonal = np.abs(np.diag(a))
        p = int(diagonal.argmax())
        i, j = divmod(int(max(a.argmax(), a.argmin(), key=lambda place: abs(a.flat[place]))), len(a))
        if a[i, j] == 0:
            break
        pivots = [p] if diagonal[p] >= PIVOT * abs(a[i, j]) else sorted((i, j))
        for place, pivot in zip((len(a) - 1, len(a) - 2), reversed(pivots)):
            a[[pivot, place]] = a[[place, pivot]]
            a[:, [pivot, place]] = a[:, [place, pivot]]
        rest = len(a) - len(pivots)
        block, side = a[rest:, rest:], a[:rest, rest:]
        # a pivot of size two has a negative determinant, and so one eigenvalue of either sign
        positive += 1 if len(pivots) == 2 else int(block[0, 0] > 0)
        a = a[:rest, :rest] - side @ np.linalg.solve(block, side.T)
    return positive


def _orthogonal(vector: np.ndarray, found: np.ndarray) -> np.ndarray:
    """``vector`` without its parts along the columns of ``found``, at length one."""
    for _ in range(2):
        vector = vector - found @ (found.T @ vector)
    return vector / np.linalg.norm(vector)


def _refine(matrix: np.ndarray, value: float, found: np.ndarray, start: np.ndarray, rounds: int = 12) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from ``value``, kept apart from the vectors already found."""
    size = np.abs(matrix).max()
    vector = _orthogonal(start, found)
    for step in range(rounds):
        shifted = matrix - value * np.eye(len(matrix))
        try:
            solved = np.linalg.solve(shifted, vector)
        except np.linalg.LinAlgError:
            solved = np.linalg.solve(shifted + SAME * size * np.eye(len(matrix)), vector)
        vector = _orthogonal(solved / np.linalg.norm(solved), found)
        if step:
            value = float(vector @ matrix @ vector)
        if np.linalg.norm(matrix @ vector - value * vector) <= 1e-15 * len(matrix) * size:
            break
    return float(vector @ matrix @ vector), vector


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` greatest eigenvalues of a covariance matrix, falling, and their unit eigenvectors as columns.

    Eigenvalues that are zero but for rounding are left out. Equal eigenvalues
    get orthogonal vectors of their common space.
    """
    dims = len(matrix)
    values, vectors = np.zeros(0), np.zeros((dims, 0))
    top = float(np.abs(matrix).sum(axis=1).max(initial=0.0))
    least = top * dims * np.finfo(float).eps
    starts = np.random.default_rng(0)
    for number in range(1, min(count, dims) + 1):
        low, high = least, top * (1 + SAME) + least
        if top == 0 or count_above(matrix, low) < number:
            break
        above_low, above_high = count_above(matrix, low), 0
        while True:
            middle = (low + high) / 2
            above = count_above(matrix, middle)
            low, high, above_low, above_high = (
                (middle, high, above, above_high) if above >= number else (low, middle, above_low, above)
            )
            equal = high - low <= SAME * top
            if not equal and (above_low - above_high > 1 or high - low > 0.1 * high):
                continue
            value, vector = _refine(matrix, (low + high) / 2, vectors, starts.standard_normal(dims))
            near = 4 * SAME * top
            if equal or (count_above(matrix, value - near) >= number > count_above(matrix, value + near)):
                break
        values, vectors = np.append(values, value), np.column_stack([vectors, vector])
    return values, vectors


@dataclass
class Whitener:
    """Means and leading components of a set of vectors.

    ``sums`` holds the exact sums of the ``n`` distinct vectors the components
    were fitted on, ``variance`` the total variance, and ``identity_error`` how
    far the whitened vectors' covariance is from the identity.
    """

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    variance: float
    identity_error: float = 0.0

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums.astype(float) / self.n) @ (self.vectors / np.sqrt(self.values))


def whole_steps(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """The rows with a usable vector, and the vector ``x`` in whole steps.

    Rows whose vector is missing, empty or has a missing or non-finite entry
    are dropped.
    """
    entry = lambda c: c.cast("double")
    usable = F.forall(column, lambda c: F.coalesce(F.abs(entry(c)) < float("inf"), F.lit(False)))
    return vectors.where(usable & (F.size(column) > 0)).withColumn("x", F.transform(column, lambda c: F.floor(entry(c) * STEPS)))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy())


def _products(rows: DataFrame, centred, width: int) -> np.ndarray:
    """Sum of the outer products of ``centred(x)`` over all rows, added up per task and then per cell."""

    def partial(batches):
        total = np.zeros((width, width))
        for batch in batches:
            if len(batch):
                part = centred(_matrix(batch["x"]))
                total += part.T @ part
        yield pd.DataFrame({"cell": np.arange(width * width), "value": total.ravel()})

    cells = rows.select("x").mapInPandas(partial, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    out = np.zeros(width * width)
    for row in cells.collect():
        out[row["cell"]] = row["value"]
    return out.reshape(width, width)


def fit(steps: DataFrame, components: int = 4) -> Whitener | None:
    """Learn the leading components from the distinct vectors ``x``; nothing for an empty table.

    All vectors must have one length. Only sums, one covariance matrix and one
    small check matrix reach the driver.
    """
    distinct = written(steps.select("x").distinct(), "distinct-vectors")

    def partial(batches):
        n, sums = 0, 0
        for batch in batches:
            if len(batch):
                n, sums = n + len(batch), sums + _matrix(batch["x"]).sum(axis=0)
        if n:
            yield pd.DataFrame({"place": np.arange(len(sums)), "total": sums, "n": n})

    totals = distinct.mapInPandas(partial, "place int, total long, n long").groupBy("place").agg(F.sum("total"), F.sum("n"))
    rows = sorted(totals.collect())
    if not rows:
        return None
    if len({row[2] for row in rows}) > 1:
        raise ValueError("the vectors differ in length")
    n, sums = rows[0][2], np.array([row[1] for row in rows], dtype=np.int64)
    mean = sums.astype(float) / n
    covariance = _products(distinct, lambda x: x - mean, len(sums)) / n
    values, vectors = leading_components((covariance + covariance.T) / 2, components)
    whitener = Whitener(n, sums, values, vectors, float(np.trace(covariance)))
    if len(values):
        check = _products(distinct, whitener.whiten, len(values)) / n
        whitener.identity_error = float(np.abs(check - np.eye(len(values))).max())
    return whitener


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """Project every usable vector on the leading components and scale each to variance one.

    Returns one row per row of ``vectors`` and component: ``vec_id``,
    ``component`` (from 1, by falling variance), ``n`` (distinct vectors),
    ``deviation`` (exact sum over the dimensions of ``(n * x - sum) ** 2``),
    ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error``. Repeated rows are returned as often as they occur but
    count once in the fit. Rows without a usable vector, and components
    without variance, are left out. Other columns are ignored. Vectors of
    different lengths, and deviations beyond 64 bits, are errors.
    """
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    steps = whole_steps(vectors).select("vec_id", "x")
    model = fit(steps, components)
    if model is None or not len(model.values):
        return vectors.sparkSession.createDataFrame([], schema)
    shares = model.values / model.variance

    def project(batches):
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch["x"])
            if model.n * float(np.abs(x).max()) + float(np.abs(model.sums).max()) > (2**63 / x.shape[1]) ** 0.5:
                apart = x.astype(object) * model.n - model.sums.astype(object)
            else:
                apart = x * model.n - model.sums
            deviation = np.array((apart * apart).sum(axis=1).tolist(), dtype=np.int64)
            k = len(shares)
            yield pd.DataFrame(
                {
                    "vec_id": batch["vec_id"].repeat(k),
                    "component": np.tile(np.arange(1, k + 1), len(batch)),
                    "n": model.n,
                    "deviation": deviation.repeat(k),
                    "whitened": model.whiten(x).ravel(),
                    "explained": np.tile(shares, len(batch)),
                    "identity_error": model.identity_error,
                }
            )

    return steps.mapInPandas(project, schema)
