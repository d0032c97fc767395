"""Whitening of embeddings: uncorrelated components of unit variance, largest first.

The covariance is summed on the executors from whole numbers, so its sums don't depend
on how the rows are divided. Its leading eigenvalues are then found by slicing the
spectrum: the signs of the pivots of an LDLᵀ factorisation of the covariance minus a
shift tell how many eigenvalues exceed the shift. Halving intervals by these counts
isolates each eigenvalue, Rayleigh quotient iteration finds it in a few steps, and two
more counts prove that it has the number it is given. Only a matrix as wide as the
vectors reaches the driver.

Rules: vectors that are null or empty or hold null or non-finite entries are left out, as
are those of another length than most (the longer one on a tie). Equal vectors count once
when fitting, and every row gets its components. Components without variance are left
out, so vectors that are all equal give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.session import work_root

# Entries are rounded down to whole multiples of one part in this many.
STEPS = 256


def whole_steps(vector: Column) -> Column:
    """Entries as whole numbers of steps; null unless all are finite and there is one at least."""
    finite = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")))
    return F.when((F.size(vector) > 0) & finite,
                  F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS).cast("long")))


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of lists of equal length as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sums(vectors: DataFrame, centre: np.ndarray | None, width: int) -> np.ndarray:
    """Sums over all rows: of (1, entries), or with a centre of (1, entries - centre) times itself.

    The products are exact while their sums stay under 2 ** 53.
    """
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1 if centre is None else width + 1, width + 1))
        for batch in batches:
            if batch.num_rows:
                x = np.insert(_matrix(batch.column(0)).astype(float), 0, 1, axis=1)
                if centre is None:
                    total += x.sum(0)
                else:
                    x[:, 1:] -= centre
                    total += x.T @ x
        yield pa.RecordBatch.from_pydict({"i": pa.array(range(len(total)), pa.int32()), "sums": list(total)},
                                         schema=pa.schema([("i", pa.int32()), ("sums", pa.list_(pa.float64()))]))

    rows = (vectors.mapInArrow(partial, "i int, sums array<double>").select("i", F.posexplode("sums").alias("j", "s"))
            .groupBy("i", "j").agg(F.sum("s").alias("s")).toPandas())
    out = np.zeros((1 if centre is None else width + 1, width + 1))
    out[rows["i"], rows["j"]] = rows["s"]
    return out


def above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``: the positive pivots of LDLᵀ.

    Each step takes the largest entry of the diagonal as pivot, or a block of two rows
    if an entry beside it is much larger; such a block has one positive eigenvalue.
    """
    a, count = matrix - shift * np.eye(len(matrix)), 0
    while len(a):
        i = int(np.abs(np.diag(a)).argmax())
        r, s = divmod(int(np.abs(a).argmax()), len(a))
        if a[r, s] == 0:
            break
        if abs(a[i, i]) >= 0.64 * abs(a[r, s]):
            pivots, count = [i], count + int(a[i, i] > 0)
        else:
            pivots, count = [r, s], count + 1
        rest = np.delete(np.arange(len(a)), pivots)
        side = a[np.ix_(rest, pivots)]
        a = a[np.ix_(rest, rest)] - side @ np.linalg.solve(a[np.ix_(pivots, pivots)], side.T)
        a = (a + a.T) / 2
    return count


def _iterate(matrix: np.ndarray, shift: float, found: list[np.ndarray], noise: float) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from ``shift``, at right angles to the vectors found before."""
    v = np.random.default_rng(len(found)).normal(size=len(matrix))
    for step in range(30):
        try:
            v = np.linalg.solve(matrix - shift * np.eye(len(matrix)), v)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue
            v = np.linalg.solve(matrix - (shift + noise) * np.eye(len(matrix)), v)
        for u in found + found:
            v -= (u @ v) * u
        v /= np.linalg.norm(v)
        value = float(v @ matrix @ v)
        if np.linalg.norm(matrix @ v - value * v) <= noise:
            return value, v
        if step:  # the first step, from within the interval, only picks the vector
            shift = value
    return value, v


def leading_components(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues over 0 of a covariance and their unit vectors (as rows), largest first."""
    top = float(np.abs(matrix).sum(1).max()) if len(matrix) else 0.0
    noise, values, found = 4 * len(matrix) * np.finfo(float).eps * top, [], []
    while len(found) < min(k, len(matrix)) and above(matrix, 4 * noise) > len(found):
        number = len(found) + 1
        low, high = 4 * noise, 2 * top
        n_low, n_high = above(matrix, low), 0
        while True:
            alone = n_low == number and n_high == number - 1
            if alone or high - low <= noise:  # isolated, or one of several that are equal
                value, v = _iterate(matrix, (low + high) / 2, found, noise)
                if low - noise <= value <= high + noise and (
                        above(matrix, value - 2 * noise) >= number > above(matrix, value + 2 * noise)):
                    break
                if high - low <= noise:
                    raise ArithmeticError(f"eigenvalue {number} could not be certified")
            middle = (low + high) / 2
            n = above(matrix, middle)
            if n >= number:
                low, n_low = middle, n
            else:
                high, n_high = middle, n
        values.append(value)
        found.append(v)
    return np.array(values), np.array(found).reshape(len(found), len(matrix))


@dataclass
class Whitening:
    """A fitted whitening: ``n`` different vectors with their ``sums``, and the components."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray
    identity_error: float


def fit(vectors: DataFrame, k: int = 4) -> Whitening:
    """Components of the different vectors in column ``x`` (whole numbers, equal lengths)."""
    work_root(vectors.sparkSession)
    different = vectors.select("x").distinct().checkpoint()
    first = different.first()
    if first is None:
        return Whitening(0, np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    width = len(first["x"])
    n, *sums = _sums(different, None, width)[0]
    products = _sums(different, np.round(np.array(sums) / n), width)
    left = products[0, 1:] / n
    covariance = products[1:, 1:] / n - np.outer(left, left)
    values, found = leading_components(covariance, k)
    scaled = found / np.sqrt(values)[:, None]
    error = np.abs(scaled @ covariance @ scaled.T - np.eye(len(values))).max(initial=0.0)
    return Whitening(int(n), np.array(sums).astype(np.int64), values, found,
                     values / max(np.trace(covariance), np.finfo(float).tiny), float(error))


def whiten(embeddings: DataFrame, k: int = 4, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Whitened components of every vector, one row for each of the first ``k``.

    Returns (id, component, n, deviation, whitened, explained, identity_error): ``n`` is
    the number of different vectors, ``deviation`` the squared distance from their mean
    times n squared (null beyond the range of a long), ``explained`` the component's share
    of all variance and ``identity_error`` how far the covariance of the result is from
    that of uncorrelated components.
    """
    rows = embeddings.select(F.col(id_col).alias("id"), whole_steps(F.col(vector_col)).alias("x")).where("x is not null")
    lengths = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    rows = rows.where(F.size("x") == (lengths["width"] if lengths else 0))
    model = fit(rows, k)
    kind = embeddings.schema[id_col].dataType.simpleString()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(model.variances)
        for batch in batches:
            if not batch.num_rows or not count:
                continue
            x = _matrix(batch.column(1))
            far = x * float(model.n) - model.sums
            too_far = (far ** 2).sum(1) >= 2.0 ** 63
            deviation = ((x * model.n - model.sums) ** 2).sum(1)
            values = (x - model.sums / model.n) @ model.vectors.T / np.sqrt(model.variances)
            rows = np.repeat(np.arange(len(x)), count)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(rows)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(rows), model.n)), pa.array(deviation[rows], mask=too_far[rows]),
                pa.array(values.ravel()), pa.array(np.tile(model.explained, len(x))),
                pa.array(np.full(len(rows), model.identity_error))],
                names=["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, f"id {kind}, component int, n long, deviation long, whitened double, "
                                    "explained double, identity_error double").withColumnRenamed("id", id_col)
