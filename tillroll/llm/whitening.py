"""Whitening of embeddings: uncorrelated components of unit variance."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.stored import stored
from tillroll.sources.tables import read_table

#: Embedding entries become whole numbers of this part of one, so that sums are exact.
STEPS = 256

#: Rotations stop when no two columns have a cosine above this.
ORTHOGONAL = 1e-15
MOST_SWEEPS = 60


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """``factor`` with ``factor @ factor.T == scatter``: lower triangular but for the order of its rows.

    Each step takes the largest variance left; a scatter of lower rank gives fewer columns.
    """
    left = scatter.astype(np.float64).copy()
    size = len(left)
    factor = np.zeros((size, size))
    open_rows = np.ones(size, dtype=bool)
    least = np.diag(left).max(initial=0.0) * size * np.finfo(float).eps
    for k in range(size):
        pivot = int(np.argmax(np.where(open_rows, np.diag(left), -1.0)))
        if left[pivot, pivot] <= least:
            return factor[:, :k]
        column = np.where(open_rows, left[:, pivot], 0.0) / np.sqrt(left[pivot, pivot])
        factor[:, k] = column
        left -= np.outer(column, column)
        open_rows[pivot] = False
    return factor


def rotated(factor: np.ndarray) -> np.ndarray:
    """``factor`` after plane rotations that make its columns orthogonal (one-sided Jacobi).

    A sweep meets every pair of columns once; the pairs of one step share no column, as in a
    tournament, and are rotated together.
    """
    factor = factor.copy()
    count = factor.shape[1]
    seats = np.arange(count + count % 2)  # with an odd count, one column rests in each step
    for _ in range(MOST_SWEEPS):
        worst = 0.0
        for _ in range(len(seats) - 1):
            p, q = seats[: len(seats) // 2], seats[len(seats) // 2 :][::-1]
            both = (p < count) & (q < count)
            p, q = p[both], q[both]
            a, b = factor[:, p], factor[:, q]
            aa, bb, ab = (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)
            cosine = np.abs(ab) / np.sqrt(aa * bb)
            worst = max(worst, cosine.max(initial=0.0))
            turn = np.where(cosine > ORTHOGONAL, ab, 0.0)
            ratio = (bb - aa) / np.where(turn == 0, 1.0, 2 * turn)
            tangent = np.where(turn == 0, 0.0, np.copysign(1.0, ratio) / (np.abs(ratio) + np.hypot(1.0, ratio)))
            cos = 1 / np.hypot(1.0, tangent)
            factor[:, p], factor[:, q] = cos * (a - tangent * b), cos * (b + tangent * a)
            seats = np.concatenate([seats[:1], seats[-1:], seats[1:-1]])
        if worst <= ORTHOGONAL * 8:
            break
    return factor


@dataclass(frozen=True)
class Whitening:
    """What is needed to whiten vectors of one dimension."""

    n: int
    sums: list[int]
    components: np.ndarray  # unit vectors, one in each column, by falling variance
    variances: np.ndarray
    total: float  # variance over all dimensions

    @classmethod
    def of(cls, n: int, sums: list[int], scatter: np.ndarray) -> Whitening:
        columns = rotated(pivoted_cholesky(scatter / n))
        variances = (columns * columns).sum(axis=0)
        order = np.argsort(-variances, kind="stable")
        components = columns[:, order] / np.sqrt(variances[order])
        largest = np.abs(components).argmax(axis=0)
        # Either sign would do; the largest entry is made positive so that reruns agree.
        components = components * np.sign(components[largest, np.arange(components.shape[1])])
        return cls(n, sums, components, variances[order], float(np.trace(scatter)) / n)

    def whiten(self, rows: np.ndarray, components: int) -> np.ndarray:
        centred = rows - np.array([s / self.n for s in self.sums])
        return centred @ self.components[:, :components] / np.sqrt(self.variances[:components])

    def deviations(self, rows: np.ndarray) -> list[int | None]:
        """The exact sum of ``(n * x - sums) ** 2`` of each row; None if it exceeds 64 bits."""
        bound = self.n * float(np.abs(rows).max(initial=0)) + max(map(abs, self.sums), default=0)
        if bound * bound * rows.shape[1] < 2.0**62:
            return ((self.n * rows - np.array(self.sums)) ** 2).sum(axis=1).tolist()
        exact = [sum((self.n * x - s) ** 2 for x, s in zip(row, self.sums)) for row in rows.tolist()]
        return [d if d < 1 << 63 else None for d in exact]


def _matrix(vectors: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def fit_whitening(distinct: DataFrame) -> dict[int, Whitening]:
    """The whitening of each dimension, by its size, from ``distinct (x)``, arrays of long.

    First the exact sums, then the scatter about the mean: each task centres its own rows and
    sends one matrix. The driver receives one matrix for each dimension, never rows.
    """
    size = F.size("x")
    totals: dict[int, tuple[int, list[int]]] = {}
    places = distinct.select(size.alias("size"), F.posexplode("x").alias("place", "entry"))
    sums = places.groupBy("size", "place").agg(F.count("*").alias("n"), F.sum(F.col("entry").cast("decimal(38,0)")).alias("sum"))
    for row in sums.orderBy("size", "place").collect():
        totals.setdefault(row["size"], (row["n"], []))[1].append(int(row["sum"]))
    means = {d: np.array([s / n for s in sums]) for d, (n, sums) in totals.items()}

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = {}
        for batch in batches:
            lengths = batch["x"].value_lengths().to_numpy()
            for d in np.unique(lengths).tolist():
                centred = _matrix(batch["x"].filter(pa.array(lengths == d)), d) - means[d]
                own[d] = own.get(d, 0.0) + centred.T @ centred
        for d, matrix in own.items():
            yield pa.record_batch(
                [pa.array([d] * d, pa.int32()), pa.array(range(d), pa.int32()), pa.array(list(matrix))],
                ["size", "line", "numbers"],
            )

    lines = (
        distinct.mapInArrow(scatter, "size int, line int, numbers array<double>")
        .groupBy("size", "line")
        .agg(vector_to_array(Summarizer.sum(array_to_vector("numbers"))).alias("numbers"))
        .orderBy("size", "line")
        .collect()
    )
    return {
        d: Whitening.of(n, sums, np.array([r["numbers"] for r in lines if r["size"] == d]))
        for d, (n, sums) in totals.items()
    }


def whiten_embeddings(vectors: DataFrame, components: int = 4) -> DataFrame:
    """``vectors (vec_id, embedding)`` on their first ``components`` whitened components.

    Vectors that are NULL, empty, or hold a NULL or non-finite entry are left out; all others get
    a row for each component, numbered from 1 by falling variance. Entries count in whole steps of
    1/256. The whitening is fitted to each distinct vector once, so that copies have no weight,
    and to each dimension by itself. A component without variance, as when all vectors are equal,
    has ``whitened`` NULL and ``explained`` 0.

    ``n`` counts the distinct vectors, ``deviation`` is the exact sum of ``(n * x - sum) ** 2``
    (NULL beyond 64 bits), ``explained`` the component's part of all variance, and
    ``identity_error`` how far the covariance of the whitened distinct vectors is from the identity.
    """
    usable = F.expr("size(embedding) > 0 and forall(embedding, c -> c is not null and abs(c) < double('inf'))")
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS).cast("long"))
    rows = vectors.where(usable).select("vec_id", steps.alias("x"))
    distinct = stored(rows.select("x").distinct(), "vectors")
    fitted = fit_whitening(distinct)

    @F.arrow_udf("struct<n: long, deviation: long, whitened: array<double>, explained: array<double>>")
    def place(x: pa.Array) -> pa.Array:
        lengths = x.value_lengths().to_numpy()
        out: list = [None] * len(x)
        for d in np.unique(lengths).tolist():
            found = fitted[d]
            own = _matrix(x.filter(pa.array(lengths == d)), d)
            wanted = min(components, d)
            whitened = found.whiten(own, wanted).tolist()
            explained = (found.variances[:wanted] / found.total).tolist() if found.total else []
            missing = wanted - len(explained)
            for k, line, deviation in zip(np.flatnonzero(lengths == d), whitened, found.deviations(own)):
                out[k] = {
                    "n": found.n,
                    "deviation": deviation,
                    "whitened": line + [None] * missing,
                    "explained": explained + [0.0] * missing,
                }
        return pa.array(
            out,
            pa.struct(
                [("n", pa.int64()), ("deviation", pa.int64()), ("whitened", pa.list_(pa.float64())), ("explained", pa.list_(pa.float64()))]
            ),
        )

    pairs = [(a, b) for a in range(components) for b in range(a, components)]
    entry = [F.get("w", F.lit(k)) for k in range(components)]
    covariances = distinct.select(F.size("x").alias("size"), place("x")["whitened"].alias("w")).groupBy("size").agg(
        F.greatest(F.lit(0.0), *[F.abs(F.covar_pop(entry[a], entry[b]) - float(a == b)) for a, b in pairs]).alias("error")
    )
    # One row for each dimension that occurs.
    errors = {r["size"]: r["error"] for r in covariances.collect()}
    error = F.create_map(*[F.lit(v) for pair in errors.items() for v in pair]) if errors else F.create_map(F.lit(0), F.lit(0.0))
    placed = rows.select("vec_id", F.size("x").alias("size"), place("x").alias("p"))
    return placed.select(
        "vec_id", "size", "p.n", "p.deviation", F.posexplode(F.arrays_zip("p.whitened", "p.explained")).alias("k", "c")
    ).select(
        "vec_id",
        (F.col("k") + 1).alias("component"),
        "n",
        "deviation",
        "c.whitened",
        "c.explained",
        error[F.col("size")].alias("identity_error"),
    )


def embedding_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on its first four whitened components."""
    return whiten_embeddings(read_table(spark, tables_dir, "embeddings"))
