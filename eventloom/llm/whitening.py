"""Whitening of embeddings, with covariances from variances alone.

For two dimensions a and b, ``2 cov(a, b) = var(a + b) - var(a) - var(b)``.  So tasks only
add up squares of centred whole numbers, one sum for each dimension and each sum of two
dimensions.  Whole numbers add up exactly in any order, and the covariance matrix is
rounded once, at the end.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm.common import read_corpus, stored, work_dir

STEPS, OFFSET, COMPONENTS = 1024, 100_000, 8
#: Larger values are cut to this size, so that sums of two fit in 64 bits.
LARGEST = 1 << 60
#: Exact sums travel as limbs of so many bits, the last one signed; limbs of many tasks add up in 64 bits.
LIMB, LIMBS = 40, 5
#: Below this share of the total variance a component is rounding noise and has no direction.
NEGLIGIBLE = 1e-13


def grid(vectors: np.ndarray) -> np.ndarray:
    """Entries as whole numbers on a grid of 1/1024."""
    steps = np.floor(STEPS * vectors)
    return np.clip(steps, -LARGEST, LARGEST).astype(np.int64) + OFFSET


def _matrices(batches, dims: int):
    """Ids and grid values of each Arrow batch of ``(vec_id, v)``."""
    for batch in batches:
        for start in range(0, len(batch), 4096):
            part = batch.slice(start, 4096)
            yield part.column(0), grid(part.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, dims))


def _exact_sums(arrays: np.ndarray) -> np.ndarray:
    """Column sums as Python integers, whatever the size of the values."""
    high, low = arrays >> 31, arrays & 0x7FFFFFFF
    return high.sum(axis=0).astype(object) * (1 << 31) + low.sum(axis=0).astype(object)


def _square_sums(values: np.ndarray) -> np.ndarray:
    """Column sums of squares as Python integers."""
    if np.abs(values).max(initial=0) < 1 << 25:
        return (values * values).sum(axis=0).astype(object)
    return (values.astype(object) ** 2).sum(axis=0)


def _limbs(total: int) -> list[int]:
    return [(total >> LIMB * k) & ((1 << LIMB) - 1) for k in range(LIMBS - 1)] + [total >> LIMB * (LIMBS - 1)]


def _added_up(vectors: DataFrame, sums, names: int) -> list[int]:
    """Add up what ``sums(batches) -> array of Python integers`` gives in every task (``names`` totals)."""
    def partial(batches):
        totals = sums(batches)
        if totals is not None:
            limbs = list(zip(*map(_limbs, totals)))
            yield pa.RecordBatch.from_arrays([pa.array(range(names), pa.int32())] +
                                             [pa.array(part, pa.int64()) for part in limbs],
                                             names=["k"] + [f"l{j}" for j in range(LIMBS)])

    limbs = [f"l{j}" for j in range(LIMBS)]
    parts = vectors.mapInArrow(partial, "k int, " + ", ".join(f"{c} long" for c in limbs))
    rows = parts.groupBy("k").agg(*[F.sum(c).alias(c) for c in limbs]).collect()
    return [sum(row[c] << LIMB * j for j, c in enumerate(limbs)) for row in sorted(rows, key=lambda r: r.k)]


def covariance(vectors: DataFrame, dims: int) -> tuple[int, list[int], np.ndarray]:
    """Number of rows, exact sums per dimension and the covariance matrix of ``(vec_id, v)`` on the grid."""
    def plain(batches):
        total = None
        for _, x in _matrices(batches, dims):
            here = np.append(_exact_sums(x), len(x))
            total = here if total is None else total + here
        return total

    *sums, n = _added_up(vectors, plain, dims + 1)
    # Centred on the whole number next to the mean; what is left of the mean is taken off exactly below.
    centre = np.array([round(Fraction(s, n)) for s in sums], np.int64)
    left, right = np.triu_indices(dims)

    def squares(batches):
        total = None
        for _, x in _matrices(batches, dims):
            y = x - centre
            # The first column of a block is the dimension itself, the others are its sums with later ones.
            here = np.concatenate([_square_sums(np.column_stack((y[:, a], y[:, a + 1:] + y[:, a: a + 1])))
                                   for a in range(dims)])
            total = here if total is None else total + here
        return total

    rest = [s - n * int(c) for s, c in zip(sums, centre)]
    spread = {}
    for a, b, square in zip(left.tolist(), right.tolist(), _added_up(vectors, squares, len(left))):
        off = rest[a] if a == b else rest[a] + rest[b]
        spread[a, b] = n * square - off * off  # n^2 times the variance
    matrix = np.empty((dims, dims))
    for (a, b), total in spread.items():
        exact = total if a == b else Fraction(total - spread[a, a] - spread[b, b], 2)
        matrix[a, b] = matrix[b, a] = float(Fraction(exact, n * n))
    return n, sums, matrix


def whitened(vectors: DataFrame, folder: str, id_column: str = "vec_id", column: str = "embedding",
             components: int = COMPONENTS) -> tuple[DataFrame, dict]:
    """Project vectors on their leading components, each scaled to variance one.

    Rows whose vector is null, or holds null or non-finite entries, are left out; so are
    rows whose length is not the commonest one (of equally common ones the longest).
    Returns ``(vec_id, deviation, whitened)`` per row left and a dictionary with ``n``,
    ``explained`` (share of the total variance per component) and ``identity_error``
    (largest entry of the whitened rows' covariance matrix minus the identity).
    ``deviation`` is ``n^2`` times the squared distance from the mean, exact.  Components
    without variance are left out; vectors that are all equal have none.
    """
    v = F.col(column).cast("array<double>")
    sound = F.forall(v, lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < float("inf")))
    rows = vectors.where(sound & (F.size(v) > 0)).select(F.col(id_column).cast("long").alias("vec_id"), v.alias("v"))
    lengths = rows.groupBy(F.size("v").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    schema = "vec_id long, deviation decimal(38,0), whitened array<double>"
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], schema), {"n": 0, "explained": [], "identity_error": 0.0}
    dims = lengths.dims
    rows = rows.where(F.size("v") == dims)
    n, sums, matrix = covariance(rows, dims)
    values, directions = np.linalg.eigh(matrix)
    order = [k for k in np.argsort(-values)[:components].tolist() if values[k] > NEGLIGIBLE * np.trace(matrix)]
    scaled = directions[:, order] / np.sqrt(values[order])
    centre = np.array([round(Fraction(s, n)) for s in sums], np.int64)
    rest = [s - n * int(c) for s, c in zip(sums, centre)]
    offset, squared_rest = np.array([float(Fraction(r, n)) for r in rest]), sum(r * r for r in rest)

    def project(batches):
        for ids, x in _matrices(batches, dims):
            y = x - centre
            big = y.astype(object) if np.abs(y).max(initial=0) >= 1 << 24 else y
            squares, along = (big * big).sum(axis=1).tolist(), y.astype(object) @ np.array(rest, object)
            far = [n * n * s - 2 * n * a + squared_rest for s, a in zip(squares, along.tolist())]
            out = (y - offset) @ scaled
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(map(str, far), pa.string()),
                 pa.ListArray.from_arrays(np.arange(len(y) + 1, dtype=np.int32) * len(order), pa.array(out.reshape(-1)))],
                names=["vec_id", "deviation", "whitened"])

    done = stored(rows.mapInArrow(project, "vec_id long, deviation string, whitened array<double>")
                  .withColumn("deviation", F.col("deviation").try_cast("decimal(38,0)")), folder, "whitened")
    return done, {"n": n, "explained": (values[order] / np.trace(matrix)).tolist() if order else [],
                  "identity_error": _identity_error(done, len(order))}


def _identity_error(rows: DataFrame, dims: int) -> float:
    """Largest entry of the rows' covariance matrix minus the identity."""
    if not dims:
        return 0.0
    w = [F.col("whitened")[k] for k in range(dims)]
    pairs = [(a, b) for a in range(dims) for b in range(a, dims)]
    found = rows.agg(*[F.covar_pop(w[a], w[b]) for a, b in pairs]).first()
    return max(abs(value - (a == b)) for value, (a, b) in zip(found, pairs))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stored embeddings on their leading components, a row per vector and component."""
    done, model = whitened(read_corpus(spark, base_dir, "embeddings"), work_dir(spark, "whitening"))
    explained = F.array(*[F.lit(share) for share in model["explained"]]).cast("array<double>")
    return done.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model["n"]).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"), "whitened", F.get(explained, F.col("at")).alias("explained"),
        F.lit(model["identity_error"]).alias("identity_error"))
