"""Whitening of embeddings with components from the exact characteristic polynomial of their scatter.

Coordinates are whole numbers, so sums and products over any number of tasks are exact. The scatter
matrix's characteristic polynomial is computed modulo many primes, one task row each, and put together
by the Chinese remainder theorem. All its roots are real, so counting sign changes isolates them
exactly, however close they lie; each component then comes from inverse iteration in long decimals.
"""

from __future__ import annotations

import decimal
from collections.abc import Iterator
from math import ceil, log2, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.session import new_run_folder
from nightledger.sources.tables import write_table

#: Coordinates in steps of 1 / STEPS, moved by OFFSET.
STEPS, OFFSET = 64, 1_000_000
_LARGEST = 1 << 40
_DIGITS = 60
#: Eigenvalues are isolated to this fraction of the largest one.
_BITS = 80


def _primes_below(top: int, count: int) -> list[int]:
    found = []
    while len(found) < count:
        top -= 1
        # These bases settle every number below 3.2 billion (Miller and Rabin's test).
        odd, twos = top - 1, 0
        while odd % 2 == 0:
            odd, twos = odd // 2, twos + 1
        if all(pow(b, odd, top) == 1 or any(pow(b, odd << k, top) == top - 1 for k in range(twos)) for b in (2, 3, 5, 7)):
            found.append(top)
    return found


def characteristic_modulo(matrix: np.ndarray, prime: int) -> list[int]:
    """Coefficients of det(x - matrix), highest power first, modulo a prime below 2 ** 31."""
    h = matrix.astype(np.int64) % prime
    n = len(h)
    for k in range(n - 2):  # to Hessenberg form: zeros below the first subdiagonal
        rows = np.flatnonzero(h[k + 1 :, k])
        if not len(rows):
            continue
        other = k + 1 + rows[0]
        h[[k + 1, other]] = h[[other, k + 1]]
        h[:, [k + 1, other]] = h[:, [other, k + 1]]
        factors = h[k + 2 :, k] * pow(int(h[k + 1, k]), -1, prime) % prime
        h[k + 2 :] = (h[k + 2 :] - factors[:, None] * h[k + 1] % prime) % prime
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2 :] * factors % prime).sum(axis=1)) % prime
    # Polynomials of the leading blocks, lowest power first.
    leading = np.zeros((n + 1, n + 1), np.int64)
    leading[0, 0] = 1
    for k in range(n):
        leading[k + 1, 1:] = leading[k, :-1]
        below, weights = 1, np.zeros(k + 1, np.int64)
        for i in range(k, -1, -1):
            weights[i] = int(h[i, k]) * below % prime
            below = below * int(h[i, i - 1]) % prime if i else 0
        leading[k + 1] = (leading[k + 1] - (weights[:, None] * leading[: k + 1] % prime).sum(axis=0)) % prime
    return leading[n][::-1].tolist()


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """The exact coefficients of det(x - matrix), highest power first, for a symmetric matrix of whole numbers."""
    n = len(matrix)
    bound = prod(1 + sum(map(abs, row)) for row in matrix)  # at least the sum of all coefficients' sizes
    primes = _primes_below(1 << 31, ceil((bound.bit_length() + 2) / 30.99))

    def images(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        exact = np.array(matrix, object)
        for batch in batches:
            own = batch.column(0).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [pa.array(own), pa.array([characteristic_modulo(exact % p, p) for p in own], pa.list_(pa.int64()))],
                ["prime", "coefficients"])

    rows = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(min(len(primes), 32))
    found = rows.mapInArrow(images, "prime long, coefficients array<long>").collect()  # size set by the dimensions alone
    whole = prod(primes)
    out = [0] * (n + 1)
    for prime, coefficients in found:
        rest = whole // prime
        share = rest * pow(rest, -1, prime)
        out = [value + share * c for value, c in zip(out, coefficients, strict=True)]
    return [value - whole if value > whole // 2 else value for value in (value % whole for value in out)]


def _roots_above(polynomial: list[int], at: int) -> int:
    """How many roots are larger: the sign changes of the polynomial moved there, as all roots are real."""
    shifted = list(polynomial)
    for k in range(len(shifted) - 1, 0, -1):
        for i in range(1, k + 1):
            shifted[i] += at * shifted[i - 1]
    signs = [value > 0 for value in shifted if value]
    return sum(a != b for a, b in zip(signs[:-1], signs[1:], strict=True))


def largest_roots(polynomial: list[int], count: int) -> list[decimal.Decimal]:
    """The largest positive roots, repeated ones as often as they occur, from the largest down."""
    top = 1
    while _roots_above(polynomial, top):
        top *= 2
    # Roots are scaled so that whole numbers are steps of 2 ** -_BITS of the largest root.
    scale = max(0, _BITS - top.bit_length())
    scaled = [value << scale * k for k, value in enumerate(polynomial)]
    known = {0: _roots_above(scaled, 0), top << scale: 0}
    out = []
    for k in range(min(count, known[0])):
        low, high = max(x for x, above in known.items() if above > k), min(x for x, above in known.items() if above <= k)
        while high - low > 1:
            middle = (low + high) // 2
            known[middle] = _roots_above(scaled, middle)
            low, high = (middle, high) if known[middle] > k else (low, middle)
        out.append((decimal.Decimal(low) + decimal.Decimal("0.5")) / 2**scale)
    return out


def null_vectors(matrix: list[list[int]], roots: list[decimal.Decimal]) -> np.ndarray:
    """A unit eigenvector for each root, as rows; those of equal roots are at right angles too."""
    n, found = len(matrix), []
    with decimal.localcontext(prec=_DIGITS):
        exact = np.array([[decimal.Decimal(x) for x in row] for row in matrix], object)
        for k, root in enumerate(roots):
            vector = np.array([decimal.Decimal((i + 1) * (k + 3) % 17 + 1) for i in range(n)], object)
            shifted = exact - np.diag([root] * n)
            for _ in range(3):
                left = np.column_stack([shifted, vector])
                for i in range(n):
                    best = i + max(range(n - i), key=lambda r: abs(left[i + r, i]))
                    left[[i, best]] = left[[best, i]]
                    if not left[i, i]:
                        left[i, i] = decimal.Decimal(10) ** -_DIGITS
                    left[i + 1 :, i:] -= np.outer(left[i + 1 :, i] / left[i, i], left[i, i:])
                for i in range(n - 1, -1, -1):
                    vector[i] = (left[i, n] - left[i, i + 1 : n] @ vector[i + 1 :]) / left[i, i]
                vector = vector / max(map(abs, vector))
                for other in found:
                    vector = vector - (vector @ other) * other
                vector = vector / (vector @ vector).sqrt()
            found.append(vector)
        return np.array(found, object).reshape(-1, n)


def _scatter(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """Exact sums of products of every two coordinates, the last of which is always 1, over a task's rows."""
    total = np.zeros((n + 1, n + 1), object)
    for batch in batches:
        rows = np.column_stack([batch.column(0).flatten().to_numpy().reshape(-1, n) - OFFSET, np.ones(len(batch), np.int64)])
        most = int(np.abs(rows).max(initial=1))
        step = (1 << 53) // most**2  # doubles are exact up to 2 ** 53
        if step:
            for at in range(0, len(rows), step):
                some = rows[at : at + step].astype(np.float64)
                total += (some.T @ some).astype(np.int64)
        else:
            some = rows.astype(object)
            total += some.T @ some
    i, j = np.triu_indices(n + 1)
    yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array([str(x) for x in total[i, j]])], ["i", "j", "total"])


def whiten(embeddings: DataFrame, components: int = 16) -> DataFrame:
    """Project embeddings on their principal components, each scaled to unit variance.

    Needs columns ``vec_id`` and ``embedding``, an array of numbers; others are ignored. Rows whose vector is null
    or empty or holds null, NaN or infinite entries are dropped, as are those of another length than the most
    common one (of equally common ones, the longest). Entries are rounded down to steps of 1/64 and may be up to
    2 ** 33 in size; larger ones count as that. The components are fitted on each different vector once, so
    repeated rows don't weigh more. Directions without any variance give no component, so a table of equal
    vectors gives no rows, as does an empty one.

    Returns for each row and component, numbered from 1 by falling variance: vec_id, component, n (vectors in the
    fit), deviation (the squared distance from their mean times n squared, exact), whitened, explained (the
    component's share of all variance) and identity_error (the largest difference between the covariance of the
    whitened vectors of the fit and the identity).
    """
    spark, folder = embeddings.sparkSession, new_run_folder(embeddings.sparkSession, "whitening")
    c = F.col("embedding").cast("array<double>")
    finite = F.forall(c, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    limit = float(_LARGEST - OFFSET)
    whole = F.transform(c, lambda x: F.floor(F.greatest(F.lit(-limit), F.least(F.lit(limit), x * STEPS))) + OFFSET)
    vectors = embeddings.where(finite & (F.size("embedding") > 0)).select("vec_id", whole.alias("x"))
    lengths = vectors.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    schema = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, "
              "identity_error double").replace("vec_id long", f"vec_id {dict(embeddings.dtypes)['vec_id']}")
    if lengths is None:
        return spark.createDataFrame([], schema)
    size = lengths["length"]
    vectors = vectors.where(F.size("x") == size)
    fit = write_table(vectors.select("x").distinct(), f"{folder}/fit")

    sums = np.zeros((size + 1, size + 1), object)
    for i, j, total in (fit.mapInArrow(lambda batches: _scatter(batches, size), "i long, j long, total string")
                        .groupBy("i", "j").agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect()):
        sums[i, j] = sums[j, i] = int(total)
    n, moved = int(sums[-1, -1]), [int(x) for x in sums[-1, :-1]]
    # n squared times the covariance; moving all coordinates by OFFSET doesn't change it.
    scatter = [[n * int(sums[i, j]) - moved[i] * moved[j] for j in range(size)] for i in range(size)]
    trace = sum(scatter[i][i] for i in range(size))
    roots = largest_roots(characteristic_polynomial(spark, scatter), components) if trace else []
    if not roots:
        return spark.createDataFrame([], schema)
    scaled = null_vectors(scatter, roots) * np.array([n / root.sqrt() for root in roots], object)[:, None]
    weights, explained = scaled.astype(np.float64), [float(root / trace) for root in roots]
    whole_mean = np.array([s // n for s in moved], np.int64)
    rest = np.array([(s % n) / n for s in moved])

    def project(column: pa.Array) -> np.ndarray:
        return (column.flatten().to_numpy().reshape(-1, size) - OFFSET - whole_mean - rest) @ weights.T

    def covariance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(roots), len(roots)))
        for batch in batches:
            rows = project(batch.column(0))
            total += rows.T @ rows
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())], ["i", "j", "total"])

    error = (fit.mapInArrow(covariance, "i long, j long, total double").groupBy("i", "j").agg(F.sum("total").alias("total"))
             .agg(F.max(F.abs(F.col("total") / n - (F.col("i") == F.col("j")).cast("int")))).first()[0])

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(roots)
        for batch in batches:
            for at in range(0, len(batch), 4096):
                some = batch.slice(at, 4096)
                yield pa.RecordBatch.from_arrays(
                    [some.column(0).take(pa.array(np.repeat(np.arange(len(some)), k))),
                     pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(some))),
                     some.column(2).take(pa.array(np.repeat(np.arange(len(some)), k))),
                     pa.array(project(some.column(1)).ravel()), pa.array(np.tile(explained, len(some)))],
                    ["vec_id", "component", "deviation", "whitened", "explained"])

    centre = F.array(*[F.lit(s + OFFSET * n).cast("decimal(38,0)") for s in moved])
    distance = F.aggregate(F.zip_with("x", centre, lambda x, s: x * F.lit(n).cast("decimal(19,0)") - s),
                           F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + d * d).cast("decimal(38,0)"))
    kinds = f"vec_id {dict(embeddings.dtypes)['vec_id']}, component int, deviation decimal(38,0), whitened double, explained double"
    return (vectors.select("vec_id", "x", distance.alias("deviation")).mapInArrow(whitened, kinds)
            .select("vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened", "explained",
                    F.lit(error).alias("identity_error")))
