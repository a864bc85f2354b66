"""Whitening of embeddings: their leading directions, each scaled to unit variance.

Tasks add up the vectors, then products of the centred vectors. Only those sums reach the driver: their size depends on
the vectors' length, not on their number. It finds the leading eigenvectors, and tasks project every vector on them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from safra.llm.eigen import EPS, leading
from safra.llm.tasks import map_batches

COMPONENTS = 32
SCALE = 64
OFFSET = 1_000_000
# Larger components count as non-finite: scaled, they would leave no room for exact sums.
LARGEST = float(1 << 40)
EXACT = pa.decimal128(38, 0)


def whole_numbers(vector: Column, scale: int = SCALE, offset: int = OFFSET) -> Column:
    """Components as `floor(scale * x) + offset`; null if the vector is null or has a component without a finite value."""
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale) + offset))


def _rows(column: pa.ListArray):
    """The positions and values of the vectors of each length: `length, rows, matrix`."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    flat = column.flatten().to_numpy(zero_copy_only=False)
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield int(length), rows, flat[starts[rows][:, None] + np.arange(length)]


def totals(vectors: DataFrame) -> dict[int, tuple[int, np.ndarray]]:
    """For each length of `vector` the number of vectors and their sum. Whole numbers are summed exactly."""
    parts = vectors.select(F.size("vector").alias("length"), F.posexplode("vector").alias("place", "value"))
    found: dict[int, tuple[int, list]] = {}
    for row in parts.groupBy("length", "place").agg(F.count("*").alias("n"), F.sum("value").alias("total")).orderBy("length", "place").collect():
        found.setdefault(row["length"], (row["n"], []))[1].append(row["total"])
    return {length: (n, np.array(sums)) for length, (n, sums) in found.items()}


def covariances(vectors: DataFrame, sums: dict[int, tuple[int, np.ndarray]]) -> dict[int, np.ndarray]:
    """For each length of `vector` the covariance, with the number of vectors as divisor."""

    def multiply(batches):
        products = {length: np.zeros((length, length)) for length in sums}
        for batch in batches:
            for length, _, values in _rows(batch["vector"]):
                if length:
                    n, total = sums[length]
                    centred = (n * values - total) / n
                    products[length] += centred.T @ centred
        for length, matrix in products.items():
            columns = [pa.array([length] * length, pa.int32()), pa.array(range(length), pa.int32()), pa.array(list(matrix), LIST)]
            yield pa.RecordBatch.from_arrays(columns, names=["length", "place", "products"])

    def add(table: pa.Table) -> pa.Table:
        products = np.stack(table["products"].to_pylist()).sum(axis=0)
        return table.slice(0, 1).set_column(2, "products", pa.array([products]))

    schema = "length int, place int, products array<double>"
    added = map_batches(vectors.select("vector"), multiply, schema).groupBy("length", "place").applyInArrow(add, schema)
    found: dict[int, list] = {}
    for row in added.orderBy("length", "place").collect():
        found.setdefault(row["length"], []).append(row["products"])
    return {length: np.array(rows) / sums[length][0] for length, rows in found.items()}


def _deviations(distances: np.ndarray) -> pa.Array:
    """Exact sums of squares by row, also beyond 64 bits."""
    if distances.size and np.square(distances.astype(float)).sum(axis=1).max() > 2**62:
        return pa.array([sum(int(x) ** 2 for x in row) for row in distances], EXACT)
    return pa.array(np.square(distances).sum(axis=1)).cast(EXACT)


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every vector of `vec_id, embedding` in its leading directions, a row for each vector.

    Returns `vec_id`, the number `n` of vectors, `deviation` (the sum of squares of `n * x - sum`, exact), `whitened`
    and `explained` (each direction's share of the variance), both arrays by falling variance, and `identity_error`:
    how far the covariance of `whitened` is from the identity, at most, over the directions that have variance. In a
    direction without any, all vectors are 0.

    Components count as `whole_numbers`. Vectors that are null or hold a null or non-finite component are left out.
    Vectors of different lengths are whitened apart. Repeated rows stay, and empty vectors have no directions. Other
    columns are ignored.
    """
    vectors = embeddings.select("vec_id", whole_numbers(F.col("embedding")).alias("vector")).where("vector is not null")
    sums = totals(vectors)
    turns, shares = {}, {}
    for length, covariance in covariances(vectors, sums).items():
        values, directions = leading(covariance, min(components, length))
        varied = values > length * EPS * max(values[0], EPS)
        turns[length] = np.where(varied, directions / np.sqrt(np.where(varied, values, 1)), 0)
        shares[length] = np.where(varied, values / max(np.trace(covariance), EPS), 0)

    def project(batches):
        for batch in batches:
            for length, rows, values in _rows(batch["vector"]):
                n, total = sums.get(length, (0, np.zeros(0, int)))
                distances = n * values - total
                white = distances / max(n, 1) @ turns.get(length, np.zeros((0, 0)))
                share = np.broadcast_to(shares.get(length, np.zeros(0)), white.shape)
                columns = pa.array(np.full(len(rows), n)), _deviations(distances), pa.array(list(white), LIST), pa.array(list(share), LIST)
                names = ["vec_id", "length", "n", "deviation", "whitened", "explained"]
                yield pa.RecordBatch.from_arrays([batch["vec_id"].take(pa.array(rows)), pa.array(np.full(len(rows), length, np.int32)), *columns], names=names)

    kind = embeddings.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, length int, n long, deviation decimal(38,0), whitened array<double>, explained array<double>"
    white = map_batches(vectors, project, schema).checkpoint()
    errors = []
    for length in sums:
        of_length = white.where(F.col("length") == length).select(F.col("whitened").alias("vector"))
        for size, covariance in covariances(of_length, totals(of_length)).items():
            varied = np.diag(np.any(turns[length] != 0, axis=0).astype(float))
            errors.append((length, float(np.abs(covariance - varied).max(initial=0))))
    error = F.create_map(*[F.lit(x) for pair in errors for x in pair])[F.col("length")] if errors else F.lit(0.0)
    return white.withColumn("identity_error", F.coalesce(error, F.lit(0.0))).drop("length")


LIST = pa.list_(pa.float64())


def query_whitened(spark: SparkSession, folder: str) -> DataFrame:
    """All `embeddings` in their 32 leading directions, a row for each vector and direction."""
    white = whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
    both = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "one")
    return white.select("vec_id", "n", "deviation", "identity_error", both).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        "n",
        F.col("deviation").cast("long").alias("deviation"),
        "one.whitened",
        "one.explained",
        "identity_error",
    )
