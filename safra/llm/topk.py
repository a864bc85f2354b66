"""Exact search for the vectors with the highest inner products.

Each vector is summarised by the means and deviations of its segments, at several resolutions. These give a lower
bound of the distance between two vectors, and with their norms an upper bound of the inner product. Coarse bounds
rule most vectors out, finer ones most of the rest, and only the survivors' products are computed in full.
Queries and vectors meet in packed blocks, so no step emits a row for every pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from safra.llm.tasks import map_batches

BLOCK = 4096
QUERY_BLOCK = 1024
BLOCKS_PER_TASK = 4
SEGMENTS = (4, 16)
BLOCK_SCHEMA = "dim int, block long, ids binary, numbers binary"


def _packer(scale: int, size: int):
    """A step that turns `id, vector` rows into blocks of `size` integer vectors of one length."""

    def pack(batches):
        from pyspark import TaskContext

        waiting: dict[int, list] = {}
        number = TaskContext.get().partitionId() << 33

        def block(dim, parts):
            nonlocal number
            number += 1
            ids, values = (np.concatenate(x) for x in zip(*parts, strict=True))
            row = ([dim], [number], [ids.tobytes()], [values.tobytes()])
            types = (pa.int32(), pa.int64(), pa.binary(), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array(*x) for x in zip(row, types, strict=True)], names=["dim", "block", "ids", "numbers"])

        for batch in batches:
            table = pa.table(batch).drop_null()
            if not table.num_rows:
                continue
            ids, vectors = table["id"].to_numpy(), table["vector"].combine_chunks()
            lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
            flat = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
            starts = np.concatenate([[0], np.cumsum(lengths)[:-1]]).astype(np.int64)
            for dim in np.unique(lengths):
                rows = np.flatnonzero(lengths == dim)
                values = flat[starts[rows][:, None] + np.arange(dim)]
                good = np.isfinite(values).all(axis=1)
                for lo in range(0, len(rows), size):
                    keep = good[lo : lo + size]
                    part = ids[rows[lo : lo + size]][keep], np.floor(scale * values[lo : lo + size][keep])
                    waiting.setdefault(int(dim), []).append(part)
                    if sum(len(x[0]) for x in waiting[int(dim)]) >= size:
                        yield block(int(dim), waiting.pop(int(dim)))
        for dim, parts in waiting.items():
            yield block(dim, parts)

    return pack


def _summary(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Segment means and deviations, scaled so that the product of two summaries bounds the vectors' product."""
    parts = np.array_split(vectors, min(segments, vectors.shape[1]) or 1, axis=1)
    columns = [f(p, axis=1) * np.sqrt(p.shape[1]) for p in parts if p.shape[1] for f in (np.mean, np.std)]
    return np.stack(columns, axis=1) if columns else np.zeros((len(vectors), 1))


def best_in_block(query_ids, queries, ids, vectors, k: int):
    """For each query its `k` highest products in the block, equal ones by smaller id: lists of (query, id, score)."""
    levels = [(_summary(queries, s), _summary(vectors, s)) for s in SEGMENTS]
    slack = 1e-9 * (1 + np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max(initial=0))
    coarse = levels[0][0] @ levels[0][1].T
    for i, query in enumerate(queries):
        bound = np.where(ids == query_ids[i], -np.inf, coarse[i])
        left = np.flatnonzero(bound > -np.inf)
        if len(left) > k:
            likely = left[np.argpartition(bound[left], -k)[-k:]]
            least = (vectors[likely] @ query).min() - slack[i]  # k vectors reach this product, so lower bounds are out
            left = left[bound[left] >= least]
            for of_queries, of_vectors in levels[1:]:
                left = left[of_vectors[left] @ of_queries[i] >= least]
        scores = vectors[left] @ query
        if len(left) > k:
            high = scores >= np.partition(scores, -k)[-k]
            left, scores = left[high], scores[high]
        order = np.lexsort((ids[left], -scores))[:k]
        yield from zip([query_ids[i]] * len(order), ids[left[order]], scores[order], strict=True)


def _searcher(k: int):
    def search(batches):
        for batch in batches:
            for row in batch.to_pylist():
                of = {x: np.frombuffer(row[x], np.int64) for x in ("query_ids", "ids")}
                queries, vectors = (np.frombuffer(row[x]).reshape(-1, row["dim"]) if row["dim"] else np.zeros((len(of[y]), 0)) for x, y in (("queries", "query_ids"), ("numbers", "ids")))
                found = np.array(list(best_in_block(of["query_ids"], queries, of["ids"], vectors, k)), dtype=object).reshape(-1, 3)
                yield pa.RecordBatch.from_arrays([pa.array(found[:, n].astype(np.int64)) for n in range(3)], names=["query_id", "vec_id", "score"])

    return search


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """The `k` rows of `vectors` with the highest inner product for each row of `queries`: `query_id, rank, vec_id, score`.

    Both have `vec_id` and `embedding`. Components count as `floor(scale * x)`, and scores are exact while they stay
    below 2**53. A vector is never its own result. Equal scores go by smaller `vec_id`. Vectors that are null or hold
    a null or a non-finite component take no part, and only vectors of the query's length are compared. Repeated rows
    of `vectors` each take a place; a repeated query counts once. Other columns are ignored.
    """
    rows = lambda df: df.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector"))
    blocks = map_batches(rows(vectors), _packer(scale, BLOCK), BLOCK_SCHEMA).checkpoint()
    asked = map_batches(rows(queries.dropDuplicates(["vec_id"])), _packer(scale, QUERY_BLOCK), BLOCK_SCHEMA)
    # A few vector blocks form a group, and each group gets a copy of every query block.
    groups = -(-blocks.count() // BLOCKS_PER_TASK) or 1
    asked = asked.select(
        "dim",
        F.col("ids").alias("query_ids"),
        F.col("numbers").alias("queries"),
        F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"),
    )
    met = blocks.withColumn("group", F.pmod(F.hash("block"), F.lit(groups))).join(asked, ["dim", "group"])
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    pairs = met.select("dim", "query_ids", "queries", "ids", "numbers")
    return (
        map_batches(pairs, _searcher(k), "query_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def query_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches in `embeddings` for every vector whose id is divisible by 50."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return top_k(vectors.where(F.col("vec_id") % 50 == 0), vectors)
