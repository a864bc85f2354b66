"""Groups of near-identical documents by SimHash fingerprints.

Fingerprints that differ in at most `distance` bits are linked. Candidates come from the generalised pigeonhole
principle: the 64 bits are split into parts, and each part gets its own threshold, such that two linked fingerprints
are within the threshold in at least one part. Bits that vary together go into one part. Dynamic programming chooses
the thresholds with the lowest estimated number of keys and candidates. Candidates are then compared in full.
"""

from __future__ import annotations

from itertools import combinations
from math import comb, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from safra.llm.components import components
from safra.llm.fingerprints import SHINGLE, with_fingerprints
from safra.llm.row_keys import keyed_rows
from safra.llm.tasks import map_batches

BITS = 64
DISTANCE = 2
# Fingerprints that share a key are compared pair by pair up to this number; `_links_through_neighbours` has the rest.
BUCKET = 256


def _count_bits(batches):
    """For every pair of bits, how many fingerprints of the task have both set."""
    total = np.zeros((BITS, BITS))
    for batch in batches:
        values = batch["fingerprint"].to_numpy().view(np.uint8).reshape(-1, 8)
        bits = np.unpackbits(values, axis=1, bitorder="little").astype(np.float64)
        total += bits.T @ bits
    i, j = np.indices((BITS, BITS)).reshape(2, -1)
    yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total.ravel().astype(np.int64))], names=["i", "j", "both"])


def agreement(fingerprints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints and, for bits i and j, the chance that two of them agree in both."""
    counts = map_batches(fingerprints, _count_bits, "i long, j long, both long").groupBy("i", "j").agg(F.sum("both").alias("both"))
    both = np.zeros((BITS, BITS))
    for row in counts.collect():  # one row for each pair of bits
        both[row.i, row.j] = row.both
    n = fingerprints.count()
    one = np.broadcast_to(np.diag(both), both.shape)
    cells = both, one - both, one.T - both, n - one - one.T + both
    return n, np.maximum(sum((c / max(n, 1)) ** 2 for c in cells), 1e-12)


def split_bits(agree: np.ndarray, parts: int) -> list[list[int]]:
    """The bits in `parts` groups of about equal size; each group takes the bits that depend most on those it has."""
    alone = np.diag(agree)
    tie = np.abs(agree - np.outer(alone, alone))
    left, groups = set(range(BITS)), []
    for n in range(parts):
        group = [max(left, key=lambda b: (alone[b], -b))]
        left.remove(group[0])
        while len(group) < (BITS + n) // parts:
            group.append(max(left, key=lambda b: (tie[b, group].sum(), -b)))
            left.remove(group[-1])
        groups.append(group)
    return groups


def _cost(n: int, agree: np.ndarray, group: list[int], threshold: int) -> float:
    """Keys made plus candidate pairs expected when `group` may differ in `threshold` bits."""
    if threshold < 0:
        return 0
    alone = np.diag(agree)
    same = alone[group[0]] * prod(agree[a, b] / alone[a] for a, b in zip(group, group[1:], strict=False))
    loosened = sum(prod(1 / alone[b] for b in bits) for bits in combinations(group, threshold))
    return n * comb(len(group), threshold) + n * n / 2 * same * loosened


def allocate(n: int, agree: np.ndarray, distance: int) -> list[int]:
    """Bit masks such that fingerprints within `distance` agree under at least one of them, at the lowest cost.

    With m parts the thresholds, each -1 (part unused) or more, must add up to `distance - m + 1`.
    """
    plans = []
    for parts in range(1, distance + 2):
        groups = split_bits(agree, parts)
        best = {0: (0.0, ())}  # by the sum of the thresholds given so far
        for group in groups:
            options = {}
            for used, (cost, given) in best.items():
                for threshold in range(-1, distance + 1):
                    new = cost + _cost(n, agree, group, threshold), (*given, threshold)
                    options[used + threshold] = min(options.get(used + threshold, new), new)
            best = options
        plans.append((*best[distance - parts + 1], groups))
    _, thresholds, groups = min(plans, key=lambda plan: plan[0])
    used = [(g, t) for g, t in zip(groups, thresholds, strict=True) if t >= 0]
    return [sum(1 << b for b in set(g) - set(free)) for g, t in used for free in combinations(g, t)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _links_through_neighbours(crowded: DataFrame, distance: int) -> DataFrame:
    """Links among fingerprints that share a key with very many others, in rows proportional to their number.

    Two fingerprints are within `distance` bits if and only if one value is within half of it from one and within the
    other half from the other. Each fingerprint lists the values around it, and those that list the same value are
    linked to the smallest of them: they reach each other through it, as they would through their own links.
    """
    near = [sum(1 << b for b in bits) for k in range(distance // 2 + 1) for bits in combinations(range(BITS), k)]
    odd = [0, *(1 << b for b in range(BITS))] if distance % 2 else [0]
    around = lambda flips: crowded.select(
        "fingerprint", F.explode(F.array(*[F.col("fingerprint").bitwiseXOR(F.lit(_signed(f))) for f in flips])).alias("value")
    )
    listed = around(near)
    least = listed.groupBy("value").agg(F.min("fingerprint").alias("b"))
    wider = listed if odd == [0] else around(sorted({x ^ y for x in near for y in odd}))
    return wider.join(least, "value").select(F.col("fingerprint").alias("a"), "b").where("a != b")


def find_links(fingerprints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Pairs `a, b` that connect all distinct `fingerprint` values which differ in at most `distance` bits."""
    masks = allocate(*agreement(fingerprints), distance)
    keys = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(_signed(m))) for m in masks])
    keyed = fingerprints.select("fingerprint", F.posexplode(keys).alias("mask", "key"))
    buckets = keyed.groupBy("mask", "key").agg(F.count("*").alias("members")).where("members > 1")
    shared = keyed.join(buckets, ["mask", "key"]).checkpoint()
    small = shared.where(F.col("members") <= BUCKET)
    left, right = (small.select("mask", "key", F.col("fingerprint").alias(x)) for x in "ab")
    differ = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    pairs = left.join(right, ["mask", "key"]).where((F.col("a") < F.col("b")) & (differ <= distance)).select("a", "b")
    crowded = shared.where(F.col("members") > BUCKET).select("fingerprint").distinct()
    return pairs.unionByName(_links_through_neighbours(crowded, distance)).distinct()


def find_copies(documents: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """Each document's `fingerprint` and the smallest id reachable over links from it: `doc_id, fingerprint, component_id`.

    Texts without words share fingerprint zero. Rows that repeat an id keep a row each. Documents without an id get the
    smallest id of their group, or null if it has none. Other columns are ignored.
    """
    marked = with_fingerprints(documents, shingle).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = components(find_links(distinct.select("fingerprint"), distance))
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    groups = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    of = rooted.join(groups, "root").select("fingerprint", "component_id")
    return marked.join(of, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_copies(documents: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """`documents` with one row of each group of near-copies: one with the smallest id, or any if none has an id."""
    rows = keyed_rows(documents)
    order = F.struct(F.col("document.doc_id").isNull().alias("unnamed"), F.col("document.doc_id").alias("id"), "row")
    found = find_copies(rows.select(order.alias("doc_id"), "document.text"), shingle, distance)
    copies = found.where("doc_id.row != component_id.row").select("doc_id.row")
    return rows.join(copies, "row", "left_anti").select("document.*")


def query_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    found = find_copies(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
