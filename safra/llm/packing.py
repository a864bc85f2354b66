"""Pack tokenized documents into training sequences of fixed length.

A document fills whole sequences with as many of its tokens as it can; the rest, its remainder, shares a sequence with
other remainders. How to combine them is a cutting-stock problem over a histogram of remainder lengths, which does not
grow with the collection. Each document then finds its place by its rank among the remainders of its length.
"""

from __future__ import annotations

import zlib
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from safra.llm.cutting_stock import plan_bins
from safra.llm.encoding import default_tokenizer, encoded
from safra.llm.tasks import map_batches
from safra.session import run_folder

LENGTH = 1024
# Remainders are planned in steps of this many tokens, so a sequence may stay short by a few tokens for each piece.
STEP = 16
# Executors get the table of earlier parts at once up to this number of parts; a longer one is joined by a shuffle.
PARTS_AT_ONCE = 20_000
PIECE = ["doc_id", "start", "length", "doc_tokens", "offset"]
DIGEST = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]


def _encoder(tokenizer: str, end_id: int, length: int):
    """Whole sequences and the remainder of each document, with its rank in this part among remainders of its size."""

    def encode(batches):
        from pyspark import TaskContext

        part, seen = TaskContext.get().partitionId(), [0] * (length // STEP + 1)
        for batch, ids in encoded(batches, tokenizer):
            sizes, ranks, before, whole, rests = [], [], [], [], []
            for i in ids:
                stored = i.astype("<u4" if i.itemsize > 2 else "<u2").tobytes() + np.array([end_id], i.dtype).tobytes()
                step, full = length * i.itemsize, (len(i) + 1) // length
                whole.append([stored[n * step : (n + 1) * step] for n in range(full)])
                rests.append(stored[full * step :])
                size = -(-((len(i) + 1) % length) // STEP)
                sizes.append(size)
                ranks.append(seen[size])
                before.append(seen[0])
                seen[0] += full  # sizes start at 1, so place 0 is free for whole sequences
                if size:
                    seen[size] += 1
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(whole, pa.list_(pa.binary())),
                    pa.array(rests, pa.binary()),
                    pa.array([len(i) + 1 for i in ids], pa.int64()),
                    pa.array([part] * len(ids), pa.int64()),
                    pa.array(sizes, pa.int32()),
                    pa.array(ranks, pa.int64()),
                    pa.array(before, pa.int64()),
                ],
                names=["doc_id", "whole", "rest", "doc_tokens", "part", "size", "rank", "whole_before"],
            )

    return encode


def _places(plan: list[tuple[dict[int, int], int]]) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each size, the ranks at which its sequences of one pattern begin, the first of them, and pieces in each."""
    rows: dict[int, list] = {}
    taken: dict[int, int] = {}
    firsts = accumulate((times for _, times in plan), initial=0)
    for (pattern, times), first in zip(plan, firsts, strict=False):
        for size, pieces in pattern.items():
            rows.setdefault(size, []).append((taken.get(size, 0), first, pieces))
            taken[size] = taken.get(size, 0) + times * pieces
    return {size: tuple(map(np.array, zip(*found, strict=True))) for size, found in rows.items()}


def _placer(plan: list[tuple[dict[int, int], int]]):
    """Adds to each remainder the sequence it goes to."""
    places = _places(plan)

    def place(batches):
        for batch in batches:
            found = []
            for size, rank in zip(batch["size"].to_pylist(), batch["rank"].to_pylist(), strict=True):
                ranks, firsts, pieces = places[size]
                at = np.searchsorted(ranks, rank, "right") - 1
                found.append(int(firsts[at] + (rank - ranks[at]) // pieces[at]))
            kept = batch.select(["doc_id", "start", "length", "doc_tokens", "ids"])
            yield kept.append_column("sequence_id", pa.array(found, pa.int64()))

    return place


def _join(batches):
    """Sequences put together from pieces that come in their order; the last of a batch may go on in the next."""
    begun = []
    for batch in chain(batches, [None]):
        rows = pa.Table.from_batches(begun + [batch] * (batch is not None)).combine_chunks() if begun or batch else None
        if not rows:
            continue
        rows = rows.to_batches()[0]
        of, lengths = rows["sequence_id"].to_numpy(), rows["length"].to_numpy()
        bounds = np.flatnonzero(np.diff(of, prepend=of[0] - 1, append=of[-1] + 1))
        if batch is not None:
            begun, bounds = [rows.slice(bounds[-2])], bounds[:-1]
        firsts, end = bounds[:-1], int(bounds[-1])
        if not end:
            continue
        before = np.cumsum(lengths) - lengths
        offsets = before[:end] - np.repeat(before[firsts], np.diff(bounds))
        pieces = [*(rows[c].slice(0, end) for c in PIECE[:-1]), pa.array(offsets, pa.int64())]
        ids = rows["ids"].to_pylist()
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(of[firsts]),
                pa.array(np.add.reduceat(lengths[:end], firsts), pa.int64()),
                pa.array([b"".join(ids[a:b]) for a, b in pairwise(bounds)], pa.binary()),
                pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(pieces, PIECE)),
            ],
            names=["sequence_id", "n_tokens", "ids", "pieces"],
        )


def pack(documents: DataFrame, tokenizer: str, end_id: int = 0, length: int = LENGTH) -> DataFrame:
    """Training sequences of at most `length` tokens: `sequence_id, n_tokens, ids, pieces`.

    `ids` holds the token ids as little-endian unsigned integers, two bytes each if the vocabulary allows, else four.
    `pieces` lists where they come from: `doc_id, start, length, doc_tokens, offset`. `start` counts the document's ids
    before the piece, `offset` the sequence's.

    Every whole text is encoded and followed by `end_id`, so null and empty texts have one token. Only remainders share
    sequences, and they are never cut. Rows that repeat a document are packed once each. Other columns are ignored.
    Encoded texts are kept in a new folder under the session's checkpoint folder; `tokenizer` must exist on every executor.
    """
    spark, store = documents.sparkSession, run_folder(documents.sparkSession, "packing")
    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, whole array<binary>, rest binary, doc_tokens long, part long, size int, rank long, whole_before long"
    encoded_texts = map_batches(documents.select("doc_id", "text"), _encoder(tokenizer, end_id, length), schema)
    encoded_texts.write.option("compression", "zstd").parquet(store)
    stored = spark.read.schema(schema).parquet(store)
    remainders = stored.where("size > 0").groupBy("part", "size").agg(F.count("*").alias("n"))
    full = F.floor(F.col("doc_tokens") / length)
    whole = stored.groupBy("part").agg(F.sum(full).alias("n")).select("part", F.lit(0).alias("size"), "n")
    plan = plan_bins({r["size"]: r.n for r in remainders.groupBy("size").agg(F.sum("n").alias("n")).collect()}, length // STEP)
    earlier = F.sum("n").over(W.partitionBy("size").orderBy("part").rowsBetween(W.unboundedPreceding, -1))
    before = (
        remainders.unionByName(whole)
        .select("part", "size", F.coalesce(earlier, F.lit(0)).alias("n"))
        .groupBy("part")
        .agg(F.map_from_entries(F.collect_list(F.struct("size", "n"))).alias("before"))
        .checkpoint()
    )
    if before.count() <= PARTS_AT_ONCE:
        before = F.broadcast(before)
    placed = stored.join(before, "part")
    earlier = lambda size: F.coalesce(F.try_element_at("before", size), F.lit(0))

    # A whole sequence is finished as it is; only remainders have to meet.
    shared = sum(times for _, times in plan)
    alone = placed.where(full > 0).select(
        "doc_id", "doc_tokens", (F.col("whole_before") + earlier(F.lit(0)) + shared).alias("first"), F.posexplode("whole").alias("n", "ids")
    )
    start, n_tokens = (F.col("n") * F.lit(length).cast("long")).alias("start"), F.lit(length).cast("long")
    piece = F.struct("doc_id", start, n_tokens.alias("length"), "doc_tokens", F.lit(0).cast("long").alias("offset"))
    alone = alone.select((F.col("first") + F.col("n")).alias("sequence_id"), n_tokens.alias("n_tokens"), "ids", F.array(piece).alias("pieces"))

    rests = placed.where("size > 0").select(
        "doc_id",
        (full * length).alias("start"),
        (F.col("doc_tokens") % length).alias("length"),
        "doc_tokens",
        F.col("rest").alias("ids"),
        "size",
        (F.col("rank") + earlier(F.col("size"))).alias("rank"),
    )
    schema = f"doc_id {kind}, start long, length long, doc_tokens long, ids binary, sequence_id long"
    met = map_batches(rests, _placer(plan), schema).repartition("sequence_id")
    ordered = met.sortWithinPartitions("sequence_id", F.desc("length"), "doc_id")
    return alone.unionByName(map_batches(ordered, _join, alone.schema.simpleString()[7:-1]))


def _digest(batches):
    for batch in batches:
        rows = pa.compute.list_parent_indices(batch["pieces"]).to_numpy()
        pieces = dict(zip(PIECE, batch["pieces"].flatten().flatten(), strict=True))
        ids = [np.frombuffer(i, f"<u{len(i) // n}") for i, n in zip(batch["ids"].to_pylist(), batch["n_tokens"].to_pylist(), strict=True)]
        spans = zip(rows, pieces["offset"].to_pylist(), pieces["length"].to_pylist(), strict=True)
        pieces["ids_crc32"] = pa.array([zlib.crc32(ids[row][at : at + n].astype("<u4")) for row, at, n in spans], pa.int64())
        pieces["sequence_id"] = batch["sequence_id"].take(pa.array(rows))
        yield pa.RecordBatch.from_pydict({c: pieces[c] for c in DIGEST})


def read_pieces(sequences: DataFrame) -> DataFrame:
    """The pieces in packed sequences, each with a checksum of its ids as 32-bit integers.

    Returns `doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset`.
    """
    kind = sequences.schema["pieces"].dataType.elementType["doc_id"].dataType.simpleString()
    return map_batches(sequences, _digest, f"doc_id {kind}, " + ", ".join(f"{c} long" for c in DIGEST[1:]))


def query_packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all `documents`, each ended by id 0, into sequences of 1024 tokens, write these and list what they hold."""
    sequences = pack(spark.read.parquet(f"{folder}/documents.parquet"), default_tokenizer())
    target = run_folder(spark, "sequences")
    sequences.write.option("compression", "zstd").parquet(target)
    return read_pieces(spark.read.parquet(target))
