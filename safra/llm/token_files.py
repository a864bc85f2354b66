"""Token ids of a document collection in flat binary files.

Each part of the collection is three files: `.ids` holds the token ids of its documents one after another as unsigned
integers (two bytes each if the vocabulary allows, else four), `.starts` the 64-bit position of each document and of
the end, and `.docs` the 64-bit document ids. All are little-endian. A Parquet table `parts` lists the finished parts
in document order with their counts; sums over the parts before give each part's place in the whole.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from safra.llm.encoding import default_tokenizer, encoded
from safra.llm.tasks import map_batches
from safra.session import run_folder

NO_ID = -(1 << 63)
PARTS_SCHEMA = "part long, name string, width int, documents long, tokens long"


def _writer(folder: str, tokenizer: str, end_id: int):
    def write(batches):
        import uuid

        from pyarrow import fs
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        # A repeated task writes files of its own; only those that the table of parts names count.
        name = f"{part:06d}-{uuid.uuid4().hex[:12]}"
        files, root = fs.FileSystem.from_uri(folder)
        starts, docs, width = [np.zeros(1, np.int64)], [], 0
        files.create_dir(root, recursive=True)
        with files.open_output_stream(f"{root}/{name}.ids") as out:
            for batch, ids in encoded(batches, tokenizer):
                width = ids[0].itemsize
                end = np.array([end_id], ids[0].dtype).tobytes()
                out.write(b"".join(x for i in ids for x in (i.data, end)))
                starts.append(starts[-1][-1] + np.cumsum([len(i) + 1 for i in ids]))
                docs.append(batch["doc_id"].cast(pa.int64()).fill_null(NO_ID).to_numpy())
        if not docs:
            files.delete_file(f"{root}/{name}.ids")
            return
        for kind, numbers in (("starts", starts), ("docs", docs)):
            with files.open_output_stream(f"{root}/{name}.{kind}") as out:
                out.write(np.concatenate(numbers).astype("<i8").tobytes())
        row = {"part": part, "name": name, "width": width, "documents": sum(map(len, docs)), "tokens": int(starts[-1][-1])}
        yield pa.RecordBatch.from_pylist([row], schema=pa.schema([("part", pa.int64()), ("name", pa.string()), ("width", pa.int32()), ("documents", pa.int64()), ("tokens", pa.int64())]))

    return write


def write_tokens(documents: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Write the ids of every whole text, each followed by `end_id`, in ascending `doc_id` order.

    `folder` must be reachable from every executor, and `tokenizer` must exist on each. A null text counts as empty.
    Documents without an id come first. Rows that repeat an id are written once each. Other columns are ignored.
    """
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    map_batches(ordered, _writer(f"{folder}/files", tokenizer, end_id), PARTS_SCHEMA).write.parquet(f"{folder}/parts")


def _mapped(files, path: str, kind: str) -> np.ndarray:
    """The numbers in a file: mapped into memory if it is on a mounted file system, else read."""
    from pyarrow import fs

    if isinstance(files, fs.LocalFileSystem):
        files = fs.LocalFileSystem(use_mmap=True)
    with files.open_input_file(path) as source:
        return np.frombuffer(source.read_buffer(), kind)


def _reader(folder: str):
    def read(batches):
        from pyarrow import fs

        files, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                path = f"{root}/{row['name']}"
                ids = _mapped(files, f"{path}.ids", f"<u{row['width']}")
                starts, docs = (_mapped(files, f"{path}.{kind}", "<i8") for kind in ("starts", "docs"))
                sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(starts, starts[1:], strict=False)]
                columns = {
                    "doc_id": pa.array(docs, mask=docs == NO_ID),
                    "start": pa.array(starts[:-1] + row["before"]),
                    "n_tokens": pa.array(np.diff(starts)),
                    "ids_crc32": pa.array(sums, pa.int64()),
                }
                yield pa.RecordBatch.from_pydict(columns)

    return read


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored document's place in the whole collection: `doc_id, start, n_tokens, ids_crc32`."""
    parts = spark.read.parquet(f"{folder}/parts")
    before = F.sum("tokens").over(W.orderBy("part").rowsBetween(W.unboundedPreceding, -1))
    placed = parts.withColumn("before", F.coalesce(before, F.lit(0))).repartition(max(1, parts.count()), "part")
    return map_batches(placed, _reader(f"{folder}/files"), "doc_id long, start long, n_tokens long, ids_crc32 long")


def query_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the tokens of all `documents`, ending each with id 2, and read them back."""
    target = run_folder(spark, "tokens")
    write_tokens(spark.read.parquet(f"{folder}/documents.parquet"), target, default_tokenizer(), 2)
    return read_tokens(spark, target)
