"""SimHash fingerprints of texts."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from safra.llm.tasks import map_batches

SHINGLE = 3
SEED = 42
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """64 bits, each set if more than half of the text's shingle hashes have it set.

    Words are runs without ASCII white space, with A-Z in lower case. Shingles are `shingle` words joined by spaces and
    count as often as they occur; a shorter text is one shingle, and a text without words has fingerprint zero.
    """
    from xxhash import xxh64_intdigest

    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = list(accumulate((len(w) + 1 for w in found), initial=0))
    width = min(shingle, len(found))
    spans = list(zip(ends, ends[width:], strict=False))
    ones = np.zeros(64, np.int64)
    for lo in range(0, len(spans), HASHES_AT_ONCE):
        hashes = np.array([xxh64_intdigest(joined[a : b - 1], SEED) for a, b in spans[lo : lo + HASHES_AT_ONCE]], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(spans), bitorder="little").view("<u8")[0])


def with_fingerprints(documents: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """`doc_id` and the text's `fingerprint`, as a signed bigint, of every row."""

    def step(batches):
        for batch in batches:
            values = np.array([fingerprint(t, shingle) for t in batch["text"].to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(values.view(np.int64))], names=["doc_id", "fingerprint"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_batches(documents.select("doc_id", "text"), step, f"doc_id {kind}, fingerprint long")
