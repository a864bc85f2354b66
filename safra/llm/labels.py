"""Labelled texts to learn from, and those kept back to measure what was learned."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is never learned from: the CRC-32 of its id as text leaves 1 when divided by 3."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 3 == 1


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, size: int) -> tuple[list[str | None], list[int]]:
    """About `size` texts that have a `label` and are not held out, with their labels."""
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna().where(~held_out(F.col("doc_id")))
    share = size / max(1, known.count())
    rows = documents.select("doc_id", "text").join(known.where(_chance(0) < share), "doc_id").select("text", "label").collect()
    return [r.text for r in rows], [r.label for r in rows]


def _chance(seed: int) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
