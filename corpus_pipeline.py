"""Clean a document collection and pack it for training, in stages that each store their result.

Every stage takes `(spark, docs, sf_dir)` and returns a DataFrame; all but the last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from safra.llm.encoding import default_tokenizer
from safra.llm.leaks import drop_leaks
from safra.llm.neardup import drop_copies
from safra.llm.packing import pack
from safra.llm.quality import drop_poor, learn_from_tables
from safra.llm.secret_scan import redact_documents
from safra.session import run_folder


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of poor quality."""
    return drop_poor(docs, learn_from_tables(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies."""
    return drop_copies(docs)


def keep_unleaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark passages."""
    return drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts, and count the characters again."""
    clean = redact_documents(docs)
    kind = docs.schema["n_chars"].dataType
    return clean.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.char_length("text").cast(kind)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts and pack them into sequences of 1024 tokens."""
    return pack(docs, default_tokenizer())


STAGES = [
    ("quality classifier", keep_good),
    ("near-copies", keep_one_copy),
    ("benchmark decontamination", keep_unleaked),
    ("secret scan", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`. Each result is stored in the shared checkpoint folder and read again."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{n}")
        docs = spark.read.parquet(f"{folder}/{n}")
    return docs
