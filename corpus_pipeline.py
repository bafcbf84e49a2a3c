"""Prepare a corpus for training: filter, deduplicate, mix and tokenize its documents.

Each stage takes the documents that the stage before kept. Stages are written
to the cluster's shared folder, so a run that loses executors goes on from the
last finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railgrid.llm.bpe import tokenize_documents
from railgrid.llm.exact_dedup import drop_copies
from railgrid.llm.mixing import mix_documents
from railgrid.llm.near_dedup import drop_near_copies
from railgrid.llm.repetition import drop_repetitive
from railgrid.sources.store import new_store

STAGES = [
    ("quality rules", drop_repetitive),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_documents),
    ("tokenize", tokenize_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir`` and return the tokenized corpus."""
    folder = new_store(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
