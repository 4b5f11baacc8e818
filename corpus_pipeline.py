"""From raw documents to training tokens: the corpus operators run one after another.

Each stage takes the documents its predecessor kept, written as Parquet and
read again, so that a lost executor never costs more than the running stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shiftframe.llm import stages
from shiftframe.llm.text import read_documents
from shiftframe.session import ensure_checkpoint_dir

STAGES = [
    ("quality", stages.keep_good_text),
    ("exact_dedup", stages.drop_exact_copies),
    ("near_dedup", stages.drop_near_copies),
    ("mixing", stages.mix_sources),
    ("tokens", stages.encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder; returns the last stage's result."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
