"""A corpus of documents made ready for training, in five stages.

Each stage takes the documents that the one before kept. Its result is written as Parquet in the
shared folder of the session's checkpoints and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from hiringlake.llm.boilerplate import boilerplate_stage
from hiringlake.llm.jaccard_join import keep_first_similar
from hiringlake.llm.mixture import mix_stage
from hiringlake.llm.packing import pack_stage
from hiringlake.llm.toxicity import reject_toxic
from hiringlake.sources.storage import ensure_checkpoint_dir

STAGES = [
    ("toxicity", reject_toxic),
    ("line_dedup", boilerplate_stage),
    ("similar_documents", keep_first_similar),
    ("mixture", mix_stage),
    ("packing", pack_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed training sequences of the documents table in ``sf_dir``."""
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex[:12]}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
