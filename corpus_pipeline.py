"""From raw documents to a clean corpus, stage by stage.

Each stage takes (spark, docs, path) and returns a DataFrame, which run() writes and
reads again before the next stage sees it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cartwise.llm import stages
from cartwise.llm.batches import read_table, shared_folder

STAGES = [
    ("language identification", stages.known_languages),
    ("near-duplicate removal", stages.one_of_each_group),
    ("benchmark decontamination", stages.without_benchmark),
    ("personal data", stages.without_personal_data),
    ("SentencePiece encoding", stages.as_pieces),
]


def run(spark: SparkSession, path: str) -> DataFrame:
    """The documents in the folder path after all stages.

    What each stage returned stays in a folder of its own run below the shared
    checkpoint folder.
    """
    docs = read_table(spark, path, "documents")
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4()}"
    for number, (_, stage) in enumerate(STAGES):
        out = f"{folder}/{number}"
        stage(spark, docs, path).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
