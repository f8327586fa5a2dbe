"""Stages of a corpus pipeline: each takes (spark, docs, path) and gives back documents.

docs has at least doc_id, text and lang. Filtering stages return its columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm import decontamination, language_id, personal_data, sentence_pieces, simhash
from cartwise.llm.batches import read_table


def _marked(docs: DataFrame) -> DataFrame:
    """docs as they are, in one column, beside those that an operator reads."""
    return docs.select(F.struct("*").alias("row of the stage"), F.col("text").alias("text of the stage"))


def known_languages(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Documents in one of the languages that docs names; those without letters or like none of them go."""
    models = language_id.fit(docs, F.lit(True))
    judged = language_id.identify(_marked(docs), models, "text of the stage")
    return judged.where(~F.col("lang_rejected")).select("row of the stage.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id.

    A document is known by its id and its text, so different texts under one id are judged each for itself, and
    of repeated rows one stays. A document without an id stays only if no other of its group has one.
    """
    text = F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat_ws(":", F.col("doc_id").cast("string"), text).cast("binary"), 256)
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", digest.alias("digest"))
    rows = docs.select(F.struct("*").alias("row of the stage"), digest.alias("digest of the stage"))
    groups = simhash.near_duplicates(docs.select(place.alias("place"), "text"), "place")
    stay = groups.where("doc_id.digest = component_id.digest").select(F.col("doc_id.digest").alias("digest of the stage"))
    kept = rows.join(stay, "digest of the stage", "left_semi").dropDuplicates(["digest of the stage"])
    return kept.select("row of the stage.*")


def without_benchmark(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item. Null and empty texts hold none, and repeated rows are judged alike."""
    found = decontamination.find_items(_marked(docs), read_table(spark, path, "benchmark"), "text of the stage")
    return found.where(F.size("hit_spans") == 0).select("row of the stage.*")


def without_personal_data(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """All documents, with personal data and secrets replaced by their kind. Null texts stay null."""
    return personal_data.mask(docs)


def as_pieces(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """All documents with their SentencePiece ids, by the model in the folder that TOKENIZER_DIR names; null texts have none."""
    return sentence_pieces.encode(docs, sentence_pieces.load(sentence_pieces.default_model()))
