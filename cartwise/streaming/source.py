"""File stream sources with the declared shop schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def read_stream(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files at path: a folder that files arrive in, or one file.

    The path is given as a pattern that only it matches, since a stream takes a file
    in no other form; folders and files of any store are so read alike.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    whole = path.rstrip("/")
    return reader.parquet(f"{whole[:-1]}[{whole[-1]}]")


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait until an available-now query has processed everything; its failure is raised."""
    query.awaitTermination()
