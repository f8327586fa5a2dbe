"""Shared plumbing of the operators: reading, checkpoints and Arrow batches of text."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Bytes of text that one step of Python code works on; a longer text is a step of its own.
BLOCK_BYTES = 4 << 20
#: The same for new columns, whose code holds up to a hundred bytes for each of the text.
COLUMN_BYTES = 1 << 20


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{path.rstrip('/')}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder of the application, or one below the warehouse where none is set."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir") + "/checkpoints")
    return context.getCheckpointDir()


def checkpoint(df: DataFrame) -> DataFrame:
    """df computed once and kept where every executor can read it."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def blocks(texts: pa.Array, most: int = BLOCK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """(index of the first, UTF-8 texts) of runs of texts that hold about `most` bytes; null is empty."""
    sizes = texts.cast(pa.binary())
    start, run, held = 0, [], 0
    for k, text in enumerate(sizes):
        b = text.as_py() or b""
        if run and held + len(b) > most:
            yield start, run
            start, run, held = k, [], 0
        run.append(b)
        held += len(b)
    if run:
        yield start, run


def add_columns(
    df: DataFrame, text: str, ddl: str, make: Callable[[], Callable[[list[bytes]], list[pa.Array]]]
) -> DataFrame:
    """df with columns computed from the texts of one column, block by block.

    ddl names and types the new columns. make() runs once a task and returns the function
    from a block of UTF-8 texts (null is empty) to one array for each new column. Columns of df with the names of new ones,
    in any case, are replaced.
    """
    fields = StructType.fromDDL(ddl)
    new = {f.name.lower() for f in fields}
    rest = [f for f in df.schema if f.name.lower() not in new]
    carried = next((k for k, f in enumerate(rest) if f.name == text), None)
    columns = [F.col(f"`{f.name}`") for f in rest]
    given = StructType([*rest, *fields])
    if carried is None:
        columns.append(F.col(f"`{text}`").alias("text of the row"))
    at = len(rest) if carried is None else carried
    kept = len(rest)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for start, block in blocks(batch.column(at), COLUMN_BYTES):
                part = batch.slice(start, len(block))
                yield pa.RecordBatch.from_arrays([*part.columns[:kept], *work(block)], names=given.names)

    return df.select(*columns).mapInArrow(run, given)
