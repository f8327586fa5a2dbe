"""Where jobs write their tables and keep their checkpoints.

Locations come from the session, so a cluster names shared storage once:
``spark.cartwise.output.dir`` (else Spark's ``spark.sql.warehouse.dir``) for
written tables, and
``spark.sql.streaming.checkpointLocation`` for streaming checkpoints (else a
``_checkpoint`` folder inside the job's output, so state and output stay
together). Job folders are keyed by a digest of the source location, so two
sources never share a table or a streaming state.
"""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import SparkSession

OUTPUT_CONF = "spark.cartwise.output.dir"


def output_root(spark: SparkSession) -> str:
    """Base folder for tables written by the jobs."""
    root = spark.conf.get(OUTPUT_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def source_key(source: str) -> str:
    """Short stable digest of a source location; a URI has one, wherever the application runs."""
    whole = source.rstrip("/") if re.match("[A-Za-z][A-Za-z0-9+.-]*:", source) else os.path.abspath(source)
    return hashlib.sha1(whole.encode()).hexdigest()[:12]


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """Output folder of one job over one source."""
    return f"{output_root(spark)}/cartwise/{job}/{source_key(source)}"


def job_checkpoint(spark: SparkSession, job: str, source: str) -> str:
    """Checkpoint folder of one streaming job over one source."""
    root = spark.conf.get("spark.sql.streaming.checkpointLocation", None)
    if root:
        return f"{root.rstrip('/')}/cartwise/{job}/{source_key(source)}"
    return f"{job_dir(spark, job, source)}/_checkpoint"
