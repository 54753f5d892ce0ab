"""Materialise an intermediate result that several branches of a job read.

Spark re-plans every reference to a DataFrame, and column pruning makes the
references differ, so an aggregate read by three branches is computed three
times. Checkpointing it once writes it to the cluster's shared checkpoint
folder (``spark.checkpoint.dir``) and cuts the lineage: every branch then
scans the written result, and a lost executor re-reads files instead of
recomputing the aggregate from raw input. Files of checkpoints no longer
referenced are removed by Spark's cleaner
(``spark.cleaner.referenceTracking.cleanCheckpoints``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from souk.session import ensure_checkpoint_dir


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder now and return the written copy.

    A cluster session that names no checkpoint folder is an error.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` as Parquet in the shared folder, for readers that need only some columns or days of it."""
    path = f"{ensure_checkpoint_dir(df.sparkSession).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
