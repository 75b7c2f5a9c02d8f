"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

A written table outlives the executors that made it, cuts the plan, and tells the optimizer its
true size. The folder is the cluster's to expire; the library only adds to it.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from feltmill.sources.sinks import write_with_metrics, write_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path in the shared scratch area."""
    return f"{_scratch_root(spark).rstrip('/')}/feltmill-{purpose}-{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, output_path: str | None) -> str:
    """Return the folder for a query's side outputs: ``output_path`` if given, otherwise a new scratch folder."""
    return output_path or scratch_folder(spark, "output")


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write the rows to a scratch table and return a DataFrame that reads from it."""
    return write_table(rows, scratch_folder(rows.sparkSession, "table"))


def materialize_with_metrics(
    rows: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return named aggregate metrics collected during the write."""
    return write_with_metrics(
        rows, scratch_folder(rows.sparkSession, "table"), **metrics
    )


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count."""
    materialized_df, metrics = materialize_with_metrics(rows, size="count(*)")
    return materialized_df, metrics["size"]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the ``with`` block. Unlike a scratch table, this leaves no files behind."""
    if rows.storageLevel.useDisk or rows.storageLevel.useMemory:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _scratch_root(spark: SparkSession) -> str:
    """Return the scratch root. Only local mode can fall back to Hadoop's temp folder, as it has no remote executors."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return sc._jsc.hadoopConfiguration().get("hadoop.tmp.dir")
