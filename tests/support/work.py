"""Helpers for inspecting a job's partitioning through its query plans and output files."""

import contextlib
import io
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tests.support.stored import list_data_files


def plan_text(df: DataFrame, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def rows_per_file(table_dir: Path) -> list[int]:
    return [pq.read_metadata(path).num_rows for path in list_data_files(table_dir)]
