"""Shared fixtures: a Spark session and a data directory of fixture tables with dirty rows added."""

import os

import pytest
from pyspark.sql import SparkSession

from feltmill.sources.partitioned import PARTITIONS_SETTING
from tests.support.archive import read_fixture_table, make_dirty_rows, write_rows
from tests.support.logs import make_corrupted_deliveries

# Tests run many short jobs, which are faster with only the JVM's C1 compiler enabled.
_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session that deliberately uses a DST time zone, since no result may depend on the zone."""
    os.environ["LC_ALL"] = "C.UTF-8"
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.default.parallelism", "2")
        .config("spark.sql.session.timeZone", "Europe/Berlin")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("scratch")))
        .config(PARTITIONS_SETTING, "3")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", _JVM_OPTIONS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("data")
    extra_rows_by_table = {
        "hand_logs": make_corrupted_deliveries(),
        "convert_journal": [],
        "export_requests": [],
        **{
            name: make_dirty_rows(read_fixture_table("sf0.001", name).to_pylist(), seed)
            for seed, name in enumerate(["player_hands", "new_player_hands"])
        },
    }
    for name, rows in extra_rows_by_table.items():
        write_rows(
            read_fixture_table("sf0.01", name).to_pylist() + rows,
            name,
            folder / f"{name}.parquet",
        )
    return str(folder)
