"""Readers for the input tables, each stored at ``<data_dir>/<name>.parquet`` with an explicit schema."""

import math
from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feltmill import schema
from feltmill.operators.sizes import estimate_source_bytes
from feltmill.sources import files

# This many bytes of logs on disk convert to about 200 MB of rows in memory.
LOG_BYTES_PER_TASK = 6 << 20

# This many bytes of logs or converted rows on disk take a few hundred megabytes in a shuffle buffer.
SPLIT_BYTES = 8 << 20

# Number of small files packed into one split, matching Spark's defaults.
_FILES_PER_SPLIT = 32


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def is_table(source: str) -> bool:
    """Return whether a source path names a Parquet table rather than a directory of logs or sessions."""
    return source.rstrip("/").endswith(".parquet")


def read_table(spark: SparkSession, path: str, columns: Mapping[str, str]) -> DataFrame:
    """Read a Parquet file or directory with an explicit schema instead of inferring one."""
    return spark.read.schema(schema.to_ddl(columns)).parquet(files.escape_glob(path))


def read_wide_table(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    """Call :func:`read_table` with small splits, as logs and converted rows are far larger in memory than on disk."""
    return scan_with_small_splits(
        spark, lambda session: read_table(session, path, columns)
    )


def scan_with_small_splits(
    spark: SparkSession, scan: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Return the plain file scan ``scan(spark)``, limiting each task to about :data:`SPLIT_BYTES` or one row group.

    A task that shuffles into more than 200 partitions buffers all of its input, which takes gigabytes at Spark's
    default split size. Split size comes from the SparkSession that created the scan, so other scans are unaffected.
    """
    df = scan(spark)
    bytes_per_core = (
        estimate_source_bytes(df) or 0
    ) / spark.sparkContext.defaultParallelism
    if min(bytes_per_core, spark._jconf.filesMaxPartitionBytes()) <= SPLIT_BYTES:
        return df
    settings = {
        "spark.sql.files.maxPartitionBytes": str(SPLIT_BYTES),
        "spark.sql.files.openCostInBytes": str(SPLIT_BYTES // _FILES_PER_SPLIT),
    }
    relation = (
        scan(with_settings(spark, settings))._jdf.queryExecution().analyzed().relation()
    )
    return DataFrame(spark._jsparkSession.baseRelationToDataFrame(relation), spark)


def read_source_table(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read a job's source with :func:`read_wide_table`, failing fast if the path or any column is missing.

    Otherwise Spark would fill the missing columns with nulls, and every row would be rejected.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(f"source {path!r} does not exist")
    if missing := sorted(
        columns.keys() - spark.read.parquet(files.escape_glob(path)).columns
    ):
        raise ValueError(f"source {path!r} lacks the columns {', '.join(missing)}")
    return read_wide_table(spark, path, columns).selectExpr(*columns)


def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the SparkSession with reader-specific config overrides, leaving the original unchanged."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def arrow_schema(columns: Mapping[str, str]) -> pa.Schema:
    """Convert column definitions to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema.to_ddl(columns)))


def create_small_df(
    spark: SparkSession, rows: Sequence[dict], columns: Mapping[str, str]
) -> DataFrame:
    """Create a DataFrame from a few rows on the driver. Missing values become null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, arrow_schema(columns)), schema.to_ddl(columns)
    )


def ensure_min_parallelism(df: DataFrame, key: str = "file_id") -> DataFrame:
    """Repartition by ``key`` if the DataFrame has fewer partitions than the cluster has cores.

    Processing text costs far more than reading it, so the shuffle pays off for small inputs. Large ones are unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= cores else df.repartition(cores, key)


def repartition_large_logs(logs: DataFrame) -> DataFrame:
    """Repartition logs whose partitions would convert to more rows than a task can sort or cache.

    Logs are far cheaper to shuffle than converted rows, and unlike smaller splits this works for any row group
    size. Range partitioning by arrival time keeps each task's rows within a few months.
    """
    num_partitions = math.ceil((estimate_source_bytes(logs) or 0) / LOG_BYTES_PER_TASK)
    if num_partitions <= logs.sparkSession.sparkContext.defaultParallelism:
        return logs
    return logs.repartitionByRange(num_partitions, "arrived_at", "file_id")


def hand_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw log files awaiting conversion."""
    return ensure_min_parallelism(
        read_wide_table(
            spark, table_path(data_dir, "hand_logs"), schema.HAND_LOGS_SCHEMA
        )
    )


def player_hands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of converted rows."""
    return read_wide_table(
        spark, table_path(data_dir, "player_hands"), schema.ARCHIVE_SCHEMA
    )


def new_player_hands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest converted sessions, not yet merged into the archive."""
    return read_wide_table(
        spark, table_path(data_dir, "new_player_hands"), schema.ARCHIVE_SCHEMA
    )


def league_hands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the converted hands that small leagues submitted for fair-play review."""
    return read_wide_table(
        spark, table_path(data_dir, "league_hands"), schema.ARCHIVE_SCHEMA
    )


def convert_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the success and failure log entries of previous conversions."""
    return read_table(
        spark, table_path(data_dir, "convert_journal"), schema.JOURNAL_SCHEMA
    )


def export_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the export requests, each asking for a model of one owner's archive."""
    return read_table(
        spark, table_path(data_dir, "export_requests"), schema.EXPORT_REQUESTS_SCHEMA
    )
