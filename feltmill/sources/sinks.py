"""Table writers, and session output directories that are committed atomically."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession

from feltmill.functions.sql import named
from feltmill.sources import files

SESSION_ID_FORMAT = "%Y%m%d-%H%M%S"

# Commit marker, added to a session directory last. No leading underscore, or Spark's file streams would ignore it.
FINISHED_MARKER = "FINISHED"
FINISHED_MARKER_GLOB = f"[!_.]*/{FINISHED_MARKER}"


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **options: str
) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it back. Fails if the path exists."""
    rows.write.options(**options).parquet(
        path, mode="errorifexists", partitionBy=list(partition_by)
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(files.escape_glob(path))


def write_with_metrics(
    rows: DataFrame, path: str, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Call :func:`write_table` and also return the named aggregate metrics observed during the write."""
    observation = Observation()
    return (
        write_table(rows.observe(observation, *named(**metrics)), path),
        observation.get,
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so short jobs can use cores that long jobs leave idle.

    Returns their results in order. If an action fails, its exception is raised after all have completed.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@dataclass(frozen=True)
class Session:
    """The output directory of one run, ``<destination>/<session id>``, committed once its marker file exists."""

    spark: SparkSession
    destination: str
    session_id: str

    @classmethod
    def new(
        cls, spark: SparkSession, destination: str, session_id: str | None = None
    ) -> "Session":
        """Create a session with the given ID, defaulting to the first unused UTC timestamp from now."""
        if session_id is not None:
            return cls(spark, destination, session_id)
        timestamp = datetime.now(UTC)
        while files.exists(
            spark,
            (
                session := cls(
                    spark, destination, timestamp.strftime(SESSION_ID_FORMAT)
                )
            ).path,
        ):
            timestamp += timedelta(seconds=1)
        return session

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "Session":
        """Return the session whose directory is ``path``."""
        destination, _, session_id = files.qualify_path(spark, path).rpartition("/")
        return cls(spark, destination, session_id)

    @classmethod
    def finished_in(cls, spark: SparkSession, destination: str) -> list["Session"]:
        """List the finished sessions in a destination, oldest first."""
        markers = files.matches(
            spark, f"{files.escape_glob(destination)}/{FINISHED_MARKER_GLOB}"
        )
        return [
            cls(spark, destination, name)
            for name in sorted(marker.split("/")[-2] for marker in markers)
        ]

    @property
    def path(self) -> str:
        """The session's final output path."""
        return f"{self.destination}/{self.session_id}"

    @property
    def is_finished(self) -> bool:
        """Whether all of the output has been published."""
        return files.exists(self.spark, f"{self.path}/{FINISHED_MARKER}")

    @contextmanager
    def writing(self) -> Iterator[str]:
        """Yield a hidden staging directory, and publish it if the block exits without error.

        Directory renames are not atomic on object stores, so an interrupted run can leave partial output. The
        marker is therefore written next to the directory and moved in last. A pending marker tells the next run
        that the directory holds partial output, which is moved to a hidden path. Unrelated files are never touched.
        """
        pending_marker = f"{self.destination}/_publishing-{self.session_id}"
        if not self.is_finished and files.exists(self.spark, pending_marker):
            for stale_path in (self.path, pending_marker):
                if files.exists(self.spark, stale_path):
                    files.publish(self.spark, stale_path, self._hidden_path())
        if files.exists(self.spark, self.path):
            raise FileExistsError(
                f"session {self.path!r} already exists and is never overwritten"
            )
        staging_path = self._hidden_path()
        yield staging_path
        files.write_text(self.spark, pending_marker, "This session is complete.\n")
        files.publish(self.spark, staging_path, self.path)
        files.publish(self.spark, pending_marker, f"{self.path}/{FINISHED_MARKER}")

    def leftovers(self) -> list[str]:
        """List the names of staging entries left in the destination by interrupted runs of this session."""
        return files.list_child_names(
            self.spark,
            self.destination,
            f"_staging-{'?' * 32}-{files.escape_glob(self.session_id)}",
        )

    def folder(self, name: str) -> str:
        """Return the path of a session subdirectory. Fails if the session is not finished."""
        if not self.is_finished:
            raise FileNotFoundError(f"session {self.path!r} is not finished")
        return f"{self.path}/{name}"

    def table(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a Parquet table from the finished session, limited to the columns in ``schema`` if given."""
        return self.spark.read.load(
            files.escape_glob(self.folder(name)), "parquet", schema
        )

    def _hidden_path(self) -> str:
        return f"{self.destination}/_staging-{uuid.uuid4().hex}-{self.session_id}"
