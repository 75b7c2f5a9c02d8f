"""A crash-recoverable commit protocol for adding and removing files in a plain Parquet folder.

Spark stages the new files in a work folder. A small manifest, ``_PENDING``, is then written to the table, the
files are renamed, and the manifest moves to the work folder as the load's commit record. There is no index
of the table's files: the folder's contents define the table.
"""

import json
import posixpath
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from feltmill.functions.sql import literals
from feltmill.sources import files

# The scan column that holds each row's source file, relative to the table folder.
FILE_COLUMN = "_file"

PENDING = "_PENDING"

# A deliberately invalid Parquet file that makes readers fail rather than see inconsistent data during a file swap.
PENDING_LOAD_MARKER = "load-pending.parquet"


class LoadManifest(NamedTuple):
    """A load's plan and commit record: its number, latest streaming batch ID, staging folder and files to remove."""

    number: int = 0
    batch_id: int | None = None
    staged: str = ""
    retired: Sequence[str] = ()


class LoadLog:
    """The commit log of the table at ``path``, whose files are ``depth`` levels deep. Assumes a single writer."""

    def __init__(
        self, spark: SparkSession, path: str, work: str, depth: int = 1
    ) -> None:
        self._spark = spark
        self._path = path
        self._work = work
        self._depth = depth
        self._pending = f"{path}/{PENDING}"
        self._finished = 0
        self._schema = None

    def last(self) -> LoadManifest:
        """Return the manifest of the latest load, whether committed or pending."""
        if files.exists(self._spark, self._pending):
            return self._read(self._pending)
        step = 1
        while step:
            if files.exists(self._spark, self._record(self._finished + step)):
                self._finished, step = self._finished + step, 2 * step
            else:
                step //= 2
        return (
            self._read(self._record(self._finished))
            if self._finished
            else LoadManifest()
        )

    def scan(self, partition: str = "") -> DataFrame:
        """Read the table or one partition, adding :data:`FILE_COLUMN`. Read-only, so it fails if a load is pending."""
        if files.exists(self._spark, self._pending):
            raise OSError(
                f"a load of {self._path!r} is pending; if its job has stopped, run that again"
            )
        df = self._spark.read.load(
            files.escape_glob(f"{self._path}/{partition}"), "parquet", self._schema
        )
        self._schema, relative_path_expr = (
            df.schema,
            f"substring_index(_metadata.file_path, '/', -{self._depth})",
        )
        return df.selectExpr(
            "*", f"{files.decode_uri_expr(relative_path_expr)} AS {FILE_COLUMN}"
        )

    def add(
        self,
        write_fn: Callable[[str], None],
        retired_files: Sequence[str],
        batch_id: int | None = None,
    ) -> None:
        """Commit a load that replaces ``retired_files`` with the files that ``write_fn`` writes to a staging folder.

        The replaced files are archived in ``<work>/superseded``.
        """
        self.finish()
        last_manifest = self.last()
        staging_id = uuid.uuid4().hex
        write_fn(f"{self._work}/staged/{staging_id}/new")
        files.write_text(
            self._spark,
            f"{self._work}/staged/{staging_id}/sign",
            "A load of this table is not finished.\n",
        )
        manifest = LoadManifest(
            last_manifest.number + 1,
            last_manifest.batch_id if batch_id is None else batch_id,
            staging_id,
            retired_files,
        )
        files.write_text(self._spark, self._pending, json.dumps(manifest._asdict()))
        self.finish()

    def finish(self) -> None:
        """Commit the pending load, if any. Every step is idempotent, so it is safe to retry after a crash."""
        if not files.exists(self._spark, self._pending):
            return
        manifest = self._read(self._pending)
        staging_folder = f"{self._work}/staged/{manifest.staged}"
        if not files.exists(self._spark, staging_folder):
            raise FileNotFoundError(
                f"the pending load of {self._path!r} is not in the work folder {self._work!r}"
            )
        marker_files = [
            posixpath.join(posixpath.dirname(name), PENDING_LOAD_MARKER)
            for name in manifest.retired[:1]
        ]
        for name in marker_files:
            self._move(f"{staging_folder}/sign", f"{self._path}/{name}")
        self._move_in(f"{staging_folder}/new", self._path)
        for name in (*manifest.retired, *marker_files):
            self._move(
                f"{self._path}/{name}",
                f"{self._work}/superseded/{manifest.number}/{name}",
            )
        self._move(self._pending, self._record(manifest.number))

    def _move_in(self, source: str, target: str) -> None:
        """Move staged data into the table: new partitions as whole folders, existing ones file by file."""
        for name in files.list_child_names(self._spark, source, "[!_.]*"):
            if files.is_folder(self._spark, f"{target}/{name}"):
                self._move_in(f"{source}/{name}", f"{target}/{name}")
            else:
                self._move(f"{source}/{name}", f"{target}/{name}")

    def _move(self, source: str, target: str) -> None:
        """Move a path. Object stores rename by copying, so a crash can leave both paths; if so, archive the source."""
        if files.exists(self._spark, source):
            try:
                files.publish(self._spark, source, target)
            except FileExistsError:
                files.publish(
                    self._spark,
                    source,
                    f"{self._work}/superseded/copied-{uuid.uuid4().hex}",
                )

    def _record(self, load_number: int) -> str:
        return f"{self._work}/loads/{load_number}"

    def _read(self, path: str) -> LoadManifest:
        return LoadManifest(**json.loads(files.read_text(self._spark, path)))


def get_source_files(df: DataFrame) -> list[str]:
    """Return the distinct source files of a scan's rows. The result is bounded by the files Spark already listed."""
    return sorted(name for (name,) in df.select(FILE_COLUMN).distinct().collect())


def filter_by_files(df: DataFrame, file_names: Sequence[str]) -> DataFrame:
    """Filter a scan to the rows from the given files. Spark does not open any other files."""
    return df.filter(
        f"{FILE_COLUMN} IN ({literals(file_names)})" if file_names else "false"
    )
