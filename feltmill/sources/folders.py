"""List many folders in parallel and read selected files without shuffling their content.

Spark's file readers keep every file name on the driver, which does not scale past a few million files,
and they skip empty files. So when Arrow supports the file system, one set of tasks lists the folders and
another reads the files by path. On other file systems, such as HDFS, a single Spark scan does both.

A local or mounted folder returns file names quickly, but needs a stat call for each file's size and mtime.
Its listing task therefore only streams names, and the stat calls are spread over all cores, even for few folders.
"""

import fnmatch
import hashlib
import os
import re
import sys
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from functools import cache, partial
from itertools import batched, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast

from feltmill.functions.sql import add_columns, literals
from feltmill.schema import PATH_KEY, to_ddl
from feltmill.sources import files
from feltmill.sources.scratch import cached, materialize
from feltmill.sources.tables import arrow_schema, create_small_df, with_settings

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Set this to false if Python workers cannot access the storage, for example because they lack credentials.
DIRECT_SETTING = "spark.feltmill.folders.direct"

# Spark's size limit for a file read as a single value, 2 GB by default. Larger files are reported as unreadable.
MAX_LENGTH_SETTING = "spark.sql.sources.binaryFile.maxLength"

# "modified" is in microseconds; "location" is the path the listing uses to read the file later.
LISTING_SCHEMA = {
    "folder": "string",
    "file_name": "string",
    "length": "bigint",
    "modified": "bigint",
    "location": "string",
}

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEME_MAP = {"file": "file", "s3": "s3", "s3a": "s3", "gs": "gs"}

# Target bytes per task, estimated cost in bytes of opening a file, and approximate bytes a task buffers at a time.
_TASK_BYTES = 128 << 20
_OPENING_BYTES = 8 << 10
_HELD_BYTES = 16 << 20
_READS_AT_ONCE, _NAMES_AT_ONCE = 8, 10_000

ContentExtractor = Callable[[pa.NativeFile], bytes]


class FileListing(NamedTuple):
    """A snapshot of the ``files`` in a set of folders (:data:`LISTING_SCHEMA`), and a function to ``read`` them.

    ``read(chosen, extract)`` returns the chosen rows of ``files`` (all if None) with a ``raw_bytes`` column: the
    file content, or the result of ``extract`` on the open file; null on failure. No other files are opened.
    """

    files: DataFrame
    read: Callable[..., DataFrame]


class FolderSource:
    """A source of the files that match a glob in a set of folders, without recursing into subfolders.

    Fails fast if a folder is missing. A folder that disappears later is treated as empty until it returns,
    so it does not block the others.
    """

    def __init__(self, spark: SparkSession, folders: Sequence[str], glob: str) -> None:
        self._spark, self._glob = spark, glob
        self._names = {
            files.resolve_source_folder(spark, folder): folder.rstrip("/")
            for folder in folders
        }
        probe_locations = {
            _split_location(location)[:2]: location for location in self._names
        }.values()
        direct_enabled = spark.conf.get(DIRECT_SETTING, "true").lower() == "true"
        self._is_direct = direct_enabled and all(map(_arrow_can_list, probe_locations))

    @contextmanager
    def listing(self) -> Iterator[FileListing]:
        """List all folders in one job and cache the result for the duration of the ``with`` block."""
        listing_df, read_fn = self._by_tasks() if self._is_direct else self._by_scan()
        with cached(listing_df) as listing_df:
            yield FileListing(listing_df, partial(read_fn, listing_df))

    def _by_tasks(self) -> tuple[DataFrame, Callable[..., DataFrame]]:
        folders = list(self._names.items())
        parallelism = self._spark.sparkContext.defaultParallelism
        indices_df = self._spark.range(
            len(folders), numPartitions=max(1, min(len(folders), 4 * parallelism))
        )
        listing_df = indices_df.mapInArrow(
            partial(_list_folders, folders, self._glob, arrow_schema(LISTING_SCHEMA)),
            to_ddl(LISTING_SCHEMA),
        )
        if any(map(_is_local_path, self._names)):
            listing_df = listing_df.repartition(parallelism, "location").mapInArrow(
                _stat_local_files, to_ddl(LISTING_SCHEMA)
            )
        return listing_df, _read_by_path

    def _by_scan(self) -> tuple[DataFrame, Callable[..., DataFrame]]:
        settings = {
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "0",
            "spark.sql.files.openCostInBytes": str(_OPENING_BYTES),
        }
        session = with_settings(self._spark, settings)
        scan_df = self._scan(session)
        folder_rows = [
            {"parent": location, "folder": name}
            for location, name in self._names.items()
        ]
        folders_df = broadcast(
            create_small_df(
                session, folder_rows, {"parent": "string", "folder": "string"}
            )
        )

        def join_folder_names(paths_df: DataFrame) -> DataFrame:
            path_exprs = {
                "parent": "regexp_replace(path, '/[^/]*$', '')",
                "file_name": "substring_index(path, '/', -1)",
            }
            return add_columns(paths_df, **path_exprs).join(folders_df, "parent")

        metadata_exprs = (
            "length",
            "unix_micros(modificationTime) AS modified",
            "_metadata.file_path AS location",
        )
        content_df = join_folder_names(
            scan_df.selectExpr("path", *metadata_exprs, "content")
        ).select(*LISTING_SCHEMA, "content")
        all_paths_df = join_folder_names(files.list_scan_paths(scan_df)).select(
            *PATH_KEY
        )
        self._require_all_seen(all_paths_df)
        listing_df = all_paths_df.join(
            content_df.drop("content"), list(PATH_KEY), "left"
        ).fillna(0, ["length"])
        return listing_df, partial(
            _read_from_scan, content_df.filter(f"length <= {_max_file_length(session)}")
        )

    def _scan(self, session: SparkSession) -> DataFrame:
        """Scan the folders as binary files. Check them individually only if Spark reports a missing path."""
        read_options = {"ignoreCorruptFiles": True, "ignoreMissingFiles": True}
        scan_folders = partial(
            files.read_folders,
            session,
            glob=self._glob,
            file_format="binaryFile",
            **read_options,
        )
        try:
            return scan_folders(list(self._names))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return scan_folders(
                [
                    location
                    for location in self._names
                    if files.is_folder(session, location)
                ]
            )

    def _require_all_seen(self, paths_df: DataFrame) -> None:
        """Raise if Spark missed local files. The JVM silently skips names that its locale cannot decode."""
        local_folders = {
            _split_location(location)[2]: name
            for location, name in self._names.items()
            if _is_local_path(location)
        }
        names_per_folder = (
            names
            for folder in local_folders
            for _, _, names in islice(os.walk(folder), 1)
        )
        expected_count = sum(
            len(fnmatch.filter(names, self._glob)) for names in names_per_folder
        )
        if (
            expected_count
            and expected_count
            > paths_df.filter(f"folder IN ({literals(local_folders.values())})").count()
        ):
            raise OSError(
                "Spark cannot see some files of a local folder; names and locale (LC_ALL) must be UTF-8"
            )


def content_digest(file: pa.NativeFile) -> bytes:
    """Return the SHA-256 digest of an open file, reading it in chunks. Can be passed as ``extract``."""
    return hashlib.file_digest(file, "sha256").digest()


def _read_by_path(
    listed: DataFrame,
    chosen: DataFrame | None = None,
    extract: ContentExtractor | None = None,
) -> DataFrame:
    chosen = (listed if chosen is None else chosen).select(*LISTING_SCHEMA)
    file_count, total_bytes = chosen.selectExpr(
        "count(*)", "coalesce(sum(length), 0)"
    ).first()
    parallelism = chosen.sparkSession.sparkContext.defaultParallelism
    task_count = max(
        min(file_count, parallelism),
        (total_bytes + file_count * _OPENING_BYTES) // _TASK_BYTES + 1,
    )
    return chosen.repartition(task_count, "location").mapInArrow(
        partial(_read_files, extract, _max_file_length(chosen.sparkSession)),
        to_ddl({**LISTING_SCHEMA, "raw_bytes": "binary"}),
    )


def _read_from_scan(
    scan: DataFrame,
    listed: DataFrame,
    chosen: DataFrame | None = None,
    extract: ContentExtractor | None = None,
) -> DataFrame:
    """Materialize the scan without a shuffle. Files missing from the scan were empty or unreadable."""
    if chosen is not None:
        # Safe to collect: the driver already holds these paths for the scan.
        locations = [
            location for (location,) in chosen.select("location").dropna().collect()
        ]
        listed = chosen.select(*LISTING_SCHEMA)
        scan = scan.filter(f"location IN ({literals(['', *locations])})")

    @arrow_udf("binary")
    def extract_content(contents: pa.Array) -> pa.Array:
        return pa.array(
            [
                _try_read_file(partial(pa.BufferReader, content.as_buffer()), extract)
                for content in contents
            ],
            pa.binary(),
        )

    content_df = materialize(
        scan.withColumn(
            "raw_bytes", extract_content("content") if extract else scan.content
        ).drop("content")
    )
    missing_df = listed.join(content_df.select(*PATH_KEY), list(PATH_KEY), "left_anti")
    return content_df.unionByName(
        add_columns(
            missing_df, raw_bytes=f"if(length = 0 AND {extract is None}, X'', NULL)"
        )
    )


def _max_file_length(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_LENGTH_SETTING))


def _split_location(location: str) -> tuple[str, str, str]:
    """Split a qualified Hadoop path into its scheme, authority and path."""
    return re.fullmatch(r"([^:]+):(?://([^/]*))?(.*)", location, re.DOTALL).groups("")


def _is_local_path(location: str) -> bool:
    return location.startswith("file:")


def _get_arrow_filesystem(scheme: str, authority: str) -> tuple[FileSystem, str]:
    file_system, root = FileSystem.from_uri(
        f"{_ARROW_SCHEME_MAP[scheme]}://{authority}/"
    )
    return file_system, root.rstrip("/")


def _resolve_arrow_path(
    location: str, get_filesystem: Callable = _get_arrow_filesystem
) -> tuple[FileSystem, str]:
    scheme, authority, path = _split_location(location)
    file_system, root = get_filesystem(scheme, authority)
    return file_system, root + path


def _arrow_can_list(location: str) -> bool:
    if _split_location(location)[0] not in _ARROW_SCHEME_MAP:
        return False
    try:
        file_system, path = _resolve_arrow_path(location)
        return file_system.get_file_info(path).type == FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def _list_folders(
    folders: Sequence[tuple[str, str]],
    glob: str,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    get_filesystem = cache(_get_arrow_filesystem)
    for location, folder in (
        folders[index] for batch in batches for index in batch["id"].to_pylist()
    ):
        entries = (
            _list_local_entries(location)
            if _is_local_path(location)
            else _list_object_store_entries(
                *_resolve_arrow_path(location, get_filesystem)
            )
        )
        rows = (
            (folder, name, length, modified, f"{location}/{name}")
            for name, length, modified in entries
            if fnmatch.fnmatchcase(name, glob) and name[0] not in "_."
        )
        for chunk in batched(rows, _NAMES_AT_ONCE):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, pa.struct(schema)))


def _list_local_entries(location: str) -> Iterator[tuple[str, None, None]]:
    """List a local folder. Non-UTF-8 names are backslash-escaped, so they are reported but cannot be opened."""
    with suppress(FileNotFoundError, NotADirectoryError), os.scandir(
        _split_location(location)[2].encode()
    ) as entries:
        yield from (
            (entry.name.decode(errors="backslashreplace"), None, None)
            for entry in entries
        )


def _list_object_store_entries(
    file_system: FileSystem, path: str
) -> Iterator[tuple[str, int | None, int | None]]:
    """List the files in an object store folder. The listing already includes sizes and modification times."""
    entries = file_system.get_file_info(FileSelector(path, allow_not_found=True))
    return (
        (entry.base_name, *_get_size_and_mtime(entry))
        for entry in entries
        if entry.type != FileType.Directory
    )


def _stat_local_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add size and mtime to local files and drop subfolders. Broken links and deleted files keep a null length."""
    file_system = LocalFileSystem()

    def stat_file(file: dict) -> dict | None:
        if _is_local_path(file["location"]):
            with suppress(OSError):
                entry = file_system.get_file_info(_split_location(file["location"])[2])
                if entry.type == FileType.Directory:
                    return None
                file["length"], file["modified"] = _get_size_and_mtime(entry)
        return file

    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            list(filter(None, map(stat_file, batch.to_pylist()))), batch.schema
        )


def _get_size_and_mtime(entry: FileInfo) -> tuple[int | None, int | None]:
    return entry.size, entry.mtime_ns and entry.mtime_ns // 1000


def _read_files(
    extract: ContentExtractor | None, max_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    get_filesystem = cache(_get_arrow_filesystem)

    def read_file(file: dict) -> bytes | None:
        # Pipes and devices have no length, and opening one could block forever.
        if file["length"] is None or (not extract and file["length"] > max_length):
            return None
        file_system, path = _resolve_arrow_path(file["location"], get_filesystem)
        return _try_read_file(partial(file_system.open_input_file, path), extract)

    with ThreadPoolExecutor(_READS_AT_ONCE) as pool:
        for batch in batches:
            chunk_ids = (
                np.cumsum(batch["length"].fill_null(0).to_numpy()) // _HELD_BYTES
            )
            for start, end in pairwise(
                [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(batch)]
            ):
                chunk = batch[start:end]
                yield chunk.append_column(
                    "raw_bytes",
                    pa.array(pool.map(read_file, chunk.to_pylist()), pa.binary()),
                )


def _try_read_file(
    open_file: Callable[[], pa.NativeFile], extract: ContentExtractor | None
) -> bytes | None:
    try:
        with open_file() as file:
            return extract(file) if extract else file.read()
    except (OSError, pa.ArrowInvalid):
        return None
