"""Helpers for inspecting Parquet files directly and checking which column data a job reads."""

from collections.abc import Collection, Iterable
from pathlib import Path

import pyarrow.parquet as pq


def list_data_files(table_dir: Path) -> set[Path]:
    return set(table_dir.rglob("*.parquet"))


def corrupt_columns(
    paths: Iterable[Path],
    exclude: Collection[str] = (),
    spare_dictionaries: bool = False,
) -> None:
    """Zero out the pages of every column not in ``exclude`` so that reading those columns fails."""
    for path in paths:
        metadata = pq.read_metadata(path)
        content = bytearray(path.read_bytes())
        for row_group in map(metadata.row_group, range(metadata.num_row_groups)):
            for chunk in map(row_group.column, range(row_group.num_columns)):
                if chunk.path_in_schema not in exclude:
                    start = chunk.dictionary_page_offset or chunk.data_page_offset
                    end = start + chunk.total_compressed_size
                    start = chunk.data_page_offset if spare_dictionaries else start
                    content[start:end] = bytes(end - start)
        path.write_bytes(content)
        path.with_name(f".{path.name}.crc").unlink(missing_ok=True)
