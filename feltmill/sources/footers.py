"""Read Parquet footers on the executors to find how each file in a folder stores the declared columns."""

import json
import sys
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyarrow.parquet import ColumnSchema, read_metadata
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from feltmill.functions.sql import aliased, literal, literals, named
from feltmill.sources import files
from feltmill.sources.folders import FolderSource
from feltmill.sources.scratch import cached

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PARQUET_GLOB = "*.parquet"

# Placeholders for types that Spark cannot read as timestamps: nanosecond timestamps and Parquet's null type.
NANOSECONDS, NO_TIMES = "nanoseconds", "no times"

# Maps Parquet physical types to Spark SQL types.
_SPARK_TYPES = {
    "BOOLEAN": "boolean",
    "INT32": "int",
    "INT64": "bigint",
    "INT96": "timestamp_ntz",
    "FLOAT": "float",
    "DOUBLE": "double",
    "BYTE_ARRAY": "string",
}

# Parquet's null type is stored as an integer, which Spark's vectorized reader can only convert to numeric types.
_NON_NUMERIC_TYPES = ("string", "boolean", "binary")


class SchemaGroup(NamedTuple):
    """Files that can share a scan, with the stored name and type of each declared column and a file filter.

    ``columnar`` is false if a file has a null-typed column that only the row-based reader can read as declared.
    """

    columns: Mapping[str, tuple[str, str]]
    example: str
    condition: str
    columnar: bool


def group_files_by_schema(
    spark: SparkSession,
    folder: str,
    declared: Mapping[str, str],
    spellings: Mapping[str, str],
) -> list[SchemaGroup]:
    """Group a folder's Parquet files by schema. Each group's ``condition`` selects its files in a scan.

    Columns match by name or by their alias in ``spellings``, ignoring case and underscores. The most common
    schema is selected by excluding the rest, so a folder with a single schema collects no file list to the driver.
    """
    with FolderSource(spark, [folder], PARQUET_GLOB).listing() as listing:
        footers_df = listing.read(
            extract=partial(_describe_file_schema, declared, spellings)
        )
        lines_expr = r"split(string(raw_bytes), '\n')"
        footer_exprs = aliased(
            layout=f"{lines_expr}[0]", columnar=f"boolean({lines_expr}[1])"
        )
        with cached(
            footers_df.selectExpr("file_name", *footer_exprs)
        ) as file_schemas_df:
            aggregates = named(
                example="min(file_name)", size="count(*)", columnar="every(columnar)"
            )
            schema_stats = file_schemas_df.groupBy("layout").agg(*aggregates).collect()
            example_files = {
                row.layout: row.example
                for row in sorted(
                    schema_stats, key=lambda row: (-row.size, row.example)
                )
            }
            if not example_files:
                raise FileNotFoundError(
                    f"source {folder!r} holds no {PARQUET_GLOB} file"
                )
            if None in example_files:
                raise ValueError(
                    f"{example_files[None]!r} in source {folder!r} cannot be read as Parquet"
                )
            most_common_schema, *other_schemas = example_files
            other_files = (
                file_schemas_df.filter(
                    f"layout <> {literal(most_common_schema)}"
                ).collect()
                if other_schemas
                else []
            )

    file_name_expr = files.decode_uri_expr("_metadata.file_name")
    conditions = {
        most_common_schema: (
            f"{file_name_expr} NOT IN ({literals(row.file_name for row in other_files)})"
            if other_files
            else "true"
        )
    }
    for schema in other_schemas:
        conditions[schema] = (
            f"{file_name_expr} IN ({literals(row.file_name for row in other_files if row.layout == schema)})"
        )
    columnar_by_schema = {row.layout: row.columnar for row in schema_stats}
    return [
        SchemaGroup(
            json.loads(schema),
            example_files[schema],
            conditions[schema],
            columnar_by_schema[schema],
        )
        for schema in conditions
    ]


def _describe_file_schema(
    declared: Mapping[str, str], spellings: Mapping[str, str], file: pa.NativeFile
) -> bytes:
    """Return two lines: the file's columns as JSON, and whether the vectorized reader can read them.

    A null-typed column can be read as any type, so it gets the type that lets the most files share a scan.
    """
    stored_columns = {
        _plain(name := leaf.path.split(".")[0]): (name, _spark_type(leaf))
        for leaf in read_metadata(file).schema
    }
    matched_columns = {
        name: stored_columns.get(_plain(name))
        or stored_columns.get(_plain(spellings.get(name, name)))
        for name in declared
    }
    matched_columns = {
        name: column for name, column in matched_columns.items() if column
    }
    null_type_overrides = {
        "timestamp_ntz": (
            NANOSECONDS
            if any(
                stored_type == NANOSECONDS
                for _, stored_type in matched_columns.values()
            )
            else NO_TIMES
        )
    }
    columns = {
        name: (
            stored_name,
            stored_type or null_type_overrides.get(declared[name], declared[name]),
        )
        for name, (stored_name, stored_type) in matched_columns.items()
    }
    null_target_types = [
        declared[name]
        for name, (_, stored_type) in matched_columns.items()
        if not stored_type
    ]
    is_columnar = not any(
        type_name in data_type
        for data_type in null_target_types
        for type_name in _NON_NUMERIC_TYPES
    )
    return f"{json.dumps(columns)}\n{is_columnar}".encode()


def _spark_type(leaf: ColumnSchema) -> str | None:
    logical_type = json.loads(leaf.logical_type.to_json())
    match logical_type["Type"]:
        case "Null":
            return None
        case "Timestamp":
            data_type = (
                NANOSECONDS
                if logical_type["timeUnit"] == NANOSECONDS
                else "timestamp_ntz"
            )
        case "Decimal":
            data_type = f"decimal({logical_type['precision']}, {logical_type['scale']})"
        case _:
            data_type = _SPARK_TYPES.get(leaf.physical_type, "binary")
    return (
        "array<" * leaf.max_repetition_level
        + data_type
        + ">" * leaf.max_repetition_level
    )


def _plain(name: str) -> str:
    return name.replace("_", "").lower()
