"""Helpers for running the library's SQL definitions in DuckDB."""

import hashlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.dataset as ds
import pyarrow.parquet as pq

from feltmill.definitions import build_statement
from tests.support.archive import read_fixture_table

# Dummy salt for tests only.
SALT = "coarse-sea-salt"

_TIME_COLUMNS = ("hand_time", "first_hand_time", "tourn_timezone")


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def run_reference_query(name: str, data_dir: str) -> list[dict]:
    """Run the named SQL definition against the tables in ``data_dir`` and return its rows."""
    return run_sql(build_statement(name), data_dir)


def run_sql(statement: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.register(path.stem, ds.dataset(path))
        return connection.sql(statement).to_arrow_table().to_pylist()


def run_reference_query_on_rows(name: str, rows: list[dict]) -> list[dict]:
    """Run the named SQL definition with ``rows`` registered as the ``player_hands`` table."""
    with duckdb.connect() as connection:
        schema = read_fixture_table("sf0.001", "player_hands").schema
        connection.register("player_hands", pa.Table.from_pylist(rows, schema))
        return connection.sql(build_statement(name)).to_arrow_table().to_pylist()


def pseudonym(value: object, salt: str) -> str:
    return hashlib.blake2b((salt + str(value)).encode(), digest_size=8).hexdigest()


def shared(
    rows: list[dict], salt: str, exempt_names: frozenset[str] = frozenset()
) -> list[dict]:
    """Return the expected star table export: drop time columns and pseudonymize identifiers not in ``exempt_names``."""
    identifier_columns = ("tourn_id", "hand_id", "owner_name", "player")
    return [
        {
            column: (
                pseudonym(value, salt)
                if column in identifier_columns and value not in exempt_names
                else value
            )
            for column, value in row.items()
            if not column.startswith(_TIME_COLUMNS)
        }
        for row in rows
    ]
