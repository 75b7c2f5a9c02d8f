"""Reference implementations of the queries in plain DuckDB SQL.

Each package has one ``SELECT`` per result in its ``sql`` directory. They are written for clarity on
a single machine and use different algorithms from the Spark code; the tests compare the results.
A statement reads the input tables by name, plus the dependencies listed in its ``-- uses:`` line.
A statement named in an ``-- archive:`` line replaces ``player_hands`` in the query and its dependencies.
"""

import functools
import re
from graphlib import TopologicalSorter
from pathlib import Path


def list_statement_names() -> set[str]:
    """Return the names of all statements."""
    return set(_load_statements())


def build_statement(name: str, archive_sql: str | None = None) -> str:
    """Build the SQL for the named statement, including its transitive dependencies as CTEs.

    ``archive_sql`` is an optional ``SELECT`` to read from instead of ``player_hands``.
    """
    statements = _load_statements()
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        uses_match = re.search(r"^-- uses: (.*)$", statements[current], re.MULTILINE)
        dependencies[current] = uses_match.group(1).split(", ") if uses_match else []
        pending += [
            dependency
            for dependency in dependencies[current]
            if dependency not in dependencies
        ]
    ctes = (
        f"{cte_name} AS MATERIALIZED (\n{statements[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    body = ",\n".join(ctes) + f"\nSELECT * FROM {name}"
    if archive_match := re.search(
        r"^-- archive: (.*)$", statements[name], re.MULTILINE
    ):
        archive_sql = statements[archive_match.group(1)]
    if archive_sql is None:
        return f"WITH {body}"
    return f"WITH archive AS MATERIALIZED (\n{archive_sql})\nSELECT * FROM (WITH player_hands AS (FROM archive),\n{body})"


@functools.cache
def _load_statements() -> dict[str, str]:
    sql_paths = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in sql_paths}
