"""Helpers for using SQL expression strings with DataFrames."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

# Window frames. PRECEDING_RANGE_FRAME requires ordering by a single integer expression.
CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
PRECEDING_RANGE_FRAME = "RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
FULL_PARTITION_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def literal(text: str) -> str:
    """Quote ``text`` as a SQL string literal, escaping ``${name}`` to prevent Spark's variable substitution."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def literals(values: Iterable[str]) -> str:
    """Build a comma-separated list of string literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(literal, values))


def struct(*columns: str, **expressions: str) -> str:
    """Build a struct of existing ``columns`` followed by named ``expressions``."""
    return f"struct({', '.join([*columns, *aliased(**expressions)])})"


def explode_structs(structs: str) -> str:
    """Explode an expensive array of structs into one row per element, evaluating the array only once.

    Catalyst inlines a column's expression into every filter on it, and infers such a filter below
    a plain ``inline(column)``. Wrapping the array in ``slice`` avoids both.
    """
    return f"inline(slice({structs}, 1, {2**31 - 2}))"


def over(keys: Sequence[str], order: Sequence[str] = (), frame: str = "") -> str:
    """Build the ``OVER`` clause of a window function."""
    order_clause = f"ORDER BY {', '.join(order)} {frame}" if order else ""
    return f"OVER (PARTITION BY {', '.join(keys)} {order_clause})"


def aliased(**expressions: str) -> list[str]:
    """Return aliased expression strings for ``selectExpr``."""
    return [f"{expression} AS `{name}`" for name, expression in expressions.items()]


def named(**expressions: str) -> list[Column]:
    """Return aliased columns for ``agg`` and ``observe``."""
    return [expr(expression) for expression in aliased(**expressions)]


def add_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Append a column for each named expression. The column names must not already exist."""
    return rows.selectExpr("*", *aliased(**expressions))
