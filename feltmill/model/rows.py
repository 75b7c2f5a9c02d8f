"""Validation and deduplication of converted rows before modelling."""

from pyspark.sql import DataFrame

from feltmill.functions.numbers import is_digits
from feltmill.operators.firsts import first_per_key
from feltmill.schema import FILE_ORDER, HAND_KEY, PLAYER_HAND_KEY

# Up to 18 digits always fit in a bigint.
HAS_USABLE_IDS = " AND ".join(is_digits(name, 18) for name in HAND_KEY)


def usable_rows(rows: DataFrame) -> DataFrame:
    """Return the rows with numeric tournament and hand ids, casting both to ``bigint``."""
    dtypes = dict(rows.dtypes)
    if all(dtypes[name] == "bigint" for name in HAND_KEY):
        return rows
    return rows.filter(HAS_USABLE_IDS).selectExpr(
        *(
            f"try_cast({name} AS bigint) AS {name}" if name in HAND_KEY else name
            for name in dtypes
        )
    )


def rejected_rows(rows: DataFrame) -> DataFrame:
    """Return the rows that :func:`usable_rows` filters out, unchanged."""
    return rows.filter(f"({HAS_USABLE_IDS}) IS NOT TRUE")


def kept_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate usable rows by hand and player, keeping the first in file order regardless of owner."""
    return first_per_key(usable_rows(rows), PLAYER_HAND_KEY, FILE_ORDER)
