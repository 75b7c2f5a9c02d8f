"""Estimate table sizes without scanning the data, so work can be split into fixed-size tasks.

Spark sizes tasks by compressed bytes, but logs and converted rows are about 40 times larger in memory.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

# The size Spark reports for a source with no statistics.
_UNKNOWN_BYTES = 2**63 - 1


def estimate_source_bytes(rows: DataFrame) -> int | None:
    """Return the total bytes of all sources in the plan, including micro-batches, or ``None`` if unknown."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    total_bytes = sum(
        int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())
    )
    return total_bytes if total_bytes < _UNKNOWN_BYTES else None


def estimate_value_bytes(data_type: DataType) -> int:
    """Estimate the size in bytes of a value or row during a sort, assuming short strings and arrays."""
    if isinstance(data_type, StructType):
        return 16 + sum(estimate_value_bytes(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return 32 + estimate_value_bytes(data_type.elementType)
    return 24 if isinstance(data_type, StringType | BinaryType) else 8
