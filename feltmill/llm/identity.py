"""Deduplication by id, shared by the operators that return one row per document or vector."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, min_by, struct

from feltmill.operators.joins import lookup_join
from feltmill.sources.scratch import materialize_with_count


def deduplicate_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Drop rows with a null id and keep the minimum row per id (compared in column order, nulls first).

    In the expected case where ids are already unique, only the id column is shuffled.
    """
    valid_rows = df.filter(col(id_column).isNotNull())
    duplicate_ids, num_duplicate_ids = materialize_with_count(
        valid_rows.groupBy(id_column).agg(count("*").alias("_rows")).filter("_rows > 1")
    )
    if not num_duplicate_ids:
        return valid_rows
    with_counts = lookup_join(
        valid_rows.select(id_column, struct("*").alias("_row")),
        duplicate_ids,
        [id_column],
        size=num_duplicate_ids,
    )
    orderable_columns = (
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    sort_key = struct(*(col("_row")[name] for name in orderable_columns))
    deduplicated = (
        with_counts.filter("_rows IS NOT NULL")
        .groupBy(id_column)
        .agg(min_by("_row", sort_key).alias("_row"))
    )
    return (
        with_counts.filter("_rows IS NULL")
        .select("_row.*")
        .union(deduplicated.select("_row.*"))
    )
