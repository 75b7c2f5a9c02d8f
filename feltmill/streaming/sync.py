"""A star schema kept in sync with live log folders, where files are added, appended to and replaced."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feltmill.functions.sql import struct
from feltmill.model.rows import rejected_rows, usable_rows
from feltmill.model.star import BUILDERS
from feltmill.operators.firsts import first_per_key
from feltmill.operators.joins import semi_join_ids
from feltmill.plans.upserts import star_table
from feltmill.schema import (
    BUILD_PARTITION_KEYS,
    CONVERTED_SCHEMA,
    PATH_KEY,
    REJECTED_ROWS,
)
from feltmill.sources.partitioned import BY_TOURNAMENT, ParquetTable, by_hash
from feltmill.sources.scratch import cached, materialize
from feltmill.sources.sinks import run_concurrently

_DELIVERY_ORDER = struct("arrived_at", "file_id")


class SyncedStarSchema:
    """Maintains the four star schema ``tables`` from the latest valid delivery of each path.

    An extended log repairs a truncated hand, rows found only in a superseded version are deleted,
    and a corrupt version leaves the tables unchanged. For duplicate hands, the first path takes precedence.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.tables = {name: star_table(spark, folder, name) for name in BUILDERS}
        self.quarantine = ParquetTable(spark, f"{folder}/{REJECTED_ROWS}")
        self._rows = ParquetTable(
            spark,
            f"{folder}/_state/current_rows",
            BY_TOURNAMENT,
            ("tourn_id", "source_file"),
            cache_loads=False,
        )
        self._versions = ParquetTable(
            spark, f"{folder}/_state/versions", by_hash("folder"), PATH_KEY
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one batch of converted rows.

        The star tables are written first and the file versions last. After an interruption, each
        remaining write therefore still reads the pre-batch state it depends on.
        """
        if self._versions.has_batch(batch_id):
            return
        batch_df = materialize(batch_df)
        with cached(self._later_versions(batch_df)) as versions:
            current_df = semi_join_ids(
                batch_df,
                versions.select("delivery.file_id"),
                "file_id",
                versions.count(),
            ).selectExpr(
                f"{struct(*PATH_KEY)} AS source_file", "source_row", *CONVERTED_SCHEMA
            )
            new_df = usable_rows(current_df)
            replaced_files = versions.filter("stored.tourn_id IS NOT NULL").selectExpr(
                "stored.tourn_id", f"{struct(*PATH_KEY)} AS source_file"
            )
            run_concurrently(
                batch_df.sparkSession,
                *(
                    partial(self._rebuild, name, new_df, replaced_files, batch_id)
                    for name in self.tables
                ),
                partial(self.quarantine.append, rejected_rows(current_df), batch_id),
            )
            self._rows.replace(replaced_files, new_df, batch_id)
            self._versions.replace(
                versions.select(*PATH_KEY), versions.drop("stored"), batch_id
            )

    def _later_versions(self, batch_df: DataFrame) -> DataFrame:
        """Return each path's latest delivery if newer than any ``stored`` one. Each file has one tournament id."""
        deliveries = batch_df.filter("source_row = 0").selectExpr(
            *PATH_KEY,
            f"{_DELIVERY_ORDER} AS delivery",
            "try_cast(tourn_id AS bigint) AS tourn_id",
        )
        latest = first_per_key(deliveries, PATH_KEY, ["delivery DESC"])
        existing = (
            self._versions.matching(deliveries.select(*PATH_KEY))
            if self._versions.loads
            else latest.limit(0)
        )
        stored = existing.selectExpr(
            *PATH_KEY, f"{struct('delivery', 'tourn_id')} AS stored"
        )
        return latest.join(stored, list(PATH_KEY), "left").filter(
            "(delivery <= stored.delivery) IS NOT TRUE"
        )

    def _rebuild(
        self, name: str, new_df: DataFrame, replaced_files: DataFrame, batch_id: int
    ) -> None:
        table = self.tables[name]
        build = BUILDERS[name]
        key_columns = BUILD_PARTITION_KEYS[name]
        if not table.loads:
            table.append(build(new_df), batch_id)
        elif not table.has_batch(batch_id):
            with cached(
                self._rows.matching(replaced_files)
                .select(*key_columns)
                .union(new_df.select(*key_columns))
                .distinct()
            ) as affected_keys:
                retained_df = self._rows.matching(affected_keys).join(
                    replaced_files.select("source_file"), "source_file", "left_anti"
                )
                table.replace(
                    affected_keys, build(new_df.unionByName(retained_df)), batch_id
                )
