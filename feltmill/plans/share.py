"""Incrementally build an anonymized dataset for sharing."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feltmill.privacy.anonymize import (
    SHARED_TABLES,
    Sharing,
    configured_salt,
    require_same_salt,
    build_shared_star,
)
from feltmill.privacy.report import REPORT_FILE, render_report
from feltmill.schema import BUILD_PARTITION_KEYS, FACT, HAND_KEY, STAR_KEYS
from feltmill.sources import files
from feltmill.sources.partitioned import ParquetTable, by_hash
from feltmill.sources.sinks import run_concurrently


class SharedStar:
    """Three ``tables``, anonymized in ``full`` mode, in a folder that can be shared as is.

    All state carried between runs is stored in ``private_folder``. A ``salt`` must be passed or configured,
    and must match the salt of the first run. Both conditions are checked before anything is written.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        private_folder: str,
        salt: str | None = None,
    ) -> None:
        self._spark, self.folder = spark, folder
        self.sharing = Sharing.with_kept_salt(salt or configured_salt(spark))
        if files.is_within_folder(spark, private_folder, folder):
            raise ValueError(
                "the private folder holds personal data and must lie outside the shared folder"
            )
        require_same_salt(spark, self.sharing.salt, private_folder)
        work_folder = f"{private_folder}/_work"
        partitioning = by_hash("tourn_id")
        self.tables = {
            name: ParquetTable(
                spark,
                f"{folder}/{name}",
                partitioning,
                STAR_KEYS[name],
                f"{work_folder}/{name}",
                BUILD_PARTITION_KEYS[name],
            )
            for name in SHARED_TABLES
        }

    def append(self, rows: DataFrame) -> None:
        """Append new hands and dimension rows built from converted rows. Existing rows are never updated.

        Dimensions are written first to preserve referential integrity for events. The report is written last.
        """
        incoming_tables = build_shared_star(rows, self.sharing)
        run_concurrently(
            self._spark,
            *(
                partial(table.append_new, incoming_tables[name], STAR_KEYS[name])
                for name, table in self.tables.items()
                if name != FACT
            ),
        )
        self.tables[FACT].append_new(incoming_tables[FACT], HAND_KEY)
        report_path = (
            f"{self.folder}/reports/{self.tables[FACT].loads:06d}-{REPORT_FILE}"
        )
        files.write_text(self._spark, report_path, render_report(self.sharing))
