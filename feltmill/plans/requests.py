"""Run a list of modelling requests, each for a single owner's archive.

Requests are processed in batches. The archive is read and modelled once per batch, keeping owners separate.
Each table is then written once for plain requests and once for anonymized requests, partitioned by request,
and the partitions are moved into the request folders.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast

from feltmill.model.fact import fact_player_action
from feltmill.model.rows import rejected_rows
from feltmill.model.star import BUILDERS
from feltmill.privacy.anonymize import (
    KEEP_OWNER,
    SHARED_TABLES,
    SaltWithoutModeError,
    Sharing,
    UnknownModeError,
    anonymize,
)
from feltmill.privacy.pseudonyms import make_keyed_pseudonymizer
from feltmill.privacy.report import REPORT_FILE, render_report
from feltmill.schema import (
    DIM_FINAL_RANK,
    DIM_HAND,
    DIM_TOURNAMENT,
    FACT,
    REJECTED_ROWS,
    STAR_KEYS,
)
from feltmill.sources import files
from feltmill.sources.scratch import materialize
from feltmill.sources.sinks import Session, run_concurrently, write_table
from feltmill.sources.tables import create_small_df

OUTCOMES_TABLE = "outcomes"

# Maximum number of requests held in memory and broadcast at a time.
PAGE_REQUESTS = 10_000

_ROW_COUNT_TABLES = {
    "fact_rows": FACT,
    "hand_rows": DIM_HAND,
    "tournament_rows": DIM_TOURNAMENT,
    "rank_rows": DIM_FINAL_RANK,
}
_OUTCOMES_SCHEMA = {
    "request_id": "bigint",
    "status": "string",
    "salt_kind": "string",
    **dict.fromkeys(_ROW_COUNT_TABLES, "bigint"),
    "error": "string",
}
_REJECTION_STATUSES = {
    UnknownModeError: "bad_mode",
    SaltWithoutModeError: "salt_without_mode",
}


@dataclass(frozen=True)
class _ExportRequest:
    request_id: int
    owner_name: str | None
    sharing: Sharing | None


def run_requests(requests: DataFrame, rows: DataFrame, session: Session) -> DataFrame:
    """Export each valid request to ``<session>/request-<id>`` and return the outcome of every request.

    A rejected request writes nothing and does not block the others. Mode and salt are validated before reading hands.
    """
    spark = session.spark
    request_rows = requests.select(
        "request_id", "owner_name", "gdpr_mode", "salt"
    ).toLocalIterator()
    with session.writing() as folder:
        outcomes_path = f"{folder}/{OUTCOMES_TABLE}"
        write_table(create_small_df(spark, [], _OUTCOMES_SCHEMA), outcomes_path)
        for batch_index, batch in enumerate(batched(request_rows, PAGE_REQUESTS)):
            valid_requests, rejections = _validate_requests(batch)
            outcomes = (
                _run(valid_requests, rows, folder, f"{folder}/_parts/{batch_index}")
                if valid_requests
                else []
            )
            create_small_df(
                spark, rejections + outcomes, _OUTCOMES_SCHEMA
            ).write.parquet(outcomes_path, mode="append")
    return session.table(OUTCOMES_TABLE)


def _run(
    requests: Sequence[_ExportRequest], rows: DataFrame, folder: str, parts: str
) -> list[dict]:
    """Write the tables for validated requests via the staging folder ``parts``, and return their outcomes."""
    spark = rows.sparkSession
    rows = rows.join(
        broadcast(_build_recipients_table(spark, requests)), "owner_name", "left_semi"
    ).select(rows.columns)
    tables = _build_per_owner_tables(rows)
    row_counts = _count_rows_per_owner(tables)
    requests_with_data = [
        request for request in requests if (DIM_HAND, request.owner_name) in row_counts
    ]
    plain_requests = [request for request in requests_with_data if not request.sharing]
    anonymized_requests = [request for request in requests_with_data if request.sharing]

    tables[REJECTED_ROWS] = rejected_rows(rows)
    run_concurrently(
        spark,
        *(
            partial(
                _deliver,
                folder,
                f"{parts}/shared-{name}",
                name,
                tables[name],
                anonymized_requests,
            )
            for name in SHARED_TABLES
        ),
        *(
            partial(
                _deliver, folder, f"{parts}/plain-{name}", name, table, plain_requests
            )
            for name, table in tables.items()
        ),
    )
    for request in anonymized_requests:
        files.write_text(
            spark,
            f"{_request_folder(folder, request)}/{REPORT_FILE}",
            render_report(request.sharing),
        )
    return [_build_outcome(request, row_counts) for request in requests]


def _validate_requests(
    listed: Sequence[Row],
) -> tuple[list[_ExportRequest], list[dict]]:
    """Return the requests with a valid mode and salt, and rejection outcomes for the rest."""
    valid_requests, rejections = [], []
    for request_id, owner_name, mode, salt in listed:
        try:
            valid_requests.append(
                _ExportRequest(request_id, owner_name, Sharing.of(mode, salt))
            )
        except tuple(_REJECTION_STATUSES) as error:
            rejections.append(
                {
                    "request_id": request_id,
                    "status": _REJECTION_STATUSES[type(error)],
                    "error": str(error),
                }
            )
    return valid_requests, rejections


def _build_per_owner_tables(rows: DataFrame) -> dict[str, DataFrame]:
    builders = {**BUILDERS, FACT: partial(fact_player_action, per_owner=True)}

    def build_table(name: str) -> tuple[str, DataFrame]:
        return name, materialize(builders[name](rows))

    return dict(
        run_concurrently(
            rows.sparkSession, *(partial(build_table, name) for name in builders)
        )
    )


def _count_rows_per_owner(tables: dict[str, DataFrame]) -> dict[tuple[str, str], int]:
    """Count rows by table and requested owner. Collects at most four counts per request."""
    projections = (
        table.selectExpr(f"'{name}' AS name", "owner_name")
        for name, table in tables.items()
    )
    counts = reduce(DataFrame.union, projections).groupBy("name", "owner_name").count()
    return {
        (name, owner_name): row_count
        for name, owner_name, row_count in counts.collect()
    }


def _build_outcome(
    request: _ExportRequest, row_counts: dict[tuple[str, str], int]
) -> dict:
    if (DIM_HAND, request.owner_name) not in row_counts:
        return {
            "request_id": request.request_id,
            "status": "no_data",
            "error": "no usable hands",
        }
    if request.sharing is None:
        salt_kind, written_tables = "none", tuple(BUILDERS)
    else:
        salt_kind, written_tables = (
            "given" if request.sharing.salt_given else "random"
        ), SHARED_TABLES
    counts = {
        column: row_counts.get((name, request.owner_name), 0)
        for column, name in _ROW_COUNT_TABLES.items()
        if name in written_tables
    }
    return {
        "request_id": request.request_id,
        "status": "done",
        "salt_kind": salt_kind,
        **counts,
    }


def _deliver(
    folder: str,
    parts: str,
    name: str,
    table: DataFrame,
    requests: Sequence[_ExportRequest],
) -> None:
    """Export the owner's rows of a table for each request. Requests must be all plain or all anonymized."""
    if not requests:
        return
    spark = table.sparkSession
    export_rows = table.join(
        broadcast(_build_recipients_table(spark, requests)), "owner_name"
    ).selectExpr(*table.columns, "request_id", "keeps_owner")
    salts = {
        request.request_id: request.sharing.salt
        for request in requests
        if request.sharing
    }
    if salts:
        pseudonymizer = make_keyed_pseudonymizer(salts, "request_id")
        export_rows = anonymize(
            export_rows,
            pseudonymizer,
            "keeps_owner",
            "keeps_owner AND player = owner_name",
        )
    export_rows = export_rows.drop("keeps_owner").sortWithinPartitions(
        "request_id", *STAR_KEYS.get(name, ())
    )

    write_table(export_rows, parts, ["request_id"])
    for request in requests:
        partition_path = f"{parts}/request_id={request.request_id}"
        target_path = f"{_request_folder(folder, request)}/{name}"
        if files.exists(spark, partition_path):
            files.publish(spark, partition_path, target_path)
        elif name != REJECTED_ROWS:
            write_table(export_rows.drop("request_id").limit(0), target_path)


def _build_recipients_table(
    spark: SparkSession, requests: Sequence[_ExportRequest]
) -> DataFrame:
    records = [
        {
            "request_id": request.request_id,
            "owner_name": request.owner_name,
            "keeps_owner": request.sharing is not None
            and request.sharing.mode == KEEP_OWNER,
        }
        for request in requests
    ]
    schema = {"request_id": "bigint", "owner_name": "string", "keeps_owner": "boolean"}
    return create_small_df(spark, records, schema)


def _request_folder(folder: str, request: _ExportRequest) -> str:
    return f"{folder}/request-{request.request_id}"
