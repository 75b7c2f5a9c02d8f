"""Modelling job: build the star schema from converted rows and write it to a session folder."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from feltmill.functions.sql import literals, named
from feltmill.model.rows import rejected_rows
from feltmill.model.star import BUILDERS, sort_partitions_by_key
from feltmill.operators.joins import lookup_join
from feltmill.plans.convert import convert_source
from feltmill.privacy.anonymize import Sharing, build_shared_star
from feltmill.privacy.report import REPORT_FILE, render_report
from feltmill.schema import (
    DIM_FINAL_RANK,
    DIM_HAND,
    DIM_TOURNAMENT,
    FACT,
    OWNER_HAND_KEY,
    OWNER_TOURNAMENT_KEY,
    REJECTED_ROWS,
    STAR_KEYS,
)
from feltmill.sources import files
from feltmill.sources.converted import read_converted
from feltmill.sources.sinks import Session, run_concurrently, write_table


def model_source(
    spark: SparkSession,
    source: str,
    destination: str,
    mode: str | None = None,
    salt: str | None = None,
    session_id: str | None = None,
) -> Session:
    """Build the star schema from converted rows in a new session.

    Without a ``mode``, the session contains the four tables and the rows rejected for invalid ids. With
    a ``mode``, it is suitable for sharing: three anonymized tables and a report, which is written last.
    """
    sharing = Sharing.of(mode, salt)
    rows = read_converted(spark, source)
    session = Session.new(spark, destination, session_id)
    with session.writing() as folder:
        if sharing is None:
            _write_plain_tables(rows, folder)
        else:
            _write_anonymized_tables(rows, folder, sharing)
    return session


def logs_to_star(
    spark: SparkSession,
    source: str,
    destination: str,
    mode: str | None = None,
    salt: str | None = None,
    session_id: str | None = None,
) -> Session:
    """Convert logs into ``<destination>/converted`` and model them into ``<destination>/modeled``.

    Rerunning with the same ``session_id`` skips completed steps.
    """
    Sharing.of(mode, salt)
    converted = Session.new(spark, f"{destination}/converted", session_id)
    if not converted.is_finished:
        convert_source(spark, source, converted.destination, converted.session_id)
    modeled = Session(spark, f"{destination}/modeled", converted.session_id)
    if not modeled.is_finished:
        model_source(
            spark, converted.path, modeled.destination, mode, salt, modeled.session_id
        )
    return modeled


def summarize_tables(session: Session) -> DataFrame:
    """Count the rows, distinct owners and distinct tournaments in each stored table of a non-anonymized session."""
    id_types = {**dict.fromkeys(STAR_KEYS, "bigint"), REJECTED_ROWS: "string"}
    projections = [
        session.table(name, f"owner_name string, tourn_id {id_type}").selectExpr(
            f"'{name}' AS table_name",
            "owner_name",
            "CAST(tourn_id AS string)",
            "1L AS size",
        )
        for name, id_type in id_types.items()
    ]
    # Add a zero-count placeholder row per table so that empty tables appear in the result.
    projections.append(
        session.spark.sql(
            f"SELECT explode(array({literals(id_types)})), NULL, NULL, 0L"
        )
    )
    aggregates = named(
        row_count="sum(size)",
        owners="count(DISTINCT owner_name)",
        tournaments="count(DISTINCT tourn_id)",
    )
    return reduce(DataFrame.union, projections).groupBy("table_name").agg(*aggregates)


def hand_summary(session: Session) -> DataFrame:
    """Return a non-anonymized session's hands with tournament start, owner's rank and prize, and event totals."""
    hands = session.table(DIM_HAND).select(
        *OWNER_HAND_KEY, "hand_time_cet", "hand_time_local", "ante"
    )
    start_times = session.table(DIM_TOURNAMENT).select(
        *OWNER_TOURNAMENT_KEY, "first_hand_time_cet", "first_hand_time_local"
    )
    owner_ranks = (
        session.table(DIM_FINAL_RANK).filter("player = owner_name").drop("player")
    )
    tournaments = start_times.join(owner_ranks, list(OWNER_TOURNAMENT_KEY), "left")
    event_totals = (
        session.table(FACT)
        .groupBy(*OWNER_HAND_KEY)
        .agg(*named(events="count(*)", chips_added="sum(added_value)"))
    )
    return (
        lookup_join(hands, tournaments, OWNER_TOURNAMENT_KEY)
        .join(event_totals, list(OWNER_HAND_KEY), "left")
        .fillna(0, ["events", "chips_added"])
    )


def _write_plain_tables(rows: DataFrame, folder: str) -> None:
    def build_and_write(name: str) -> None:
        write_table(
            sort_partitions_by_key(name, BUILDERS[name](rows)), f"{folder}/{name}"
        )

    run_concurrently(
        rows.sparkSession,
        *(partial(build_and_write, name) for name in BUILDERS),
        partial(write_table, rejected_rows(rows), f"{folder}/{REJECTED_ROWS}"),
    )


def _write_anonymized_tables(rows: DataFrame, folder: str, sharing: Sharing) -> None:
    # Sort by pseudonym so that row order does not leak the order in which hands were played.
    run_concurrently(
        rows.sparkSession,
        *(
            partial(
                write_table, sort_partitions_by_key(name, table), f"{folder}/{name}"
            )
            for name, table in build_shared_star(rows, sharing).items()
        ),
    )
    files.write_text(
        rows.sparkSession, f"{folder}/{REPORT_FILE}", render_report(sharing)
    )
