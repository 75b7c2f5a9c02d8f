"""Anonymized exports, privacy reports and erasure for the archive in a data directory.

Queries that accept a ``salt`` default to the configured salt. If neither is set, exports generate a
random salt and appends are rejected.
"""

from pyspark.sql import DataFrame, SparkSession

from feltmill.functions.sql import named
from feltmill.model.fact import fact_player_action
from feltmill.model.hands import HAND
from feltmill.model.star import JOINED_COLUMNS, with_dimensions
from feltmill.operators.joins import lookup_join
from feltmill.plans.erase import erase_players
from feltmill.plans.model import model_source
from feltmill.plans.requests import run_requests
from feltmill.plans.share import SharedStar
from feltmill.privacy.anonymize import (
    FULL,
    KEEP_OWNER,
    MODES,
    Sharing,
    anonymize,
    configured_salt,
)
from feltmill.privacy.pseudonyms import make_pseudonymizer
from feltmill.privacy.report import REPORT_FILE, build_column_manifest, render_report
from feltmill.privacy.risk import (
    compute_fingerprint_risk,
    audit_linkage,
    compute_volume_profiles,
)
from feltmill.schema import (
    DIM_HAND,
    DIM_TOURNAMENT,
    FACT,
    OWNER_HAND_KEY,
    OWNER_TOURNAMENT_KEY,
    STAR_KEYS,
)
from feltmill.sources import files
from feltmill.sources.scratch import output_folder
from feltmill.sources.sinks import Session, write_table
from feltmill.sources.tables import (
    export_requests,
    new_player_hands,
    player_hands,
    table_path,
)


def gdpr_export_full(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    salt: str | None = None,
) -> DataFrame:
    """Export the star schema with all players pseudonymized and timestamps dropped; return the fact table."""
    return _export(spark, data_dir, output, FULL, salt or configured_salt(spark)).table(
        FACT
    )


def gdpr_export_keep_owner(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    salt: str | None = None,
) -> DataFrame:
    """Export the star schema for a coach, keeping owner names in plaintext. Return the fact table joined
    to the hand and tournament dimensions to show that referential integrity is preserved.
    """
    session = _export(
        spark, data_dir, output, KEEP_OWNER, salt or configured_salt(spark)
    )
    buy_ins_df = session.table(DIM_TOURNAMENT).select(*OWNER_TOURNAMENT_KEY, "buy_in")
    hands_df = lookup_join(session.table(DIM_HAND), buy_ins_df, OWNER_TOURNAMENT_KEY)
    return (
        session.table(FACT)
        .join(hands_df, list(OWNER_HAND_KEY))
        .select(
            *OWNER_HAND_KEY,
            *("action_order", "player", "verb", "added_value", "owner_c1", "owner_c2"),
            *("level_number", "big_blind", "buy_in"),
        )
    )


def gdpr_export_random_salt(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export with a one-time salt and return profiles showing how identifiable players are by play volume."""
    return compute_volume_profiles(
        _export(spark, data_dir, output, FULL, None).table(FACT)
    )


def gdpr_append_session(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    salt: str | None = None,
) -> DataFrame:
    """Export the archive, append the new sessions, and return stored and appended hand counts per pseudonym."""
    output_dir = output_folder(spark, output)
    archive_df = player_hands(spark, data_dir)
    shared_star = SharedStar(
        spark, f"{output_dir}/shared", f"{output_dir}/private", salt
    )
    shared_star.append(archive_df)
    shared_star.append(new_player_hands(spark, data_dir))

    archived_keys_df = (
        fact_player_action(archive_df)
        .selectExpr(*HAND, "true AS is_archived")
        .distinct()
    )
    return (
        shared_star.tables[FACT]
        .read()
        .repartition(*HAND)
        .groupBy(*HAND, "player")
        .agg(*named(events="count(*)"))
        .join(
            anonymize(archived_keys_df, make_pseudonymizer(shared_star.sharing.salt)),
            list(HAND),
            "left",
        )
        .groupBy("player")
        .agg(
            *named(
                stored_hands="count(is_archived)",
                appended_hands="count_if(is_archived IS NULL)",
                events="sum(events)",
            )
        )
    )


def anonymization_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    salt: str | None = None,
) -> DataFrame:
    """Write the manifest of column treatments per mode, then a report for each mode; return the manifest."""
    output_dir = output_folder(spark, output)
    salt = salt or configured_salt(spark)
    manifest_df = build_column_manifest(
        player_hands(spark, data_dir), make_pseudonymizer(Sharing.of(FULL, salt).salt)
    )
    written_df = write_table(manifest_df, f"{output_dir}/anonymization_manifest")
    for mode in MODES:
        files.write_text(
            spark,
            f"{output_dir}/{mode}-{REPORT_FILE}",
            render_report(Sharing.of(mode, salt)),
        )
    return written_df


def hand_fingerprint_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exported hands that an attacker with another copy could re-identify by board and bets."""
    return compute_fingerprint_risk(fact_player_action(player_hands(spark, data_dir)))


def gdpr_linkage_audit(
    spark: SparkSession, data_dir: str, salt: str | None = None
) -> DataFrame:
    """Return the pseudonyms in the archive's full export that an attacker with the new sessions could re-identify."""
    fact_dfs = (
        fact_player_action(load_table(spark, data_dir))
        for load_table in (player_hands, new_player_hands)
    )
    return audit_linkage(
        *fact_dfs,
        make_pseudonymizer(Sharing.of(FULL, salt or configured_salt(spark)).salt),
    )


def run_export_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate the modelling requests, run the valid ones, and return the outcome of each request."""
    session = Session.new(spark, output_folder(spark, output))
    outcomes_df = run_requests(
        export_requests(spark, data_dir), player_hands(spark, data_dir), session
    )
    return outcomes_df.drop("error")


def erase_players_from_star(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Model the archive, erase every owner named in a request, and return the fact table joined to its dimensions.

    The session is written to ``<output>/modeled``, and files removed from it are moved to
    ``<output>/withdrawn``. Rerunning with the same output resumes an interrupted run.
    """
    output_dir = output_folder(spark, output)
    session = Session(spark, f"{output_dir}/modeled", "archive")
    if not session.is_finished:
        model_source(
            spark,
            table_path(data_dir, "player_hands"),
            session.destination,
            session_id=session.session_id,
        )
    owners_df = export_requests(spark, data_dir).select("owner_name")
    erase_players(
        session, player_hands(spark, data_dir), owners_df, f"{output_dir}/withdrawn"
    )
    return with_dimensions(session.table(FACT), session.table).select(
        *STAR_KEYS[FACT],
        *(
            "owner_name",
            "player",
            "seat",
            "street",
            "verb",
            "added_value",
            "total_pot",
            "owner_c1",
            "owner_c2",
        ),
        *JOINED_COLUMNS.values(),
    )


def _export(
    spark: SparkSession, data_dir: str, output: str | None, mode: str, salt: str | None
) -> Session:
    source_path = table_path(data_dir, "player_hands")
    return model_source(spark, source_path, output_folder(spark, output), mode, salt)
