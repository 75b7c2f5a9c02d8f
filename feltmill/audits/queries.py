"""Data quality audit queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from feltmill.audits import archive, chips
from feltmill.audits.log_order import compare_with_log
from feltmill.audits.star import integrity_violations
from feltmill.audits.trimmed_logs import trimmed_actions
from feltmill.parsing.convert import parse_valid_players, drop_name_collisions
from feltmill.plans.model import model_source
from feltmill.schema import FILE_ORDER, STAR_KEYS
from feltmill.sources.scratch import materialize, output_folder
from feltmill.sources.sinks import write_table
from feltmill.sources.tables import hand_logs, player_hands, table_path


def pot_reconciliation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reconcile each hand's replayed pot with the reported pot and write out the mismatches."""
    hands = materialize(chips.reconcile_pots(player_hands(spark, data_dir)))
    write_table(
        hands.filter("status = 'mismatch'"),
        f"{output_folder(spark, output)}/pot_mismatches",
    )
    return hands


def payout_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each hand's side pots and payouts sum to the reported pot."""
    return chips.reconcile_payouts(player_hands(spark, data_dir))


def stack_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing hands and re-entries from stack discontinuities between consecutive hands."""
    return chips.find_stack_discontinuities(player_hands(spark, data_dir))


def converted_row_defects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write invalid converted rows to a quarantine table and return one row per defect."""
    invalid_rows = archive.defective_rows(player_hands(spark, data_dir))
    quarantine = write_table(
        invalid_rows, f"{output_folder(spark, output)}/defective_rows"
    )
    return quarantine.selectExpr(*FILE_ORDER, "explode(defects) AS defect")


def archive_copy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hands duplicated across converted files and report conflicts between the duplicates."""
    return archive.find_duplicate_conflicts(player_hands(spark, data_dir))


def showdown_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the hand category computed from the cards with the site's label."""
    return archive.label_confusion_matrix(player_hands(spark, data_dir))


def star_integrity_checks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the star schema, then count violations of its invariants and key constraints."""
    session = model_source(
        spark, table_path(data_dir, "player_hands"), output_folder(spark, output)
    )
    return integrity_violations({name: session.table(name) for name in STAR_KEYS})


def rebuilt_order_versus_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the reconstructed action order and raise totals with the raw logs, for convertible files."""
    return compare_with_log(
        parse_valid_players(drop_name_collisions(hand_logs(spark, data_dir)))
    )


def trimmed_log_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid files whose folds and checks are dropped unless converted in lenient mode."""
    return trimmed_actions(parse_valid_players(hand_logs(spark, data_dir)))
