"""Command-line interface for running jobs with ``python -m feltmill`` or ``spark-submit``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from feltmill.catalogue import all_queries
from feltmill.plans.convert import convert_source
from feltmill.plans.erase import erase_players
from feltmill.plans.model import logs_to_star, model_source
from feltmill.privacy.anonymize import MODES, SALT_SETTING, configured_salt
from feltmill.sources import files
from feltmill.sources.converted import read_converted
from feltmill.sources.sinks import Session, write_table
from feltmill.streaming.conversion import ConvertedRowArchive, make_conversion_handler
from feltmill.streaming.feeds import run_log_stream, run_row_stream
from feltmill.streaming.star import LiveStar
from feltmill.streaming.sync import SyncedStarSchema


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its output location."""
    parser = _parser()
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"feltmill {args.command}").getOrCreate()
    try:
        print(args.run(spark, args))
    except (OSError, ValueError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _convert(spark: SparkSession, given: argparse.Namespace) -> str:
    """Convert hand-history logs into typed rows."""
    return convert_source(
        spark, given.source, given.destination, given.session_id, given.lenient
    ).path


def _model(spark: SparkSession, given: argparse.Namespace) -> str:
    """Model converted rows as a star schema."""
    salt = given.gdpr and configured_salt(spark)
    return model_source(
        spark, given.source, given.destination, given.gdpr, salt, given.session_id
    ).path


def _build(spark: SparkSession, given: argparse.Namespace) -> str:
    """Convert logs and model them in one go."""
    salt = given.gdpr and configured_salt(spark)
    return logs_to_star(
        spark, given.source, given.destination, given.gdpr, salt, given.session_id
    ).path


def _follow(spark: SparkSession, given: argparse.Namespace) -> str:
    """Convert logs as they arrive, and again when they change."""
    archive = ConvertedRowArchive(spark, given.destination)
    batch_handler = make_conversion_handler(archive.apply, given.destination)
    run_log_stream(spark, given.source, batch_handler, given.destination, given.every)
    return archive.table.path


def _sync(spark: SparkSession, given: argparse.Namespace) -> str:
    """Keep a star schema in step with folders whose logs appear, grow and get replaced."""
    batch_handler = make_conversion_handler(
        SyncedStarSchema(spark, given.destination).apply, given.destination
    )
    run_log_stream(spark, given.source, batch_handler, given.destination, given.every)
    return given.destination


def _refresh(spark: SparkSession, given: argparse.Namespace) -> str:
    """Keep a star schema current as converted rows arrive."""
    star = LiveStar(spark, given.destination)
    run_row_stream(
        spark, given.source, star.COLUMNS, star.apply, given.destination, given.every
    )
    return given.destination


def _erase(spark: SparkSession, given: argparse.Namespace) -> str:
    """Erase people from the modelled session at the destination, which was built from the source."""
    nicknames = spark.read.text(files.escape_glob(given.nicknames))
    session = Session.at(spark, given.destination)
    converted_rows = read_converted(spark, given.source)
    row_counts = erase_players(
        session, converted_rows, nicknames, given.withdrawn
    ).collect()
    return "\n".join(
        f"{name}: {before} rows before, {after} after"
        for name, before, after in row_counts
    )


def _query(spark: SparkSession, given: argparse.Namespace) -> str:
    """Run a named query on a data folder and write its result as Parquet."""
    write_table(all_queries()[given.name](spark, given.source), given.destination)
    return given.destination


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="feltmill")
    subparsers = parser.add_subparsers(dest="command", required=True)
    jobs = (_convert, _model, _build, _follow, _sync, _refresh, _erase, _query)
    handlers = {handler.__name__.lstrip("_"): handler for handler in jobs}
    commands = {
        name: subparsers.add_parser(name, help=handler.__doc__)
        for name, handler in handlers.items()
    }

    commands["query"].add_argument(
        "name", choices=sorted(all_queries()), metavar="name"
    )
    for name, command in commands.items():
        command.add_argument(
            "source", nargs="+" if name in ("follow", "sync") else None
        )
        command.add_argument("destination")
        command.set_defaults(run=handlers[name])
    for name in ("convert", "model", "build"):
        commands[name].add_argument(
            "--session-id", help="name of the session; default: the UTC time"
        )
    for name in ("model", "build"):
        commands[name].add_argument(
            "--gdpr",
            choices=MODES,
            help=f"anonymize, with the salt in {SALT_SETTING} or a random one",
        )
    commands["convert"].add_argument(
        "--lenient",
        action="store_true",
        help="accept folds and checks without their trailing space",
    )
    for name in ("follow", "sync", "refresh"):
        commands[name].add_argument(
            "--every", help="keep looking for files, for example '5 minutes'"
        )
    commands["erase"].add_argument(
        "--nicknames",
        required=True,
        help="a UTF-8 text file with one nickname per line",
    )
    commands["erase"].add_argument(
        "--withdrawn",
        required=True,
        help="where the replaced files go, to be destroyed",
    )
    return parser
