"""Detect logs that lose actions because an editor or file transfer stripped trailing spaces."""

from pyspark.sql import DataFrame

from feltmill.functions.sql import add_columns, named
from feltmill.functions.text import all_matches
from feltmill.parsing import grammar
from feltmill.schema import STREETS


def trimmed_actions(players: DataFrame) -> DataFrame:
    """Count the actions that parse only in lenient mode, returning one row per affected file."""

    def count_matches(pattern: str) -> str:
        return " + ".join(
            f"size({all_matches(f'own_{street}', pattern)})" for street in STREETS
        )

    counts = add_columns(
        players,
        strict=count_matches(grammar.ACTION),
        lenient=count_matches(grammar.LENIENT_ACTION),
    )
    file_counts = counts.groupBy("file_id", "folder", "file_name").agg(
        *named(actions="sum(lenient)", lost_actions="sum(lenient - strict)")
    )
    return file_counts.filter("lost_actions > 0")
