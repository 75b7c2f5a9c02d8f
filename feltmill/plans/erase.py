"""Apply GDPR right-to-erasure requests to a modelled session.

The data subjects' own archives are removed, and their nicknames are removed from other owners' data. Only
files containing affected rows are rewritten, and only hands logged by the subjects are rebuilt.

No list of erased subjects is stored, as it would itself be personal data. Nicknames missing from the dimensions
are also omitted from rebuilt hands, so a later erasure cannot reintroduce them from the converted rows.
"""

import json
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame

from feltmill.model.fact import fact_player_action
from feltmill.model.rows import usable_rows
from feltmill.operators.joins import lookup_join, semi_join_keys, anti_join_keys
from feltmill.schema import (
    DIM_FINAL_RANK,
    DIM_HAND,
    FACT,
    FILE_ORDER,
    HAND_KEY,
    OWNER_HAND_KEY,
    OWNER_TOURNAMENT_KEY,
    REJECTED_ROWS,
    STAR_KEYS,
)
from feltmill.sources import files
from feltmill.sources.loads import (
    FILE_COLUMN,
    LoadLog,
    get_source_files,
    filter_by_files,
)
from feltmill.sources.scratch import cached, materialize_with_count
from feltmill.sources.sinks import Session, run_concurrently
from feltmill.sources.tables import create_small_df

REPORTS_FOLDER = "erasures"

_REPORT_SCHEMA = {
    "table_name": "string",
    "rows_before": "bigint",
    "rows_after": "bigint",
}
_SORT_KEYS = {**STAR_KEYS, REJECTED_ROWS: FILE_ORDER}
_NICKNAME_COLUMNS = ("owner_name", "player")


def erase_players(
    session: Session, rows: DataFrame, nicknames: DataFrame, trash_folder: str
) -> DataFrame:
    """Erase the players in the single-column ``nicknames`` from the five tables of a non-anonymized session.

    The resulting tables reflect only the other owners' converted ``rows``, so a hand also logged by another
    owner is retained using that owner's copy. The fact table keeps an erased player's events with a null ``player``;
    the other tables drop that player's rows. Null, unknown and duplicate nicknames are ignored.

    Replaced files are moved to ``trash_folder``, which must be outside the session's destination. The library never
    deletes files, so the erasure is only complete once you delete that folder and the players' converted rows.
    If interrupted, rerun with the same arguments.

    Returns each table's row count before and after, and writes that report to ``<session>/erasures``.
    """
    spark = session.spark
    if files.is_within_folder(spark, trash_folder, session.destination):
        raise ValueError(
            "withdrawn files hold personal data and must go outside the session's destination"
        )
    if missing := [
        name for name in _SORT_KEYS if not files.exists(spark, session.folder(name))
    ]:
        raise ValueError(
            f"{session.path!r} is no plain star schema: it lacks {', '.join(missing)}"
        )
    tables = {
        name: LoadLog(spark, session.folder(name), f"{trash_folder}/{name}")
        for name in _SORT_KEYS
    }
    for table in tables.values():
        table.finish()

    reports_folder = session.folder(REPORTS_FOLDER)
    report_prefix = f"{reports_folder}/{len(files.list_child_names(spark, reports_folder, '*.json')) + 1:06d}"
    if not files.exists(spark, f"{report_prefix}.before"):
        files.write_text(
            spark, f"{report_prefix}.before", json.dumps(_count_rows(tables))
        )

    with cached(nicknames.toDF("nickname").dropna().distinct()) as subjects:
        erasure = _Erasure(tables, subjects)
        # Rewrite the fact table first: a retry needs the dimensions to identify the hands still to be processed.
        erasure.erase_events(rows)
        run_concurrently(
            spark,
            *(partial(erasure.drop_rows, name) for name in tables if name != FACT),
        )
    for name in session.leftovers():
        files.publish(
            spark, f"{session.destination}/{name}", f"{trash_folder}/unfinished/{name}"
        )

    counts_before = json.loads(files.read_text(spark, f"{report_prefix}.before"))
    counts_after = _count_rows(tables)
    report_rows = [
        dict(
            zip(
                _REPORT_SCHEMA,
                (name, counts_before[name], counts_after[name]),
                strict=True,
            )
        )
        for name in tables
    ]
    files.write_text(
        spark,
        f"{report_prefix}.json",
        "".join(f"{json.dumps(row)}\n" for row in report_rows),
    )
    return create_small_df(spark, report_rows, _REPORT_SCHEMA)


class _Erasure:
    def __init__(self, tables: dict[str, LoadLog], subjects: DataFrame) -> None:
        self._tables = tables
        self._people = subjects
        self._size = subjects.count()

    def drop_rows(self, table_name: str) -> None:
        """Delete a table's rows that reference an erased owner or player."""
        flagged_rows = self._marked(self._tables[table_name].scan())
        if affected_files := get_source_files(flagged_rows.filter("_erased")):
            self._rewrite(
                table_name,
                filter_by_files(flagged_rows, affected_files)
                .filter("NOT _erased")
                .drop("_erased", FILE_COLUMN),
                affected_files,
            )

    def erase_events(self, rows: DataFrame) -> None:
        """Replace erased owners' hands with other owners' copies, and null out erased players in all events."""
        events = self._tables[FACT].scan()
        hands = self._marked(self._tables[DIM_HAND].scan())
        with cached(
            hands.filter("_erased").select(*HAND_KEY).distinct()
        ) as affected_hands:
            hand_count = affected_hands.count()
            replacement_keys = semi_join_keys(
                hands.filter("NOT _erased").select(*OWNER_HAND_KEY),
                affected_hands,
                hand_count,
            )
            replacement_keys, key_count = materialize_with_count(replacement_keys)
            flagged_events = self._marked(events, ["player"])
            affected_files = get_source_files(
                flagged_events.filter("_erased")
                .select(FILE_COLUMN)
                .union(
                    semi_join_keys(events, affected_hands, hand_count).select(
                        FILE_COLUMN
                    )
                )
            )
            if affected_files or key_count:
                retained_events = anti_join_keys(
                    filter_by_files(flagged_events, affected_files),
                    affected_hands,
                    hand_count,
                ).drop(FILE_COLUMN)
                updated_events = (
                    retained_events.unionByName(
                        self._rebuilt(rows, replacement_keys, key_count)
                    )
                    if key_count
                    else retained_events
                )
                mask_exprs = {"player": "if(_erased, NULL, player) AS player"}
                columns = [
                    mask_exprs.get(name, name)
                    for name in events.drop(FILE_COLUMN).columns
                ]
                self._rewrite(FACT, updated_events.selectExpr(*columns), affected_files)

    def _rebuilt(
        self, rows: DataFrame, replacement_keys: DataFrame, key_count: int
    ) -> DataFrame:
        """Rebuild events for the given owner-hand keys, flagged ``_erased`` unless the player retains a final rank."""
        valid_rows = usable_rows(rows)
        if (
            semi_join_keys(
                valid_rows.select(*OWNER_HAND_KEY).distinct(),
                replacement_keys,
                key_count,
            ).count()
            < key_count
        ):
            raise ValueError(
                "the converted rows lack hands of the star schema; was it built from them?"
            )
        ranks = self._marked(self._tables[DIM_FINAL_RANK].scan()).filter("NOT _erased")
        join_key = STAR_KEYS[DIM_FINAL_RANK]
        tournaments = replacement_keys.select(*OWNER_TOURNAMENT_KEY).distinct()
        events = fact_player_action(
            lookup_join(
                valid_rows, replacement_keys, OWNER_HAND_KEY, "inner", key_count
            )
        )
        return lookup_join(
            events,
            semi_join_keys(ranks.select(*join_key, "_erased"), tournaments, key_count),
            join_key,
        ).fillna(True, "_erased")

    def _marked(
        self, rows: DataFrame, columns: Sequence[str] = _NICKNAME_COLUMNS
    ) -> DataFrame:
        """Add an ``_erased`` flag, true if any of the ``columns`` present in ``rows`` holds an erased nickname."""
        flag_columns = {
            name: f"_{name}_erased" for name in columns if name in rows.columns
        }
        joined = rows
        for name, flag in flag_columns.items():
            subjects = self._people.selectExpr(f"nickname AS {name}", f"true AS {flag}")
            joined = lookup_join(joined, subjects, [name], size=self._size)
        return joined.selectExpr(
            *rows.columns,
            f"coalesce({', '.join(flag_columns.values())}, false) AS _erased",
        )

    def _rewrite(
        self, table_name: str, rows: DataFrame, affected_files: Sequence[str]
    ) -> None:
        """Replace ``affected_files`` with ``rows``.

        Spark writes a file even for an empty DataFrame, so an emptied table keeps its schema.
        """
        self._tables[table_name].add(
            rows.sortWithinPartitions(*_SORT_KEYS[table_name]).write.parquet,
            affected_files,
        )


def _count_rows(tables: dict[str, LoadLog]) -> dict[str, int]:
    counts = (
        table.scan().selectExpr(f"'{name}'", "count(*)")
        for name, table in tables.items()
    )
    return dict(reduce(DataFrame.union, counts).collect())
