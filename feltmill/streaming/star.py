"""Incrementally maintained star schemas, raw or pseudonymized, equivalent to a batch build of all rows so far."""

from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feltmill.functions.sql import aliased, struct
from feltmill.model.dimensions import (
    CONTEXT_SOURCE_COLUMNS,
    first_hand_rows,
    dim_hand_with_lineage,
)
from feltmill.model.fact import FACT_SOURCES, fact_player_action
from feltmill.model.hands import HAND
from feltmill.model.rows import kept_rows, rejected_rows, usable_rows
from feltmill.operators.firsts import first_per_key, reduce_oversized_groups
from feltmill.parsing.convert import with_arrival_order_lineage
from feltmill.plans.share import SharedStar
from feltmill.plans.upserts import (
    star_table,
    unchanged,
    upsert_final_ranks,
    upsert_tournaments,
)
from feltmill.privacy.anonymize import IDENTIFYING_COLUMNS, anonymize
from feltmill.privacy.pseudonyms import make_pseudonymizer
from feltmill.privacy.report import REPORT_FILE, render_report
from feltmill.schema import (
    ARCHIVE_SCHEMA,
    DIM_FINAL_RANK,
    DIM_HAND,
    DIM_TOURNAMENT,
    FACT,
    FILE_ORDER,
    HAND_KEY,
    OWNER_HAND_KEY,
    OWNER_TOURNAMENT_KEY,
    PLAYER_HAND_KEY,
    REJECTED_ROWS,
    STAR_KEYS,
)
from feltmill.sources import files
from feltmill.sources.partitioned import (
    BY_TOURNAMENT,
    PARTITION_COLUMN,
    ParquetTable,
    Transform,
)
from feltmill.sources.scratch import cached
from feltmill.sources.sinks import run_concurrently

# Approximate number of events produced per converted row.
EVENTS_PER_ROW = 3


class _HandTables:
    """Maintains the fact table and the two dimensions that depend on which duplicate of a hand is kept.

    A later batch can contain the rest of a hand, or a duplicate that is earlier in file order. The state
    therefore keeps the first record per key, and hands whose first records change are rebuilt from it.
    Later duplicates, such as most rows of a growing log, are detected from their key and lineage alone.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables: Mapping[str, ParquetTable],
        state_folder: str,
        publish: Transform,
    ) -> None:
        self.tables = tables
        state_path = f"{state_folder}/_state"
        self._players = ParquetTable(
            spark, f"{state_path}/kept_rows", BY_TOURNAMENT, HAND_KEY
        )
        self._hands = ParquetTable(
            spark, f"{state_path}/first_hand_rows", BY_TOURNAMENT, OWNER_HAND_KEY
        )
        self._tournaments = ParquetTable(
            spark,
            f"{state_path}/tournament_evidence",
            BY_TOURNAMENT,
            OWNER_TOURNAMENT_KEY,
        )
        self._publish = publish

    def columns(self) -> list[str]:
        """Return the archive columns required by :meth:`apply`."""
        required = {*self._kept_columns(), *CONTEXT_SOURCE_COLUMNS}
        return [name for name in ARCHIVE_SCHEMA if name in required]

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        tournament_tables = (self._tournaments, self.tables[DIM_TOURNAMENT])
        player_rows, _ = reduce_oversized_groups(
            usable_rows(rows).selectExpr(*self._kept_columns()), HAND, kept_rows
        )
        run_concurrently(
            rows.sparkSession,
            partial(self._update_events, player_rows, batch_id),
            partial(self._update_hands, dim_hand_with_lineage(rows), batch_id),
            partial(
                upsert_tournaments, rows, *tournament_tables, batch_id, self._publish
            ),
        )

    def _kept_columns(self) -> Sequence[str]:
        """Return the state columns. An existing state table keeps its schema, even if events need fewer columns."""
        self._players.finish_load()
        return self._players.read().columns if self._players.loads else FACT_SOURCES

    def _update_events(self, rows: DataFrame, batch_id: int) -> None:
        """Update the fact table, then its state. The table depends on the pre-batch state, including on replay."""
        table, state = self.tables[FACT], self._players
        if state.has_batch(batch_id):
            return
        maybe_cached = cached if state.loads else nullcontext
        with maybe_cached(
            _filter_new_or_earlier(rows, state, PLAYER_HAND_KEY)
        ) as candidates:
            row_count = candidates.count()
            if not table.has_batch(batch_id):
                affected_keys = candidates.select(*HAND_KEY).distinct()
                combined = (
                    candidates.unionByName(state.matching(affected_keys))
                    if state.loads
                    else candidates
                )
                events = self._published_events(
                    combined, combined.count() if state.loads else row_count
                )
                table.replace(self._publish(affected_keys), events, batch_id)
            earliest_rows = first_per_key(
                state.dealt_out(candidates, row_count),
                [PARTITION_COLUMN, *PLAYER_HAND_KEY],
                FILE_ORDER,
            )
            state.replace(candidates.select(*PLAYER_HAND_KEY), earliest_rows, batch_id)

    def _published_events(self, rows: DataFrame, size: int) -> DataFrame:
        """Build the events for ``size`` rows in the tasks that write them, so events are never cached or shuffled.

        Names and IDs are transformed once per input row. Deduplication and action order still use the originals.
        """
        aliases = {name: f"_published_{name}" for name in IDENTIFYING_COLUMNS}
        with_published_ids = self._publish(
            rows.selectExpr(*aliases, "struct(*) AS _plain")
        )
        partitioned = (
            self.tables[FACT]
            .dealt_out(with_published_ids, size * EVENTS_PER_ROW)
            .withColumnsRenamed(aliases)
        )
        events = fact_player_action(
            partitioned.selectExpr("_plain.*", *aliases.values(), PARTITION_COLUMN),
            carried=[aliases[name] for name in aliases if name not in HAND_KEY],
            partitioned_by=[PARTITION_COLUMN, *(aliases[name] for name in HAND_KEY)],
        )
        columns = events.drop(*aliases.values()).columns
        return events.selectExpr(
            *aliased(**{name: aliases.get(name, name) for name in columns})
        )

    def _update_hands(self, hands: DataFrame, batch_id: int) -> None:
        """Update the hand dimension before its state, for the same reason as in :meth:`_update_events`."""
        table, state = self.tables[DIM_HAND], self._hands
        if state.has_batch(batch_id):
            return
        with cached(hands) as incoming, cached(
            _filter_new_or_earlier(incoming, state, OWNER_HAND_KEY)
        ) as updates:
            if not table.has_batch(batch_id):
                affected_keys = updates.select(*OWNER_HAND_KEY).distinct()
                combined = (
                    updates.unionByName(state.matching(affected_keys))
                    if state.loads
                    else updates
                )
                table.replace(
                    self._publish(affected_keys),
                    self._publish(_first_rows_without_lineage(combined)),
                    batch_id,
                )
            state.replace(updates.select(*OWNER_HAND_KEY), updates, batch_id)


def _filter_new_or_earlier(
    rows: DataFrame, state: ParquetTable, key: Sequence[str]
) -> DataFrame:
    """Return the rows that have a new key or precede that key's stored row in file order."""
    if not state.loads:
        return rows
    file_order = struct(*FILE_ORDER)
    existing = state.matching(rows.select(*key)).selectExpr(
        *key, f"{file_order} AS stored"
    )
    return (
        rows.join(existing, list(key), "left")
        .filter(f"stored IS NULL OR {file_order} < stored")
        .drop("stored")
    )


def _first_rows_without_lineage(hands: DataFrame) -> DataFrame:
    return first_hand_rows(hands).drop(*FILE_ORDER)


class LiveStar:
    """Maintains the four star schema ``tables`` and writes rows with invalid IDs to ``quarantine``."""

    COLUMNS = tuple(ARCHIVE_SCHEMA)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.tables = {name: star_table(spark, folder, name) for name in STAR_KEYS}
        self._by_hand = _HandTables(spark, self.tables, folder, unchanged)
        self.quarantine = ParquetTable(spark, f"{folder}/{REJECTED_ROWS}")

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of archive rows containing ``COLUMNS``."""
        run_concurrently(
            rows.sparkSession,
            partial(self._by_hand.apply, rows, batch_id),
            partial(upsert_final_ranks, rows, self.tables[DIM_FINAL_RANK], batch_id),
            partial(self.quarantine.append, rejected_rows(rows), batch_id),
        )


class StreamingSharedStarSchema:
    """Maintains the three pseudonymized ``tables`` in ``full`` mode, keeping each hand's earliest delivery.

    Original nicknames, IDs and timestamps stay in ``state_folder``, which must not be shared. A ``salt``
    must be given or configured, and restarting with a different one fails.
    """

    def __init__(
        self,
        spark: SparkSession,
        shared_folder: str,
        state_folder: str,
        salt: str | None = None,
    ) -> None:
        shared_star = SharedStar(spark, shared_folder, state_folder, salt)
        self.tables = shared_star.tables
        self._sharing = shared_star.sharing
        publish = partial(anonymize, pseudonym=make_pseudonymizer(self._sharing.salt))
        self._by_hand = _HandTables(spark, self.tables, state_folder, publish)
        self._report = f"{shared_folder}/{REPORT_FILE}"

    def needed(self, rows: DataFrame) -> DataFrame:
        """Project converted rows to the columns that :meth:`apply` caches and processes."""
        return with_arrival_order_lineage(rows).selectExpr(
            *self._by_hand.columns(), "file_id"
        )

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of converted rows."""
        with cached(self.needed(rows)) as rows:
            self._by_hand.apply(rows, batch_id)
        if not files.exists(rows.sparkSession, self._report):
            files.write_text(
                rows.sparkSession, self._report, render_report(self._sharing)
            )
