"""Streaming aggregates of hourly activity and owners' play sessions."""

from pyspark.sql import DataFrame, SparkSession

from feltmill.analytics.habits import (
    SESSION_KEY,
    SLOT_KEY,
    play_sessions,
    time_slot_index,
)
from feltmill.functions.clock import ARCHIVE_ZONE, truncate_to_hour
from feltmill.functions.sql import add_columns, named
from feltmill.model.rows import usable_rows
from feltmill.plans.upserts import refresh
from feltmill.schema import OWNER_HAND_KEY
from feltmill.sources.partitioned import ParquetTable, Partitioning, by_hash, by_time
from feltmill.sources.scratch import cached

# A row is late if it was converted more than this long after its hand was played.
LATENESS_THRESHOLD = "14 DAY"

# Maps each hourly distinct count to the SQL expression that identifies its members as strings.
_MEMBERS = {
    "hands": "concat(tourn_id, '/', hand_id)",
    "tournaments": "CAST(tourn_id AS string)",
    "owners": "owner_name",
    "players": "player",
}
_MEMBER_KEY = ("hour_start", "kind", "member")

# Each partition holds four weeks of half-hour slots.
_BY_SLOT = Partitioning(["slot"], f"slot DIV {28 * 48}")


class HourlyActivity:
    """Maintains exact distinct counts and the number of late-arriving hands per hour of play.

    The state table stores each hour's distinct members. Only the hours affected by a batch are recomputed.
    """

    COLUMNS = (*OWNER_HAND_KEY, "player", "hand_time_cet", "converted_at")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = ParquetTable(
            spark, f"{folder}/hourly_activity", by_time("hour_start")
        )
        self._seen = ParquetTable(
            spark, f"{folder}/_state/hour_members", by_time("hour_start"), _MEMBER_KEY
        )

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of archive rows containing ``COLUMNS``."""
        converted_at_local = f"convert_timezone('UTC', '{ARCHIVE_ZONE}', converted_at)"
        stack_args = ", ".join(
            f"'{kind}', {member_expr}" for kind, member_expr in _MEMBERS.items()
        )
        batch_members = usable_rows(rows).selectExpr(
            f"{truncate_to_hour('hand_time_cet')} AS hour_start",
            f"{converted_at_local} > hand_time_cet + INTERVAL {LATENESS_THRESHOLD} AS only_late",
            f"stack({len(_MEMBERS)}, {stack_args}) AS (kind, member)",
        )
        self._seen.merge(
            _deduplicate_members(batch_members),
            _MEMBER_KEY,
            _deduplicate_members,
            batch_id,
        )
        refresh(
            self.table,
            self._seen,
            batch_members.select("hour_start"),
            _aggregate_hourly_counts,
            batch_id,
        )


def _deduplicate_members(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy(*_MEMBER_KEY).agg(*named(only_late="min(only_late)"))


def _aggregate_hourly_counts(members: DataFrame) -> DataFrame:
    counts = {kind: f"count_if(kind = '{kind}')" for kind in _MEMBERS}
    return members.groupBy("hour_start").agg(
        *named(**counts, late_hands="count_if(kind = 'hands' AND only_late)")
    )


class PlaySessions:
    """Maintains each owner's play sessions. A late file that fills the gap between two sessions merges them.

    A new hand can only extend sessions that overlap its own time slot or an adjacent one. Only those
    sessions are recomputed, from the hands in their slots, regardless of the length of the owner's history.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = ParquetTable(
            spark, f"{folder}/sittings", by_hash("owner_name"), SESSION_KEY
        )
        self._hands = ParquetTable(
            spark, f"{folder}/_state/hands", _BY_SLOT, ("slot", *OWNER_HAND_KEY)
        )

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of converted rows."""
        hands = usable_rows(rows).select(*OWNER_HAND_KEY, "hand_time_cet").distinct()
        with cached(add_columns(hands, slot=time_slot_index("hand_time_cet"))) as hands:
            self._hands.append_new(hands, hands.columns, batch_id)
            if not self.table.loads:
                self.table.append(play_sessions(hands), batch_id)
            elif not self.table.has_batch(batch_id):
                self._cut_again(hands.select(*SLOT_KEY).distinct(), batch_id)

    def _cut_again(self, new_slots: DataFrame, batch_id: int) -> None:
        def explode_slots(sessions: DataFrame, margin: int) -> DataFrame:
            bounds = f"{time_slot_index('session_start')} - {margin}, {time_slot_index('session_end')} + {margin}"
            return add_columns(sessions, slot=f"explode(sequence({bounds}))")

        owner_sessions = self.table.matching(new_slots.select("owner_name"))
        overlapping = explode_slots(owner_sessions, margin=1).join(
            new_slots, list(SLOT_KEY), "left_semi"
        )
        with cached(overlapping.drop("slot").distinct()) as stale_sessions:
            affected_slots = (
                explode_slots(stale_sessions, margin=0)
                .select(*SLOT_KEY)
                .union(new_slots)
            )
            recomputed_sessions = play_sessions(self._hands.matching(affected_slots))
            self.table.replace(
                stale_sessions.select(*SESSION_KEY), recomputed_sessions, batch_id
            )
