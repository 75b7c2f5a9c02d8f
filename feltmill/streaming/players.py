"""Running player totals and tournament standings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feltmill.functions.play import PFR, VPIP, reached_showdown, won
from feltmill.functions.sql import aliased, add_columns, named, struct
from feltmill.model.rows import kept_rows, usable_rows
from feltmill.operators.firsts import first_per_key
from feltmill.operators.joins import lookup_join
from feltmill.schema import FILE_ORDER, PLAYER_HAND_KEY
from feltmill.sources.partitioned import BY_TOURNAMENT, ParquetTable, by_hash
from feltmill.sources.scratch import cached

_COUNT_CONDITIONS = {
    "hands": "true",
    "vpip_hands": VPIP,
    "pfr_hands": PFR,
    "showdowns": reached_showdown(),
    "pots_won": won(),
}


class PlayerTotals:
    """Maintains per-player counts of hands, VPIP, PFR, showdowns and pots won, using each hand's first record.

    New hands are added to the totals incrementally. A player's totals are recomputed from state only when
    a batch contains a duplicate that precedes an already counted record in file order.
    """

    COLUMNS = (
        *PLAYER_HAND_KEY,
        *FILE_ORDER,
        "preflop_actions",
        "hand_result",
        "hand_time_cet",
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = ParquetTable(spark, f"{folder}/player_totals", by_hash("player"))
        self._counted = ParquetTable(
            spark, f"{folder}/_state/counted_hands", BY_TOURNAMENT, PLAYER_HAND_KEY
        )

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of archive rows containing ``COLUMNS``."""
        flags = {
            name: f"if({condition}, 1L, 0L)"
            for name, condition in _COUNT_CONDITIONS.items()
        }
        projected = rows.selectExpr(
            *PLAYER_HAND_KEY,
            *FILE_ORDER,
            *aliased(**flags, last_seen_at="hand_time_cet"),
        )
        with cached(kept_rows(projected)) as incoming:
            # Write the totals first: they depend on the pre-batch state, including when the batch is replayed.
            if not self.table.loads:
                self.table.append(_aggregate_totals(incoming), batch_id)
            elif not self.table.has_batch(batch_id):
                self._update_totals(incoming, batch_id)
            self._counted.merge(incoming, PLAYER_HAND_KEY, kept_rows, batch_id)

    def _update_totals(self, incoming: DataFrame, batch_id: int) -> None:
        file_order = struct(*FILE_ORDER)
        players = incoming.select("player")
        existing = self._counted.matching(incoming.select(*PLAYER_HAND_KEY))
        existing_order = existing.selectExpr(*PLAYER_HAND_KEY, f"{file_order} AS known")
        with cached(
            incoming.join(existing_order, list(PLAYER_HAND_KEY), "left")
        ) as joined:
            increments = _aggregate_totals(joined.filter("known IS NULL"))
            totals = _aggregate_totals(
                self.table.matching(players).unionByName(increments)
            )

            stale_players = (
                joined.filter(f"{file_order} < known").select("player").distinct()
            )
            if num_stale := stale_players.count():
                history = lookup_join(
                    self._counted.read().unionByName(incoming),
                    stale_players,
                    ["player"],
                    "inner",
                    num_stale,
                )
                totals = totals.join(stale_players, "player", "left_anti").unionByName(
                    _aggregate_totals(kept_rows(history))
                )
            self.table.replace(players, totals, batch_id)


def _aggregate_totals(partial_totals: DataFrame) -> DataFrame:
    sums = {name: f"sum({name})" for name in _COUNT_CONDITIONS}
    return partial_totals.groupBy("player").agg(
        *named(
            **sums,
            vpip_rate="sum(vpip_hands) / sum(hands)",
            last_seen_at="max(last_seen_at)",
        )
    )


class Standings:
    """Maintains each player's latest stack and status per tournament. Late-arriving older hands have no effect."""

    KEY = ("tourn_id", "player")
    COLUMNS = (
        *KEY,
        "hand_id",
        "hand_time_cet",
        "start_stack",
        "bounty",
        "final_rank",
        *FILE_ORDER,
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = ParquetTable(spark, f"{folder}/standings", BY_TOURNAMENT, self.KEY)

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of archive rows containing ``COLUMNS``."""
        updates = add_columns(
            usable_rows(rows),
            last_hand_id="hand_id",
            status="CASE WHEN final_rank = 1 THEN 'winner' WHEN final_rank < 0 THEN 'playing' ELSE 'out' END",
        ).select(
            *self.KEY,
            *(
                "last_hand_id",
                "hand_time_cet",
                "start_stack",
                "bounty",
                "final_rank",
                "status",
            ),
            *FILE_ORDER,
        )
        keep_latest = partial(
            first_per_key, keys=self.KEY, order=["last_hand_id DESC", *FILE_ORDER]
        )
        self.table.merge(keep_latest(updates), self.KEY, keep_latest, batch_id)
