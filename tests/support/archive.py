"""Builders for converted archive rows: manually specified hands and randomly corrupted real ones."""

import os
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from feltmill.schema import ACTION_COLUMNS, ALL_IN_COLUMNS, ARCHIVE_SCHEMA, BOARD_SIZES
from feltmill.sources.tables import create_small_df

NOON = datetime(2024, 5, 1, 12)

_DEFAULT_ROW = {
    **dict.fromkeys(ARCHIVE_SCHEMA),
    **dict.fromkeys(ACTION_COLUMNS, [["", ""]]),
    **dict.fromkeys(ALL_IN_COLUMNS, False),
    **dict.fromkeys([*BOARD_SIZES, "pot_breakdown"], []),
    "converted_at": NOON + timedelta(days=1),
    "modality": "USD Hold'em No Limit",
    "table_size": 6,
    "buy_in": "$1.10+$0.10",
    "table_id": "1",
    "hand_time_cet": NOON,
    "level_label": "I",
    "blinds": [10.0, 20.0],
    "owner_cards": ["Ah", "Kd"],
    "revealed_cards": [None, None],
    "hand_result": "folded",
    "final_rank": -1,
}


def get_fixture_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def read_fixture_table(scale: str, name: str) -> pa.Table:
    return pq.read_table(Path(get_fixture_dir(scale), f"{name}.parquet"))


def write_rows(rows: list[dict], table_name: str, path: Path) -> None:
    """Write rows to Parquet using the schema of the fixture table ``table_name``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, read_fixture_table("sf0.001", table_name).schema),
        path,
    )


def archive(spark: SparkSession, *hands: list[dict]) -> DataFrame:
    return create_small_df(
        spark, [row for rows in hands for row in rows], ARCHIVE_SCHEMA
    )


def seat(
    player: str,
    seat_number: int,
    position: str | None = None,
    play: str = "",
    **overrides,
) -> dict:
    """A player's part in a hand. ``play`` is like ``calls 10 / checks, folds``, street by street."""
    for column, street in zip(ACTION_COLUMNS, play.split("/"), strict=False):
        overrides[column] = [
            [*action.split(), "", ""][:2] for action in street.split(",")
        ]
    return {
        "player": player,
        "seat": seat_number,
        "seat_position": position,
        **overrides,
    }


def hand(
    *seats: dict, hand_id: int | str = 1, tourn_id: int | str = 7, **overrides
) -> list[dict]:
    """Build the rows for one hand. The log owner (``owner_name``) defaults to the first seat's player."""
    owner = overrides.setdefault("owner_name", seats[0]["player"])
    hand_fields = {
        "source_file": f"{owner}-{hand_id}/20240501-T{tourn_id}.parquet",
        "tourn_id": str(tourn_id),
        "hand_id": str(hand_id),
        "playing": len(seats),
    }
    return [
        {**_DEFAULT_ROW, **hand_fields, "source_row": n, **overrides, **seat_fields}
        for n, seat_fields in enumerate(seats)
    ]


def make_dirty_rows(rows: list[dict], seed: int) -> list[dict]:
    """Return the rows with randomly injected edge-case values, exact duplicates and conflicting duplicates."""
    rng = random.Random(seed)

    def generate_random_actions() -> list:
        verbs = [
            "raises",
            "raises",
            "calls",
            "calls",
            "bets",
            "folds",
            "checks",
            "sings",
            "",
            None,
        ]
        amounts = [["15"], ["40"], ["700"], ["2.5"], ["-30"], [""], ["T40"], [None], []]
        return [
            [rng.choice(verbs), *rng.choice(amounts)] for _ in range(rng.randrange(4))
        ]

    edge_case_values = {
        "tourn_id": ["Unknown", "1" * 19, "12\n"],
        "level_label": ["xiv", "IIX", "IVVX", "14", "1234567890", "X1", "", " V"],
        "buy_in": ["Freeroll", "9100+900", "$1+€1", "£2.5", "$1.+$2", "Unknown"],
        "blinds": [[], [10.0], [0.0, 0.0], [5.0, None]],
        "seat": [0, 3, 9],
        "seat_position": [None, "button", "big blind"],
        "start_stack": [None, 3.0],
        "posted_blind": [None, 7.0, 20.0],
        "owner_cards": [["Ah", "Ah"], ["10h", "2c"], ["Kd"], ["kd", "2c"]],
        "revealed_cards": [["Qs", None], ["??", "2c"], []],
        "hand_result": ["Won", "mucked at showdown"],
        "hand_time_cet": [
            datetime(2024, 3, 31, 2, 30),
            datetime(2024, 3, 31, 3, 0, 0, 1),
        ],
        "hand_time_local": [None, datetime(2024, 3, 31, 2, 15, 30)],
        "hand_timezone": [None, "CST"],
        "total_pot_log": [None, 1.0],
        "pot_breakdown": [[], [None, 5.0]],
        "final_rank": [0, 1, 4],
        "prize": [0.0, 1.25],
        "bounty_won": [None, 0.35],
    }

    def corrupt_row(row: dict, probability: float) -> dict:
        row = dict(row)
        for column, values in edge_case_values.items():
            if rng.random() < probability:
                row[column] = rng.choice(values)
        if row["hand_id"].endswith("3"):
            row.update({column: generate_random_actions() for column in ACTION_COLUMNS})
        if rng.random() < probability:
            row["hand_id"] = "0" + row["hand_id"]
        return row

    dirty_rows = []
    for row in {(row["source_file"], row["source_row"]): row for row in rows}.values():
        row = {
            **row,
            "source_file": "odd-" + row["source_file"],
            "tourn_id": "9" + row["tourn_id"],
        }
        dirty_rows += [corrupt_row(row, 0.01)] * rng.choice([1, 1, 1, 2])
        if rng.random() < 0.1:
            other_file = rng.choice(["early-", "very-late-"]) + row["source_file"]
            dirty_rows.append(
                corrupt_row(
                    {**row, "source_file": other_file, "owner_name": row["player"]},
                    0.05,
                )
            )
    return dirty_rows
