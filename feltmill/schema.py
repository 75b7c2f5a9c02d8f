"""Schemas, keys and allowed values for every table the library reads or publishes.

Each schema is declared once, as an ordered mapping from column name to Spark type.
"""

from collections.abc import Mapping

# One row per seated player per hand, extracted from a log during conversion.
CONVERTED_SCHEMA = {
    "modality": "string",
    "table_size": "bigint",
    "buy_in": "string",
    "tourn_id": "string",
    "table_id": "string",
    "hand_id": "string",
    "hand_time_cet": "timestamp_ntz",
    "hand_time_local": "timestamp_ntz",
    "hand_timezone": "string",
    "level_label": "string",
    "ante": "double",
    "blinds": "array<double>",
    "owner_name": "string",
    "owner_cards": "array<string>",
    "playing": "bigint",
    "player": "string",
    "seat": "bigint",
    "posted_ante": "double",
    "seat_position": "string",
    "posted_blind": "double",
    "start_stack": "double",
    "bounty": "double",
    "preflop_actions": "array<array<string>>",
    "flop_actions": "array<array<string>>",
    "turn_actions": "array<array<string>>",
    "river_actions": "array<array<string>>",
    "ante_all_in": "boolean",
    "preflop_all_in": "boolean",
    "flop_all_in": "boolean",
    "turn_all_in": "boolean",
    "river_all_in": "boolean",
    "board_flop": "array<string>",
    "board_turn": "array<string>",
    "board_river": "array<string>",
    "revealed_cards": "array<string>",
    "card_combination": "string",
    "hand_result": "string",
    "balance": "double",
    "uncalled_returned": "double",
    "bounty_won": "double",
    "total_pot_log": "double",
    "rake": "double",
    "pot_breakdown": "array<double>",
    "final_rank": "bigint",
    "prize": "double",
}

# Converted rows plus lineage columns for their source and conversion time.
ARCHIVE_SCHEMA = {
    "source_file": "string",
    "source_row": "bigint",
    "converted_at": "timestamp_ntz",
    **CONVERTED_SCHEMA,
}

# One row per input file; raw_bytes is null if the file could not be read.
HAND_LOGS_SCHEMA = {
    "file_id": "bigint",
    "folder": "string",
    "file_name": "string",
    "arrived_at": "timestamp_ntz",
    "raw_bytes": "binary",
}

# One row per line of a conversion session's success or failure log.
JOURNAL_SCHEMA = {
    "session_id": "string",
    "started_at": "timestamp_ntz",
    "folder": "string",
    "log_name": "string",
    "line_no": "bigint",
    "line_text": "string",
}

EXPORT_REQUESTS_SCHEMA = {
    "request_id": "bigint",
    "requested_at": "timestamp_ntz",
    "owner_name": "string",
    "gdpr_mode": "string",
    "salt": "string",
}

PATH_KEY = ("folder", "file_name")
HAND_KEY = ("tourn_id", "hand_id")
PLAYER_HAND_KEY = (*HAND_KEY, "player")
OWNER_TOURNAMENT_KEY = ("owner_name", "tourn_id")
OWNER_HAND_KEY = ("owner_name", *HAND_KEY)

# Sort order for deduplication; the first row is kept.
FILE_ORDER = ("source_file", "source_row")

# Star schema table names and keys.
FACT = "fact_player_action"
DIM_TOURNAMENT = "dim_tournament"
DIM_HAND = "dim_hand"
DIM_FINAL_RANK = "dim_final_rank"
STAR_KEYS = {
    FACT: (*HAND_KEY, "action_order"),
    DIM_TOURNAMENT: OWNER_TOURNAMENT_KEY,
    DIM_HAND: OWNER_HAND_KEY,
    DIM_FINAL_RANK: (*OWNER_TOURNAMENT_KEY, "player"),
}

# Partition keys for building each star table: all converted rows that feed one output row share these values.
BUILD_PARTITION_KEYS = {**STAR_KEYS, FACT: HAND_KEY}

# Quarantine table for converted rows whose IDs cannot be parsed as numbers.
REJECTED_ROWS = "rejected_rows"

# Placeholder for an ID, buy-in or modality that is missing from a log.
UNKNOWN = "Unknown"

STREETS = ("preflop", "flop", "turn", "river")
BOARD_SIZES = {"board_flop": 3, "board_turn": 4, "board_river": 5}
ACTION_COLUMNS = tuple(f"{street}_actions" for street in STREETS)
ALL_IN_COLUMNS = tuple(f"{stage}_all_in" for stage in ("ante", *STREETS))

# Winning results start with "won", and showdown results end with "at showdown".
WON_UNCONTESTED = "won without showdown"
HAND_RESULTS = (
    "folded",
    WON_UNCONTESTED,
    "won at showdown",
    "lost at showdown",
    "mucked at showdown",
)


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a schema mapping to a DDL string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())
