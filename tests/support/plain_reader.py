"""Slow, line-by-line reference log parser in pure Python, used to verify the Spark expressions."""

import re
from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo

from feltmill.schema import BOARD_SIZES, CONVERTED_SCHEMA

_AMOUNT = r"[$€£]?([0-9]+(?:\.[0-9]+)?)"
_STREETS = {"HOLE CARDS": "preflop", "FLOP": "flop", "TURN": "turn", "RIVER": "river"}


def read_hands(delivery: dict) -> list[dict]:
    """Parse each hand in a file into its hand-level fields, ``players`` and validation errors (``faults``)."""
    if not _is_log(delivery) or delivery["raw_bytes"] is None:
        return []
    text = delivery["raw_bytes"].decode(errors="replace").removeprefix("\ufeff")
    hand_texts = text.replace("\r\n", "\n").replace("\r", "\n").split("PokerStars ")
    hands = []
    for hand_text in filter(None, hand_texts):
        hand = _parse_hand(hand_text, len(hands) + 1)
        is_duplicate = any(previous["hand_id"] == hand["hand_id"] for previous in hands)
        hands.append(
            {**hand, "file_id": delivery["file_id"], "is_repeat": is_duplicate}
        )
    return hands


def validate_files(deliveries: list[dict]) -> list[dict]:
    """Return each file with its status within a single session and, if valid, its converted ``rows``."""
    files, seen_outputs = [], set()
    for delivery in sorted(deliveries, key=lambda d: (d["file_name"], d["file_id"])):
        hands = [hand for hand in read_hands(delivery) if not hand["is_repeat"]]
        rows, output_name = [], None
        if not _is_log(delivery):
            status = "ignored"
        elif delivery["raw_bytes"] is None:
            status = "unreadable"
        elif any(hand["faults"] for hand in hands):
            status = "invalid"
        elif not (rows := _convert_hands(hands)):
            status = "empty"
        else:
            output_name = (
                f"{rows[0]['hand_time_cet']:%Y%m%d}-T{rows[0]['tourn_id']}.parquet"
            )
            status = (
                "collision"
                if (delivery["folder"], output_name) in seen_outputs
                else "done"
            )
            seen_outputs.add((delivery["folder"], output_name))
        is_done = status == "done"
        counts = {"hands": len(hands) * is_done, "player_rows": len(rows) * is_done}
        files.append(
            {
                **delivery,
                "status": status,
                "output_name": output_name,
                "rows": rows,
                **counts,
            }
        )
    return files


def _is_log(delivery: dict) -> bool:
    return delivery["file_name"].startswith("HH") and delivery["file_name"].endswith(
        ".txt"
    )


def _convert_hands(hands: list[dict]) -> list[dict]:
    rows = []
    for hand in hands:
        file_fields = {
            k: hands[0][k]
            for k in ("modality", "table_size", "buy_in", "tourn_id", "owner_name")
        }
        for player in hand["players"]:
            fields = {**hand, **file_fields, **player, "source_row": len(rows)}
            rows.append(
                {
                    name: fields[name]
                    for name in ("file_id", "source_row", *CONVERTED_SCHEMA)
                }
            )
    return rows


def _extract_first(pattern: str, text: str, cast=str):
    match = re.search(pattern, text)
    return cast(match.group(1)) if match else None


def _extract_all(pattern: str, lines: list[str], cast=str) -> list:
    return [
        cast(match.group(1)) for line in lines if (match := re.match(pattern, line))
    ]


def _first(values: list, default=None):
    return values[0] if values else default


def _extract_after_prefix(prefix: str, lines: list[str]) -> list[str]:
    return [line[len(prefix) :] for line in lines if line.startswith(prefix)]


def _parse_hand(text: str, hand_no: int) -> dict:
    lines = text.split("\n")
    header = current_section = [lines[0]]
    sections, section_count = {}, 0
    for line in lines[1:]:
        if line.startswith("*** "):
            name, closing_marker, _ = line[4:].partition(" ***")
            current_section = []
            section_count = section_count + 1
            sections.setdefault(closing_marker and name, current_section)
        current_section.append(line)

    hand = {"hand_no": hand_no, "sections": section_count, "chars": len(text)}
    hand |= _parse_header(header) | _parse_times(lines[0]) | _parse_cards(sections)
    hand |= _parse_pots("\n".join(sections.get("SUMMARY", [])))
    seat_matches = [
        m
        for line in header
        if (m := re.match(r"Seat (\d): (.*) \((\S+) in chips(.*)", line))
    ]
    hand["playing"] = len(seat_matches)
    hand["players"] = [
        {
            "seat_line": seat_line_no,
            **_parse_player(match, hand, header, sections, lines),
        }
        for seat_line_no, match in enumerate(seat_matches, start=1)
    ]
    fault_flags = {
        "table_size": hand_no == 1 and hand["table_size"] is None,
        "level": not hand["level_label"],
        "time": not hand["hand_time_cet"]
        or (hand["hand_timezone"] and not hand["hand_time_local"]),
        "board": any(
            len(hand[name]) not in (0, size) for name, size in BOARD_SIZES.items()
        ),
        **{name: not hand[name] for name in ("blinds", "table_id", "owner_cards")},
    }
    return {
        **hand,
        "faults": [fault for fault, failed in fault_flags.items() if failed],
    }


def _parse_header(lines: list[str]) -> dict:
    first_line, header = lines[0], "\n".join(lines)
    buy_in_match = re.search(r"\d, (\S+)", first_line)
    game_parts = (
        re.split(" - Level| - Match", first_line[buy_in_match.end() :])
        if buy_in_match
        else []
    )
    return {
        "hand_id": _extract_first(r"Hand #(\d+):", header) or "Unknown",
        "tourn_id": _extract_first(r"Tournament #(\d+),", first_line) or "Unknown",
        "buy_in": buy_in_match.group(1) if buy_in_match else "Unknown",
        "modality": game_parts[0].strip() if len(game_parts) > 1 else "Unknown",
        "level_label": _extract_first(r" Level (\S+)", first_line),
        "blinds": _extract_first(
            r" Level \S+ \((\d+/\d+)\)",
            first_line,
            lambda text: [*map(float, text.split("/"))],
        ),
        "table_size": _extract_first(r"(\d)-max", header, int),
        "table_id": _extract_first(r"Table '\d+ (\d+)'", header),
        "ante": max(
            _extract_all(r".*posts the ante (\d+)", lines, float), default=None
        ),
    }


def _parse_times(first_line: str) -> dict:
    def parse_timestamp(text: str) -> datetime | None:
        try:
            return datetime(*map(int, re.split("[/ :]", text)))
        except ValueError:
            return None

    timestamps = re.findall(
        r"(\d{4}/\d\d/\d\d [\d:]+) ([A-Z]+)", first_line.rpartition(" - ")[2]
    )
    fields = dict.fromkeys(
        ["hand_time_cet", "hand_time_local", "hand_timezone", "offset_minutes"]
    )
    if not timestamps or timestamps[-1][1] != "ET":
        return fields
    if eastern := parse_timestamp(timestamps[-1][0]):
        zone = ZoneInfo("America/New_York")
        utc = eastern.replace(tzinfo=zone).astimezone(UTC)
        if utc.astimezone(zone).hour != eastern.hour:
            utc = utc.replace(minute=0, second=0)
        fields["hand_time_cet"] = utc.replace(tzinfo=None) + timedelta(hours=1)
    if len(timestamps) == 2:
        fields.update(
            hand_time_local=parse_timestamp(timestamps[0][0]),
            hand_timezone=timestamps[0][1],
        )
    if fields["hand_time_cet"] and fields["hand_time_local"]:
        fields["offset_minutes"] = int(
            (fields["hand_time_local"] - fields["hand_time_cet"]).total_seconds() / 60
        )
    return fields


def _parse_cards(sections: dict) -> dict:
    dealt_text = _first(
        _extract_after_prefix("Dealt to ", sections.get("HOLE CARDS", [])), ""
    )
    owner, separator, cards_text = dealt_text.rpartition(" [")
    tokens = (
        cards_text.partition("]")[0].split() if separator and "]" in cards_text else []
    )
    fields = {
        "owner_name": owner if separator else None,
        "owner_cards": tokens if len(tokens) == 2 else None,
    }
    for name in ("FLOP", "TURN", "RIVER"):
        board_tokens = " ".join(
            re.findall(r"\[(.*?)\]", _first(sections.get(name, []), ""))
        ).split()
        fields[f"board_{name.lower()}"] = [
            card for card in board_tokens if re.fullmatch("[0-9TJQKA][shdc]", card)
        ]
    return fields


def _parse_pots(summary: str) -> dict:
    total, main = (
        _extract_first(f"{pot_type} pot {_AMOUNT}", summary, float)
        for pot_type in ("Total", "Main")
    )
    pots = (
        [main, *map(float, re.findall(rf"Side pot\S* {_AMOUNT}", summary))]
        if main is not None
        else [total]
    )
    return {
        "total_pot_log": total,
        "rake": _extract_first(rf"\| Rake {_AMOUNT}", summary, float),
        "pot_breakdown": [pot for pot in pots if pot is not None],
    }


def _parse_player(
    seat_match: re.Match, hand: dict, header: list, sections: dict, lines: list
) -> dict:
    seat, player, chips, seat_suffix = seat_match.groups()
    post_lines = _extract_after_prefix(f"{player}:", header)
    fields = {
        "player": player,
        "seat": int(seat),
        "start_stack": float(chips) if chips.isdigit() else None,
        "bounty": (
            _extract_first(f"{_AMOUNT} bounty", seat_suffix, float)
            if chips.isdigit()
            else None
        ),
        "posted_ante": _first(
            _extract_all(r" posts the ante (\d+)", post_lines, float)
        ),
        "posted_blind": _first(
            _extract_all(r" posts \w+ blind (\d+)", post_lines, float)
        ),
        "ante_all_in": hand["ante"] is not None
        and any(" all-in" in line for line in post_lines),
        "action_lines": [],
    }
    for street_no, (name, street) in enumerate(_STREETS.items()):
        actions = []
        for line_no, line in enumerate(sections.get(name, [])):
            if match := _first(
                [
                    re.match(r"(\w+) (\d*)", s)
                    for s in _extract_after_prefix(f"{player}: ", [line])
                ]
            ):
                actions.append(list(match.groups()))
                raise_to = _extract_first(r"^raises \d+ to (\d+)", match.string, float)
                fields["action_lines"].append(
                    (street_no, line_no, player, street, len(actions), raise_to)
                )
        fields[f"{street}_actions"] = actions or [["", ""]]
        fields[f"{street}_all_in"] = any(
            " all-in" in s
            for s in _extract_after_prefix(f"{player}:", sections.get(name, []))
        )
    seat_summary = _first(
        _extract_after_prefix(f"Seat {seat}: {player} ", sections.get("SUMMARY", [])),
        "",
    )
    return (
        fields
        | _parse_outcome(player, seat_summary, lines)
        | _parse_awards(_extract_after_prefix(f"{player} ", lines))
    )


def _parse_outcome(player: str, seat_summary: str, lines: list[str]) -> dict:
    keywords = [
        word
        for word in re.split(r"\W+", seat_summary)
        if word in ("folded", "won", "lost", "mucked")
    ]
    result = "won without showdown"
    if keywords:
        result = (
            keywords[-1] if keywords[-1] == "folded" else f"{keywords[-1]} at showdown"
        )
    shown = _extract_first(
        r"^(.*?)\]", _first(_extract_after_prefix(f"{player}: shows [", lines), "")
    )
    candidates = [
        (s or "").split()
        for s in (_extract_first(r"(?:showed|mucked) \[(.*?)\]", seat_summary), shown)
    ]
    cards = _first([tokens for tokens in candidates if len(tokens) in (1, 2)], [])
    uncalled_lines = [
        line for line in lines if line.rstrip().endswith(f") returned to {player}")
    ]
    uncalled_amounts = _extract_all(rf"Uncalled bet \({_AMOUNT}", uncalled_lines, float)
    position = _extract_first(r"^\((.*?)\)", seat_summary)
    return {
        "seat_position": (
            position if position in ("button", "small blind", "big blind") else None
        ),
        "hand_result": result,
        "revealed_cards": [*cards, None, None][:2],
        "card_combination": (
            seat_summary.rpartition("with ")[2]
            if "showed" in seat_summary and "with " in seat_summary
            else None
        ),
        "balance": _extract_first(r"(?:collected|won) \((\d+)\)", seat_summary, float),
        "uncalled_returned": sum(uncalled_amounts) if uncalled_amounts else None,
    }


def _parse_awards(player_lines: list[str]) -> dict:
    places = _extract_all(r"finished the tournament in (\d+)", player_lines, int)
    has_won = any(line.startswith("wins the tournament") for line in player_lines)
    is_eliminated = "finished the tournament" in map(str.rstrip, player_lines)
    cash_prizes = _extract_all(
        f"(?:finished|wins) the tournament.* and receive. {_AMOUNT}",
        player_lines,
        float,
    )
    ticket_values = re.findall(
        r"\$([0-9.]+)", _first(_extract_all("wins a '(.*)' ticket", player_lines), "")
    )
    progressive_bounty_lines = [
        line for line in player_lines if "and their own bounty increases" in line
    ]
    bounties = _extract_all(
        f"wins the {_AMOUNT} bounty for eliminating", player_lines, float
    )
    bounties += _extract_all(
        f"wins {_AMOUNT} for (?:eliminating|splitting)", progressive_bounty_lines, float
    )
    return {
        "final_rank": max(places, default=1 if has_won else 0 if is_eliminated else -1),
        "prize": _first([*cash_prizes, *map(float, reversed(ticket_values))]),
        "bounty_won": sum(bounties) if bounties else None,
    }
