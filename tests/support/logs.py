"""Hand history log fixtures. All nicknames, chat messages and corrupted inputs are synthetic."""

import os
import random
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from feltmill.schema import HAND_LOGS_SCHEMA
from feltmill.sources.tables import create_small_df

# A knockout hand with antes, a side pot and nicknames that resemble each other and log keywords.
KNOCKOUT_LOG = """\
PokerStars Hand #501: Tournament #77, $0.74+$0.36+$0.10 USD Hold'em No Limit - Level IV (30/60) \
- 2024/07/09 21:37:40 CEST [2024/07/09 15:37:40 ET]
Table '77 3' 6-max Seat #2 is the button
Seat 2: Ann (2000 in chips, $0.36 bounty)\x20
Seat 4: Ann (2) (305 in chips, $0.72 bounty)\x20
Seat 5: folded [x] won (1,500 in chips, $0.36 bounty)\x20
Seat 6: ann (900 in chips) is sitting out
Ann: posts the ante 5
Ann (2): posts the ante 5
folded [x] won: posts the ante 5
ann: posts the ante 5
Ann (2): posts small blind 30
folded [x] won: posts big blind 60
*** HOLE CARDS ***
Dealt to folded [x] won [Qc Jc]
ann: folds\x20
ann said, "Ann: raises 1 to 2 and is all-in"
Ann: raises 90 to 150
Ann (2): raises 150 to 300 and is all-in
folded [x] won: calls 240
Ann: calls 150
*** FLOP *** [2s 7d Kh]
folded [x] won: checks\x20
Ann: bets 100
folded [x] won: calls 100
*** TURN *** [2s 7d Kh] [9c]
folded [x] won: checks
Ann: checks\x20
*** RIVER *** [2s 7d Kh 9c] [3h]
*** SHOW DOWN ***
Ann: shows [Ks Kd] (three of a kind, Kings)
folded [x] won: mucks hand\x20
Ann collected 200 from side pot
Ann (2): shows [As Ad] (a pair of Aces)
Ann collected 920 from main pot
Ann wins $0.36 for eliminating Ann (2) and their own bounty increases by $0.36 to $0.72
Ann (2) finished the tournament in 4th place and received $1,250.50.
*** SUMMARY ***
Total pot 1120 Main pot 920. Side pot 200. | Rake 0\x20
Board [2s 7d Kh 9c 3h]
Seat 2: Ann (button) showed [Ks Kd] and won (1120) with three of a kind, Kings
Seat 4: Ann (2) (small blind) showed [As Ad] and lost with a pair of Aces
Seat 5: folded [x] won (big blind) mucked [Qc Jc]
Seat 6: ann folded before Flop (didn't bet)


"""

# The last hand of a satellite: heads-up, a short all-in blind, a single shown card and a ticket prize.
SATELLITE_LOG = """\
PokerStars Hand #601: Tournament #88, Freeroll  Hold'em No Limit - Match Round I, Level 5 (50/100) \
- 2024/01/05 7:05:09 ET
Table '88 1' 2-max Seat #1 is the button
Seat 1: Зоя (980 in chips)\x20
Seat 2: b.b* (20 in chips)\x20
Зоя: posts small blind 50
b.b*: posts big blind 20 and is all-in
*** HOLE CARDS ***
Dealt to Зоя [7h 2c]
Uncalled bet (20) returned to Зоя
Uncalled bet (10) returned to Зоя\x20
Зоя collected 40 from pot
Зоя: shows [7h]
b.b*: doesn't show hand\x20
b.b* finished the tournament
Зоя wins the €0.50 bounty for eliminating b.b*\x20
Зоя wins the tournament - congratulations!
Зоя wins a '$5 Step to $11' ticket
*** SUMMARY ***
Total pot 40 | Rake 0\x20
Seat 1: Зоя (button) (small blind) collected (40)
Seat 2: b.b* (big blind) folded before Flop


"""


def delivery(
    file_id: int, content: str | bytes | None, file_name: str = "", folder: str = "home"
) -> dict:
    """Build a delivery record. Higher file IDs get later arrival times."""
    return {
        "file_id": file_id,
        "folder": folder,
        "file_name": file_name or f"HH{file_id}.txt",
        "arrived_at": datetime(2024, 6, 1) + timedelta(days=file_id),
        "raw_bytes": content.encode() if isinstance(content, str) else content,
    }


def create_logs_df(spark: SparkSession, *deliveries: dict) -> DataFrame:
    return create_small_df(spark, deliveries, HAND_LOGS_SCHEMA)


def write_unreadable(path: Path) -> None:
    """Create a named pipe at ``path`` to simulate an unreadable log file."""
    os.mkfifo(path)


def write_with_wrong_checksum(path: Path) -> None:
    """Write a log with a mismatched CRC sidecar file so that Hadoop refuses to read it."""
    path.write_text(SATELLITE_LOG)
    path.with_name(f".{path.name}.crc").write_bytes(
        b"crc\0" + (512).to_bytes(4) + bytes(8)
    )


def make_corrupted_deliveries() -> list[dict]:
    """Build deliveries containing corrupted variants of the two sample logs."""
    rng = random.Random(5)
    log_text = KNOCKOUT_LOG + SATELLITE_LOG
    lines = log_text.split("\n")
    contents = [
        None,
        "",
        "\ufeff",
        "\ufeff" + log_text.replace("\n", "\r\n"),
        log_text.replace("\n", "\r"),
        "notes of my own\n" + log_text,
        SATELLITE_LOG
        + KNOCKOUT_LOG
        + SATELLITE_LOG.replace("Level 5", "")
        + KNOCKOUT_LOG.replace("#501", "#502"),
        log_text.replace("Hand #501", "Hand #").replace("Hand #601", "Hand #"),
        log_text.replace("Tournament #77", "Tournament 77"),
        log_text.replace("Seat ", "Asiento "),
        log_text.replace("2-max ", ""),
        log_text.replace("6-max ", ""),
        log_text.replace("2024/07/09 21", "2024/02/30 21"),
        log_text.replace("2024/01/05 7:05:09", "2024/03/10 2:30:00"),
        log_text.replace("2024/01/05 7:05:09", "2024/11/03 1:30:00"),
        log_text.replace("7:05:09", "7:05:60"),
        log_text.replace("[Qc Jc]\n", "[Qc Jc 2d 2h]\n"),
        log_text.replace("*** FLOP *** [2s 7d Kh]", "*** FLOP *** [2s 10d Kh]"),
        log_text.replace("*** RIVER ***", "*** FLOP ***"),
        log_text.replace("for eliminating Ann", "for splitting the elimination of Ann"),
        log_text.replace("raises 90 to 150", "raises 90 to 155").replace("#77", "#78"),
        log_text.encode().replace("Зоя".encode(), b"Z\xe2\x82o\xff\xed\xa0\x80"),
        *(log_text.encode()[: rng.randrange(len(log_text))] for _ in range(25)),
        *("\n".join(line for line in lines if rng.random() > 0.08) for _ in range(25)),
    ]
    corrupted = [
        delivery(n, content, folder=f"odd{n % 40}")
        for n, content in enumerate(contents, start=1)
    ]
    return [
        *corrupted,
        delivery(0, log_text, "hh0.txt"),
        delivery(-1, log_text, "HH0.txt.bak"),
    ]
