"""Delimiters and Java regular expressions for the poker site's English hand-history format.

Unless noted otherwise, a pattern's first capture group holds the value.
"""

from feltmill.functions.numbers import CURRENCY_SIGN, NUMBER_PATTERN

LOG_PREFIX = "HH"
LOG_SUFFIX = ".txt"

HAND_MARK = "PokerStars "
SECTION_MARK = "\n*** "
SECTION_BREAK = rf"\Q{SECTION_MARK}\E"
STREET_SECTIONS = {
    "preflop": "HOLE CARDS",
    "flop": "FLOP",
    "turn": "TURN",
    "river": "RIVER",
}
SUMMARY_SECTION = "SUMMARY"

_MONEY = rf"{CURRENCY_SIGN}({NUMBER_PATTERN})"
_ANY_MONEY = rf"{CURRENCY_SIGN}{NUMBER_PATTERN}"

# The first line of a hand.
HAND_ID = r"Hand #(\d+):"
TOURN_ID = r"Tournament #(\d+),"
BUY_IN = r"\d, (\S+)"
MODALITY = r"^(?>.*?\d, \S+)\s*?(\S.*?|)\s* - (?:Level|Match)"
LEVEL = r" Level (\S+)"
BLINDS = r" Level \S+ \((\d+/\d+)\)"

# Groups: the owner's local timestamp and time zone, both optional, then the site's Eastern timestamp.
_TIMESTAMP = r"\d{4}/\d\d/\d\d \d\d?:\d\d?:\d\d?"
TIMESTAMPS = rf" - (?:({_TIMESTAMP}) ([A-Z]+) \[)?({_TIMESTAMP}) ET"

# The rest of the header.
TABLE_SIZE = r"(\d)-max"
TABLE_ID = r"Table '\d+ (\d+)'"
ANTE = r"posts the ante (\d+)"

# The header from the first ante or blind post onward, which excludes the seat lines.
FROM_FIRST_POST = r"(\n.*?: posts (?s:.*))"

# A seat line: a fixed-length label (shown for seat 0), then the nickname, stack and bounty.
SEAT_LABEL = "\nSeat 0: "
SEAT_LINE = r"\nSeat \d: (.*) \(\S+ in chips.*"
STACK = r"^ \((\d+) in chips"
SEAT_BOUNTY = rf"^ \(\d+ in chips.*? {_MONEY} bounty"

# The line that deals the owner's cards, and the nickname and cards that follow "Dealt to".
DEALT_LINE = r"\nDealt to (.* \[.*)"
DEALT_OWNER = r"^(.*) \["
DEALT_CARDS = r"^(?>.* \[)\s*([^\s\]]+\s+[^\s\]]+)\s*\]"

# A card inside the brackets of a street's opening line.
BOARD_CARD = r"(?<=[\[\s])([0-9TJQKA][shdc])(?=(?:\s[^\[\]]*)?\])"

# The summary.
TOTAL_POT = rf"Total pot ({NUMBER_PATTERN})"
MAIN_POT = rf"Main pot ({NUMBER_PATTERN})"
SIDE_POT = rf"Side pot(?:-\d+)? ({NUMBER_PATTERN})"
RAKE = rf"\| Rake ({NUMBER_PATTERN})"

# The text after a player's nickname on their summary line.
POSITION = r"^\((button|small blind|big blind)\)"
RESULT_WORDS = {
    "folded": "folded",
    "won": "won at showdown",
    "lost": "lost at showdown",
    "mucked": "mucked at showdown",
}
RESULT_WORD = rf"\b({'|'.join(RESULT_WORDS)})\b"
_ONE_OR_TWO_CARDS = r"\[([^\s\]]+(?: [^\s\]]+)?)\]"
SHOWDOWN_CARDS = rf"(?:showed|mucked) {_ONE_OR_TWO_CARDS}"
COMBINATION = r"^.*with (.*)"
BALANCE = r"(?:collected|won) \((\d+)\)"

# Per-player lines. A nickname can contain any text, so it is never interpolated into a pattern. It is
# first replaced literally with PLAYER_PLACEHOLDER, a character that decoding removes from every log.
PLAYER_PLACEHOLDER = "\r"
POSTED_ANTE = rf"{PLAYER_PLACEHOLDER}: posts the ante (\d+)"
POSTED_BLIND = rf"{PLAYER_PLACEHOLDER}: posts \w+ blind (\d+)"
_WORD = r"[\p{L}\p{N}_]+"
ACTION = rf"{PLAYER_PLACEHOLDER}: ({_WORD} \d*)"
LENIENT_ACTION = rf"(?m){PLAYER_PLACEHOLDER}: ({_WORD}(?: \d*|$))"
RAISE_TOTAL = rf"{PLAYER_PLACEHOLDER}: raises \d+ to (\d+)"
ALL_IN = rf"{PLAYER_PLACEHOLDER}:(?= ).* all-in"
SHOWS_LINE = rf"{PLAYER_PLACEHOLDER}: shows (\[.*)"
SHOWN_CARDS = rf"^{_ONE_OR_TWO_CARDS}"
PLACE = rf"{PLAYER_PLACEHOLDER} finished the tournament in (\d+)"
OUT_WITHOUT_PLACE = rf"(?m){PLAYER_PLACEHOLDER} finished the tournament\h*$"
VICTORY = rf"{PLAYER_PLACEHOLDER} wins the tournament"
CASH_PRIZE = rf"{PLAYER_PLACEHOLDER} (?:finished|wins) the tournament.*? and receive[sd] {_MONEY}"
TICKET_NAME = rf"{PLAYER_PLACEHOLDER} wins a '(.*)' ticket"
TICKET_VALUE = rf"^.*\$({NUMBER_PATTERN})"

# An uncalled bet: the whole line, the prefix before the nickname, and the amount once
# that prefix and the nickname have been replaced with PLAYER_PLACEHOLDER.
UNCALLED_LINE = r"\nUncalled bet \(.*"
RETURNED_TO = ") returned to "
UNCALLED_AMOUNT = rf"(?m)\nUncalled bet \(({NUMBER_PATTERN}){PLAYER_PLACEHOLDER}\h*$"

# Bounties: a regular knockout, or the cash part of a progressive one, won outright or split.
_OWN_BOUNTY = "and their own bounty increases"
_REGULAR = rf"the {_ANY_MONEY} bounty for eliminating"
_PROGRESSIVE = (
    rf"{_ANY_MONEY} for (?:eliminating|splitting the elimination of).*{_OWN_BOUNTY}"
)
BOUNTY_CASH = (
    rf"{PLAYER_PLACEHOLDER} wins (?={_REGULAR}|{_PROGRESSIVE})(?:the )?{_MONEY}"
)
REGULAR_KNOCKOUT = rf"{PLAYER_PLACEHOLDER} wins {_REGULAR}"
SPLIT_KNOCKOUT = rf"{PLAYER_PLACEHOLDER} wins {_ANY_MONEY} for splitting"
VICTIM = rf"(?:eliminating|elimination of) (.*?)\s*(?: {_OWN_BOUNTY}|$)"
NEW_BOUNTY = rf"^(?>.* to ){_MONEY}"
