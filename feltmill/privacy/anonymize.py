"""Anonymization rules for sharing the star schema: which data is kept, pseudonymized or dropped."""

import hashlib
import os
import secrets
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from feltmill.model.fact import fact_player_action
from feltmill.model.star import build_star_schema
from feltmill.operators.joins import lookup_join
from feltmill.privacy.pseudonyms import Pseudonymizer, make_pseudonymizer
from feltmill.schema import DIM_HAND, DIM_TOURNAMENT, FACT, HAND_KEY
from feltmill.sources import files

# "full" pseudonymizes all players; "keep-owner" exempts the owners of the logs.
MODES = FULL, KEEP_OWNER = ("full", "keep-owner")

# Final ranks and prizes can be looked up in public results, so their dimension is never shared.
SHARED_TABLES = (FACT, DIM_TOURNAMENT, DIM_HAND)

NICKNAME_COLUMNS = ("owner_name", "player")
IDENTIFYING_COLUMNS = (*HAND_KEY, *NICKNAME_COLUMNS)

# Timestamps can identify a tournament in public schedules, and time zones reveal where the owner lives.
DROPPED_COLUMNS = (
    "hand_time_cet",
    "hand_time_local",
    "hand_timezone",
    "first_hand_time_cet",
    "first_hand_time_local",
    "tourn_timezone",
)

# Spark redacts a config value in its logs when the key contains "secret".
SALT_SETTING = "spark.feltmill.secret.salt"
SALT_VARIABLE = "FELTMILL_SALT"

RANDOM_SALT_BYTES = 16


class UnknownModeError(ValueError):
    """The mode is not one of :data:`MODES`."""


class SaltWithoutModeError(ValueError):
    """A salt was provided without an anonymization mode."""


@dataclass(frozen=True)
class Sharing:
    """A validated anonymization mode and its salt."""

    mode: str
    salt: str = field(repr=False)
    salt_given: bool

    @classmethod
    def of(cls, mode: str | None, salt: str | None = None) -> "Sharing | None":
        """Validate a mode and salt, returning ``None`` if no mode is set. An empty salt is treated as missing.

        A missing salt is generated randomly and never persisted, so its pseudonyms cannot be reversed.
        """
        if mode is None:
            if salt:
                raise SaltWithoutModeError("a salt needs a mode to anonymize with")
            return None
        if mode not in MODES:
            raise UnknownModeError(
                f"unknown mode {mode!r}; accepted modes: {', '.join(MODES)}"
            )
        return cls(mode, salt or secrets.token_hex(RANDOM_SALT_BYTES), bool(salt))

    @classmethod
    def with_kept_salt(cls, salt: str | None) -> "Sharing":
        """Create a ``full`` mode config for incrementally loaded tables, which need the same salt on every run."""
        if not salt:
            raise ValueError(
                "appending to shared tables needs the salt they were started with"
            )
        return cls(FULL, salt, salt_given=True)


def configured_salt(spark: SparkSession) -> str | None:
    """Return the persistent salt, if any, from the Spark config, falling back to the environment."""
    return spark.conf.get(SALT_SETTING, None) or os.environ.get(SALT_VARIABLE)


def require_same_salt(spark: SparkSession, salt: str, private_folder: str) -> None:
    """Raise if the salt differs from the first run's, since it would give everyone a second pseudonym.

    The first run stores a slow hash of its salt (scrypt with a random nonce) in the private folder.
    """

    def hash_salt(nonce: str) -> str:
        return f"{nonce}:{hashlib.scrypt(salt.encode(), salt=nonce.encode(), n=2**14, r=8, p=1).hex()}"

    path = f"{private_folder}/_salt_check"
    if not files.exists(spark, path):
        files.write_text(spark, path, hash_salt(secrets.token_hex(RANDOM_SALT_BYTES)))
    elif (stored_hash := files.read_text(spark, path)) != hash_salt(
        stored_hash.partition(":")[0]
    ):
        raise ValueError("these shared tables were started with another salt")


def anonymize(
    table: DataFrame,
    pseudonym: Pseudonymizer,
    spare_owner: str = "false",
    spare_player: str = "false",
) -> DataFrame:
    """Pseudonymize the table's identifying columns and drop its timestamp and time zone columns.

    ``spare_owner`` and ``spare_player`` are SQL predicates for the rows on which ``owner_name`` and
    ``player``, respectively, are left unchanged.
    """
    replacements = {
        name: pseudonym(name) for name in IDENTIFYING_COLUMNS if name in table.columns
    }
    for name, keep_condition in zip(
        NICKNAME_COLUMNS, (spare_owner, spare_player), strict=True
    ):
        if name in replacements:
            replacements[name] = when(expr(keep_condition), col(name)).otherwise(
                replacements[name]
            )
    return table.withColumns(replacements).drop(*DROPPED_COLUMNS)


def anonymize_for_mode(
    mode: str, table: DataFrame, pseudonym: Pseudonymizer
) -> DataFrame:
    """Apply :func:`anonymize` for ``mode``. With ``keep-owner``, a table with ``player`` also needs ``is_owner``."""
    keep_conditions = ("true", "is_owner") if mode == KEEP_OWNER else ()
    return anonymize(table, pseudonym, *keep_conditions).drop("is_owner")


def build_fact_with_owner_flag(rows: DataFrame) -> DataFrame:
    """Build the fact table with ``is_owner`` set to true for players who own any log.

    The flag is joined onto the converted rows first, so the events stay partitioned by hand.
    """
    owners = rows.selectExpr("owner_name AS player", "true AS is_owner").distinct()
    return fact_player_action(
        lookup_join(rows, owners, ["player"]), carried=["is_owner"]
    )


def build_shared_star(rows: DataFrame, sharing: Sharing) -> dict[str, DataFrame]:
    """Build and anonymize the :data:`SHARED_TABLES` from converted rows.

    In ``keep-owner`` mode, an owner's nickname is also preserved in other owners' hands.
    """
    tables = build_star_schema(rows, SHARED_TABLES)
    if sharing.mode == KEEP_OWNER:
        tables[FACT] = build_fact_with_owner_flag(rows)
    pseudonymizer = make_pseudonymizer(sharing.salt)
    return {
        name: anonymize_for_mode(sharing.mode, table, pseudonymizer)
        for name, table in tables.items()
    }
