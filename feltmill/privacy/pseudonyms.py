"""Deterministic salted pseudonymization that preserves join and grouping keys."""

import hashlib
from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

# Digest size in bytes. A pseudonym is the hex-encoded BLAKE2b digest of salt + value.
DIGEST_BYTES = 8

Pseudonymizer = Callable[[str], Column]


def make_pseudonymizer(salt: str) -> Pseudonymizer:
    """Return a function that maps a column name to a pseudonymized column, preserving nulls."""
    return make_keyed_pseudonymizer({0: salt}, "0")


def make_keyed_pseudonymizer(
    salts: Mapping[int, str], salt_key_expr: str
) -> Pseudonymizer:
    """Like :func:`make_pseudonymizer`, but select each row's salt with the integer expression ``salt_key_expr``.

    Spark has no built-in BLAKE2b, so this uses an Arrow UDF that hashes each distinct value once per batch.
    Salts are passed only through the UDF closure because literals would leak into query plans and event logs.
    """
    salts_by_key = {str(key): salt for key, salt in salts.items()}

    @arrow_udf("string")
    def pseudonym(keyed_values: pa.Array) -> pa.Array:
        encoded = keyed_values.dictionary_encode()
        digests = [
            hashlib.blake2b(
                (salts_by_key[key] + value).encode(), digest_size=DIGEST_BYTES
            ).hexdigest()
            for key, _, value in (
                text.partition(":") for text in encoded.dictionary.to_pylist()
            )
        ]
        return pa.array(digests, pa.string()).take(encoded.indices)

    return lambda column: pseudonym(expr(f"concat({salt_key_expr}, ':', {column})"))
