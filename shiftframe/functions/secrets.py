"""Hashing of employee PINs.

PINs have 4 to 6 digits, so a fast hash of one can be reversed by trying
every PIN.  They are stored only as PBKDF2-HMAC-SHA256 with many iterations and
a per-employee salt, in the text form ``pbkdf2_sha256$<iterations>$<salt>$<hash>``.
The work runs in an Arrow-batched pandas UDF over the new employees only.
"""

from __future__ import annotations

import base64
import hashlib

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

PIN_HASH_ITERATIONS = 200_000


def _hash_one(pin: str | None, salt: str | None) -> str | None:
    if pin is None or salt is None:
        return None
    digest = hashlib.pbkdf2_hmac("sha256", pin.encode("utf-8"), salt.encode("utf-8"), PIN_HASH_ITERATIONS)
    return f"pbkdf2_sha256${PIN_HASH_ITERATIONS}${salt}${base64.b64encode(digest).decode('ascii')}"


@F.pandas_udf(T.StringType())
def _pin_hash_udf(pins: pd.Series, salts: pd.Series) -> pd.Series:
    return pd.Series([_hash_one(p, s) for p, s in zip(pins, salts)], dtype="object")


def pin_hash(pin: Column, salt_source: Column) -> Column:
    """Slow salted hash of a PIN; the salt is derived from ``salt_source`` (a request
    id), so a rerun stores the same value."""
    salt = F.substring(F.sha2(F.concat(F.lit("pin-salt:"), salt_source.cast("string")), 256), 1, 32)
    return _pin_hash_udf(pin, salt)


def verify_pin(pin: str, stored: str) -> bool:
    """Check a PIN against a stored hash (for sign-in services reading the table)."""
    try:
        scheme, iterations, salt, digest = stored.split("$")
    except ValueError:
        return False
    if scheme != "pbkdf2_sha256":
        return False
    again = hashlib.pbkdf2_hmac("sha256", pin.encode("utf-8"), salt.encode("utf-8"), int(iterations))
    return base64.b64encode(again).decode("ascii") == digest
