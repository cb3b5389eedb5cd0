"""Keyed primitives built from Spark's own SHA-2 expressions.

Spark has no HMAC function, so HMAC-SHA-256 (RFC 2104) is assembled from
two ``sha2`` calls.  The key schedule (subkey derivation, padding to the
block size, inner and outer pads) runs once on the Spark driver; executors
only see the two 64-byte pads as binary literals and evaluate

    sha2(opad || unhex(sha2(ipad || message)))

inside whole-stage code generation.

The pads are key material.  They appear in query plans, ``explain()``
output and event logs, so those must be handled as secrets.  Users who must
keep keys off the driver can load them on executors through
:func:`masquerade.operators.batches.transform_batches` instead.
"""

from __future__ import annotations

import hashlib
import hmac
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_SIZE = 64  # SHA-256 block size in bytes

# Purpose labels of the per-rule subkeys.  Each rule kind gets its own subkey,
# so a published hash of a value never reveals the date offset or the digit
# permutation derived from the same value.
HASH_PURPOSE = "hash"
DIGITS_PURPOSE = "digits"
DATE_PURPOSE = "date"


def hmac_sha256(key: bytes, message: bytes) -> bytes:
    """Plain-Python HMAC-SHA-256, used on the driver for key derivation."""
    return hmac.new(key, message, hashlib.sha256).digest()


@dataclass(frozen=True)
class Pads:
    """Inner and outer HMAC pads of one (sub)key."""

    inner: bytes
    outer: bytes

    @classmethod
    def of(cls, key: bytes) -> "Pads":
        if len(key) > BLOCK_SIZE:
            key = hashlib.sha256(key).digest()
        key = key.ljust(BLOCK_SIZE, b"\0")
        return cls(bytes(b ^ 0x36 for b in key), bytes(b ^ 0x5C for b in key))


@dataclass(frozen=True)
class SecretKey:
    """A de-identification key: raw bytes, never defaulted.

    Text keys are taken as their UTF-8 bytes.
    """

    material: bytes

    def __post_init__(self) -> None:
        if not isinstance(self.material, (bytes, bytearray)) or len(self.material) == 0:
            raise ValueError("a de-identification key must be non-empty bytes")

    def __repr__(self) -> str:  # never print key material
        return "SecretKey(<redacted>)"

    @classmethod
    def coerce(cls, key: "SecretKey | bytes | str") -> "SecretKey":
        if isinstance(key, SecretKey):
            return key
        if isinstance(key, str):
            return cls(key.encode("utf-8"))
        return cls(bytes(key))

    def subkey(self, purpose: str) -> bytes:
        """HMAC-SHA-256(key, purpose): the key one rule kind works with."""
        return hmac_sha256(self.material, purpose.encode("utf-8"))

    def pads(self, purpose: str) -> Pads:
        return Pads.of(self.subkey(purpose))

    @cached_property
    def hash_pads(self) -> Pads:
        return self.pads(HASH_PURPOSE)

    @cached_property
    def digits_pads(self) -> Pads:
        return self.pads(DIGITS_PURPOSE)

    @cached_property
    def date_pads(self) -> Pads:
        return self.pads(DATE_PURPOSE)


def _as_bytes(message: Column) -> Column:
    """UTF-8 bytes of a string column; binary columns pass as they are."""
    return F.encode(message, "UTF-8")


def hmac_hex(message: Column, pads: Pads) -> Column:
    """Lower-case hex HMAC-SHA-256 of a string column under precomputed pads.

    Null in gives null out, because ``concat`` with a null operand is null.
    """
    inner = F.unhex(F.sha2(F.concat(F.lit(pads.inner), _as_bytes(message)), 256))
    return F.sha2(F.concat(F.lit(pads.outer), inner), 256)


def prf(message: Column, pads: Pads) -> Column:
    """Keyed pseudo-random BIGINT: the first 15 hex digits of the HMAC.

    Fifteen hex digits are 60 bits, so the value is non-negative and leaves
    headroom for adding a 12-digit number without overflow.
    """
    return F.conv(F.substring(hmac_hex(message, pads), 1, 15), 16, 10).cast("bigint")
