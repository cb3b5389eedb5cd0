"""Column-level de-identification functions."""

from masquerade.functions.keys import SecretKey, hmac_hex, prf
from masquerade.functions.rules import (
    bucketize,
    day_offset,
    is_tokenizable,
    keyed_hash,
    keyed_hash_of_number,
    shift_date,
    shift_timestamp,
    tokenize_digits,
    truncate_seconds,
)

__all__ = [
    "SecretKey",
    "bucketize",
    "day_offset",
    "hmac_hex",
    "is_tokenizable",
    "keyed_hash",
    "keyed_hash_of_number",
    "prf",
    "shift_date",
    "shift_timestamp",
    "tokenize_digits",
    "truncate_seconds",
]
