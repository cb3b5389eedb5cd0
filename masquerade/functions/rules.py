"""De-identification rules as native Spark column expressions.

Every function takes and returns a :class:`pyspark.sql.Column`, so rules
compose with ``select``/``withColumn`` and stay inside Catalyst: filters on
untouched columns still reach the Parquet scan, unused rules are pruned, and
the expressions run in the JVM without a Python round trip.

Common semantics: null in gives null out; every rule is deterministic and
independent of partitioning, so task retries and re-runs reproduce the same
output.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from masquerade.functions.keys import SecretKey, hmac_hex, prf

# Length bounds of a tokenizable digit string.  With at most 12 digits per
# Feistel half, a half plus a 60-bit round value stays below 2**63.
MIN_TOKEN_DIGITS = 2
MAX_TOKEN_DIGITS = 24
FEISTEL_ROUNDS = 10
# \A and \z anchor at the very ends of the text; "$" would also accept a trailing line break.
TOKENIZABLE_PATTERN = f"\\A[0-9]{{{MIN_TOKEN_DIGITS},{MAX_TOKEN_DIGITS}}}\\z"


def _col(c: "Column | str") -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------------------
# keyed hash
# ---------------------------------------------------------------------------


def keyed_hash(col: "Column | str", key: "SecretKey | bytes | str") -> Column:
    """Keyed pseudonym: standard base64 (44 characters) of HMAC-SHA-256.

    The value is hashed exactly as stored (no trimming, case folding or
    Unicode normalization).  The subkey does not depend on the column name,
    so equal values get equal pseudonyms in every table and stay joinable.
    Numeric ids should be cast to their decimal text first
    (see :func:`keyed_hash_of_number`).
    """
    pads = SecretKey.coerce(key).hash_pads
    return F.base64(F.unhex(hmac_hex(_col(col), pads)))


def keyed_hash_of_number(col: "Column | str", key: "SecretKey | bytes | str") -> Column:
    """Keyed pseudonym of an integral id, taken over its plain decimal text."""
    return keyed_hash(_col(col).cast("string"), key)


# ---------------------------------------------------------------------------
# format-preserving digit tokens
# ---------------------------------------------------------------------------


def is_tokenizable(col: "Column | str") -> Column:
    """True when the value is 2 to 24 ASCII digits (null for null)."""
    return _col(col).rlike(TOKENIZABLE_PATTERN)


def _power_of_ten(m: Column) -> Column:
    # 10**m for 0 <= m <= 12 is exact in a double, so the cast is exact.
    return F.pow(F.lit(10.0), m).cast("bigint")


def tokenize_digits(col: "Column | str", key: "SecretKey | bytes | str") -> Column:
    """Keyed, length-preserving permutation of digit strings.

    A ten-round alternating Feistel network over the two halves of the
    number.  For ``n`` digits, ``u = n div 2`` and ``v = n - u``; ``a`` and
    ``b`` are the integers of the first ``u`` and last ``v`` digits.  Round
    ``i`` maps ``(a, b)`` to ``(b, (a + prf("n:i:b")) mod 10**m)`` with
    ``m = u`` for even ``i`` and ``v`` for odd ``i``.  The output is ``a``
    padded to ``u`` digits followed by ``b`` padded to ``v`` digits, so the
    map is a bijection on each length and leading zeros are kept.

    Anything that is not 2 to 24 ASCII digits gives null; the stage
    quarantines such rows instead of publishing them.  The round state lives
    in an ``aggregate`` over ``sequence(0, 9)`` so the expression tree stays
    linear in the number of rounds.
    """

    def forward(a: Column, b: Column, round_value: Callable[[Column], Column], modulus: Column) -> tuple[Column, Column]:
        return b, F.pmod(a + round_value(b), modulus)

    return _digit_rounds(_col(col), key, F.sequence(F.lit(0), F.lit(FEISTEL_ROUNDS - 1)), forward)


def detokenize_digits(col: "Column | str", key: "SecretKey | bytes | str") -> Column:
    """The digit string that :func:`tokenize_digits` turns into this token under the same key.

    Runs the rounds backwards, so it needs the key and the token only.
    Anything that is not 2 to 24 ASCII digits gives null.
    """

    def backward(a: Column, b: Column, round_value: Callable[[Column], Column], modulus: Column) -> tuple[Column, Column]:
        return F.pmod(b - round_value(a), modulus), a

    return _digit_rounds(_col(col), key, F.sequence(F.lit(FEISTEL_ROUNDS - 1), F.lit(0)), backward)


def _digit_rounds(value: Column, key: "SecretKey | bytes | str", order: Column, step: Callable) -> Column:
    """value after one ``step`` on its two halves for each round number in ``order``."""
    pads = SecretKey.coerce(key).digits_pads
    # Everything below reads the raw value: it is only evaluated in the
    # branch where the value already passed the digit check, so the check
    # runs once per value instead of inside every round.
    n = F.length(value)
    u = F.floor(n / 2).cast("int")
    v = n - u
    start = F.struct(
        F.substring(value, 1, u).cast("bigint").alias("a"),
        F.substring(value, u + 1, MAX_TOKEN_DIGITS).cast("bigint").alias("b"),
    )
    prefix = F.concat(n.cast("string"), F.lit(":"))
    modulus_u = _power_of_ten(u)
    modulus_v = _power_of_ten(v)

    def feistel_round(state: Column, i: Column) -> Column:
        def round_value(half: Column) -> Column:
            return prf(F.concat(prefix, i.cast("string"), F.lit(":"), half.cast("string")), pads)

        a, b = step(state["a"], state["b"], round_value, F.when(i % 2 == 0, modulus_u).otherwise(modulus_v))
        return F.struct(a.alias("a"), b.alias("b"))

    def to_text(state: Column) -> Column:
        return F.concat(F.lpad(state["a"].cast("string"), u, "0"), F.lpad(state["b"].cast("string"), v, "0"))

    # The finish step renders the text inside the fold, so the rounds are
    # evaluated once per value rather than once per half.
    return F.when(is_tokenizable(value), F.aggregate(order, start, feistel_round, to_text))


# ---------------------------------------------------------------------------
# date shifting
# ---------------------------------------------------------------------------


def day_offset(context: "Column | str", key: "SecretKey | bytes | str", lo: int, hi: int) -> Column:
    """Keyed day offset in ``[lo, hi]``, repeatable per context value.

    ``lo + prf(context text) mod (hi - lo + 1)``.  All rows sharing a context
    (for example one person) share the offset, so intervals between their
    dates are kept.  A null context gives a null offset.
    """
    if lo is None or hi is None or lo > hi:
        raise ValueError("day offset bounds need lo <= hi")
    pads = SecretKey.coerce(key).date_pads
    width = int(hi) - int(lo) + 1
    return (F.lit(int(lo)) + F.pmod(prf(_col(context).cast("string"), pads), F.lit(width))).cast("int")


def shift_date(col: "Column | str", context: "Column | str", key, lo: int, hi: int) -> Column:
    """Move a DATE by the keyed per-context day offset."""
    return F.date_add(_col(col), day_offset(context, key, lo, hi))


def shift_timestamp(
    col: "Column | str",
    context: "Column | str",
    key,
    lo: int,
    hi: int,
    data_type: T.DataType = T.TimestampType(),
) -> Column:
    """Move a TIMESTAMP or TIMESTAMP_NTZ by whole days of 86,400 seconds.

    A TIMESTAMP moves as an instant (microseconds since the epoch), because
    Spark adds the days of an interval in the session's local calendar,
    which would move instants by an extra hour across a daylight-saving
    change.  A TIMESTAMP_NTZ has no zone, so an exact day-time interval is
    added.  Time of day (in UTC for TIMESTAMP) and microseconds are kept.
    """
    offset = day_offset(context, key, lo, hi)
    value = _col(col)
    if isinstance(data_type, T.TimestampNTZType):
        return value + F.make_dt_interval(offset)
    return F.timestamp_micros(F.unix_micros(value) + offset.cast("long") * F.lit(86_400_000_000))


# ---------------------------------------------------------------------------
# bucketing
# ---------------------------------------------------------------------------

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_INTEGRAL_BITS = {T.ByteType: 8, T.ShortType: 16, T.IntegerType: 32, T.LongType: 64}
_FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)
NUMERIC_TYPES = _INTEGRAL + _FRACTIONAL


def label_fits(label: float, data_type: T.DataType) -> bool:
    """Whether ``label`` is exactly representable in ``data_type``."""
    if label is None or (isinstance(label, float) and math.isnan(label)):
        return False
    if isinstance(data_type, _INTEGRAL):
        bits = _INTEGRAL_BITS[type(data_type)]
        if not float(label).is_integer():
            return False
        return -(2 ** (bits - 1)) <= int(label) <= 2 ** (bits - 1) - 1
    if isinstance(data_type, T.FloatType):
        if math.isinf(label):
            return True
        try:
            return struct.unpack("f", struct.pack("f", label))[0] == label
        except OverflowError:
            return False
    if isinstance(data_type, T.DoubleType):
        return True
    if isinstance(data_type, T.DecimalType):
        if math.isinf(label):
            return False
        d = Decimal(label)
        exp = d.as_tuple().exponent
        scale_ok = exp >= -data_type.scale if isinstance(exp, int) else False
        int_digits = len(str(abs(int(d))))
        return scale_ok and (int(d) == 0 or int_digits <= data_type.precision - data_type.scale)
    return False


def _at_or_above(value: Column, edge: float, data_type: T.DataType) -> Column:
    """``value >= edge`` compared in the column's own type."""
    if isinstance(data_type, _INTEGRAL):
        bits = _INTEGRAL_BITS[type(data_type)]
        if math.isinf(edge):
            return F.lit(edge < 0)
        # For an integer x, x >= e exactly when x >= ceil(e); edges beyond the
        # type's range are met by every value or by none.
        bound = math.ceil(edge)
        if bound > 2 ** (bits - 1) - 1:
            return F.lit(False)
        if bound < -(2 ** (bits - 1)):
            return F.lit(True)
        return value >= F.lit(bound).cast(data_type)
    return value >= F.lit(float(edge)).cast(data_type)


def bucketize(col: "Column | str", edges: Sequence[float], labels: Sequence[float], data_type: T.DataType) -> Column:
    """Replace a number by the label of its band, keeping the column's type.

    ``edges`` must be strictly increasing and ``labels`` one longer.  Bands
    are ``[lower, upper)`` with open outer ends, so every non-NaN value lands
    in a band: below the first edge gives ``labels[0]``; at or above the last
    edge (including +infinity) gives ``labels[-1]``.  Edges are compared in
    the column's type (a FLOAT column compares against FLOAT edges).  NaN and
    null give null.
    """
    edges = [float(e) for e in edges]
    labels = [float(x) for x in labels]
    if any(b <= a for a, b in zip(edges, edges[1:])):
        raise ValueError("bucket edges must be strictly increasing")
    if len(labels) != len(edges) + 1:
        raise ValueError("bucketize needs exactly one more label than edges")
    if not isinstance(data_type, NUMERIC_TYPES):
        raise TypeError("bucketize applies to numeric columns only")
    value = _col(col)
    out = None
    # Highest band first: the first edge the value reaches decides.
    for edge, label in reversed(list(zip(edges, labels[1:]))):
        cond = _at_or_above(value, edge, data_type)
        lab = F.lit(label).cast(data_type)
        out = F.when(cond, lab) if out is None else out.when(cond, lab)
    low = F.lit(labels[0]).cast(data_type)
    out = low if out is None else out.otherwise(low)
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        # NaN sorts above every number in Spark, so it must be caught first.
        return F.when(value.isNull() | F.isnan(value), F.lit(None).cast(data_type)).otherwise(out)
    return F.when(value.isNull(), F.lit(None).cast(data_type)).otherwise(out)


# ---------------------------------------------------------------------------
# timestamp coarsening
# ---------------------------------------------------------------------------


def truncate_seconds(col: "Column | str") -> Column:
    """Floor a TIMESTAMP or TIMESTAMP_NTZ to the whole second, keeping its type.

    The fractional part of the seconds field is subtracted as an exact
    day-time interval.  Zone offsets are whole seconds, so the fraction is
    the same in every session time zone, and subtracting it floors toward
    negative infinity: half a second before the epoch becomes
    1969-12-31 23:59:59.
    """
    value = _col(col)
    seconds = F.extract(F.lit("SECOND"), value)
    fraction = seconds - F.floor(seconds)
    return value - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), fraction)
