"""Example batch transformers for :func:`masquerade.operators.batches.transform_batches`.

Each opener returns a context manager yielding ``RecordBatch -> RecordBatch``.
They are stateless, so results do not depend on partitioning or batch
boundaries.
"""

from __future__ import annotations

import ipaddress
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc


def _replace(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    index = batch.schema.get_field_index(name)
    columns = list(batch.columns)
    columns[index] = values.cast(batch.schema.field(index).type)
    return pa.RecordBatch.from_arrays(columns, schema=batch.schema)


def _upper_full(values: pa.Array) -> pa.Array:
    # Python's str.upper applies Unicode full case mapping (e.g. "ß" -> "SS").
    return pa.array([None if v is None else v.upper() for v in values.to_pylist()], type=pa.string())


@contextmanager
def upper_case_column(name: str):
    """Upper-case one string column with Unicode full case mapping."""

    def transform(batch: pa.RecordBatch) -> pa.RecordBatch:
        return _replace(batch, name, _upper_full(batch.column(name)))

    yield transform


@contextmanager
def contact_cleanup():
    """Normalize contact data: e-mail trimmed and lower-cased, phone reduced to its ASCII digits."""

    def transform(batch: pa.RecordBatch) -> pa.RecordBatch:
        email = pc.utf8_lower(pc.utf8_trim_whitespace(batch.column("email")))
        phone = pc.replace_substring_regex(batch.column("phone"), pattern="[^0-9]", replacement="")
        return _replace(_replace(batch, "email", email), "phone", phone)

    yield transform


@contextmanager
def event_type_cleanup():
    """Normalize event types: trimmed and lower-cased."""

    def transform(batch: pa.RecordBatch) -> pa.RecordBatch:
        cleaned = pc.utf8_lower(pc.utf8_trim_whitespace(batch.column("event_type")))
        return _replace(batch, "event_type", cleaned)

    yield transform


def open_upper_customer_names():
    return upper_case_column("c_name")


def network_address(address: str | None) -> str | None:
    """The /24 network of an IPv4 address or the /48 network of an IPv6 one; null for other text."""
    if address is None or "%" in address:
        return None
    try:
        parsed = ipaddress.ip_address(address)
    except ValueError:
        return None
    host_bits = 8 if parsed.version == 4 else 80
    return str(type(parsed)(int(parsed) >> host_bits << host_bits))


@contextmanager
def ip_networks():
    """Replace each ip_address by its network, so that it no longer names one device."""

    def transform(batch: pa.RecordBatch) -> pa.RecordBatch:
        networks = [network_address(v) for v in batch.column("ip_address").to_pylist()]
        return _replace(batch, "ip_address", pa.array(networks, type=pa.string()))

    yield transform
