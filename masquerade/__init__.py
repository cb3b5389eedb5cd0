"""masquerade: de-identify Spark tables and streams with native column expressions.

A template assigns columns a rule (keyed hashing, format-preserving digit
tokens, per-entity date shifting, numeric bucketing or timestamp
coarsening); the stage compiles it into one Spark projection that keeps
column names, order, types and metadata.  Results can be repartitioned,
cached, published as views, streamed, and compared with other tables.
"""

from masquerade.functions import (
    SecretKey,
    bucketize,
    keyed_hash,
    keyed_hash_of_number,
    shift_date,
    shift_timestamp,
    tokenize_digits,
    truncate_seconds,
)
from masquerade.operators import diff, distribute, publish, tables_equal, transform_batches
from masquerade.plans import Rule, Template, TemplateError, deidentify, run_stage

__all__ = [
    "Rule",
    "SecretKey",
    "Template",
    "TemplateError",
    "bucketize",
    "deidentify",
    "diff",
    "distribute",
    "keyed_hash",
    "keyed_hash_of_number",
    "publish",
    "run_stage",
    "shift_date",
    "shift_timestamp",
    "tables_equal",
    "tokenize_digits",
    "transform_batches",
    "truncate_seconds",
]
