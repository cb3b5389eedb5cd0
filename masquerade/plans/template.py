"""Templates: reusable, validated rule sets that map columns to rules.

A template names one rule per column and holds no key.  It is checked
against a table's schema before any job starts, and every problem is
reported at once: a typo in a template must never publish raw data.
Errors name the column and the rule, never a cell value.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from masquerade.functions.rules import NUMERIC_TYPES, label_fits

KEYED_HASH = "keyed_hash"
TOKENIZE_DIGITS = "tokenize_digits"
SHIFT_DATE = "shift_date"
BUCKETIZE = "bucketize"
TRUNCATE_SECONDS = "truncate_seconds"
RULE_KINDS = (KEYED_HASH, TOKENIZE_DIGITS, SHIFT_DATE, BUCKETIZE, TRUNCATE_SECONDS)

# Error codes reported by validation.
MISSING_COLUMN = "missing_column"
UNKNOWN_RULE = "unknown_rule"
DUPLICATE_COLUMN = "duplicate_column"
BAD_TYPE = "bad_type"
MISSING_CONTEXT = "missing_context"
BAD_RANGE = "bad_range"
BAD_EDGES = "bad_edges"
LABEL_OUT_OF_RANGE = "label_out_of_range"

_TIMESTAMPS = (T.TimestampType, T.TimestampNTZType)


@dataclass(frozen=True)
class Rule:
    """One column's rule and its parameters."""

    column: str
    kind: str
    context: str | None = None
    lo: int | None = None
    hi: int | None = None
    edges: tuple[float, ...] | None = None
    labels: tuple[float, ...] | None = None


@dataclass(frozen=True)
class Template:
    """A named, ordered rule set.  An empty template publishes the input unchanged."""

    name: str
    rules: tuple[Rule, ...] = field(default_factory=tuple)

    @classmethod
    def of(cls, name: str, rules: Iterable[Rule]) -> "Template":
        return cls(name, tuple(rules))

    def rule_for(self, column: str) -> Rule | None:
        for rule in self.rules:
            if rule.column == column:
                return rule
        return None

    def columns(self, kind: str | None = None) -> list[str]:
        return [r.column for r in self.rules if kind is None or r.kind == kind]


@dataclass(frozen=True)
class RuleError:
    template: str
    column: str
    error: str

    def __str__(self) -> str:
        return f"{self.template}.{self.column}: {self.error}"


class TemplateError(ValueError):
    """Raised when a template does not fit a schema; carries every error."""

    def __init__(self, errors: Sequence[RuleError]):
        self.errors = list(errors)
        super().__init__("template does not fit the table: " + "; ".join(map(str, self.errors)))


TEMPLATE_COLUMNS = ["rule_id", "template_name", "column_name", "rule", "context_column", "lo", "hi", "edges", "labels"]


def load_templates(templates: DataFrame, names: Iterable[str]) -> dict[str, Template]:
    """Read the enabled rules of the named templates from a templates table.

    The templates table is configuration of a fixed, small size; only the
    enabled rows of the requested templates are fetched (the filter reaches
    the Parquet scan).  Rules keep ``rule_id`` order.
    """
    names = list(names)
    rows = (
        templates.filter(F.col("enabled") & F.col("template_name").isin(names)).select(*TEMPLATE_COLUMNS).collect()
    )
    # A few configuration rows: ordering them here avoids a distributed sort.
    rows.sort(key=lambda r: r.rule_id)
    by_name: dict[str, list[Rule]] = {n: [] for n in names}
    for r in rows:
        by_name[r.template_name].append(
            Rule(
                column=r.column_name,
                kind=r.rule,
                context=r.context_column,
                lo=r.lo,
                hi=r.hi,
                edges=tuple(r.edges) if r.edges is not None else None,
                labels=tuple(r.labels) if r.labels is not None else None,
            )
        )
    return {n: Template.of(n, rs) for n, rs in by_name.items()}


def load_template(templates: DataFrame, name: str) -> Template:
    return load_templates(templates, [name])[name]


def _type_ok(kind: str, data_type: T.DataType) -> bool:
    if kind in (KEYED_HASH, TOKENIZE_DIGITS):
        return isinstance(data_type, T.StringType)
    if kind == SHIFT_DATE:
        return isinstance(data_type, (T.DateType,) + _TIMESTAMPS)
    if kind == BUCKETIZE:
        return isinstance(data_type, NUMERIC_TYPES)
    if kind == TRUNCATE_SECONDS:
        return isinstance(data_type, _TIMESTAMPS)
    return False


def validate(template: Template, schema: T.StructType) -> list[RuleError]:
    """Every problem of ``template`` on ``schema``, one entry per distinct error.

    Column names match exactly (case and spaces matter).  A rule whose
    column is missing or whose kind is unknown gets no further checks.
    """
    fields = {f.name: f.dataType for f in schema.fields}
    errors: list[RuleError] = []

    def add(column: str, error: str) -> None:
        e = RuleError(template.name, column, error)
        if e not in errors:
            errors.append(e)

    counts: dict[str, int] = {}
    for rule in template.rules:
        counts[rule.column] = counts.get(rule.column, 0) + 1
    for rule in template.rules:
        if rule.column not in fields:
            add(rule.column, MISSING_COLUMN)
            continue
        if rule.kind not in RULE_KINDS:
            add(rule.column, UNKNOWN_RULE)
            continue
        if counts[rule.column] > 1:
            add(rule.column, DUPLICATE_COLUMN)
        data_type = fields[rule.column]
        if not _type_ok(rule.kind, data_type):
            add(rule.column, BAD_TYPE)
        if rule.kind == SHIFT_DATE:
            if rule.context is None or rule.context not in fields:
                add(rule.column, MISSING_CONTEXT)
            if rule.lo is None or rule.hi is None or rule.lo > rule.hi:
                add(rule.column, BAD_RANGE)
        if rule.kind == BUCKETIZE:
            edges = list(rule.edges or [])
            labels = list(rule.labels or [])
            numbers = all(x is not None and x == x for x in edges) and None not in labels
            increasing = numbers and all(b > a for a, b in zip(edges, edges[1:]))
            if isinstance(data_type, T.DecimalType):
                increasing = increasing and all(abs(x) < 10 ** (data_type.precision - data_type.scale) for x in edges)
            if rule.edges is None or rule.labels is None or not increasing or len(labels) != len(edges) + 1:
                add(rule.column, BAD_EDGES)
            known = [x for x in labels if x is not None]
            if isinstance(data_type, NUMERIC_TYPES) and any(not label_fits(x, data_type) for x in known):
                add(rule.column, LABEL_OUT_OF_RANGE)
    return errors


def check(template: Template, schema: T.StructType) -> None:
    """Raise :class:`TemplateError` with all errors if the template does not fit."""
    errors = validate(template, schema)
    if errors:
        raise TemplateError(errors)
