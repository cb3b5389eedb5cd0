"""The de-identification stage: template in, one projection out.

``deidentify`` compiles a validated template into a single ``select`` of
native expressions.  Every output column keeps its input name, position,
type and metadata; columns without a rule pass through untouched.  Rules
always read the *original* row, never another rule's output.

Rows whose value a rule cannot take (a tokenize rule on text that is not
2-24 ASCII digits) are not published with a null in place of the value:
they are held back in a quarantine frame that names the row and column but
never the value.  Both frames are lazy and read only the columns they need.

``run_stage`` is the whole stage as a job would run it: resolve a view,
validate, de-identify, optionally repartition (after the rules, so raw
values of ruled columns are never shuffled), publish and optionally cache.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from masquerade.functions.keys import SecretKey
from masquerade.functions.rules import (
    bucketize,
    is_tokenizable,
    keyed_hash,
    shift_date,
    shift_timestamp,
    tokenize_digits,
    truncate_seconds,
)
from masquerade.names import quote
from masquerade.operators.batches import DEFAULT_BATCH_SIZE, Opener, transform_batches
from masquerade.operators.distribute import distribute
from masquerade.operators.publish import check_new_views, output_stats, publish, stats_frame
from masquerade.plans.template import (
    BUCKETIZE,
    KEYED_HASH,
    SHIFT_DATE,
    TOKENIZE_DIGITS,
    TRUNCATE_SECONDS,
    Rule,
    Template,
    check,
)

QUARANTINE_COLUMN = "column_name"


def rule_expression(rule: Rule, field: T.StructField, key: SecretKey) -> Column:
    """The native expression of one rule over its (original) column."""
    col = F.col(quote(field.name))
    dtype = field.dataType
    if rule.kind == KEYED_HASH:
        return keyed_hash(col, key)
    if rule.kind == TOKENIZE_DIGITS:
        return tokenize_digits(col, key)
    if rule.kind == SHIFT_DATE:
        context = F.col(quote(rule.context))
        if isinstance(dtype, T.DateType):
            return shift_date(col, context, key, rule.lo, rule.hi)
        return shift_timestamp(col, context, key, rule.lo, rule.hi, dtype)
    if rule.kind == BUCKETIZE:
        return bucketize(col, rule.edges, rule.labels, dtype)
    if rule.kind == TRUNCATE_SECONDS:
        return truncate_seconds(col)
    raise ValueError(f"unknown rule {rule.kind!r} on column {field.name!r}")


def untokenizable(df: DataFrame, template: Template) -> dict[str, Column]:
    """Per tokenize column: true where a non-null value is not 2-24 ASCII digits."""
    return {
        c: F.col(quote(c)).isNotNull() & ~F.coalesce(is_tokenizable(F.col(quote(c))), F.lit(False))
        for c in template.columns(TOKENIZE_DIGITS)
    }


@dataclass(frozen=True)
class Release:
    """Result of de-identifying one table.

    ``published`` holds the de-identified rows; ``quarantine`` holds one row
    per held-back (row, column): the row's id columns and ``column_name``.
    """

    published: DataFrame
    quarantine: DataFrame
    held_back: Column  # true for a raw row that is quarantined


def deidentify(
    df: DataFrame,
    template: Template,
    key: "SecretKey | bytes | str",
    id_columns: Sequence[str] = (),
) -> Release:
    """Apply ``template`` to ``df`` under ``key`` as one projection.

    Validates first and raises :class:`TemplateError` listing every problem.
    ``id_columns`` name the raw columns that identify a quarantined row.
    """
    check(template, df.schema)
    key = SecretKey.coerce(key)
    outputs = []
    for field in df.schema.fields:
        rule = template.rule_for(field.name)
        expr = F.col(quote(field.name)) if rule is None else rule_expression(rule, field, key)
        if rule is not None:
            expr = expr.cast(field.dataType)
        outputs.append(expr.alias(field.name, metadata=field.metadata))

    bad = untokenizable(df, template)
    held_back = reduce(lambda a, b: a | b, bad.values()) if bad else F.lit(False)
    published = df.filter(~held_back).select(*outputs) if bad else df.select(*outputs)

    ids = [F.col(quote(c)) for c in id_columns]
    if bad:
        flagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in bad.items()])
        quarantine = (
            df.filter(held_back)
            .select(*ids, F.explode(F.array_compact(flagged)).alias(QUARANTINE_COLUMN))
        )
    else:
        empty_schema = T.StructType(
            [df.schema[c] for c in id_columns] + [T.StructField(QUARANTINE_COLUMN, T.StringType())]
        )
        quarantine = df.sparkSession.createDataFrame([], empty_schema)
    return Release(published, quarantine, held_back)


def run_stage(
    spark: SparkSession,
    input_view: str,
    output_view: str,
    template: Template | None = None,
    key: "SecretKey | bytes | str | None" = None,
    *,
    open_transformer: Opener | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
    num_partitions: int | None = None,
    partition_by: Sequence[str] = (),
    persist: bool = False,
    immutable: bool = False,
    storage_level: StorageLevel = StorageLevel.MEMORY_AND_DISK,
    id_columns: Sequence[str] = (),
    quarantine_view: str | None = None,
    stats_view: str | None = None,
) -> DataFrame:
    """Resolve ``input_view``, de-identify it and publish ``output_view``.

    The rows go through ``template`` under ``key``, through the batch hook
    ``open_transformer`` (see :func:`transform_batches`), or through the
    template and then the hook.

    Repartitioning happens after the rules, so partition keys are the
    de-identified values.  Streaming inputs are published without caching.
    Rows that a tokenize rule cannot take are published by id and column as
    ``quarantine_view``, by default ``<output_view>_quarantine``.  With
    ``stats_view``, the column, partition and record counts are published
    under that name.  With ``immutable``, an existing view of any of these
    names raises before one is published.  Returns the published DataFrame.
    """
    if template is None and open_transformer is None:
        raise ValueError("the stage needs a template or a batch hook")
    if template is not None and key is None:
        raise ValueError("a template needs a key")
    source = spark.table(quote(input_view) if "." not in input_view else input_view)
    release = deidentify(source, template, key, id_columns=id_columns) if template is not None else None
    out = release.published if release else source
    if open_transformer is not None:
        out = transform_batches(out, open_transformer, batch_size)
    out = distribute(out, num_partitions=num_partitions, partition_by=partition_by)
    if release and template.columns(TOKENIZE_DIGITS):
        quarantine_view = quarantine_view or f"{output_view}_quarantine"
    if immutable:  # refuse before anything is published
        check_new_views(spark, [v for v in (output_view, release and quarantine_view, stats_view) if v])
    published = publish(out, output_view, immutable=immutable, persist=persist, storage_level=storage_level)
    if release and quarantine_view:
        publish(release.quarantine, quarantine_view, immutable=immutable)
    if stats_view is not None:
        publish(stats_frame(spark, output_stats(published, count_records=True)), stats_view, immutable=immutable)
    return published
