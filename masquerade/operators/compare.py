"""Table comparison: row fingerprints, multiset diff and equality.

Used to check a de-identified output against an expected table, a streaming
release against its batch twin, or one release snapshot against the next.

Rows are compared as multisets with columns aligned by name: a row that
occurs ``k`` times on one side and ``j < k`` times on the other is reported
``k - j`` times for the first side.  Nulls equal nulls and NaN equals NaN.

The diff is one aggregation keyed by a SHA-256 fingerprint of the row, so
the shuffle key is 64 characters however wide the row is, and map-side
partial aggregation collapses repeated rows before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from masquerade.names import quote

SIDE = "side"
# Microsecond timestamps, so rows that differ below a millisecond stay apart.
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Rows replicated from one aggregated group are produced in chunks of this
# size, so a group with a huge count never builds one huge array.
_REPLICATE_CHUNK = 4096


def _canonical(value: Column, data_type: T.DataType) -> Column:
    """value such that equal values have equal JSON text, at any depth.

    -0.0 becomes 0.0, as in Spark's own grouping, and maps become their
    entries in order.
    """
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        return value + F.lit(0.0).cast(data_type)  # turns -0.0 into 0.0
    if isinstance(data_type, T.MapType):
        entry = T.StructType([T.StructField("key", data_type.keyType), T.StructField("value", data_type.valueType)])
        return F.array_sort(_canonical(F.map_entries(value), T.ArrayType(entry)))
    if not any(kind in data_type.simpleString() for kind in ("float", "double", "map<")):
        return value
    if isinstance(data_type, T.ArrayType):
        return F.transform(value, lambda x: _canonical(x, data_type.elementType))
    inner = [_canonical(value.getField(f.name), f.dataType).alias(f.name) for f in data_type.fields]
    return F.when(value.isNotNull(), F.struct(*inner))


def row_json(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Compact JSON text of the row, keys sorted by column name, null fields omitted."""
    names = sorted(columns if columns is not None else df.columns)
    fields = {f.name: f for f in df.schema.fields}
    return F.to_json(F.struct(*[_canonical(F.col(quote(n)), fields[n].dataType).alias(n) for n in names]), _JSON_OPTIONS)


def row_fingerprint(df: DataFrame, columns: Sequence[str] | None = None, bits: int = 256) -> Column:
    """Lower-case hex SHA-2 of :func:`row_json` (``bits`` 224, 256, 384 or 512)."""
    return F.sha2(F.encode(row_json(df, columns), "UTF-8"), bits)


def _check_same_columns(expected: DataFrame, actual: DataFrame) -> None:
    if sorted(expected.columns) != sorted(actual.columns):
        raise ValueError(
            "tables have different column sets: "
            f"{sorted(set(expected.columns) ^ set(actual.columns))}"
        )


def _replicate(count: Column) -> Column:
    """Generator column yielding ``count`` rows, built in bounded chunks."""
    return F.explode(F.sequence(F.lit(0), ((count - 1) / _REPLICATE_CHUNK).cast("long")))


def _net_counts(expected: DataFrame, actual: DataFrame, names: Sequence[str], kept: Sequence[str] = ()) -> DataFrame:
    """Per fingerprint, copies in ``expected`` minus copies in ``actual``; only non-zero ones.

    Only fingerprints, signs and the ``kept`` columns are shuffled, and they are summed map-side first.
    """
    columns = [quote(c) for c in kept]

    def signs(df: DataFrame, sign: int) -> DataFrame:
        return df.select(row_fingerprint(df, names).alias("_fp"), F.lit(sign).alias("_sign"), *columns)

    return (
        signs(expected, 1)
        .unionByName(signs(actual, -1))
        .groupBy("_fp", *columns)
        .agg(F.sum("_sign").alias("_net"))
        .filter(F.col("_net") != 0)
    )


def diff(
    expected: DataFrame,
    actual: DataFrame,
    sides: tuple[str, str] = ("expected", "actual"),
    report: Sequence[str] | None = None,
) -> DataFrame:
    """Rows found on only one side, as a multiset difference in both directions.

    Output: the ``report`` columns (by default all of ``expected``'s, in its
    order) plus ``side`` naming the side the row is extra on.  Different column sets raise ``ValueError``.

    Two passes keep whole rows out of the shuffle when the tables are close.
    The first shuffles only fingerprints to find the unbalanced ones and
    writes them to the session's shared checkpoint folder.  The second joins
    them to the rows, of which only the reported columns travel; adaptive
    execution broadcasts the fingerprints if they are few.
    Both inputs are read twice, so write an input that is costly to compute
    (for example a release with tokenized columns) once before comparing it.
    """
    from masquerade.session import shared_dir

    _check_same_columns(expected, actual)
    names = expected.columns
    shown = list(report or names)
    left_name, right_name = sides

    def rows_of(df: DataFrame) -> DataFrame:
        return df.select(
            row_fingerprint(df, names).alias("_fp"), F.struct(*[F.col(quote(n)) for n in shown]).alias("_row")
        )

    shared_dir(expected.sparkSession)
    net = _net_counts(expected, actual, names).checkpoint(eager=True)
    candidates = rows_of(expected).unionByName(rows_of(actual)).join(net, "_fp")
    balance = candidates.groupBy("_fp", "_net").agg(F.any_value("_row").alias("_row"))
    n = F.abs(F.col("_net"))
    chunks = balance.select(
        "_row",
        F.when(F.col("_net") > 0, F.lit(left_name)).otherwise(F.lit(right_name)).alias(SIDE),
        n.alias("_n"),
        _replicate(n).alias("_chunk"),
    )
    rows = chunks.select(
        "_row",
        SIDE,
        F.explode(
            F.sequence(
                F.lit(1),
                F.least(F.lit(_REPLICATE_CHUNK).cast("long"), F.col("_n") - F.col("_chunk") * _REPLICATE_CHUNK),
            )
        ).alias("_copy"),
    )
    return rows.select(*[F.col("_row")[n].alias(n) for n in shown], SIDE)


def tables_equal(left: DataFrame, right: DataFrame) -> bool:
    """True when both tables hold the same rows as multisets (row and column order ignored).

    Only fingerprints are shuffled; no row is fetched.
    """
    _check_same_columns(left, right)
    return _net_counts(left, right, left.columns).isEmpty()


def changes_by_key(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """(key, rows_withdrawn, rows_added) for each key whose rows differ, compared as multisets."""
    _check_same_columns(before, after)
    net = F.col("_net")
    return _net_counts(before, after, before.columns, [key]).groupBy(quote(key)).agg(
        F.sum(F.greatest(net, F.lit(0))).alias("rows_withdrawn"), F.sum(F.greatest(-net, F.lit(0))).alias("rows_added")
    )


def duplicate_groups(df: DataFrame, report: Sequence[str]) -> DataFrame:
    """Groups of identical rows (all columns equal) that occur at least twice.

    Returns the ``report`` columns of the group and ``copies``.  Grouping is
    by fingerprint, so the shuffle carries a hash and the reported columns
    rather than whole rows, and repeated copies are counted map-side first.
    """
    fp = row_fingerprint(df)
    return (
        df.select(fp.alias("_fp"), *[F.col(quote(c)) for c in report])
        .groupBy("_fp")
        .agg(*[F.any_value(quote(c)).alias(c) for c in report], F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
        .drop("_fp")
    )
