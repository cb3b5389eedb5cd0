"""Column metadata: attach governance tags to columns and read them back.

Tags travel in ``StructField.metadata``, which Spark carries through
projections, views and Parquet files.  The de-identification stage aliases
every output column with its input column's metadata, so tags survive
rules that replace a column's values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from masquerade.names import quote

PRIVATE_KEY = "private"
SECURITY_LEVEL_KEY = "securityLevel"


def column_tags(tags: DataFrame, table_name: str) -> dict[str, dict]:
    """Metadata per column of ``table_name``: the tag with the smallest ``tag_id`` wins.

    The tags table is governance configuration (one row per tagged column),
    so the few rows of one table are fetched to build the schema.
    """
    rows = (
        tags.filter(F.col("table_name") == table_name)
        .select("tag_id", "column_name", "private", "security_level")
        .collect()
    )
    chosen: dict[str, dict] = {}
    for r in sorted(rows, key=lambda r: r.tag_id, reverse=True):
        chosen[r.column_name] = {PRIVATE_KEY: bool(r.private), SECURITY_LEVEL_KEY: int(r.security_level)}
    return chosen


def attach_column_tags(df: DataFrame, tags: DataFrame, table_name: str) -> DataFrame:
    """Return ``df`` with each tagged column's metadata merged with its tag."""
    by_column = column_tags(tags, table_name)
    columns = []
    for field in df.schema.fields:
        meta = dict(field.metadata)
        meta.update(by_column.get(field.name, {}))
        columns.append(F.col(quote(field.name)).alias(field.name, metadata=meta))
    return df.select(*columns)


DESCRIBE_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType(), False),
        T.StructField("data_type", T.StringType(), False),
        T.StructField("private", T.BooleanType(), True),
        T.StructField("security_level", T.IntegerType(), True),
    ]
)


def describe_columns(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """One row per column, in order: name, Spark simple type string and its tag metadata."""
    rows = [
        (
            f.name,
            f.dataType.simpleString(),
            f.metadata.get(PRIVATE_KEY),
            f.metadata.get(SECURITY_LEVEL_KEY),
        )
        for f in schema.fields
    ]
    return spark.createDataFrame(rows, DESCRIBE_SCHEMA)
