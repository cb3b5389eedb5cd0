"""Declared schemas of the workload's tables, used wherever a schema must not be inferred."""

from __future__ import annotations

from pyspark.sql import types as T

ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("ingest_ts", T.TimestampType()),
        T.StructField("source_partition", T.IntegerType()),
        T.StructField("source_offset", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("ip_address", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("payload", T.StringType()),
    ]
)

EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]
)

VISITS_SCHEMA = T.StructType(
    [
        T.StructField("visit_id", T.LongType()),
        T.StructField("person_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("site_code", T.StringType()),
        T.StructField("provider_id", T.LongType()),
        T.StructField("admitted_at", T.TimestampType()),
        T.StructField("discharged_at", T.TimestampType()),
        T.StructField("visit_date", T.DateType()),
        T.StructField("duration_min", T.IntegerType()),
        T.StructField("charge", T.DoubleType()),
        T.StructField("diagnosis_codes", T.ArrayType(T.StringType())),
        T.StructField("notes", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

SCHEMAS = {"activity": ACTIVITY_SCHEMA, "events": EVENTS_SCHEMA, "visits": VISITS_SCHEMA}
