"""Decoding landed message-queue records that carry JSON log events.

A record is ``(topic, kpartition, koffset, msg_key, msg_value, kafka_ts)``.
The value must be UTF-8 JSON text holding an object of the declared shape::

    {"timestamp": "<RFC 3339 string>", "user": <string or null>,
     "event": {"type": <string>, "message": <string>}}

Fields outside that shape are ignored. Decoding stays inside Spark's JSON
variant functions, so no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORD_KEY = ["topic", "kpartition", "koffset"]
TIMESTAMP_FORM = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"

# Quarantine reasons, in the order they are tested.
REASONS = ["null_value", "not_json", "no_timestamp", "bad_timestamp", "no_event_type"]


def rfc3339_to_utc(text: Column) -> Column:
    """UTC wall-clock ``timestamp_ntz`` of an RFC 3339 string (``Z`` or ``+hh:mm`` offset)."""
    local = F.regexp_replace(text, r"(Z|[+-]\d{2}:\d{2})$", "").try_cast("timestamp_ntz")
    zone = F.regexp_extract(text, r"([+-])(\d{2}):(\d{2})$", 0)
    sign = F.when(F.substring(zone, 1, 1) == "-", -1).otherwise(1)
    minutes = F.when(zone == "", 0).otherwise(
        sign * (F.substring(zone, 2, 2).cast("int") * 60 + F.substring(zone, 5, 2).cast("int")))
    return F.timestamp_add("MINUTE", -minutes, local)


def _decoded(v: Column) -> Column:
    """Reason and typed fields of one parsed JSON value, as a struct."""
    def with_time(ts_text):
        event_time = F.when(ts_text.rlike(TIMESTAMP_FORM), rfc3339_to_utc(ts_text))
        reason = (F.when(F.schema_of_variant(v).isNull() | ~F.schema_of_variant(v).startswith("OBJECT"), "not_json")
                   .when(F.coalesce(F.schema_of_variant(F.variant_get(v, "$.timestamp", "variant")), F.lit(""))
                         != "STRING", "no_timestamp")
                   .when(event_time.isNull(), "bad_timestamp")
                   .when(~F.coalesce(F.schema_of_variant(F.variant_get(v, "$.event", "variant")), F.lit(""))
                         .startswith("OBJECT")
                         | (F.coalesce(F.schema_of_variant(F.variant_get(v, "$.event.type", "variant")), F.lit(""))
                            != "STRING"), "no_event_type"))
        return F.struct(reason.alias("reason"), event_time.alias("event_time"),
                        F.try_variant_get(v, "$.user", "string").alias("user"),
                        F.try_variant_get(v, "$.event.type", "string").alias("event_type"),
                        F.try_variant_get(v, "$.event.message", "string").alias("message"))
    return F.transform(F.array(F.try_variant_get(v, "$.timestamp", "string")), with_time)[0]


def _parsed(text: Column) -> Column:
    """The one JSON value that the whole text holds, else null.

    The parser ignores what follows a value. As the only item of a list, a value with
    anything behind it is an error; a text that closes the list itself fails as a field.
    """
    item = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    alone = ~text.rlike(r"\}\s*\]") | F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    return F.transform(F.array(item), lambda v: F.when(
        F.variant_get(v, "$[1]", "variant").isNull() & alone, F.variant_get(v, "$[0]", "variant")))[0]


def decode_log_records(records: DataFrame) -> DataFrame:
    """Classify and decode every record.

    Adds ``reason`` (null for a valid record, else the first failing check of
    :data:`REASONS`) and the typed fields ``event_time``, ``user``,
    ``event_type`` and ``message``. The JSON text is parsed once per record:
    the parsed value is bound to a lambda variable, so filters that Spark
    pushes below this projection do not multiply the parsing.
    """
    text = F.when(F.is_valid_utf8("msg_value"), F.col("msg_value").cast("string"))
    decoded = F.transform(F.array(_parsed(text)), _decoded)
    # Unpacking the one-element array as generated rows keeps later filters on the
    # decoded fields above the decoding, so each record is decoded exactly once.
    d = records.select(*records.columns, F.inline(decoded))
    reason = F.when(F.col("msg_value").isNull(), "null_value").otherwise(F.col("reason"))
    return d.withColumn("reason", reason)


def valid_log_events(records: DataFrame) -> DataFrame:
    """Typed rows of the valid records (re-delivered records are removed first)."""
    d = decode_log_records(records.dropDuplicates(RECORD_KEY))
    return d.where(F.col("reason").isNull()).select(
        "topic", "kpartition", "koffset", "event_time", "user", "event_type", "message", "kafka_ts")


def quarantined_records(records: DataFrame) -> DataFrame:
    """Records that fail decoding, with the first reason and the raw value."""
    d = decode_log_records(records.dropDuplicates(RECORD_KEY))
    return d.where(F.col("reason").isNotNull()).select(
        "topic", "kpartition", "koffset", "reason", F.col("msg_value").alias("raw"))
