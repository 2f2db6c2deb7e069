"""Serialize rows to JSON messages routed by topic, and deserialize them back into rows."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.config import DATATYPES, EXCHANGES, TOPIC_PREFIX, table_name, topic_name
from tapeloom.functions.json_fields import parse_json_object, serialize_json_object
from tapeloom.functions.times import timestamp_or_now
from tapeloom.operators.documents import (
    merge_schemas,
    expand_declared_fields,
    with_column_once,
)
from tapeloom.schemas import STORED_SCHEMAS


def with_ingest_ts(df: DataFrame, ingest_ts: datetime | None = None) -> DataFrame:
    """Add ``ingest_ts``, defaulting to the current time.

    In streaming this is the micro-batch timestamp, which Spark checkpoints, so retries get the same value.
    """
    return df.withColumn("ingest_ts", timestamp_or_now(ingest_ts))


def to_envelopes(
    df: DataFrame, datatype: str, exchanges: Sequence[str] = EXCHANGES
) -> DataFrame:
    """Wrap timestamped rows in Kafka-compatible envelopes: ``topic``, ``msg_no``, ``key`` and ``value``.

    Unroutable rows get a null topic and a ``reason``: ``unknown_exchange``, otherwise ``unknown_datatype``.
    """
    fields = [
        name for name in STORED_SCHEMAS.get(datatype, df.columns) if name in df.columns
    ]
    is_known_exchange = F.coalesce(F.col("exchange").isin(*exchanges), F.lit(False))
    reason = F.when(~is_known_exchange, "unknown_exchange").when(
        F.lit(datatype not in DATATYPES), "unknown_datatype"
    )
    topic = F.concat_ws(".", F.lit(TOPIC_PREFIX), "exchange", F.lit(datatype))
    return df.select(
        F.when(reason.isNull(), topic).alias("topic"),
        "msg_no",
        F.col("symbol").alias("key"),
        serialize_json_object(F.struct(*fields)).alias("value"),
        reason.alias("reason"),
    )


def build_routes(
    exchanges: Sequence[str] = EXCHANGES, datatypes: Sequence[str] = DATATYPES
) -> dict[str, tuple[str, str]]:
    """Map each valid topic to its exchange and datatype."""
    return {
        topic_name(exchange, datatype): (exchange, datatype)
        for exchange in exchanges
        for datatype in datatypes
    }


def with_route(
    messages: DataFrame,
    exchanges: Sequence[str] = EXCHANGES,
    datatypes: Sequence[str] = DATATYPES,
) -> DataFrame:
    """Add ``table_name`` and ``datatype`` by topic; both are null unless it exactly matches a valid topic."""
    routes = build_routes(exchanges, datatypes)
    return messages.withColumns(
        {
            "table_name": _lookup_by_topic(
                {topic: table_name(*route) for topic, route in routes.items()}
            ),
            "datatype": _lookup_by_topic(
                {topic: datatype for topic, (_, datatype) in routes.items()}
            ),
        }
    )


def decode(
    messages: DataFrame,
    exchanges: Sequence[str] = EXCHANGES,
    datatypes: Sequence[str] = DATATYPES,
) -> DataFrame:
    """Add each message's ``table_name``, that table's columns and a ``reason`` if it cannot be loaded.

    Fields map to columns by case-sensitive name. Unknown fields are dropped and missing ones
    are null. The reasons are ``unknown_topic``, ``malformed`` (not a complete JSON object) and
    ``bad_value``, for which ``bad_field`` names the first field with a type mismatch.
    """
    schemas = {datatype: STORED_SCHEMAS[datatype] for datatype in datatypes}
    routed = with_route(messages, exchanges, datatypes)
    parsed = with_column_once(
        routed, "_document", parse_json_object("value", merge_schemas(schemas))
    )
    reason = F.expr(
        "case when table_name is null then 'unknown_topic' when _document is null then 'malformed'"
        " when bad_field is not null then 'bad_value' end"
    )
    expanded = expand_declared_fields(parsed, "_document", "datatype", schemas)
    return expanded.withColumn("reason", reason).drop("_document")


def _lookup_by_topic(values: Mapping[str, str]) -> Column:
    map_args = [F.lit(text) for pair in values.items() for text in pair]
    return F.try_element_at(F.create_map(*map_args), F.col("topic"))
