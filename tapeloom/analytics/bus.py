"""Message bus reports: throughput, schema drift and delivery reconciliation."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.config import EXCHANGES, SECOND, table_name
from tapeloom.functions.json_fields import field_names
from tapeloom.functions.times import floor_to_interval
from tapeloom.operators.documents import declared_field_names, with_column_once
from tapeloom.operators.matching import count_occurrences
from tapeloom.operators.routing import decode, build_routes, with_route
from tapeloom.operators.screening import filter_accepted
from tapeloom.runtime import union_all
from tapeloom.schemas import STORED_SCHEMAS


def compute_peak_rates(deliveries: DataFrame) -> DataFrame:
    """Compute each topic's total volume and peak per-second throughput, both excluding redeliveries."""
    second = floor_to_interval("publish_ts", SECOND).alias("second")
    payload_size = F.expr("coalesce(octet_length(value), 0) as size")
    per_second_stats = (
        deliveries.groupBy("message_id", "topic", second, payload_size)
        .count()
        .groupBy("topic", "second")
        .agg(
            F.count("*").alias("published"),
            F.expr("sum(count - 1) as repeated"),
            F.sum("size").alias("size"),
        )
    )
    return per_second_stats.groupBy("topic").agg(
        F.sum("published").alias("messages"),
        F.sum("repeated").alias("redeliveries"),
        F.sum("size").alias("total_bytes"),
        F.count("*").alias("active_seconds"),
        F.max("published").alias("peak_messages"),
        F.expr("min(struct(-published, second)).second as peak_second"),
        F.max("size").alias("peak_bytes"),
    )


def detect_schema_drift(
    deliveries: DataFrame, exchanges: Sequence[str] = EXCHANGES
) -> DataFrame:
    """Report each topic's ``unknown`` fields (dropped on load) and ``absent`` fields (loaded as null).

    Redeliveries are deduplicated after the findings are extracted, so no payload is shuffled.
    """
    routed = with_route(deliveries, exchanges).filter("datatype is not null")
    message_columns = ["topic", "message_id", "publish_ts"]
    findings = "map('unknown', array_except(fields, columns), 'absent', array_except(columns, fields))"
    return (
        with_column_once(routed, "fields", field_names("value"))
        .withColumn("columns", declared_field_names("datatype", STORED_SCHEMAS))
        .selectExpr(*message_columns, f"explode({findings}) as (finding, names)")
        .selectExpr(*message_columns, "finding", "explode(names) as field_name")
        .groupBy("topic", "field_name", "finding")
        .agg(
            F.count_distinct("message_id").alias("messages"),
            F.min("publish_ts").alias("first_seen"),
            F.max("publish_ts").alias("last_seen"),
        )
    )


def reconcile_deliveries(
    deliveries: DataFrame,
    read_table: Callable[[str, str], DataFrame],
    datatypes: Sequence[str],
    exchanges: Sequence[str] = EXCHANGES,
) -> DataFrame:
    """Count the published rows that are missing, stored once or duplicated, per table and symbol.

    ``read_table`` returns the stored rows for a given exchange and datatype.
    """
    stored_rows = union_all(
        read_table(exchange, datatype).select(
            F.lit(table_name(exchange, datatype)).alias("table_name"),
            *STORED_SCHEMAS[datatype],
        )
        for exchange, datatype in build_routes(exchanges, datatypes).values()
    )
    published_rows = filter_accepted(decode(deliveries, exchanges, datatypes))
    return (
        count_occurrences(published_rows, stored_rows, stored_rows.columns)
        .groupBy("table_name", "symbol")
        .agg(
            F.sum("offered").alias("deliveries"),
            F.count("*").alias("published"),
            F.expr("count_if(stored = 0) as missing"),
            F.expr("count_if(stored = 1) as stored_once"),
            F.expr("count_if(stored > 1) as stored_repeatedly"),
        )
    )
