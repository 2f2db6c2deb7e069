"""DataFrame helpers shared by the corpus operators."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def tokenize_words(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), "")


def document_key() -> Column:
    """Build a key that distinguishes documents with null or duplicate ids. Rows with equal keys get the same results."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``key`` and ``text`` (never null) of each document."""
    return docs.select(document_key().alias("key"), text_or_empty().alias("text"))


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with any in ``rows``, ignoring case."""
    existing_names = {name.lower() for name in rows.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct to ``rows`` as a top-level column, replacing columns with the same name."""
    struct_col = unique_column_name(rows, "record")
    with_struct = rows.withColumn(struct_col, struct)
    return with_struct.withColumns(
        {
            field: F.col(struct_col)[field]
            for field in with_struct.schema[struct_col].dataType.names
        }
    ).drop(struct_col)


def prepare_skew_join(aggregated: DataFrame) -> DataFrame:
    """Prepare an aggregate to be joined back to rows whose join key may be skewed.

    Spark splits a skewed join only if both sides come directly from a shuffle. Passing the aggregate
    through a generator hides its partitioning, at the cost of reshuffling one row per key.
    """
    return aggregated.select(F.inline(F.array(F.struct("*"))))


def attach(rows: DataFrame, results: DataFrame, key: Column | None = None) -> DataFrame:
    """Left join ``results`` to ``rows`` on ``key``. Unmatched rows get nulls in the result columns.

    The join key defaults to ``document_key``. Columns that the caller does not select are not shuffled.
    """
    key_col = unique_column_name(rows, "key")
    result_col = unique_column_name(rows, "found")
    result_structs = results.select(
        F.col("key").alias(key_col),
        F.struct(*results.drop("key").columns).alias(result_col),
    )
    joined = rows.withColumn(key_col, document_key() if key is None else key).join(
        prepare_skew_join(result_structs), key_col, "left"
    )
    return with_struct_fields(joined, F.col(result_col)).drop(key_col, result_col)


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, regardless of how downstream expressions use them.

    The optimizer may inline a regular column's expression into a filter or a lambda body, where it
    would be re-evaluated for every array element. Expressions inside a generator are never inlined.
    """
    return rows.select(
        "*",
        F.inline(
            F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
        ),
    )


def nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal, such as a fitted model, in a single call regardless of its size."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def create_literal_df(
    spark: SparkSession, rows: Sequence[dict], fields: str
) -> DataFrame:
    """Create a small DataFrame from literal rows that can be read without a Python worker."""
    return spark.range(1, numPartitions=1).select(
        F.inline(nested_literal(list(rows), f"array<struct<{fields}>>"))
    )


def bounded_sample(
    rows: DataFrame, sample_size: int, population_size: int
) -> DataFrame:
    """Take a deterministic, hash-based sample of at most ``sample_size`` distinct rows out of about ``population_size``.

    Rows are prefiltered before sorting, so the sort task sees about ``2 * sample_size`` rows.
    """
    row_hash = F.shiftrightunsigned(F.xxhash64(*rows.columns), 11)
    prefiltered = rows.filter(
        row_hash < 2.0**53 * 2 * sample_size / max(population_size, 1)
    )
    return prefiltered.distinct().orderBy(row_hash).limit(sample_size)
