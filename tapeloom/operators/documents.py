"""Expand a column of JSON documents with mixed schemas into typed columns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.schemas import Schema


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, ensuring it is evaluated only once.

    Predicate pushdown would inline the expression into every downstream filter on it; explode blocks that.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def merge_schemas(schemas: Mapping[str, Schema]) -> Schema:
    """Return the union of all schemas' fields. Fields with the same name must have the same type."""
    return {
        name: sql_type
        for schema in schemas.values()
        for name, sql_type in schema.items()
    }


def declared_field_names(kind_col: str, schemas: Mapping[str, Schema]) -> Column:
    """Return an array of the field names in the schema selected by ``kind_col``."""
    when_clauses = " ".join(
        f"when '{key}' then array({_quote_names(schema)})"
        for key, schema in schemas.items()
    )
    return F.expr(f"case {kind_col} {when_clauses} end")


def expand_declared_fields(
    df: DataFrame, document_col: str, kind_col: str, schemas: Mapping[str, Schema]
) -> DataFrame:
    """Expand a document parsed with the merged schema into the columns of the schema selected by ``kind_col``.

    Columns outside that schema are null. ``bad_field`` names its first field with a type mismatch.
    """

    def build_field_expr(name: str) -> str:
        declaring_kinds = _quote_names(
            key for key, schema in schemas.items() if name in schema
        )
        return f"if({kind_col} in ({declaring_kinds}), {document_col}.{name}, null) as {name}"

    invalid_fields = F.col(f"{document_col}.misfits")
    invalid_declared = F.array_intersect(
        invalid_fields, declared_field_names(kind_col, schemas)
    )
    expanded = df.selectExpr("*", *map(build_field_expr, merge_schemas(schemas)))
    return expanded.withColumn(
        "bad_field",
        F.when(F.array_size(invalid_fields) > 0, F.get(invalid_declared, 0)),
    )


def _quote_names(names) -> str:
    return ", ".join(f"'{name}'" for name in names)
