"""Read and parse feed recordings: newline-delimited JSON messages from all channels."""

from pyspark.sql import DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tapeloom.functions.json_fields import parse_json_object
from tapeloom.operators.documents import (
    merge_schemas,
    expand_declared_fields,
    with_column_once,
)
from tapeloom.schemas import RAW_SCHEMAS
from tapeloom.sources.files import stream_options

CHANNEL_FIELDS = {
    channel: {name: sql_type for name, sql_type in schema.items() if name != "msg_no"}
    for channel, schema in RAW_SCHEMAS.items()
}

# Columns of a parsed line, in order: line number, status, channel and the fields of all channels.
PARSED_COLUMNS = ["line_no", "status", "channel", *merge_schemas(CHANNEL_FIELDS)]

_STATUS_EXPR = f"""
    case
        when _document is null then 'malformed'
        when not coalesce(channel in {tuple(CHANNEL_FIELDS)}, false) then 'unknown_channel'
        when bad_field is not null then 'bad_value'
        when exchange is null or symbol is null or receipt_timestamp is null
            or (channel = 'book' and is_snapshot is null) then 'missing_field'
        else 'ok'
    end
"""


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each numbered line, adding a ``status`` and populating its channel's columns if it is ``ok``.

    Exchanges send prices as strings to preserve precision, so double fields also accept quoted decimals.
    """
    document = parse_json_object(
        "line",
        {"channel": "string", **merge_schemas(CHANNEL_FIELDS)},
        quoted_numbers=True,
    )
    parsed_df = with_column_once(lines, "_document", document).select(
        "*", "_document.channel"
    )
    expanded_df = expand_declared_fields(
        parsed_df, "_document", "channel", CHANNEL_FIELDS
    )
    field_exprs = [
        f"if(status = 'ok', {name}, null) as {name}" for name in PARSED_COLUMNS[2:]
    ]
    return expanded_df.withColumn("status", F.expr(_STATUS_EXPR)).selectExpr(
        "line_no", "status", *field_exprs, "line"
    )


def read_text_lines(
    reader: DataFrameReader | DataStreamReader, input_dir: str, **options: str
) -> DataFrame:
    """Read lines from a directory of text files, with each line's source file and split offset.

    ``options`` are streaming file source options; batch reads ignore them.
    """
    return (
        reader.options(**stream_options(options))
        .text(input_dir)
        .selectExpr(
            "value as line",
            "_metadata.file_path as file",
            "_metadata.file_block_start as part",
        )
    )


def number_lines(lines: DataFrame, offset: int = 0) -> DataFrame:
    """Number a batch from ``read_text_lines`` starting at ``offset + 1``, by file name and position in the file.

    One task reads each file split sequentially, so a line's position in its split is its monotonically
    increasing ID minus the split's first ID. Only one row per split is shuffled to compute cumulative counts.
    """
    lines_with_id = lines.withColumn("id", F.monotonically_increasing_id())
    splits = lines_with_id.groupBy("file", "part").agg(
        F.min("id").alias("first"), F.count("*").alias("size")
    )
    cumulative_count = F.sum("size").over(Window.orderBy("file", "part"))
    id_offsets = splits.select(
        "file", "part", (cumulative_count - F.expr("size + first")).alias("shift")
    )
    joined_df = lines_with_id.join(id_offsets, ["file", "part"])
    return joined_df.select(
        (F.col("id") + F.col("shift") + offset + 1).alias("line_no"), "line"
    )
