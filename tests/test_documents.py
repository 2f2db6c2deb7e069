"""Tests for JSON parsing and serialization: strict field types, topic messages and recordings."""

import json
from datetime import datetime

import pytest

from tapeloom.functions.json_fields import parse_json_object
from tapeloom.jobs.landing import RawTables, store_lines
from tapeloom.operators.routing import decode, with_ingest_ts, to_envelopes
from tapeloom.plans import PUBLISHED_AT
from tapeloom.plans.ingestion import recorded_feed_read, topic_publish
from tapeloom.schemas import (
    LEVELS_TYPE,
    RAW_SCHEMAS,
    RECORDED_LINE_SCHEMA,
    STORED_SCHEMAS,
)
from tapeloom.sources.bus import Bus
from tapeloom.sources.dataset import Dataset
from tapeloom.sources.quarantine import Quarantine
from tapeloom.sources.recording import (
    PARSED_COLUMNS,
    number_lines,
    parse_lines,
    read_text_lines,
)
from tapeloom.streaming.ingest import land_recording
from tapeloom.streaming.runner import Run, await_queries
from tests import brute_force
from tests.comparison import assert_same_rows, expected_rows
from tests.rows import collect_dicts, frame, collect_tuples

SCHEMA = {
    "s": "string",
    "d": "double",
    "n": "bigint",
    "b": "boolean",
    "t": "timestamp",
    "l": LEVELS_TYPE,
}

# Synthetic values, most of which are deliberately invalid for most field types.
JSON_VALUES = [
    *'null true 0 -17 2.5 -1.5e-7 0.1234567890123456789 1e999 {} {"a":1} [] [1] [[1,2]] [""]'.split(),
    *r'"" "x" "true" "5" "+.5" "-2.5E3" "1,5" "NaN" "1d" "0x10" "1e999" "éé\"\n"'.split(),
    '" 5"',
    '"2025-03-06T01:02:03Z"',
    '"2025-03-06T01:02:03.123456-03:30"',
    '"2025-03-06T01:02:03.123456789+0100"',
    '"2025-03-06T01:02Z"',
    '"2025-03-06T01:02:03"',
    '"2025-02-30T01:02:03Z"',
    '"2025-03-06"',
    '[{"price":1.5,"amount":2},null,{},{"price":null,"note":"x"}]',
    '[{"amount":"2e1","price":"1.5"}]',
    '[{"price":"n/a","amount":2}]',
    '[{"price":true}]',
]

# Synthetic inputs that are not exactly one valid JSON object.
MALFORMED_JSON = [
    *'{"n":1 {"n":1}} {"n":1}] {"n":1}{"n":1} {"n":1},{"n":1} {"n":1},"x":2 {"n":1,} {,"n":1}'.split(),
    *r"""{"n":01} {"n":1"d":2} {'n':1} {n:1} {"x":tru} {"x":NaN} {"s":"\q"} [{"n":1}] null 17 "x" """.split(),
    '{"s":"a\tb"}',
    "",
    None,
]


@pytest.mark.parametrize("quoted", [False, True])
def test_field_types_are_enforced_in_flat_and_nested_documents(spark, quoted):
    documents = [
        f'{{"{name}":{value}{extra_field}}}'
        for name in SCHEMA
        for value in JSON_VALUES
        for extra_field in ("", ', "S": 1', ',"x":{"d":"x"}')
    ]
    df = frame(spark, {"text": "string"}, [{"text": text} for text in documents])
    for row in collect_dicts(
        df.withColumn("read", parse_json_object("text", SCHEMA, quoted_numbers=quoted))
    ):
        name, value = next(iter(json.loads(row["text"]).items()))
        value = brute_force.cast_json_value(value, SCHEMA[name], quoted)
        expected = (
            {"misfits": [name]}
            if value is brute_force.TYPE_MISMATCH
            else {name: value, "misfits": []}
        )
        assert row["read"] == dict.fromkeys(SCHEMA) | expected, row["text"]


def test_parser_accepts_only_a_single_valid_json_object(spark):
    df = frame(
        spark,
        {"text": "string"},
        [{"text": text} for text in [*MALFORMED_JSON, ' { "\\u006e" : 1 }\n']],
    )
    parsed_df = df.withColumn("read", parse_json_object("text", SCHEMA)).filter(
        "read is not null"
    )
    assert collect_tuples(parsed_df, "text", "read.n") == [(' { "\\u006e" : 1 }\n', 1)]


def test_recorded_lines_match_reference_parser(spark, data_dir):
    lines = collect_tuples(Dataset(spark, data_dir).recorded_lines(), "line_no", "line")
    expected = [
        dict.fromkeys(PARSED_COLUMNS)
        | {"line_no": line_no}
        | brute_force.parse_recorded_line(line)
        for line_no, line in lines
    ]
    assert (
        collect_dicts(recorded_feed_read(spark, data_dir).orderBy("line_no"))
        == expected
    )


def test_lines_with_single_character_corruption_match_reference_parser(spark):
    # Synthetic messages, deliberately corrupted at every position.
    common_fields = '"exchange":"A","symbol":"é\\n","timestamp":null,"receipt_timestamp":1.5e1,"x":-1'
    valid_lines = [
        '{"channel":"trades",%s,"price":"2.5","amount":10}' % common_fields,
        '{"channel":"book",%s,"is_snapshot":true,"bids":[{"price":"1","amount":2},null],"asks":[]}'
        % common_fields,
    ]
    corrupted_lines = [
        line[:position] + character + line[position + num_replaced :]
        for line in valid_lines
        for position in range(len(line) + 1)
        for character in ["", *"{}[]\",:\\'0-e \t"]
        for num_replaced in (0, 1)
    ]
    lines_df = frame(
        spark,
        RECORDED_LINE_SCHEMA,
        [{"line_no": i, "line": line} for i, line in enumerate(corrupted_lines)],
    )
    for row in collect_dicts(parse_lines(lines_df.repartition(4))):
        input_fields = {name: row[name] for name in RECORDED_LINE_SCHEMA}
        assert row == dict.fromkeys(
            PARSED_COLUMNS
        ) | input_fields | brute_force.parse_recorded_line(row["line"]), row["line"]


def test_line_numbers_match_between_batch_and_restarted_stream(
    spark, awkward_dir, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 20_000)
    lines = [
        line
        for _, line in collect_tuples(
            Dataset(spark, awkward_dir).recorded_lines(), "line_no", "line"
        )
    ]
    input_dir = tmp_path / "text"
    input_dir.mkdir()

    def make_sinks(name: str) -> tuple[RawTables, Quarantine]:
        return RawTables(spark, str(tmp_path / name)), Quarantine(
            spark, str(tmp_path / name)
        )

    for filename, file_lines in (("a.txt", lines[:250]), ("b.txt", lines[250:])):
        (input_dir / filename).write_text(
            "".join(f"{line}\n" for line in file_lines), encoding="utf-8"
        )
        stream_df = read_text_lines(spark.readStream, str(input_dir))
        await_queries(
            [
                land_recording(
                    stream_df, *make_sinks("stream"), Run(str(tmp_path / "checkpoint"))
                )
            ]
        )

    numbered_df = number_lines(read_text_lines(spark.read, str(input_dir)))
    assert collect_tuples(numbered_df, "line_no", "line") == list(enumerate(lines, 1))
    store_lines(numbered_df, *make_sinks("batch"))
    (stream_tables, stream_quarantine), (batch_tables, batch_quarantine) = make_sinks(
        "stream"
    ), make_sinks("batch")
    for channel in RAW_SCHEMAS:
        assert_same_rows(
            stream_tables.table(channel).read(), batch_tables.table(channel).read()
        )
    assert_same_rows(stream_quarantine.lines().read(), batch_quarantine.lines().read())
    assert all(
        lines[row["line_no"] - 1] == row["line"]
        for row in collect_dicts(batch_quarantine.lines().read())
    )


def test_published_documents_deserialize_to_source_rows(spark, data_dir):
    fields_by_channel = {
        "trades": ["side", "price", "amount"],
        "ticker": ["bid", "ask", "last"],
    }
    expected = {}
    for row in expected_rows("publishable_rows", data_dir).to_pylist():
        row["ingest_ts"] = PUBLISHED_AT.replace(tzinfo=None)
        field_names = [
            "exchange",
            "symbol",
            *fields_by_channel[row["channel"]],
            "event_ts",
            "receipt_ts",
            "ingest_ts",
        ]
        document = {
            name: (
                f"{row[name]:%Y-%m-%dT%H:%M:%S.%f}+00:00"
                if isinstance(row[name], datetime)
                else row[name]
            )
            for name in field_names
        }
        expected[
            f"crypto.{row['exchange']}.{row['channel']}", row["msg_no"], row["symbol"]
        ] = document
    published = collect_tuples(
        topic_publish(spark, data_dir), "topic", "msg_no", "key", "value"
    )
    assert len(published) == len(expected)
    assert {row[:3]: json.loads(row[3]) for row in published} == expected


@pytest.mark.parametrize("datatype", ["l2", "factors"])
def test_encode_decode_round_trip(spark, sample_dir, datatype):
    df = Dataset(spark, sample_dir).stored("birch", datatype)
    envelopes_df = to_envelopes(df.selectExpr("*", "1L as msg_no"), datatype)
    decoded_df = decode(envelopes_df.select("topic", "value"))
    assert collect_tuples(decoded_df, *STORED_SCHEMAS[datatype]) == collect_tuples(
        df, *STORED_SCHEMAS[datatype]
    )


def test_unroutable_rows_are_quarantined(spark, tmp_path):
    bus = Bus(spark, str(tmp_path / "topics"), Quarantine(spark, str(tmp_path)))
    df = with_ingest_ts(
        frame(
            spark,
            RAW_SCHEMAS["trades"],
            [{"exchange": name} for name in ("birch", "BIRCH", "cedar")],
        )
    )
    bus.publish("trades", df)
    bus.publish("candles", df)
    assert collect_tuples(bus.read(), "msg_no", "topic") == [(1, "crypto.birch.trades")]
    assert [path.name for path in tmp_path.glob("topics/*/*")] == [
        "topic_name=crypto.birch.trades"
    ]
    exchange_rejects = [(2, "unknown_exchange"), (3, "unknown_exchange")]
    assert (
        collect_tuples(bus.quarantine.unrouted("trades").read(), "msg_no", "reason")
        == exchange_rejects
    )
    assert collect_tuples(
        bus.quarantine.unrouted("candles").read(), "msg_no", "reason"
    ) == [(1, "unknown_datatype"), *exchange_rejects]
