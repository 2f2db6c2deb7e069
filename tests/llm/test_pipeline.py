"""Tests that every pipeline stage is applied and that the predefined plans process all input rows."""

import os
import zlib
from collections import defaultdict

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tapeloom.llm import plans, statements
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
    substitute_words,
)
from tests.rows import collect_dicts, collect_tuples

BENCHMARK_ITEM = generate_text(500, 20)
# A fictional email address.
EMAIL = "ada.42@example.org"


def write_folder(spark, output_dir, rows) -> str:
    docs = with_clashing_columns(
        make_documents(spark, rows), "kept", "is_first", "overlaps", "pii", "length"
    )
    docs.write.parquet(str(output_dir / "documents.parquet"))
    make_documents(spark, [(1, BENCHMARK_ITEM)]).toDF("item_id", "text").write.parquet(
        str(output_dir / "benchmark.parquet")
    )
    return str(output_dir)


def test_pipeline_applies_each_stage_and_packs_clean_documents(
    spark, tmp_path, monkeypatch
):
    clean_rows = [(i, generate_text(i, 120)) for i in range(30)]
    dirty_rows = [
        (101, generate_text(101, 120).replace(" ", " | ")),
        (102, substitute_words(generate_text(1, 120), [60])),
        (103, f"{generate_text(103, 100)} {substitute_words(BENCHMARK_ITEM, [9])}"),
        (104, f"{generate_text(104, 100)} {EMAIL}"),
    ]
    input_dir = write_folder(
        spark, tmp_path, [*clean_rows, *dirty_rows, *edge_case_rows()]
    )
    stage_inputs = []

    def spy_on_stage(stage):
        def run(session, docs, sf_dir):
            assert (
                docs.columns == plans.read_table(session, sf_dir, "documents").columns
            )
            stage_inputs.append(
                [
                    doc_id
                    for (doc_id,) in collect_tuples(
                        docs.where("doc_id between 100 and 9006"), "doc_id"
                    )
                ]
            )
            return stage(session, docs, sf_dir)

        return run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on_stage(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    pieces = collect_dicts(corpus_pipeline.run(spark, input_dir).orderBy("piece"))
    assert stage_inputs[1:] == [
        [102, 103, 104, 9006, 9006],
        [103, 104, 9006],
        [104, 9006],
        [104, 9006],
    ]

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    tokens_by_doc = defaultdict(list)
    for piece in pieces:
        assert (
            piece["ids_crc32"] == zlib.crc32(piece["ids"])
            and piece["offset"] + piece["length"] <= 2048
        )
        tokens_by_doc[piece["doc_id"]] += np.frombuffer(piece["ids"], "<u4").tolist()
    texts = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    }
    assert texts.items() >= {*clean_rows, (9010, generate_text(9010, 40_000))}
    assert (
        texts[104].startswith(generate_text(104, 100))
        and texts[104].endswith(".org")
        and EMAIL not in texts[104]
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_folder(spark, tmp_path, [])).isEmpty()


@pytest.mark.parametrize(
    "plan, statement",
    [
        (plans.divergence_quality_rules, statements.BASE_QUALITY_COUNTS),
        (plans.ngram_jaccard_join, statements.JACCARD_LINK_COUNTS),
        (plans.warc_round_trip, statements.ARCHIVED_PAGES),
    ],
    ids=["counts", "links", "pages"],
)
def test_plan_matches_reference_sql(spark, sample_dir, plan, statement):
    connection = duckdb.connect()
    for name in ("documents", "pages"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'")
    expected = pa.table(connection.sql(statement))
    assert_same_rows(plan(spark, sample_dir).select(expected.column_names), expected)


@pytest.mark.parametrize("plan", [plans.benchmark_decontamination, plans.license_scan])
def test_scan_avoids_python_workers_and_returns_every_document(
    spark, sample_dir, capsys, plan
):
    result = plan(spark, sample_dir)
    result.explain()
    physical_plan = capsys.readouterr().out
    assert not [
        node
        for node in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
        if node in physical_plan
    ]
    assert collect_tuples(result, "doc_id") == collect_tuples(
        plans.read_table(spark, sample_dir, "documents"), "doc_id"
    )
