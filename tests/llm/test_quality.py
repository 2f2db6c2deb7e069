"""Tests for the quality rules against brute-force counts, and for the compression classifier on held-out labels."""

import re
from collections import Counter
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tapeloom.llm import compression_classifier, plans
from tapeloom.llm.quality_rules import (
    QualityThresholds,
    drop_rejected,
    jensen_shannon_distance,
    evaluate_quality,
)
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    make_documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.rows import collect_dicts, collect_tuples

CLEAN_DOCS = [(doc_id, generate_text(doc_id, 50 + 9 * doc_id)) for doc_id in range(60)]


def brute_force_metrics(text: str | None) -> dict:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\x0b\x0c")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": repeated,
        "base_failed": len(words) < 50 or 2 * repeated > len(words),
    }


def test_metrics_match_brute_force(spark):
    distinct_words = [f"w{i}" for i in range(75)]
    texts = [
        "a a a",
        "a a a a",
        "a b a b",
        "x\n\nx\n \n \nx\r\nx",
        "#*$%&|<>\x0b\x0c\x1c\x85 é",
        "a b c d a b c a b",
    ]
    texts += [
        " ".join((2 * distinct_words)[:num_words]) for num_words in (49, 50, 100, 101)
    ]
    rows = [*CLEAN_DOCS, *enumerate(texts, 100), *edge_case_rows()]
    result = collect_dicts(
        evaluate_quality(
            with_clashing_columns(make_documents(spark, rows), "kept", "n_words")
        )
    )
    assert len(result) == len(rows)
    assert_clashing_columns_kept(result)
    for row in result:
        assert row.items() >= brute_force_metrics(row["text"]).items()
        assert not (row["base_failed"] and row["kept"])
        assert (row["class_distance"] is None) == (row["n_words"] < 50)


def test_jensen_shannon_distance_matches_known_values(spark):
    cases = [([2, 6], [0.25, 0.75]), ([5, 0], [0.0, 1.0]), ([3, 0], [0.5, 0.5])]
    distances = spark.range(1).select(
        *(
            jensen_shannon_distance(F.lit(counts), F.lit(probs))
            for counts, probs in cases
        )
    )
    assert list(distances.first()) == pytest.approx([0, 1, 0.5579230453], abs=1e-7)


def test_divergence_rules_reject_corrupted_text_that_passes_base_rules(spark):
    # Deliberately corrupted prose.
    corrupted = [
        generate_text(101, 200).upper(),
        generate_text(102, 200).replace(" ", " | "),
        " ".join(str(37 * i) for i in range(200)),
        " ".join(word for word in generate_text(103, 900).split() if len(word) > 4),
    ]
    with_numbers = f'{generate_text(104, 60)} 4111111111111111 token = "0b96a8c8d79c4a5085c919698889f59b72ab7bb6"'
    other_lang_rows = [
        (doc_id, re.sub(r"\b(\w{2,4})\b", r"\1q", generate_text(doc_id, 300)))
        for doc_id in range(200, 221)
    ]
    rows = [
        *CLEAN_DOCS,
        *enumerate(corrupted, 100),
        (104, with_numbers),
        *other_lang_rows,
        (300, corrupted[0]),
    ]
    lang = "case when doc_id = 300 then 'rare' when doc_id = 0 then null when doc_id > 200 then 'xq' else 'en' end"
    docs = make_documents(spark, rows).selectExpr(
        "*", f"{lang} as lang", "'mine' as kept"
    )
    result = {row["doc_id"]: row for row in collect_dicts(evaluate_quality(docs))}
    assert not any(row["base_failed"] for row in result.values())
    assert sorted(doc_id for doc_id, row in result.items() if not row["kept"]) == [
        100,
        101,
        102,
        103,
        300,
    ]
    assert [result[doc_id]["nearest_lang"] for doc_id in (0, 200, 300)] == [
        "en",
        "xq",
        result[100]["nearest_lang"],
    ]
    filtered = drop_rejected(docs)
    assert filtered.columns == docs.columns and collect_tuples(filtered, "kept") == [
        ("mine",)
    ] * (len(rows) - 5)


def test_rare_language_gets_reference_distribution(spark):
    # A synthetic language with just enough documents, plus deliberately corrupted prose with the same label.
    rare_rows = [
        (doc_id, re.sub(r"\b(\w{2,4})\b", r"\1q", generate_text(doc_id, 300)))
        for doc_id in range(200, 209)
    ]
    rare_docs = make_documents(
        spark, [*rare_rows, (209, generate_text(209, 200).upper())]
    ).withColumn("lang", F.lit("xq"))
    common_docs = make_documents(
        spark, [*CLEAN_DOCS, *[(99, "filler")] * 12_000]
    ).withColumn("lang", F.lit("en"))
    result = collect_tuples(
        evaluate_quality(common_docs.union(rare_docs)).where("lang = 'xq'"),
        "doc_id",
        "kept",
        "nearest_lang",
    )
    assert result[:-1] == [(doc_id, True, "xq") for doc_id, _ in rare_rows]
    assert result[-1][:2] == (209, False)


def test_compares_over_1000_references_without_broadcast(spark, as_if_huge, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    # Synthetic languages with one document each and disjoint vocabularies.
    rows = [
        (i, " ".join(f"{chr(0x4E00 + i)}{j}" for j in range(50))) for i in range(1100)
    ]
    trusted = make_documents(spark, rows).withColumn("lang", F.col("doc_id"))
    result = evaluate_quality(
        make_documents(spark, rows[::157]),
        QualityThresholds(common_words=2, min_language_documents=1),
        trusted,
    )
    assert collect_tuples(result, "doc_id", "nearest_lang") == [
        (doc_id, str(doc_id)) for doc_id, _ in rows[::157]
    ]


def test_reference_includes_long_function_words(spark):
    # A synthetic language without short words, plus deliberately corrupted prose that lacks its function words.
    rows = [
        (doc_id, re.sub(r"\b(\w{2,4})\b", r"\1ische", generate_text(doc_id, 300)))
        for doc_id in range(20)
    ]
    corrupted = " ".join(
        word for word in generate_text(99, 900).split() if len(word) > 5
    )
    result = evaluate_quality(make_documents(spark, [*rows, (99, corrupted)]))
    assert collect_tuples(result.where("not kept"), "doc_id", "base_failed") == [
        (99, False)
    ]


def test_common_words_use_deduplicated_document_frequency(spark):
    # Synthetic documents: ten share one word, and a heavily duplicated document repeats another.
    rows = [(i, " ".join(["zz", *(f"w{i}x{j}" for j in range(59))])) for i in range(10)]
    noisy_docs = make_documents(
        spark, [*rows, *((doc_id, "aa " * 40) for doc_id in range(100, 150))]
    )
    without_shared_word = make_documents(
        spark, [(1, " ".join(f"w{i}" for i in range(60)))]
    )
    # Expect the distance between (0, 1) and (1/60, 59/60), the frequencies of the shared word vs. all other words.
    assert evaluate_quality(
        without_shared_word, QualityThresholds(common_words=1), noisy_docs
    ).first().word_distance == pytest.approx(0.0916, abs=1e-4)


def test_trusted_references_reject_corrupted_majority(spark):
    # Deliberately corrupted prose.
    rows = [
        *((doc_id, generate_text(doc_id, 200).upper()) for doc_id in range(20)),
        (99, generate_text(99, 200)),
    ]
    assert collect_tuples(
        drop_rejected(
            make_documents(spark, rows), trusted=make_documents(spark, CLEAN_DOCS)
        ),
        "doc_id",
    ) == [(99,)]


def test_falls_back_to_base_rules_when_input_is_too_small_for_reference(spark):
    assert evaluate_quality(make_documents(spark, [])).isEmpty()
    assert collect_tuples(
        evaluate_quality(make_documents(spark, [(1, generate_text(1, 60)), (2, None)])),
        "doc_id",
        "kept",
    ) == [(1, True), (2, False)]


def test_quality_rules_agree_with_labels(spark, sample_dir):
    result = plans.divergence_quality_rules(spark, sample_dir).where("not base_failed")
    labelled = result.join(plans.read_table(spark, sample_dir, "labels"), "doc_id")
    pass_rates = dict(
        labelled.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] >= 0.995 and pass_rates[0] <= 0.05


def test_scores_rank_and_predict_held_out_labels(spark, sample_dir):
    dataset_dir = str(Path(sample_dir).with_name("sf0.1"))
    scored = plans.compression_quality_scores(spark, dataset_dir).toPandas()
    assert scored.score.between(0, 1).all()
    holdout = scored[scored.held_out].merge(
        pd.read_parquet(f"{dataset_dir}/labels.parquet")
    )
    positive_scores, negative_scores = (
        holdout.score[holdout.quality == label].to_numpy() for label in (1, 0)
    )
    assert (positive_scores[:, None] > negative_scores).mean() >= 0.97
    assert (holdout.predicted == holdout.quality).mean() >= 0.97
    assert holdout.score.mean() == pytest.approx(holdout.quality.mean(), abs=0.02)


def make_labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_classifier_handles_edge_case_documents_and_labels(spark):
    # Deliberately corrupted prose.
    corrupted = [
        (doc_id, generate_text(doc_id, 300).replace(" ", "### "))
        for doc_id in range(100, 120)
    ]
    with_corrupted_tail = (
        f"{generate_text(200, 300)} {generate_text(201, 20_000).replace(' ', '### ')}"
    )
    rows = [*CLEAN_DOCS, *corrupted, *edge_case_rows(), (200, with_corrupted_tail)]
    labels = [
        *((doc_id, 1) for doc_id, _ in CLEAN_DOCS * 2),
        *((doc_id, 0) for doc_id, _ in corrupted),
        (None, 0),
        (9001, None),
        (5, 0),
        (777, 1),
    ]
    docs = with_clashing_columns(make_documents(spark, rows), "score")
    result = collect_dicts(
        compression_classifier.fit(
            docs, make_labels(spark, labels), examples_per_class=30
        ).score(docs)
    )
    assert len(result) == len(rows) and all(0 < row["score"] < 1 for row in result)
    assert_clashing_columns_kept(result)
    scores = {row["doc_id"]: row["score"] for row in result}
    assert scores[9001] == scores[9002] and scores[200] < 0.3 < scores[9010]


def test_classifier_returns_prior_when_a_class_has_no_examples(spark):
    docs = make_documents(spark, CLEAN_DOCS[:3])
    empty = make_documents(spark, [])
    model = compression_classifier.fit(docs, make_labels(spark, [(0, 1), (1, 1)]))
    assert collect_tuples(model.score(docs), "score") == [(0.75,)] * 3
    assert (
        compression_classifier.fit(empty, make_labels(spark, [])).score(empty).isEmpty()
    )
