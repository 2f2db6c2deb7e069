"""Exact deduplication of long substrings across a corpus using suffix arrays (Lee et al., 2022).

A global suffix array would be many times the size of the corpus, and only suffixes with equal prefixes
need to be compared. Suffixes are therefore partitioned by content, with one array per partition:

1. Texts are split into overlapping *segments* by minimizer, so equal substrings land in the same *bucket*.
   Only hashes and offsets are shuffled at this stage.
2. Identical segments are counted and deduplicated into one *variant*. Buckets with a single variant and
   nothing to compare are skipped; segment bytes are fetched for all others.
3. Buckets are suffix-sorted in two stages, and adjacent suffixes with a long common prefix are marked.
4. A bucket with too many variants, such as one produced by near-duplicate texts, is not sent to a single
   task. Its variants are processed recursively with longer minimizers, which partition them further.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.llm.frames import (
    attach,
    with_columns_evaluated_once,
    select_keyed_texts,
    prepare_skew_join,
    unique_column_name,
    text_or_empty,
)
from tapeloom.llm.kernels.minimizers import segment_batches
from tapeloom.llm.kernels.suffixes import run_batches
from tapeloom.llm.scratch import ScratchDir
from tapeloom.runtime import union_all

_VARIANT_KEYS = ["bucket", "digest"]
# Factor by which segments shrink on each recursive pass over oversized buckets.
_REFINEMENT = 6


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 400, *, max_variants: int = 1000
) -> DataFrame:
    """Return ``docs`` with each text's duplicate spans in ``removed`` and the remainder in ``kept_bytes``.

    Texts are treated as UTF-8 bytes. A byte is removed if it lies in a substring of ``min_bytes`` that also
    occurs elsewhere in the same text or another, overlapping or not. All occurrences are removed, including
    the first, and substrings never cross document boundaries. Spans are maximal, with zero-based ``start``
    and ``end`` byte offsets (end exclusive) that may fall inside a multi-byte character.

    Null text is treated as empty, and texts under ``min_bytes`` are unchanged. Duplicate rows count as repeats
    regardless of their ids. ``max_variants`` limits how much one task sorts at once and never affects the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    scratch = ScratchDir(docs.sparkSession, "suffix-dedup")
    texts = select_keyed_texts(docs).select(
        "key", F.col("text").cast("binary").alias("data")
    )
    runs = _find_repeated_starts(
        texts, min_bytes, min_bytes - min_bytes // 4, max_variants, scratch
    )

    data_col = unique_column_name(docs, "data")
    annotated = attach(docs, _merge_runs_into_spans(runs, min_bytes)).withColumn(
        "removed", F.coalesce("removed", F.array())
    )
    annotated = with_columns_evaluated_once(
        annotated, **{data_col: text_or_empty().cast("binary")}
    )
    return annotated.withColumn(
        "kept_bytes", _remove_spans(F.col(data_col), F.col("removed"))
    ).drop(data_col)


def _find_repeated_starts(
    texts: DataFrame, length: int, choices: int, max_variants: int, scratch: ScratchDir
) -> DataFrame:
    """Find runs (``key``, ``first``, ``n_starts``) of consecutive offsets in ``data`` where a repeated substring starts."""
    segment_schema = (
        "start long, n_starts long, bucket long, digest long, occurrences long"
    )
    split_segments = partial(segment_batches, length=length, choices=choices)
    segments = scratch.table(
        texts.mapInArrow(
            split_segments,
            f"key {texts.schema['key'].dataType.simpleString()}, {segment_schema}",
        )
    )
    candidate_buckets = (
        segments.groupBy("bucket")
        .agg(F.sum("occurrences").alias("met"))
        .filter(F.col("met") > 1)
    )
    candidates = scratch.table(
        segments.join(prepare_skew_join(candidate_buckets.select("bucket")), "bucket")
    )
    scratch.drop(segments)

    variants = scratch.table(_deduplicate_segments(candidates))
    variants_to_sort = scratch.table(
        _with_segment_bytes(variants.filter("contested"), texts, length)
    )
    # When choices is 1, the minimizer is the whole substring, so a bucket has only a few variants.
    is_oversized = (F.col("n_variants") > max_variants) & F.lit(choices > 1)
    buckets = (
        variants_to_sort.filter(~is_oversized)
        .select(*_VARIANT_KEYS, "data")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    match_dfs = [
        buckets.mapInArrow(
            partial(run_batches, length=length),
            "bucket long, digest long, first long, n_starts long",
        ),
        variants.filter(F.col("copies") > 1).select(
            *_VARIANT_KEYS, F.lit(0).alias("first"), "n_starts"
        ),
    ]
    if not variants_to_sort.filter(is_oversized).isEmpty():
        variant_texts = variants_to_sort.filter(is_oversized).select(
            F.struct(*_VARIANT_KEYS).alias("key"), "data"
        )
        refined_runs = _find_repeated_starts(
            variant_texts, length, max(choices // _REFINEMENT, 1), max_variants, scratch
        )
        match_dfs.append(refined_runs.select("key.*", "first", "n_starts"))

    matched_segments = candidates.drop("n_starts").join(
        union_all(match_dfs), _VARIANT_KEYS
    )
    runs = scratch.table(
        matched_segments.select(
            "key", (F.col("start") + F.col("first")).alias("first"), "n_starts"
        )
    )
    scratch.drop(candidates, variants, variants_to_sort)
    return runs


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Return each distinct segment with one source location and a flag for whether its bucket needs sorting."""
    variants = segments.groupBy(*_VARIANT_KEYS).agg(
        F.min(F.struct("key", "start", "n_starts")).alias("place"),
        F.count("*").alias("copies"),
        F.max("occurrences").alias("occurrences"),
    )
    bucket_stats = variants.groupBy("bucket").agg(
        F.count("*").alias("n_variants"), (F.sum("occurrences") > 1).alias("contested")
    )
    variants_with_stats = variants.join(prepare_skew_join(bucket_stats), "bucket")
    return variants_with_stats.select(
        *_VARIANT_KEYS, "place.*", "copies", "n_variants", "contested"
    )


def _with_segment_bytes(
    variants: DataFrame, texts: DataFrame, length: int
) -> DataFrame:
    """Add each variant's bytes as ``data``. Variants are grouped by source so each text is joined only once."""
    variant_list = F.collect_list(
        F.struct(*_VARIANT_KEYS, "n_variants", "start", "n_starts")
    )
    sources = texts.dropDuplicates(["key"]).join(
        variants.groupBy("key").agg(variant_list.alias("wanted")), "key"
    )

    def extract_segment(variant: Column) -> Column:
        size = variant["n_starts"] + length - 1
        data = F.substring("data", (variant["start"] + 1).cast("int"), size.cast("int"))
        return variant.dropFields("start", "n_starts").withField("data", data)

    return sources.select(F.inline(F.transform("wanted", extract_segment)))


def _merge_runs_into_spans(runs: DataFrame, length: int) -> DataFrame:
    """Merge each text's runs into ``removed`` spans. The number of runs is bounded by the text's byte length."""
    interval = F.struct(
        F.col("first").alias("start"),
        (F.col("first") + F.col("n_starts") + length - 1).alias("end"),
    )
    grouped = runs.groupBy("key").agg(F.collect_set(interval).alias("covered"))
    # With starts and ends sorted independently, a new span begins wherever a start exceeds the previous end.
    grouped = with_columns_evaluated_once(
        grouped, starts=F.sort_array("covered.start"), ends=F.sort_array("covered.end")
    )
    span_starts = F.filter(
        "starts", lambda start, index: (index == 0) | (start > F.get("ends", index - 1))
    )
    span_ends = F.filter(
        "ends",
        lambda end, index: (index == F.size("ends") - 1)
        | (F.get("starts", index + 1) > end),
    )
    spans = F.zip_with(
        span_starts,
        span_ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    return grouped.select("key", spans.alias("removed"))


def _remove_spans(data: Column, spans: Column) -> Column:
    """Remove the sorted ``spans`` from ``data`` and concatenate the remaining bytes."""
    starts = F.concat(F.array(F.lit(0)), spans["end"].cast("array<int>"))
    ends = F.concat(spans["start"].cast("array<int>"), F.array(F.length(data)))
    # array_join only accepts strings, and casting between binary and string preserves the bytes.
    parts = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
    )
    return F.array_join(parts, "").cast("binary")
