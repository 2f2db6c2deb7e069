"""Detect benchmark contamination in training text using spaced seeds (Ma, Tromp and Li, 2002).

A *mask* such as ``1011111`` selects the words at its 1 positions and ignores those at its 0 positions.
The hash of the selected words is a *seed*. Benchmark seeds are joined with document seeds; each match
gives a candidate alignment between an item and a document, which is then verified word by word.

The masks are validated to be lossless: wherever the allowed substitutions fall in a window, at least
one mask placement avoids them. No overlap is missed, while seeds stay long enough to avoid random
matches. Items shorter than the window use lower-weight masks, validated the same way for their length.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.llm.frames import (
    attach,
    with_columns_evaluated_once,
    nested_literal,
    select_keyed_texts,
    tokenize_words,
    unique_column_name,
    text_or_empty,
)
from tapeloom.runtime import broadcast_if_small, materialize, union_all

SEED_MASKS = ("1011111", "1110001101")
WINDOW_WORDS = 13
MAX_SUBSTITUTIONS = 2
MIN_ITEM_WORDS = 3


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    substitutions: int = MAX_SUBSTITUTIONS,
    masks: Sequence[str] = SEED_MASKS,
    min_item_words: int = MIN_ITEM_WORDS,
) -> DataFrame:
    """Add ``contaminated`` and ``overlaps`` columns by matching ``docs`` against ``benchmark`` (``item_id``, ``text``).

    A document overlaps an item if they share ``window`` consecutive words with at most ``substitutions``
    mismatches, ignoring case and punctuation. Shorter items are compared in full, with the allowed
    substitutions scaled to their length: by default two from 10 words, one from 7 and none below that.
    Items shorter than ``min_item_words``, such as "of the", are too common and are skipped. ``overlaps``
    holds the best alignment per item: ``item_id``, ``start`` and ``end`` (zero-based word offsets in the
    document, end exclusive) and ``matched_words``. Ties go to the earliest alignment.

    Null and empty texts have no overlaps, and long texts are not truncated. Duplicate documents get
    the same result. Items with the same id, including null, are treated as one item.
    """
    flagged = attach(
        docs,
        _find_overlaps(docs, benchmark, window, substitutions, masks, min_item_words),
    )
    overlaps = F.col("overlaps")
    return flagged.withColumns(
        {
            "contaminated": overlaps.isNotNull(),
            "overlaps": F.coalesce(overlaps, F.array()),
        }
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    substitutions: int = MAX_SUBSTITUTIONS,
    masks: Sequence[str] = SEED_MASKS,
    min_item_words: int = MIN_ITEM_WORDS,
) -> DataFrame:
    """Drop the rows of ``docs`` that ``flag_contaminated`` would flag, leaving the rest unchanged."""
    flag_col = unique_column_name(docs, "overlaps")
    overlaps = _find_overlaps(
        docs, benchmark, window, substitutions, masks, min_item_words
    )
    return (
        attach(docs, overlaps.select("key", F.lit(True).alias(flag_col)))
        .filter(F.col(flag_col).isNull())
        .drop(flag_col)
    )


def is_lossless(masks: Sequence[str], window: int, substitutions: int) -> bool:
    """Return whether every combination of substituted positions in a window is avoided by some mask placement."""
    placements = [
        {shift + offset for offset in _get_mask_offsets(mask)}
        for mask in masks
        for shift in range(window - len(mask) + 1)
    ]
    return all(
        any(placement.isdisjoint(substituted_positions) for placement in placements)
        for substituted_positions in combinations(range(window), substitutions)
    )


def _find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    substitutions: int,
    masks: Sequence[str],
    min_item_words: int,
) -> DataFrame:
    if any(mask != mask.strip("0") for mask in masks) or not is_lossless(
        masks, window, substitutions
    ):
        raise ValueError(
            f"the masks {masks} can miss {substitutions} substitutions in {window} words"
        )
    texts = select_keyed_texts(docs)
    items = benchmark.select(
        "item_id", tokenize_words(text_or_empty()).alias("words")
    ).distinct()
    items = items.filter(F.size("words") >= max(min_item_words, 1))
    items = materialize(items.withColumn("item", F.xxhash64("item_id", "words")))

    # Generate document seeds only for masks that at least one item uses.
    item_window = F.least(F.size("words"), F.lit(window))
    window_lengths = sorted(
        length for (length,) in items.select(item_window).distinct().collect()
    ) or [window]
    masks_by_length = {
        length: _truncate_masks(
            masks, length, _scale_substitutions(length, window, substitutions)
        )
        for length in window_lengths
    }
    item_seeds = union_all(
        _generate_seeds(items.filter(item_window == length), "item", item_masks)
        for length, item_masks in masks_by_length.items()
    )
    item_seeds = item_seeds.withColumnRenamed("position", "item_position")
    all_masks = sorted(
        {mask for item_masks in masks_by_length.values() for mask in item_masks}
    )
    text_seeds = _generate_seeds(
        with_columns_evaluated_once(texts, words=tokenize_words(F.col("text"))),
        "key",
        all_masks,
    )
    shift = F.col("position") - F.col("item_position")
    seed_matches = text_seeds.join(broadcast_if_small(item_seeds), "seed")
    alignments = materialize(
        seed_matches.select("key", "item", shift.alias("shift")).distinct()
    )

    # Re-tokenize only documents with a seed match, once per document rather than once per alignment.
    candidate_docs = texts.join(
        broadcast_if_small(alignments.select("key").distinct()), "key"
    ).distinct()
    candidate_docs = with_columns_evaluated_once(
        candidate_docs, words=tokenize_words(F.col("text"))
    ).drop("text")
    aligned = candidate_docs.join(
        alignments.join(items.withColumnRenamed("words", "item_words"), "item"), "key"
    )

    best_alignments = (
        _verify_alignments(aligned, window, substitutions)
        .groupBy("key", "item_id")
        .agg(
            F.min(
                F.struct(
                    (-F.col("matched_words")).alias("rank"),
                    "start",
                    "end",
                    "matched_words",
                )
            ).alias("best")
        )
    )
    overlap = F.struct("item_id", "best.start", "best.end", "best.matched_words")
    return best_alignments.groupBy("key").agg(
        F.sort_array(F.collect_list(overlap)).alias("overlaps")
    )


def _get_mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


def _scale_substitutions(length: int, window: int, substitutions: int) -> int:
    """Scale the allowed substitutions to ``length`` words and round the result; values below one become zero."""
    scaled = substitutions * length / window
    return int(scaled + 0.5) if scaled >= 1 else 0


def _truncate_masks(
    masks: Sequence[str], length: int, substitutions: int
) -> Sequence[str]:
    """Reduce the weight (number of selected words) of ``masks`` until they are lossless for ``length`` words."""
    if is_lossless(masks, length, substitutions):
        return masks
    for weight in range(max(mask.count("1") for mask in masks), 1, -1):
        for candidate_masks in (
            ["1" * weight],
            sorted(
                {mask[: _get_mask_offsets(mask)[:weight][-1] + 1] for mask in masks}
            ),
        ):
            if is_lossless(candidate_masks, length, substitutions):
                return candidate_masks
    return ["1"]


def _generate_seeds(df: DataFrame, id_col: str, masks: Sequence[str]) -> DataFrame:
    """Generate a ``seed`` for each mask at every ``position`` in ``words`` where the mask fits."""
    position = F.col("position")

    def compute_seed(mask: str) -> Column:
        selected_hashes = (
            F.get("hashes", position + offset) for offset in _get_mask_offsets(mask)
        )
        return F.when(
            position + len(mask) <= F.size("hashes"),
            F.xxhash64(F.lit(mask), *selected_hashes),
        )

    hashed = with_columns_evaluated_once(
        df, hashes=F.transform("words", lambda word: F.xxhash64(word))
    )
    exploded = hashed.select(
        id_col, "hashes", F.posexplode("hashes").alias("position", "first")
    )
    seeds = F.array(*(compute_seed(mask) for mask in masks))
    return exploded.select(id_col, "position", F.explode(seeds).alias("seed")).filter(
        F.col("seed").isNotNull()
    )


def _verify_alignments(
    aligned: DataFrame, window: int, substitutions: int
) -> DataFrame:
    """Keep alignments with enough matching words in some window, and return the span those windows cover."""
    min_matches_by_length = [
        length - _scale_substitutions(length, window, substitutions)
        for length in range(window + 1)
    ]
    min_matches = F.get(
        nested_literal(min_matches_by_length, "array<int>"),
        F.least(F.size("item_words"), F.lit(window)),
    )
    match_positions = F.col("agreeing")
    shift = F.col("shift")
    slice_start = F.greatest("shift", F.lit(0))
    # A long text may have many alignments, so keep only the slice of words aligned with each item.
    sliced = with_columns_evaluated_once(
        aligned, facing=F.slice("words", slice_start + 1, F.size("item_words"))
    ).drop("words")

    def position_if_match(word: Column, item_position: Column) -> Column:
        return F.when(
            F.get("facing", shift + item_position - slice_start) == word,
            shift + item_position,
        )

    def index_if_window_matches(position: Column, index: Column) -> Column:
        return F.when(
            F.get(match_positions, index + min_matches - 1) - position < window, index
        )

    with_matches = with_columns_evaluated_once(
        sliced, agreeing=F.array_compact(F.transform("item_words", position_if_match))
    )
    with_windows = with_columns_evaluated_once(
        with_matches,
        dense=F.array_compact(F.transform(match_positions, index_if_window_matches)),
    )
    first_index = F.array_min("dense")
    last_index = F.array_max("dense") + min_matches - 1
    return with_windows.filter(F.size("dense") > 0).select(
        "key",
        "item_id",
        F.get(match_positions, first_index).alias("start"),
        (F.get(match_positions, last_index) + 1).alias("end"),
        (last_index - first_index + 1).alias("matched_words"),
    )
