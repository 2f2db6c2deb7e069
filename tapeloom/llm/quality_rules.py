"""Document quality filtering using count-based rules and divergence from per-language distributions.

A language's *reference* consists of two histograms: character classes and its most frequent words
(plus one bin for all other words). They are fitted on trusted texts if provided, otherwise on the corpus.
A document is kept if it passes the base rules and both of its histograms are close to some reference by
Jensen-Shannon distance, which ranges from 0 (identical) to 1 (disjoint).
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeloom.llm.frames import (
    attach,
    with_columns_evaluated_once,
    document_key,
    unique_column_name,
    text_or_empty,
)
from tapeloom.llm.scratch import ScratchDir
from tapeloom.runtime import broadcast_if_small

# Character classes: lowercase and caseless letters, whitespace, _RARER_CLASSES, numbers, and everything else.
_PLAIN_LETTERS = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"
_RARER_CLASSES = {
    "capitals": r"\p{Lu}\p{Lt}",
    "stops": r".,;:'\"()\-",
    "exclamations": "!?",
}
_N_CLASSES = len(_RARER_CLASSES) + 4

_COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality rules.

    To allow for sampling noise in short texts, each squared distance threshold is increased by
    ``chance_allowance`` times the number of histogram bins per observation.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.17
    max_word_distance: float = 0.3
    chance_allowance: float = 0.3
    common_words: int = 24
    min_language_documents: int = 10


def evaluate_quality(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    trusted: DataFrame | None = None,
) -> DataFrame:
    """Add quality metrics and a ``kept`` flag to ``docs``. The ``lang`` input column is optional.

    Words are split on ASCII whitespace. The counts are ``n_words``, ``word_chars``, ``n_symbols``
    (any of ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words``
    (words covered by a repeated trigram). ``base_failed`` means too few words or too many repeated words.
    ``class_distance`` and ``word_distance`` are measured against the reference for ``nearest_lang``, with ties
    broken by name. Every language with ``min_language_documents`` distinct texts that pass the base rules has a
    reference. Each text is compared with all references, so incorrect, rare or null labels are tolerated.

    Null text is treated as empty: its counts are 0 and it fails. Texts under ``min_words`` have null distances.
    If no language has a reference, all distances are null and only the base rules apply. Long texts are not
    truncated. Duplicate texts get the same result and count once in the references.
    Pass ``trusted`` documents to fit the references on if most of a language's texts may be low quality.
    """
    return attach(
        docs, _compute_verdicts(docs, thresholds, trusted), _document_language_key(docs)
    )


def drop_rejected(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    trusted: DataFrame | None = None,
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, unchanged."""
    kept_col = unique_column_name(docs, "kept")
    verdicts = _compute_verdicts(docs, thresholds, trusted).select(
        "key", F.col("kept").alias(kept_col)
    )
    return (
        attach(docs, verdicts, _document_language_key(docs))
        .filter(F.col(kept_col))
        .drop(kept_col)
    )


def jensen_shannon_distance(counts: Column, reference_probs: Column) -> Column:
    """Compute the base-2 Jensen-Shannon distance between a count array and a probability array that sums to 1."""

    def plogp(p: Column) -> Column:
        return F.coalesce(p * F.log(p), F.lit(0.0))

    def divergence_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, plogp(p) + plogp(q) - plogp(p + q)).otherwise(0.0)

    observed_probs = _let(
        _array_sum(counts),
        lambda total: F.transform(counts, lambda count: F.try_divide(count, total)),
    )
    return F.sqrt(
        F.greatest(
            1
            + _array_sum(F.zip_with(observed_probs, reference_probs, divergence_term))
            / math.log(4),
            F.lit(0.0),
        )
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once no matter how often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _language(docs: DataFrame) -> Column:
    return (
        F.coalesce(F.col("lang").cast("string"), F.lit(""))
        if "lang" in docs.columns
        else F.lit("")
    )


def _document_language_key(docs: DataFrame) -> Column:
    return document_key().withField("lang", _language(docs))


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        _document_language_key(docs).alias("key"),
        _language(docs).alias("lang"),
        text_or_empty().alias("text"),
    )


def _compute_verdicts(
    docs: DataFrame, thresholds: QualityThresholds, trusted: DataFrame | None
) -> DataFrame:
    scratch = ScratchDir(docs.sparkSession, "quality")
    vocabularies = scratch.table(
        _build_vocabularies(
            _select_texts(docs if trusted is None else trusted), thresholds, scratch
        )
    )
    vocabulary = sorted(
        word for (word,) in vocabularies.select(F.explode("words")).distinct().collect()
    )
    profiles = scratch.table(
        _build_profiles(_select_texts(docs), vocabulary, thresholds)
    )
    training_profiles = (
        profiles
        if trusted is None
        else scratch.table(
            _build_profiles(_select_texts(trusted), vocabulary, thresholds)
        )
    )
    return _compare_to_references(
        profiles.dropDuplicates(["key"]),
        _build_reference_histograms(training_profiles, vocabularies, thresholds),
        thresholds,
    )


def _split_words() -> Column:
    return F.array_remove(F.split("text", r"\s+"), "")


def _deduplicate_texts(texts: DataFrame, text_counts: DataFrame) -> DataFrame:
    """Deduplicate ``text`` within each ``lang``. Only texts that have duplicates go through the distinct shuffle."""
    join_keys = ["lang", "text_hash"]
    duplicate_keys = broadcast_if_small(
        text_counts.filter(F.col("count") > 1).select(join_keys)
    )
    return texts.join(duplicate_keys, join_keys, "anti").unionByName(
        texts.join(duplicate_keys, join_keys, "semi").distinct()
    )


def _build_vocabularies(
    texts: DataFrame, thresholds: QualityThresholds, scratch: ScratchDir
) -> DataFrame:
    """Return the top ``words`` by document frequency for each ``lang`` with enough distinct texts."""
    texts = texts.select("lang", "key.text_hash", "text")
    text_counts = scratch.table(texts.groupBy("lang", "text_hash").count())
    languages = (
        text_counts.groupBy("lang")
        .count()
        .filter(F.col("count") >= thresholds.min_language_documents)
    )
    eligible_texts = _deduplicate_texts(texts, text_counts).join(
        broadcast_if_small(languages.select("lang")), "lang"
    )
    doc_words = eligible_texts.select(
        "lang", F.explode(F.array_distinct(_split_words())).alias("word")
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    ranked = doc_words.groupBy("lang", "word").count().withColumn("place", rank)
    top_words = ranked.filter(F.col("place") <= thresholds.common_words)
    return top_words.groupBy("lang").agg(
        F.sort_array(F.collect_list("word")).alias("words")
    )


def _build_profiles(
    texts: DataFrame, vocabulary: list[str], thresholds: QualityThresholds
) -> DataFrame:
    """Compute each text's base counts, character class counts (``classes``) and vocabulary word counts (``common``)."""
    df = with_columns_evaluated_once(
        texts,
        words=_split_words(),
        # Strip ASCII first, since it matches several times faster than a Unicode category.
        rest=F.regexp_replace(
            F.regexp_replace("text", "[ a-z]+", ""), f"[{_PLAIN_LETTERS}]+", ""
        ),
        n_chars=F.length("text"),
        n_spaces=F.octet_length("text") - F.octet_length(F.replace("text", F.lit(" "))),
    )
    df = with_columns_evaluated_once(
        df,
        lines=F.filter(F.split("text", "\n"), lambda line: line.rlike(r"\S")),
        listed=F.filter("words", lambda word: word.isin(vocabulary)),
    )

    def count_chars(char_class: str) -> Column:
        return F.length(F.regexp_replace("rest", f"[^{char_class}]+", "")).cast("long")

    def build_count_entry(word: Column) -> Column:
        return F.struct(word, F.size("listed") - F.size(F.array_remove("listed", word)))

    def hash_trigram(word: Column, index: Column) -> Column:
        # The last two positions yield incomplete trigrams, which match no others.
        return F.xxhash64(word, F.get("words", index + 1), F.get("words", index + 2))

    control_whitespace = count_chars(r"\x09-\x0D")
    rare_class_counts = [
        count_chars(char_class) for char_class in _RARER_CLASSES.values()
    ]
    letters = F.col("n_chars") - F.col("n_spaces") - F.length("rest")
    other_chars = (
        F.length("rest")
        - control_whitespace
        - sum(rare_class_counts)
        - count_chars(r"\p{N}")
    )
    # Count each number once regardless of length, so a single long identifier cannot get a text rejected.
    numbers = F.when(
        count_chars(r"\p{N}") > 0, F.regexp_count("text", F.lit(r"\p{N}[\p{N}a-f]*"))
    ).otherwise(0)
    metrics = df.select(
        "key",
        F.size("words").cast("long").alias("n_words"),
        (F.col("n_chars") - F.col("n_spaces") - control_whitespace).alias("word_chars"),
        count_chars("#*$%&|<>").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines")))
        .cast("long")
        .alias("n_dup_lines"),
        F.array(
            letters,
            F.col("n_spaces") + control_whitespace,
            *rare_class_counts,
            numbers,
            other_chars,
        ).alias("classes"),
        F.map_from_entries(
            F.transform(F.array_distinct("listed"), build_count_entry)
        ).alias("common"),
        F.transform("words", hash_trigram).alias("runs"),
    )
    too_repetitive = 100 * F.col(
        "n_repeat_words"
    ) > thresholds.max_repeat_percent * F.col("n_words")
    return _with_repeat_words(metrics).withColumn(
        "base_failed", (F.col("n_words") < thresholds.min_words) | too_repetitive
    )


def _with_repeat_words(df: DataFrame) -> DataFrame:
    """Replace ``runs``, the 64-bit hashes of a text's word trigrams, with ``n_repeat_words``."""

    def is_duplicate(trigram: Column, index: Column) -> Column:
        return (trigram["hash"] == F.get("hashes", index - 1)) | (
            trigram["hash"] == F.get("hashes", index + 1)
        )

    def count_newly_covered(start: Column, index: Column) -> Column:
        return F.least(start - F.get("starts", index - 1), F.lit(3))

    # Sorting makes duplicate trigrams adjacent. Most texts have none and skip the sort.
    candidates = F.when(
        F.size(F.array_distinct("runs")) < F.size("runs"), F.col("runs")
    ).otherwise(F.array())
    indexed = F.transform(
        candidates,
        lambda trigram_hash, index: F.struct(
            trigram_hash.alias("hash"), index.alias("at")
        ),
    )
    trigrams_df = with_columns_evaluated_once(
        with_columns_evaluated_once(df, placed=indexed), by_hash=F.sort_array("placed")
    )
    trigrams_df = with_columns_evaluated_once(trigrams_df, hashes=F.col("by_hash.hash"))
    trigrams_df = with_columns_evaluated_once(
        trigrams_df, starts=F.sort_array(F.filter("by_hash", is_duplicate)["at"])
    )
    n_repeat_words = _array_sum(F.transform("starts", count_newly_covered)).cast("long")
    return trigrams_df.select(
        *df.drop("runs").columns, n_repeat_words.alias("n_repeat_words")
    )


def _word_frequency(word: Column) -> Column:
    """Look up the count of ``word`` in a profile's ``common`` map, defaulting to 0."""
    return F.coalesce(F.try_element_at("common", word), F.lit(0))


def _build_reference_histograms(
    profiles: DataFrame, vocabularies: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Build each language's histograms from its distinct texts that pass the base rules.

    Character classes use the median proportion, which is robust to a minority of low-quality texts.
    Proportions are rounded first, so the exact median needs only a bounded table of counts.
    """
    valid_profiles = profiles.filter(~F.col("base_failed") & (F.col("n_words") > 0))
    valid_profiles = valid_profiles.select(
        "key.lang", "key.text_hash", "n_words", "classes", "common"
    )
    valid_profiles = with_columns_evaluated_once(
        valid_profiles.dropDuplicates(["lang", "text_hash"]).join(
            broadcast_if_small(vocabularies), "lang"
        ),
        n_chars=_array_sum(F.col("classes")),
        shares=F.transform(
            "words", lambda word: _word_frequency(word) / F.col("n_words")
        ),
    )
    medians = [
        F.median(F.round(F.col("classes")[index] / F.col("n_chars"), 3))
        for index in range(_N_CLASSES)
    ]
    means = [
        F.round(F.avg(F.get("shares", index)), 6)
        for index in range(thresholds.common_words)
    ]
    language_stats = valid_profiles.groupBy("lang", "words").agg(
        F.count("*").alias("texts"),
        F.array(*medians).alias("classes"),
        F.array_compact(F.array(*means)).alias("shares"),
    )
    total = _array_sum(F.col("classes"))
    return language_stats.filter(
        (F.col("texts") >= thresholds.min_language_documents) & (total > 0)
    ).select(
        "lang",
        "words",
        F.transform("classes", lambda proportion: proportion / total).alias("classes"),
        F.array_append("shares", 1 - _array_sum(F.col("shares"))).alias("shares"),
    )


def _compare_to_references(
    profiles: DataFrame, references: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Evaluate each profile against the reference that minimizes its worst distance-to-threshold ratio."""

    def compute_distances(reference: Column) -> Column:
        vocab_counts = F.transform(reference["words"], _word_frequency)
        word_counts = _let(
            vocab_counts.cast("array<double>"),
            lambda counts: F.array_append(
                counts, F.col("n_words") - _array_sum(counts)
            ),
        )
        return F.struct(
            reference["lang"].alias("nearest_lang"),
            jensen_shannon_distance(F.col("classes"), reference["classes"]).alias(
                "class_distance"
            ),
            jensen_shannon_distance(word_counts, reference["shares"]).alias(
                "word_distance"
            ),
        )

    def adjust_threshold(
        max_distance: float, n_bins: int, n_observations: Column
    ) -> Column:
        return F.sqrt(
            max_distance**2 + thresholds.chance_allowance * n_bins / n_observations
        )

    def with_threshold_ratio(distances: Column) -> Column:
        class_ratio = distances["class_distance"] / adjust_threshold(
            thresholds.max_class_distance, _N_CLASSES, F.col("word_chars")
        )
        word_ratio = distances["word_distance"] / adjust_threshold(
            thresholds.max_word_distance, thresholds.common_words, F.col("n_words")
        )
        return F.struct(
            F.greatest(class_ratio, word_ratio).alias("excess"),
            distances.alias("found"),
        )

    eligible_profiles = profiles.filter(
        F.col("n_words") >= max(thresholds.min_words, 1)
    )
    pairs = eligible_profiles.crossJoin(
        broadcast_if_small(references.select(F.struct("*").alias("reference")))
    )
    compared = with_columns_evaluated_once(
        pairs,
        compared=_let(compute_distances(F.col("reference")), with_threshold_ratio),
    )
    evaluated = profiles.join(
        compared.groupBy("key").agg(F.min("compared").alias("nearest")), "key", "left"
    )
    passes_rules = ~F.col("base_failed") & F.coalesce(
        F.col("nearest.excess") <= 1, F.lit(True)
    )
    return evaluated.select(
        "key", *_COUNT_COLUMNS, passes_rules.alias("kept"), "nearest.found.*"
    )
