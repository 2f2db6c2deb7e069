"""A quality classifier that compares how well two dictionaries compress a text.

One zstandard dictionary is trained on good texts and one on bad texts. A text's *margin* is its compressed
size with the bad dictionary minus its compressed size with the good one, divided by its uncompressed size.
Isotonic regression on held-out texts (Zadrozny and Elkan, 2002) calibrates the margin to a probability.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.llm.frames import (
    bounded_sample,
    with_columns_evaluated_once,
    document_key,
    select_keyed_texts,
    text_or_empty,
    with_struct_fields,
)
from tapeloom.llm.kernels.compression import (
    COMPRESSION_LEVEL,
    split_into_blocks,
    make_margin_scorer,
)
from tapeloom.runtime import materialize, union_all

# Hold out every Nth example from dictionary training for calibration.
_CALIBRATION_STRIDE = 3


@dataclass(frozen=True)
class CompressionModel:
    """Two trained dictionaries and a monotonic calibration curve from ``margins`` to probabilities (``chances``)."""

    good: bytes
    bad: bytes
    margins: Sequence[float]
    chances: Sequence[float]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add each document's full-text ``margin`` and its ``score``, the probability that it is good.

        The text is the only feature, so identical texts get the same score. Null or empty text has a margin of 0.
        """
        dictionaries = (self.good, self.bad)
        calibration_curve = (self.margins, self.chances)

        @F.arrow_udf("struct<margin: double, score: double>")
        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            compute_margin = make_margin_scorer(*dictionaries)
            for texts in batches:
                margins = np.array(
                    [compute_margin(text.as_py()) for text in texts], np.float64
                )
                yield pa.StructArray.from_arrays(
                    [margins, np.interp(margins, *calibration_curve)],
                    ["margin", "score"],
                )

        return with_struct_fields(docs, score_batches(text_or_empty().cast("binary")))


def fit(
    docs: DataFrame,
    labels: DataFrame,
    *,
    examples_per_class: int = 3000,
    example_bytes: int = 8192,
    dictionary_bytes: int = 32768,
) -> CompressionModel:
    """Train a model on the documents labelled 1 (good) or 0 (bad) in ``labels`` (``doc_id``, ``quality``).

    At most ``examples_per_class`` documents are sampled per class, and each contributes an excerpt of up to
    ``example_bytes`` from a hash-derived offset. These two limits bound the data collected to the driver.
    Null IDs and labels are ignored, duplicates count once, and IDs with conflicting labels are excluded.
    If there are too few examples for calibration, every text scores the smoothed prior of the good class.
    """
    mean_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
    )
    labelled_df = materialize(
        docs.select("doc_id", document_key().alias("key"))
        .join(mean_labels, "doc_id")
        .drop("doc_id")
    )
    class_dfs = [labelled_df.filter(F.col("quality") == label) for label in (0, 1)]
    sampled_df = union_all(
        bounded_sample(df, examples_per_class, df.count()) for df in class_dfs
    )

    texts = with_columns_evaluated_once(
        select_keyed_texts(docs).join(F.broadcast(sampled_df), "key"),
        data=F.col("text").cast("binary"),
    )
    offset = F.pmod(
        "key.text_hash", F.greatest(F.length("data") - example_bytes, F.lit(0)) + 1
    ).cast("int")
    excerpts = texts.select(
        "key", "quality", F.substring("data", offset + 1, example_bytes).alias("data")
    )
    # Sort by hash for a pseudorandom order that is reproducible across runs.
    examples = sorted(
        excerpts.select("key.text_hash", "quality", "data").distinct().collect()
    )
    bad_texts, good_texts = (
        [bytes(row.data) for row in examples if row.quality == label]
        for label in (0, 1)
    )
    return _fit_examples(
        good_texts,
        bad_texts,
        dictionary_bytes,
        *(df.count() for df in reversed(class_dfs)),
    )


def _fit_examples(
    good_texts: list[bytes],
    bad_texts: list[bytes],
    dictionary_bytes: int,
    n_good: int,
    n_bad: int,
) -> CompressionModel:
    if min(len(good_texts), len(bad_texts)) < 2:
        return CompressionModel(b"", b"", [0.0], [(n_good + 1) / (n_good + n_bad + 2)])
    dictionaries = [
        _train_dictionary(
            [text for i, text in enumerate(texts) if i % _CALIBRATION_STRIDE],
            dictionary_bytes,
        )
        for texts in (good_texts, bad_texts)
    ]
    compute_margin = make_margin_scorer(*dictionaries)
    points = []
    for texts, label, class_size in [(good_texts, 1, n_good), (bad_texts, 0, n_bad)]:
        holdout = texts[::_CALIBRATION_STRIDE]
        # Sampling was stratified by class, so weight the examples to restore the original class balance.
        points += [
            (compute_margin(text), label, class_size / len(holdout)) for text in holdout
        ]
    margins, positive_rates = _fit_isotonic_regression(points)
    # A finite sample cannot justify probabilities of 0 or 1. Smooth with a ramp so the curve is strictly increasing.
    smoothing = 2 / (len(points) + 2)
    probabilities = (1 - smoothing) * positive_rates + smoothing * np.linspace(
        0.25, 0.75, len(positive_rates)
    )
    return CompressionModel(*dictionaries, margins.tolist(), probabilities.tolist())


def _train_dictionary(texts: Sequence[bytes], size: int) -> bytes:
    samples = [block for text in texts for block in split_into_blocks(text)]
    try:
        return zstandard.train_dictionary(
            size, samples, k=200, d=6, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few blocks, so fall back to a raw-content dictionary.
        return b"".join(samples)[-size:]


def _fit_isotonic_regression(
    points: Sequence[tuple[float, int, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators (PAVA) on (margin, label, weight) points and return each pool's weighted means."""
    pools = []
    for margin, label, weight in sorted(
        points, key=lambda point: (point[0], -point[1])
    ):
        means = np.array([margin, label])
        while pools and (pools[-1][0][1] > means[1] or pools[-1][0][0] >= means[0]):
            prev_means, prev_weight = pools.pop()
            means, weight = (
                np.average([prev_means, means], 0, [prev_weight, weight]),
                prev_weight + weight,
            )
        pools.append((means, weight))
    margins, positive_rates = np.transpose([means for means, _ in pools])
    return margins, positive_rates
