"""Licence detection with a paragraph classifier whose predictions are verified by template matching.

1. A paragraph's features are the unigrams and bigrams it shares with known licence statements.
2. A multinomial logistic regression scores each licence family, ``unknown`` (any other licence) and prose.
3. Scores are calibrated by temperature scaling on held-out examples, and the confidence threshold is set
   to reject nearly all prose and ``unknown`` examples.
4. A confident prediction is accepted if the paragraph contains most of one of that family's templates.
   Any other non-prose paragraph is labelled ``unknown`` for manual review.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.llm.frames import (
    attach,
    bounded_sample,
    with_columns_evaluated_once,
    nested_literal,
    create_literal_df,
    select_keyed_texts,
    tokenize_words,
    text_or_empty,
)
from tapeloom.llm.license_texts import (
    GRANT_TEMPLATES,
    HARD_NEGATIVES,
    LICENSE_NAMES,
    NOTICES,
    OTHER_LICENSE_NAMES,
)
from tapeloom.runtime import materialize

PROSE, UNKNOWN = "prose", "unknown"
FAMILIES = sorted({*LICENSE_NAMES, *NOTICES})
CLASSES = [PROSE, UNKNOWN, *FAMILIES]

# Split at blank lines or at line breaks that follow the end of a sentence, so line-wrapped notices stay intact.
_PARAGRAPH_BREAK_PATTERN = r"\n(?:\s*\n|(?<=[.!?]\n)|(?<=[.!?]\r\n))"
# N-grams made up only of these words carry no signal and are excluded from the vocabulary.
_STOP_WORDS = "a an and any are as at be by c for from in is it of on or that the this to was with".split()
# Sampled paragraphs that may mention a licence are excluded from the prose training examples.
_LICENSE_KEYWORD_PATTERN = r"(?i)licen[cs]|copyright|rights|rechte|droits|derechos|permi[st]|public domain|\bcc[ 0-]|gpl"
_TEMPERATURES = [0.4, 0.5, 0.6, 0.7, 0.85, 1.0, 1.25, 1.5, 2.0, 3.0]


@dataclass(frozen=True)
class LicenseModel:
    """A licence classifier and its templates. Model size depends only on the licence texts, not on the corpus."""

    grams: list[str]
    templates: dict[str, list[list[int]]]
    weights: list[list[float]]
    intercepts: list[float]
    temperature: float = 1.0
    min_confidence: float = 0.5

    def scan(self, docs: DataFrame, min_similarity: float = 0.7) -> DataFrame:
        """Return ``docs`` with their sorted, distinct ``licenses`` and the supporting ``statements``.

        Each statement has a zero-based ``paragraph`` index, a ``family`` (or ``unknown``), the classifier's
        ``best_guess`` (ties broken by name) and its ``confidence``, and ``similarity``, the fraction of the
        closest template's features found in the paragraph. Texts are not truncated. Texts with no statements,
        including null and empty ones, get empty arrays. Duplicate rows get identical results.
        """
        paragraphs = select_keyed_texts(docs).select(
            "key", F.posexplode(_split_paragraphs()).alias("paragraph", "text")
        )
        df = with_columns_evaluated_once(
            paragraphs, words=tokenize_words(F.col("text"))
        )
        df = self._with_chances(
            _with_features(df, ["key", "paragraph"], self.grams),
            F.lit(self.temperature),
        )

        family_probs = F.slice("chances", 3, len(FAMILIES))
        confidence = F.array_max(family_probs)
        prediction = F.element_at(
            nested_literal(FAMILIES, "array<string>"),
            F.array_position(family_probs, confidence).cast("int"),
        )
        df = with_columns_evaluated_once(
            df.filter(F.col("chances")[0] < 0.5),
            best_guess=prediction,
            confidence=confidence,
        )

        templates = F.element_at(
            nested_literal(self.templates, "map<string, array<array<int>>>"),
            F.col("best_guess"),
        )
        similarities = F.transform(
            templates, lambda x: F.size(F.array_intersect(x, "features")) / F.size(x)
        )
        df = with_columns_evaluated_once(df, similarity=F.array_max(similarities))

        is_confirmed = (F.col("confidence") >= self.min_confidence) & (
            F.col("similarity") >= min_similarity
        )
        family = (
            F.when(is_confirmed, F.col("best_guess")).otherwise(UNKNOWN).alias("family")
        )
        statement = F.struct(
            "paragraph", family, "best_guess", "confidence", "similarity"
        )
        statements = df.groupBy("key").agg(
            F.sort_array(F.collect_list(statement)).alias("statements")
        )
        scanned_docs = attach(docs, statements).withColumn(
            "statements", F.coalesce("statements", F.array())
        )
        return scanned_docs.withColumn(
            "licenses", F.sort_array(F.array_distinct("statements.family"))
        )

    def _with_chances(self, df: DataFrame, temperature: Column) -> DataFrame:
        """Add ``chances``, the softmax probability of each class in ``CLASSES`` given ``features``."""
        weights = nested_literal(self.weights, "array<array<double>>")
        scores = F.aggregate(
            "features",
            nested_literal(self.intercepts, "array<double>"),
            lambda acc, feature: F.zip_with(
                acc, weights[feature], lambda total, weight: total + weight
            ),
        )
        exp_scores = F.transform(
            "scores", lambda score: F.exp((score - F.array_max("scores")) / temperature)
        )
        df = with_columns_evaluated_once(
            with_columns_evaluated_once(df, scores=scores), odds=exp_scores
        )
        df = with_columns_evaluated_once(
            df, all_odds=F.aggregate("odds", F.lit(0.0), lambda acc, x: acc + x)
        )
        return with_columns_evaluated_once(
            df, chances=F.transform("odds", lambda x: x / F.col("all_odds"))
        )


def fit(
    docs: DataFrame,
    *,
    prose_paragraphs: int = 2000,
    examples_per_class: int = 400,
    false_positive_rate: float = 0.01
) -> LicenseModel:
    """Train on augmented licence texts, with at most ``prose_paragraphs`` negatives sampled from ``docs``.

    The sample helps the model learn which licence terms are common in this corpus; it may be empty.
    ``false_positive_rate`` is the fraction of held-out prose and ``unknown`` examples allowed to reach
    the confidence threshold.
    """
    spark = docs.sparkSession
    statements = _build_labeled_statements(spark, examples_per_class)
    license_ngrams = _explode_ngrams(
        statements.filter(F.col("label") != CLASSES.index(PROSE)), []
    )
    has_content_word = F.exists(
        F.split("gram", " "), lambda word: ~word.isin(_STOP_WORDS)
    )
    ngrams = sorted(
        row.gram for row in license_ngrams.filter(has_content_word).distinct().collect()
    )

    examples = _augment_statements(statements).unionByName(
        _sample_prose(docs, prose_paragraphs)
    )
    # There are only a few thousand examples, so use one sorted partition to make the weights deterministic.
    examples = _with_features(examples, ["example", "label"], ngrams)
    examples = materialize(examples.repartition(1).sortWithinPartitions("example"))
    is_holdout = F.pmod("example", F.lit(4)) == 0
    model = LicenseModel(
        ngrams,
        _build_templates(spark, ngrams),
        *_fit_logistic_regression(examples.filter(~is_holdout), len(ngrams))
    )
    return _calibrate_model(model, examples.filter(is_holdout), false_positive_rate)


def _split_paragraphs() -> Column:
    return F.split(text_or_empty(), _PARAGRAPH_BREAK_PATTERN)


def _explode_ngrams(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode ``words`` into one row per unigram and bigram."""
    exploded = df.select(*keys, "words", F.posexplode("words").alias("at", "word"))
    bigram = F.concat("word", F.lit(" "), F.get("words", F.col("at") + 1))
    return exploded.select(
        *keys, F.explode(F.array("word", bigram)).alias("gram")
    ).filter(F.col("gram").isNotNull())


def _with_features(
    df: DataFrame, keys: Sequence[str], ngrams: Sequence[str]
) -> DataFrame:
    """Return the sparse ``features`` for each key. Rows with no features are treated as prose and dropped."""
    rows = [
        {"gram": ngram, "feature": feature_idx}
        for feature_idx, ngram in enumerate(ngrams)
    ]
    vocabulary = create_literal_df(df.sparkSession, rows, "gram: string, feature: int")
    matched_ngrams = _explode_ngrams(df, keys).join(F.broadcast(vocabulary), "gram")
    return matched_ngrams.groupBy(*keys).agg(
        F.sort_array(F.collect_set("feature")).alias("features")
    )


def _build_labeled_statements(
    spark: SparkSession, examples_per_class: int
) -> DataFrame:
    """Return each reference statement's ``words``, ``label`` and number of ``copies`` for class balancing."""
    names = {**LICENSE_NAMES, UNKNOWN: OTHER_LICENSE_NAMES}
    notices = {**NOTICES, PROSE: HARD_NEGATIVES}
    rows = []
    for label, class_name in enumerate(CLASSES):
        grants = [
            template.format(name)
            for template in GRANT_TEMPLATES
            for name in names.get(class_name, [])
        ]
        text_groups = [texts for texts in (grants, notices.get(class_name)) if texts]
        for texts in text_groups:
            copies = -(-examples_per_class // (len(text_groups) * len(texts)))
            rows += [{"label": label, "text": text, "copies": copies} for text in texts]
    statements = create_literal_df(spark, rows, "label: int, text: string, copies: int")
    return statements.withColumn("words", tokenize_words(F.col("text")))


def _augment_statements(statements: DataFrame) -> DataFrame:
    """Oversample the statements, dropping about 10% of the words in long ones to simulate inexact quotations."""
    oversampled = statements.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )
    oversampled = oversampled.withColumn("example", F.xxhash64("text", "copy"))
    is_short = F.size("words") < 20
    retained_words = F.filter(
        "words",
        lambda _, i: is_short | (F.pmod(F.xxhash64("example", i), F.lit(10)) > 0),
    )
    return oversampled.select("example", "label", retained_words.alias("words"))


def _sample_prose(docs: DataFrame, sample_size: int) -> DataFrame:
    """Sample one paragraph from each of at most ``sample_size`` documents as prose examples."""
    texts = with_columns_evaluated_once(
        docs.select("text"), paragraphs=_split_paragraphs()
    )
    paragraph = F.get("paragraphs", F.pmod(F.hash("text"), F.size("paragraphs")))
    sample = bounded_sample(
        texts.select(paragraph.alias("text")), sample_size, docs.count()
    )
    return sample.filter(~F.col("text").rlike(_LICENSE_KEYWORD_PATTERN)).select(
        F.xxhash64("text").alias("example"),
        F.lit(CLASSES.index(PROSE)).alias("label"),
        tokenize_words(F.col("text")).alias("words"),
    )


def _build_templates(
    spark: SparkSession, ngrams: Sequence[str]
) -> dict[str, list[list[int]]]:
    """Return the features of each licence name and notice, grouped by family."""
    rows = [
        {"family": name, "text": text}
        for source in (LICENSE_NAMES, NOTICES)
        for name in source
        for text in source[name]
    ]
    df = create_literal_df(spark, rows, "family: string, text: string").withColumn(
        "words", tokenize_words(F.col("text"))
    )
    templates = _with_features(df, ["family", "text"], ngrams)
    return dict(templates.groupBy("family").agg(F.collect_list("features")).collect())


def _fit_logistic_regression(
    examples: DataFrame, n_features: int
) -> tuple[list[list[float]], list[float]]:
    """Fit the classifier and return its weights (by feature, then class) and per-class intercepts."""
    vectorizer = CountVectorizerModel.from_vocabulary(
        [str(n) for n in range(n_features)], "terms", "vector"
    )
    vectors = vectorizer.transform(
        examples.withColumn("terms", F.col("features").cast("array<string>"))
    )
    estimator = LogisticRegression(
        featuresCol="vector", regParam=1e-4, standardization=False, maxIter=60
    )
    model = estimator.fit(vectors)
    return (
        model.coefficientMatrix.toArray().T.round(4).tolist(),
        model.interceptVector.toArray().round(4).tolist(),
    )


def _calibrate_model(
    model: LicenseModel, holdout: DataFrame, false_positive_rate: float
) -> LicenseModel:
    """Return the model with the temperature that minimizes log loss and the corresponding confidence threshold."""
    trials = holdout.withColumn(
        "temperature", F.explode(nested_literal(_TEMPERATURES, "array<double>"))
    )
    confidence = F.array_max(F.slice("chances", 3, len(FAMILIES)))
    negative_confidence = F.when(
        F.col("label") <= CLASSES.index(UNKNOWN), F.round(confidence, 3)
    )
    metrics = (
        model._with_chances(trials, F.col("temperature"))
        .groupBy("temperature")
        .agg(
            F.avg(-F.log(F.get("chances", "label") + 1e-12)).alias("loss"),
            F.percentile(negative_confidence, 1 - false_positive_rate).alias(
                "threshold"
            ),
        )
    )
    best = min(metrics.collect(), key=lambda row: row.loss)
    return replace(
        model,
        temperature=best.temperature,
        min_confidence=max(model.min_confidence, best.threshold),
    )
