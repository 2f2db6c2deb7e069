"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the input directory.
All stages except the last preserve the document schema. Set ``spark.tapeloom.pseudonyms.secret``
for real data, and ``TOKENIZER_DIR`` to the tokenizer directory.
"""

from pyspark.sql import DataFrame, SparkSession

from tapeloom.llm import (
    decontamination,
    jaccard_join,
    packing,
    pseudonyms,
    quality_rules,
)
from tapeloom.llm.frames import unique_column_name
from tapeloom.llm.plans import (
    SEQUENCE_TOKENS,
    tokenize_with_checksums,
    get_pseudonym_secret,
    read_documents,
    read_table,
)
from tapeloom.llm.scratch import ScratchDir


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    return quality_rules.drop_rejected(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each group of exact or near duplicates."""
    return jaccard_join.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms, preserving text length."""
    spans_col = unique_column_name(docs, "pii")
    return pseudonyms.pseudonymize(docs, get_pseudonym_secret(spark), spans_col).drop(
        spans_col
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a training sequence and its token IDs."""
    packed = packing.pack_pieces(tokenize_with_checksums(docs), SEQUENCE_TOKENS)
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("quality_rules", drop_low_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("pii_pseudonyms", pseudonymize),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    scratch = ScratchDir(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = scratch.table(stage(spark, docs, sf_dir))
        scratch.drop(previous_docs)
    return docs
