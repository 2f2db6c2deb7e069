"""Predefined jobs for the corpus operators. Each takes a Spark session and an input folder.

The folder contains ``documents.parquet`` and, for the jobs that need them, ``benchmark.parquet``,
``labels.parquet`` and ``pages.parquet``. Each job applies one operator to a whole table and reports
on every row, with digests in place of large outputs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.llm import (
    compression_classifier,
    decontamination,
    jaccard_join,
    licenses,
    packing,
    pseudonyms,
    quality_rules,
    sharding,
    suffix_dedup,
    tokenizing,
    warc,
)
from tapeloom.llm.frames import text_or_empty
from tapeloom.runtime import new_scratch_dir, ensure_parallelism

NUM_SHARDS = 16
SEQUENCE_TOKENS = 2048
MIN_GOOD_SCORE = 0.3

# Spark redacts config values from logs when the key contains "secret".
SECRET_CONFIG_KEY = "spark.tapeloom.pseudonyms.secret"
# Default for reproducible trial runs. Anyone can reverse pseudonyms generated with it.
PUBLIC_SECRET = "tapeloom-trial"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from the input folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table from the input folder."""
    return ensure_parallelism(read_table(spark, folder, "documents"))


def get_pseudonym_secret(spark: SparkSession) -> str:
    """Return the pseudonymization secret from the session config, defaulting to ``PUBLIC_SECRET``."""
    return spark.conf.get(SECRET_CONFIG_KEY, PUBLIC_SECRET)


def tokenize_with_checksums(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces and add a CRC-32 checksum of each piece's token ids."""
    pieces = tokenizing.tokenize_documents(docs, SEQUENCE_TOKENS)
    return pieces.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "ids"
    )


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and list the overlapping items."""
    docs = read_documents(spark, folder)
    benchmark = read_table(spark, folder, "benchmark")
    flagged = decontamination.flag_contaminated(docs, benchmark)
    return flagged.select(
        "doc_id", "contaminated", F.size("overlaps").alias("n_items"), "overlaps"
    )


def ngram_jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate class and the number of documents it is linked to."""
    classes = jaccard_join.assign_similarity_classes(read_documents(spark, folder))
    return classes.select("doc_id", "class_id", "n_links", "class_size")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses declared in each document, with the supporting statements."""
    docs = read_documents(spark, folder)
    scanned = licenses.fit(docs).scan(docs)
    return scanned.select(
        "doc_id", "licenses", F.size("statements").alias("n_statements"), "statements"
    )


def pii_pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudonymize PII in each document and return the new text with the replaced spans."""
    pseudonymized = pseudonyms.pseudonymize(
        read_documents(spark, folder), get_pseudonym_secret(spark)
    )
    return pseudonymized.select("doc_id", "text", F.size("pii").alias("n_pii"), "pii")


def rendezvous_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot, and the shard it would get if one more were added."""
    records = read_documents(spark, folder).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    shard_after_resize = sharding.shard_for_key(F.col("doc_id"), NUM_SHARDS + 1)
    return sharding.assign_shards(records, NUM_SHARDS).withColumn(
        "grown_shard", shard_after_resize
    )


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Assign a training sequence and offset to every token piece of every document."""
    return packing.pack_pieces(
        tokenize_with_checksums(read_documents(spark, folder)).drop("ids"),
        SEQUENCE_TOKENS,
    )


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Report the amount of duplicate text in each document, with a digest of the remaining bytes."""
    deduplicated = suffix_dedup.remove_repeated_substrings(
        read_documents(spark, folder)
    )
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def divergence_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts, distances to the nearest language reference, and ``kept`` flag."""
    evaluated = quality_rules.evaluate_quality(read_documents(spark, folder))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "nearest_lang",
        "class_distance",
        "word_distance",
    )


def compression_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's probability of being high quality, holding out 20% of the labels for evaluation."""
    docs = read_documents(spark, folder)
    labels = read_table(spark, folder, "labels")
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False)
    )
    scored = compression_classifier.fit(docs, labels.filter(~held_out)).score(docs)
    predicted = (F.col("score") >= MIN_GOOD_SCORE).cast("int")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "margin",
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to WARC files, read them back in chunks and return the record index."""
    archives = warc.write_pages(
        read_table(spark, folder, "pages"), new_scratch_dir(spark, "warc")
    )
    return warc.build_record_index(warc.read_chunks(archives)).drop(
        "record_id", "archive"
    )
