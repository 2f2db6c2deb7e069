"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu é".split()
_STOP_WORDS = "the of and to in is that for it with as was".split()

CLASHING_COLUMNS = [
    "key",
    "KEY_",
    "found",
    "record",
    "words",
    "data",
    "row_no",
    "rank",
    "size",
    "identity",
    "a.b c",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words and stop words. Texts from different seeds share no long passage."""
    rng, words = random.Random(seed), []
    for i in range(num_words):
        word = (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        words.append(
            word.capitalize() if i % 12 == 0 else f"{word}." if i % 12 == 11 else word
        )
    return " ".join(words)


def substitute_words(text: str, positions: Sequence[int]) -> str:
    """Replace the words at the given positions with placeholder words."""
    return " ".join(
        f"other{i}x{positions[0]}" if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


def make_documents(
    spark: SparkSession, rows: Sequence[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a (doc_id, text) DataFrame with three partitions."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blank and very long texts, a duplicate row, and an ID shared by two texts."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\r\n "),
        (None, None),
        (None, generate_text(9004, 90)),
        (None, generate_text(9005, 90)),
        (9006, generate_text(9006, 90)),
        (9006, generate_text(9006, 90)),
        (9007, generate_text(9007, 90)),
        (9007, generate_text(9008, 90)),
        (9009, "語😀 \x00 İß ǅ"),
        (9010, generate_text(9010, 40_000)),
    ]


def with_clashing_columns(docs: DataFrame, *output_cols: str) -> DataFrame:
    """Add columns set to "mine" whose names collide with the operators' internal columns and ``output_cols``."""
    return docs.selectExpr(
        "*", *(f"'mine' as `{name}`" for name in (*CLASHING_COLUMNS, *output_cols))
    )


def assert_clashing_columns_kept(rows: Sequence[dict]) -> None:
    """Assert that every row preserves the ``CLASHING_COLUMNS`` added by ``with_clashing_columns``."""
    assert {row[name] for row in rows for name in CLASHING_COLUMNS} == {"mine"}
