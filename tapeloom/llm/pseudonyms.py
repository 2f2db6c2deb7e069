"""Format-preserving PII pseudonymization using a keyed Feistel permutation.

Each identifier is validated, encoded as a number within its format, permuted and decoded. A card
number maps to another valid card number and a date to another date. Equal values get equal pseudonyms
across documents and runs, with no lookup table to build, shuffle or secure.

========== ============================================== ==========================================
Kind       Valid if                                       Preserved, in addition to separators
========== ============================================== ==========================================
card       13 to 19 digits with a valid Luhn check digit  first digit
iban       valid modulo-97 check digits                   country
ssn        area, group and serial that can be issued
date       a day from 1900 to 2099, in digits or English  layout, width of each field
ipv4       four octets without leading zeros              length of each octet
ipv6       an address of three or more explicit groups    first group, class of each character
mac        six pairs of hexadecimal digits                class of each character
phone      North American format, or + and 8 to 15 digits prefix before the last ten digits
email      local part and dotted domain                   top-level domain, case, non-ASCII letters
secret     non-word value of a password, token or key     class of each character
access_key a known prefix and 16 or more characters       prefix, class of each character
========== ============================================== ==========================================
"""

import hashlib
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.llm.frames import with_struct_fields
from tapeloom.llm.kernels.feistel import step
from tapeloom.llm.kernels.identifiers import replace_identifiers

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def pseudonymize(docs: DataFrame, secret: str, spans_col: str = "pii") -> DataFrame:
    """Replace identifiers in ``text`` with pseudonyms and list their spans in ``spans_col``.

    Each span has a ``kind`` and zero-based ``start`` and ``end`` character offsets (end exclusive). Text
    length is preserved, so offsets apply to both input and output. Numbers that fail validation are unchanged.
    Null text stays null, and null or empty text has no spans. Rows are processed independently and in full, so
    long texts, duplicate rows and null ids need no special handling. Anyone with ``secret`` can reverse the change.
    """
    return _replace(docs, secret, spans_col, 1)


def restore(docs: DataFrame, secret: str, spans_col: str = "pii") -> DataFrame:
    """Undo ``pseudonymize``, given the same secret."""
    return _replace(docs, secret, spans_col, -1)


def _replace(docs: DataFrame, secret: str, spans_col: str, direction: int) -> DataFrame:
    if not secret:
        raise ValueError("pseudonyms need a secret")
    keyed_step = partial(
        step, hashlib.sha256(secret.encode()).digest(), direction=direction
    )

    @F.arrow_udf(
        f"struct<text: string, `{spans_col}`: array<struct<kind: string, start: long, end: long>>>"
    )
    def replace_batch(texts: pa.Array) -> pa.Array:
        results = (
            (
                replace_identifiers(text.as_py(), keyed_step)
                if text.is_valid
                else (None, [])
            )
            for text in texts
        )
        return pa.array(
            results,
            pa.struct({"text": pa.string(), spans_col: _SPANS_TYPE}),
            size=len(texts),
        )

    return with_struct_fields(docs, replace_batch("text"))
