"""Validation of reconstructed order books against exchange-provided checksums."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.config import INSTRUMENT
from tapeloom.operators.book_replay import replay
from tapeloom.operators.kernels.decimals import join_decimals
from tapeloom.runtime import broadcast_if_small

CHECKSUM_DEPTH = 25


def interleaved_crc32() -> Column:
    """Compute a common exchange checksum: the signed CRC-32 of ``bid:amount:ask:amount:...``, best level first.

    Numbers use their shortest decimal representation, without an exponent.
    """

    @F.arrow_udf("string")
    def serialize(numbers: pa.Array) -> pa.Array:
        return join_decimals(numbers, ":")

    numbers = "array_compact(flatten(zip_with(bids, asks, (b, a) -> array(b.price, b.amount, a.price, a.amount))))"
    return F.shiftright(
        F.shiftleft(F.crc32(serialize(F.expr(numbers)).cast("binary")), 32), 32
    ).cast("string")


def audit_checksums(
    messages: DataFrame,
    checksum_fn: Callable[[], Column] = interleaved_crc32,
    depth: int = CHECKSUM_DEPTH,
) -> DataFrame:
    """Return each replayed message that has a checksum, with the recomputed checksum and a ``verdict``.

    ``checksum_fn`` computes the exchange's checksum from the top ``depth`` ``bids`` and ``asks``. A book is
    correct immediately after a snapshot, so snapshots are used to validate that function. If more than half of
    an instrument's snapshots match, each message is ``ok`` or ``drifted``; otherwise all are ``unverifiable``.
    """

    def compute_checksums(df: DataFrame) -> DataFrame:
        books = replay(
            df, top=depth, keep=["is_snapshot", "checksum"], only="checksum is not null"
        )
        return books.withColumn("computed_checksum", checksum_fn())

    snapshots = compute_checksums(
        messages.filter("is_snapshot and checksum is not null")
    )
    snapshot_checks = snapshots.groupBy(*INSTRUMENT).agg(
        F.expr("2 * count_if(checksum = computed_checksum) > count(*) as fits")
    )
    verdict = "if(fits, if(checksum = computed_checksum, 'ok', 'drifted'), 'unverifiable') as verdict"
    joined = compute_checksums(messages).join(
        broadcast_if_small(snapshot_checks), INSTRUMENT, "left"
    )
    return joined.selectExpr(
        "msg_no", *INSTRUMENT, "is_snapshot", "checksum", "computed_checksum", verdict
    )
