"""Compare rows that have no unique key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.config import INSTRUMENT, MINUTE
from tapeloom.functions.times import interval_index
from tapeloom.runtime import materialize

# (instrument, minute) pairs are hashed into this many buckets to bound the broadcast size.
NUM_HASH_BUCKETS = 2**22


def count_occurrences(
    incoming: DataFrame, stored: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each distinct incoming row with its ``offered`` and ``stored`` counts. Comparison is null-safe.

    Aggregating the union counts duplicates before the shuffle, whereas a join would multiply them.
    Stored rows are first pruned to the (instrument, minute) buckets present in the incoming data.
    """
    candidates = materialize(incoming.select(*columns))
    bucket = F.pmod(
        F.xxhash64(*INSTRUMENT, interval_index("event_ts", MINUTE)),
        F.lit(NUM_HASH_BUCKETS),
    )
    candidate_buckets = F.broadcast(candidates.select(bucket.alias("_cell")).distinct())
    stored = stored.join(candidate_buckets, bucket == F.col("_cell"), "left_semi")
    combined = candidates.withColumn("is_offer", F.lit(True)).union(
        stored.select(*columns, F.lit(False))
    )
    counts = combined.groupBy(*columns).agg(
        F.expr("count_if(is_offer) as offered"),
        F.expr("count_if(not is_offer) as stored"),
    )
    return counts.filter("offered > 0")
