"""As-of join: match each row to the latest source row at or before its timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.functions.times import micros_between
from tapeloom.operators.slices import (
    COPY_NO_COL,
    Slices,
    duplicate_tiebreaker,
    agg_through_current,
)
from tapeloom.runtime import union_all


def asof_join(
    left_df: DataFrame,
    keys: Sequence[str],
    time: str,
    *,
    within: int | None = None,
    **sources: DataFrame,
) -> DataFrame:
    """Add a struct column per source, holding its latest row with the same join key at or before ``time``.

    The struct is named after the source and holds the timestamp followed by the source's other columns.
    Timestamp ties are broken by taking the greatest struct. The struct is null if there is no match, or
    if the match's age is ``within`` microseconds or more.

    Both sides are unioned, sorted by time and forward-filled. This avoids a range join, so the cost
    does not depend on the density of either side.
    """
    tagged_left = left_df.withColumns(
        {"_asks": F.lit(True), COPY_NO_COL: duplicate_tiebreaker(left_df)}
    )
    unioned = union_all(
        [
            tagged_left,
            *(
                _pack_source(source, keys, time, name)
                for name, source in sources.items()
            ),
        ]
    )
    slices = Slices.balanced(unioned, keys, [time, "_asks", COPY_NO_COL])
    filled = slices.running(
        unioned, **{name: agg_through_current(F.max, name) for name in sources}
    )
    joined = filled.filter("_asks").select(*left_df.columns, *sources)
    if within is None:
        return joined
    return joined.withColumns(
        {
            name: F.when(micros_between(f"{name}.{time}", time) < within, F.col(name))
            for name in sources
        }
    )


def _pack_source(
    source: DataFrame, keys: Sequence[str], time: str, name: str
) -> DataFrame:
    value_cols = [
        column for column in source.columns if column not in (*keys, time, COPY_NO_COL)
    ]
    return source.filter(F.col(time).isNotNull()).select(
        *keys,
        time,
        F.lit(False).alias("_asks"),
        duplicate_tiebreaker(source),
        F.struct(time, *value_cols).alias(name),
    )
