"""Feed constants and job defaults. Durations are in microseconds."""

from collections.abc import Sequence
from dataclasses import dataclass

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

EXCHANGES = ("alder", "birch")
CHANNELS = ("book", "trades", "ticker")

# Stored datatypes and the prefix of their topic names.
DATATYPES = ("trades", "l2", "ticker", "factors")
TOPIC_PREFIX = "crypto"

INSTRUMENT = ["exchange", "symbol"]

# Number of levels per side to store, and to include in the volume imbalance.
BOOK_DEPTH = 30
IMBALANCE_LEVELS = 5

# Minimum interval between an instrument's factor rows.
FACTOR_INTERVAL = SECOND

# Lookback window for data quality checks.
LOOKBACK = HOUR

# Threshold at which an idle feed is considered paused and a value is considered stale.
STALE_AFTER = 5 * SECOND

# Maximum input per micro-batch, so that a stream commits progress while working through a backlog.
BATCH_BYTES = 64 * 2**30

# Default file stream options. Without maxFileAge, Spark would skip files over a week older than
# the latest one, such as restored recordings.
STREAM_DEFAULTS = {"maxFileAge": "1000000d", "maxBytesPerTrigger": str(BATCH_BYTES)}


@dataclass(frozen=True)
class Subscription:
    """The subset of the feed that a job consumes. Omit ``symbols`` to include all symbols."""

    exchanges: Sequence[str] = EXCHANGES
    symbols: Sequence[str] | None = None
    channels: Sequence[str] = CHANNELS

    def __post_init__(self) -> None:
        unknown = sorted(set(self.channels) - set(CHANNELS))
        if unknown:
            raise ValueError(
                f"unknown channels {unknown}; the feed has {list(CHANNELS)}"
            )


def table_name(exchange: str, datatype: str) -> str:
    """Return the table name for an exchange and datatype."""
    return f"{exchange}_{'l2_book' if datatype == 'l2' else datatype}"


def topic_name(exchange: str, datatype: str) -> str:
    """Return the topic name for an exchange and datatype."""
    return f"{TOPIC_PREFIX}.{exchange}.{datatype}"
