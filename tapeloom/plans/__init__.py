"""Preconfigured job entry points: each takes a session and an input directory and returns a DataFrame.

The input directory follows the ``Dataset`` layout and is never modified. Plans that write output use a
new directory under ``spark.checkpoint.dir`` and return the data read back from it. To use other
parameters or locations, call the underlying function directly.
"""

from datetime import date, datetime, timezone

# Plans use fixed timestamps instead of the current time so that results are reproducible.
BOOKS_AS_OF = datetime(2025, 3, 10, 0, 30, tzinfo=timezone.utc)
CHECKED_AT = datetime(2025, 3, 6, 0, 45, tzinfo=timezone.utc)
RETENTION_START = date(2025, 3, 5)
PUBLISHED_AT = datetime(2025, 3, 10, 1, tzinfo=timezone.utc)
TRAIN_CUTOFF = datetime(2025, 3, 6, tzinfo=timezone.utc)

# Datatypes that have stored tables in the input directory.
EXPORTED_DATATYPES = ("l2", "trades", "factors")
