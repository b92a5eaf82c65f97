"""Default parameters of the packaged jobs in ``apron.jobs``.

The historical extract is loaded once, before the first daily feed arrives; its
rows carry this load time and the delivered file's name as lineage.
"""

from __future__ import annotations

import datetime as dt

# When the historical extract was loaded into Bronze; earlier than every feed.
HISTORY_LOAD_TIME = dt.datetime(2025, 3, 28, 0, 0, tzinfo=dt.timezone.utc)

# Largest tolerated growth of a flight date already in Silver, as a fraction.
MAX_GROWTH = 0.01

# Rows kept by the duplicate sample.
SAMPLE_ROWS = 50


def delivered_name(table: str) -> str:
    """Lineage name of a delivered table: its file name in the landing folder."""
    return f"{table}.parquet"
