"""Column expressions used by the operators; all are Spark built-ins."""

from apron.functions.columns import (
    flight_date,
    hhmm_to_minutes,
    is_blank,
    overlap,
    utc_date,
)

__all__ = ["flight_date", "hhmm_to_minutes", "is_blank", "overlap", "utc_date"]
