"""Column expressions for clocks, dates, blanks and interval overlaps.

Every helper returns a native ``Column`` built from ``pyspark.sql.functions``,
so the expressions stay inside whole-stage code generation and no Python runs
per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from apron.schema import MINUTES_PER_DAY


def _col(column: str | Column) -> Column:
    return F.col(column) if isinstance(column, str) else column


def hhmm_to_minutes(column: str | Column) -> Column:
    """Minutes after midnight of a clock packed as HHMM in an integer.

    ``q`` is the value divided by 100 truncated toward zero, ``r`` the rest
    (with the sign of the value), and the result is ``(60q + r)`` remainder
    1440, again with the sign of the dividend. So 1435 gives 875, 2400 gives 0
    (midnight written as the end of the day), out-of-range clocks are accepted
    as they come (1275 gives 795) and NULL stays NULL.
    """
    value = _col(column).cast("int")
    rest = value % 100
    hours = ((value - rest) / 100).cast("int")
    return ((hours * 60 + rest) % MINUTES_PER_DAY).cast("int")


def flight_date(
    year: str | Column = "YEAR", month: str | Column = "MONTH", day: str | Column = "DAY"
) -> Column:
    """Calendar date from its parts; NULL when a part is NULL.

    An impossible date such as 30 February fails the query whatever the ANSI
    setting of the session, because a silently NULL date would drop flights
    from every later report.
    """
    y, m, d = _col(year), _col(month), _col(day)
    made = F.make_date(y, m, d)
    return F.when(
        y.isNotNull() & m.isNotNull() & d.isNotNull() & made.isNull(),
        F.raise_error(F.lit("impossible flight date in YEAR, MONTH, DAY")),
    ).otherwise(made)


def is_blank(column: str | Column) -> Column:
    """True when a value is NULL or empty once cast to text and trimmed of spaces.

    Only the space character is trimmed: a tab is content, and a number is
    blank only when NULL. The type is known when Spark plans the query, so whole
    numbers are not turned into text.
    """
    value = _col(column)
    is_text = ~F.typeof(value).isin("tinyint", "smallint", "int", "bigint")
    return value.isNull() | (is_text & (F.trim(value.cast("string")) == F.lit("")))


def overlap(start: str | Column, end: str | Column, low: int, high: int) -> Column:
    """Minutes of the interval ``[start, end)`` inside ``[low, high)``, never negative.

    Callers must drop NULL intervals first: ``least`` and ``greatest`` skip
    NULLs, which would turn a NULL interval into the whole window.
    """
    return F.greatest(
        F.least(_col(end), F.lit(high)) - F.greatest(_col(start), F.lit(low)),
        F.lit(0),
    )


def utc_date(timestamp: str | Column) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    seconds = F.unix_seconds(_col(timestamp).cast("timestamp"))
    return F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))
