"""Reading delivered files, stamping lineage and writing the layer tables."""

from apron.sources.files import (
    export_csv,
    overwrite_partitions,
    read_delivered,
    read_table,
    stamp_lineage,
    write_table,
)
from apron.sources.feeds import land_feed_rows, run_dates

__all__ = [
    "export_csv",
    "land_feed_rows",
    "overwrite_partitions",
    "read_delivered",
    "read_table",
    "run_dates",
    "stamp_lineage",
    "write_table",
]
