"""Sources and sinks of the layer tables.

Delivered files are read as CSV (types declared by column name) or Parquet. Layer
tables are Parquet; Silver and Gold are partitioned by ``FLIGHT_DATE`` so that
the daily update rewrites only the dates a feed touches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from apron.schema import DELIVERED_TYPES, INGESTED_AT, SOURCE


#: Stands for a quoted empty field while a CSV file is read, to tell it from an empty one.
_EMPTY_TEXT = "\0"
ROWS_PER_FILE = 200_000


def read_delivered(
    spark: SparkSession, path: str, file_format: str = "parquet", types: Mapping[str, str] = DELIVERED_TYPES
) -> DataFrame:
    """Read a delivered file as it is; a missing path fails the read. Parquet carries its schema.

    ``types`` gives the types of CSV columns by name, so ``0005`` becomes 5 in an integer
    column. The header may list columns in any order; the result has them in the order of
    ``types``, then any others as text. An empty field is NULL and a quoted empty one is empty
    text. Quoted text may hold quotes (doubled) and line breaks. As a record can span lines,
    one task reads each file: deliver large tables as a folder of files. A number that can't
    be read fails the job.
    """
    if file_format != "csv":
        return spark.read.format(file_format).load(path)
    rows = spark.read.csv(path, header=True, multiLine=True, quote='"', escape='"', emptyValue=_EMPTY_TEXT)
    given = {c.upper(): c for c in rows.columns}

    def value(name: str) -> Column:
        field = F.col(f"`{given[name]}`")
        if types.get(name, "string") != "string":
            return F.nullif(field, F.lit(_EMPTY_TEXT)).cast(types[name]).alias(name)
        return F.when(field == _EMPTY_TEXT, F.lit("")).otherwise(field).alias(name if name in types else given[name])

    return rows.select(*(value(c) for c in types if c in given), *(value(c) for c in given if c not in types))


def _timestamp(value: dt.datetime | str | Column) -> Column:
    if isinstance(value, Column):
        return value.cast("timestamp")
    if isinstance(value, dt.datetime):
        return F.lit(value).cast("timestamp")
    return F.to_timestamp(F.lit(value))


def stamp_lineage(
    df: DataFrame,
    load_time: dt.datetime | str | Column,
    source: str | Column,
) -> DataFrame:
    """Append ``INGESTED_AT`` and ``SOURCE`` after every delivered column.

    Both are arguments (a literal or a column), so a rerun with the same
    arguments lands byte-identical rows.
    """
    source_col = source if isinstance(source, Column) else F.lit(source)
    return df.withColumns(
        {INGESTED_AT: _timestamp(load_time), SOURCE: source_col.cast("string")}
    )


def write_table(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    rebalance: bool = False,
) -> None:
    """Write a layer table as Parquet, replacing whatever was at ``path``.

    With ``rebalance`` the rows are spread by the partition column first, so
    each date gets a few well-sized files instead of one per task and date.
    """
    if partition_by is not None and rebalance:
        df = df.hint("rebalance", partition_by)
    # With files of bounded length, a task that reads several can sort their rows in memory.
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static").option("maxRecordsPerFile", ROWS_PER_FILE)
    if partition_by is not None:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: str, rebalance: bool = True) -> None:
    """Replace only the partitions of ``path`` that ``df`` has rows for.

    Spark writes the new files to a staging area and swaps each touched
    partition at commit; partitions without rows in ``df`` are left alone.
    ``rebalance`` spreads rows by partition into well-sized files first; a
    one-row record (a log entry) skips that shuffle.
    """
    if rebalance:
        df = df.hint("rebalance", partition_by)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", ROWS_PER_FILE)
        .partitionBy(partition_by)
        .parquet(path)
    )


def clear_partition(
    spark: SparkSession, path: str, partition_by: str, value: str, schema: StructType
) -> None:
    """Leave the partition ``partition_by=value`` of ``path`` with no rows.

    A dynamic overwrite cannot express an emptied partition, so the partition
    directory itself is overwritten with an empty Parquet file of the table's
    other columns; the partition then reads as no rows.
    """
    data_schema = [field for field in schema.fields if field.name != partition_by]
    empty = spark.createDataFrame([], StructType(data_schema))
    empty.coalesce(1).write.mode("overwrite").parquet(f"{path}/{partition_by}={value}")


def read_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a layer table; a declared schema lets an empty table still be read."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def export_csv(df: DataFrame, path: str, order_by: list[str]) -> None:
    """Export ``df`` as one CSV file with a header, lines sorted by ``order_by``.

    The rows are gathered into one partition and sorted there, so the single
    part file is ordered. Meant for small reporting tables such as Gold (one
    row per date and airline), never for flight-level tables.
    """
    (
        df.repartition(1)
        .sortWithinPartitions(*order_by)
        .write.mode("overwrite")
        .option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )
