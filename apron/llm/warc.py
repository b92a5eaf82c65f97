"""Fixity audit of WARC archives: hash trees over records and offset ranges find damage in a copy.

Records are hashed where they are read, so only digests move. A tree node covers an aligned
range of offsets and hashes its children in order. Copies are compared from the roots down,
and only the ranges that differ are opened.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apron.llm.saved import saved

#: Bytes of the lowest ranges, and how many ranges the next level joins.
RANGE_BYTES = 1 << 16
FANOUT = 8


def warc_record(url: Column, record_id: Column, body: Column) -> Column:
    """The bytes of one WARC response record; null parts are empty."""
    part = lambda c: F.coalesce(c.cast("string"), F.lit(""))
    return F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: "), part(url),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), part(record_id),
        F.lit(">\r\nContent-Length: "), F.octet_length(part(body)).cast("string"),
        F.lit("\r\n\r\n"), part(body), F.lit("\r\n\r\n"),
    ).cast("binary")


def _hashed(records: DataFrame, file: str, order: str, record: str) -> DataFrame:
    """(file, record_id, length, digest): the bytes are hashed before any shuffle."""
    return records.select(
        F.coalesce(F.col(file).cast("string"), F.lit("")).alias("file"),
        F.col(order).alias("record_id"),
        F.length(record).cast("long").alias("length"),
        F.sha2(record, 256).alias("digest"),
    )


def _lengths_before() -> Column:
    """Bytes of all records that stand before a record in its file."""
    before = Window.partitionBy("file").orderBy("record_id", "digest").rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum("length").over(before), F.lit(0))


def record_digests(records: DataFrame, file: str = "file", order: str = "record_id", record: str = "record") -> DataFrame:
    """(file, record_id, offset, length, digest) of records that stand in their file by `order`, their `record_id`.

    Records without a file are one file of their own; repeated records keep their own places.
    """
    return _hashed(records, file, order, record).select("file", "record_id", _lengths_before().alias("offset"), "length", "digest")


def _placed(records: DataFrame, places: DataFrame, by: list[str]) -> DataFrame:
    """`records` with the offset of the place that agrees in `by`, null if none is left for them."""
    groups = Window.partitionBy(*by)
    numbered = records.withColumn("number", F.row_number().over(groups.orderBy("digest")))
    free = places.withColumn("number", F.row_number().over(groups.orderBy("digest", "offset")))
    free = free.select("offset", *[F.col(c).alias(f"place_{c}") for c in [*by, "number"]])
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"place_{c}")) for c in [*by, "number"]])
    return numbered.join(free, same, "left").select("file", "record_id", "offset", "length", "digest")


def copy_digests(
    copy: DataFrame, digests: DataFrame, file: str = "file", order: str = "record_id", record: str = "record"
) -> DataFrame:
    """Digests of a copy's records, each at the offset that the original's `digests` give its file and id.

    So a record that is lost or has another length leaves all others in their places. Of
    records that repeat an id, intact ones are placed first. Records that the original lacks
    stand after the end of its file.
    """
    exact = saved(_placed(_hashed(copy, file, order, record), digests, ["file", "record_id", "digest"]))
    intact = exact.where("offset is not null")
    free = digests.join(intact.select("file", "offset"), ["file", "offset"], "left_anti")
    others = saved(_placed(exact.where("offset is null").drop("offset"), free, ["file", "record_id"]))
    ends = digests.groupBy("file").agg(F.max(F.col("offset") + F.col("length")).alias("end"))
    extra = others.where("offset is null").join(ends, "file", "left").select(
        "file", "record_id", (F.coalesce("end", F.lit(0)) + _lengths_before()).alias("offset"), "length", "digest"
    )
    return saved(intact.union(others.where("offset is not null")).union(extra))


def _parents(nodes: DataFrame, width: int) -> DataFrame:
    """One node per `width` neighbours: a hash over their places and hashes, in order."""
    return nodes.groupBy("file", F.floor(F.col("at") / width).alias("at")).agg(
        F.sha2(F.to_json(F.array_sort(F.collect_list(F.struct(F.col("at").alias("a"), F.col("hash").alias("h"))))), 256).alias("hash")
    )


def offset_tree(digests: DataFrame) -> list[DataFrame]:
    """Levels of nodes (file, at, hash), records first, until one root per file is left."""
    levels = [digests.select("file", F.col("offset").alias("at"), F.concat_ws(":", "length", "digest").alias("hash"))]
    levels.append(saved(_parents(levels[0], RANGE_BYTES)))
    while levels[-1].where("at > 0").take(1):
        levels.append(saved(_parents(levels[-1], FANOUT)))
    return levels


def _different(left: DataFrame, right: DataFrame) -> DataFrame:
    """Places whose hash differs or that one side lacks."""
    other = right.withColumnRenamed("hash", "copy")
    return left.join(other, ["file", "at"], "full").where(~F.col("hash").eqNullSafe(F.col("copy")))


def audit_copy(digests: DataFrame, copy: DataFrame) -> DataFrame:
    """Records (file, offset, status) by which a copy differs from the original.

    `digests` are from record_digests, `copy` from copy_digests. Status is `changed`, `missing` from the copy or `extra`
    in it. Files that only one side has differ as a whole; equal or empty archives give no row.
    """
    trees = [offset_tree(digests), offset_tree(copy)]
    depth = max(map(len, trees))
    for tree in trees:
        while len(tree) < depth:
            tree.append(saved(_parents(tree[-1], FANOUT)))
    found = _different(trees[0][-1], trees[1][-1])
    for level in reversed(range(depth - 1)):
        width = FANOUT if level else RANGE_BYTES
        open_ranges = saved(found.select("file", F.col("at").alias("range")))
        below = [
            t[level].withColumn("range", F.floor(F.col("at") / width)).join(open_ranges, ["file", "range"], "left_semi").drop("range")
            for t in trees
        ]
        found = _different(*below)
    status = reduce(
        lambda other, case: F.when(case[0], case[1]).otherwise(other),
        [(F.col("copy").isNull(), "missing"), (F.col("hash").isNull(), "extra")],
        F.lit("changed"),
    )
    return found.select("file", F.col("at").alias("offset"), status.alias("status"))
