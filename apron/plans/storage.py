"""Small file-system helpers on the Hadoop file system Spark itself uses.

Used only to test whether a table folder exists and to drop staging folders a
job created earlier in the same run.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hadoop_path.getFileSystem(conf), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    fs, hadoop_path = _fs_path(spark, path)
    return bool(fs.exists(hadoop_path))


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder, such as a table of several part files."""
    fs, hadoop_path = _fs_path(spark, path)
    return bool(fs.exists(hadoop_path)) and bool(fs.getFileStatus(hadoop_path).isDirectory())


def drop_staging(spark: SparkSession, path: str) -> None:
    """Delete a staging folder that the calling job created in this run."""
    fs, hadoop_path = _fs_path(spark, path)
    fs.delete(hadoop_path, True)
