"""Cut a plan's lineage at results that later steps read more than once."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from apron.plans.layout import shared_root


def saved(df: DataFrame) -> DataFrame:
    """The same rows, computed once and written as a table in the cluster's shared folder.

    Lost executors lose nothing, values such as row numbers stay as they are, and later joins
    are planned by the table's real size. Tables stay until the owner of the folder
    (`spark.checkpoint.dir`) empties it, as results may still read them.
    """
    path = f"{shared_root(df.sparkSession)}/apron/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
