"""Where the layer tables of one deployment live.

A ``Layout`` is rooted at one folder that every executor can reach (the
cluster's shared storage); every table is a sub-folder. Jobs take a layout, so
the same code runs against a test folder or a production bucket.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Layout:
    """Paths of the Bronze, Silver and Gold tables and the daily-update state."""

    root: str

    def _path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def bronze_flights(self) -> str:
        return self._path("bronze/flights")

    @property
    def bronze_carriers(self) -> str:
        return self._path("bronze/carriers")

    @property
    def bronze_airports(self) -> str:
        return self._path("bronze/airports")

    @property
    def bronze_feeds(self) -> str:
        """Landed daily feed rows, partitioned by ``RUN_DATE``."""
        return self._path("bronze/feeds")

    @property
    def silver(self) -> str:
        """Mastered flights, partitioned by ``FLIGHT_DATE``."""
        return self._path("silver/flights")

    @property
    def rejects(self) -> str:
        return self._path("silver/flights_rejected")

    @property
    def feed_rejects(self) -> str:
        """Feed rows that lost deduplication inside their run, by ``RUN_DATE``."""
        return self._path("silver/feed_rejected")

    @property
    def gold(self) -> str:
        """Ground time per date and airline, partitioned by ``FLIGHT_DATE``."""
        return self._path("gold/flights_availability")

    @property
    def gold_csv(self) -> str:
        return self._path("gold/flights_availability_csv")

    @property
    def run_log(self) -> str:
        """One row per daily run, partitioned by ``RUN_DATE``."""
        return self._path("state/run_log")

    @property
    def merges(self) -> str:
        """State of each run's merge, partitioned by ``RUN_DATE``."""
        return self._path("state/merges")

    @property
    def gold_revisions(self) -> str:
        """What each merge changed in Gold, partitioned by ``MERGE``."""
        return self._path("state/gold_revisions")

    def load_state(self, layer: str) -> str:
        """Whether the initial load of a layer is done."""
        return self._path(f"state/loads/{layer}")

    def staging(self, name: str) -> str:
        """A fresh staging folder for one step of one run."""
        return self.staged(f"{name}-{uuid.uuid4().hex}")

    def staged(self, name: str) -> str:
        """The staging folder of that full name."""
        return self._path(f"state/staging/{name}")

    def checkpoint(self, name: str) -> str:
        """Checkpoint folder of a streaming query."""
        return self._path(f"state/checkpoints/{name}")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint directory)
    and, when neither is set, from the SQL warehouse folder. On a cluster, set one
    of them to storage that all executors reach: Spark's default warehouse is local.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def fresh_layout(spark: SparkSession, name: str) -> Layout:
    """A new, empty layout under the shared root, for one run of one job."""
    return Layout(f"{shared_root(spark)}/apron/{name}-{uuid.uuid4().hex}")
