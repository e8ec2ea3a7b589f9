"""Helpers for starting streaming jobs and reading their output tables."""

import posixpath
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cohortlens.session import default_settings

# State is never evicted and grows with the number of accounts, so keep it on disk and checkpoint only the changelog.
ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class LiveTable:
    """A running ``query`` and a ``read`` function that returns its table as of the last completed micro-batch."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return the final table."""
        self.query.awaitTermination()
        return self.read()


@dataclass(frozen=True)
class StreamJob:
    """Storage location and trigger settings for a streaming job.

    With an ``interval`` such as ``"1 minute"``, the job runs until stopped. Without one, it processes all
    available data and terminates (``availableNow``), which suits scheduled runs.
    """

    folder: str
    interval: str | None = None

    def path(self, name: str = "table") -> str:
        """Return the path of ``name`` under the job's directory."""
        return posixpath.join(self.folder, name)

    def start(
        self,
        rows: DataFrame,
        configure_sink: Callable[[DataStreamWriter], DataStreamWriter],
    ) -> StreamingQuery:
        """Start a streaming query that writes ``rows`` to the sink set by ``configure_sink``."""
        trigger_options = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = rows.writeStream.option(
            "checkpointLocation", self.path("checkpoint")
        ).trigger(**trigger_options)
        with default_settings(rows.sparkSession, ROCKSDB_STATE_STORE_CONFIG):
            return configure_sink(writer).start()

    def for_each_batch(
        self, rows: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start a streaming query that passes each micro-batch's new or updated rows to ``process_batch``.

        Delivery is at-least-once: the last micro-batch is replayed after a failure.
        """
        return self.start(
            rows, lambda writer: writer.outputMode("update").foreachBatch(process_batch)
        )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist micro-batch data for reuse within the block. Spark recomputes cached partitions after executor loss."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
