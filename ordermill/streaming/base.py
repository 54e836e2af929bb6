"""Base class and shared configuration for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ordermill import settings
from ordermill.sources import files, scratch
from ordermill.sources.tables import replace_table

# Rows can arrive arbitrarily late, so state is never evicted. It must be kept on disk, not on the heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that maintains its output tables and checkpoint under ``root``.

    After a failure, Spark passes the last micro-batch to :meth:`store` again with the same batch id.
    Every ``store`` implementation is idempotent, which gives the job exactly-once semantics.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operations."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch from :meth:`transform` to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as ``"1 minute"``; without one, stop once caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        writer = writer.option(
            "checkpointLocation", self.location("_checkpoint")
        ).foreachBatch(self._on_batch)
        with _temporary_defaults(stream_df.sparkSession, _state_defaults(self.spark)):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream_df).awaitTermination()

    def location(self, table: str) -> str:
        return files.join(self.root, table)

    def append_once(self, df: DataFrame, table: str, batch_id: int) -> DataFrame:
        """Append to a table idempotently by overwriting the batch's partition, and return that partition."""
        return replace_table(df, files.join(self.location(table), f"batch={batch_id}"))

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch.released_afterwards():
            self.store(batch_df, batch_id)


def _state_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the default state store configuration.

    Every micro-batch commits one state store per shuffle partition, so local mode uses one partition per core.
    """
    if settings.is_local_mode(spark):
        return {
            **_ROCKSDB_STATE_CONFIG,
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        }
    return _ROCKSDB_STATE_CONFIG


@contextmanager
def _temporary_defaults(
    spark: SparkSession, defaults: dict[str, str]
) -> Iterator[None]:
    """Apply config defaults while a query starts, then restore the session. The query keeps its own copy."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
