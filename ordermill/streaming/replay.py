"""Backfilling a streaming job from a stored table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.operators.batches import split_by_arrival
from ordermill.sources.deliveries import unpack_lines, watch_files
from ordermill.streaming.base import StreamJob

DELIVERIES = 3


def replay_rows(
    job: StreamJob,
    df: DataFrame,
    arrival: Column,
    landing: str,
    num_batches: int = DELIVERIES,
) -> None:
    """Write rows to ``landing`` as Parquet in batches split by ``arrival``, resuming and stopping the job for each."""
    for batch_df in split_by_arrival(df, arrival, num_batches):
        batch_df.write.mode("append").parquet(landing)
        job.catch_up(job.spark.readStream.schema(df.schema).parquet(landing))


def replay_files(
    job: StreamJob, lines_df: DataFrame, landing: str, num_batches: int = DELIVERIES
) -> None:
    """Rebuild files from a table of numbered lines and replay them in batches, never splitting a file."""
    for batch_df in split_by_arrival(lines_df, F.hash("file_name"), num_batches):
        unpack_lines(batch_df, landing)
        job.catch_up(watch_files(job.spark, landing))
