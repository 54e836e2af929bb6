"""Cleaning and quality monitoring jobs for the change feed. Both deduplicate by update id."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators.lookup import Lookup
from ordermill.plans.quality.gate import is_tolerable, tolerance_counts
from ordermill.plans.silver import cleaning, updates
from ordermill.runner import log, side_by_side
from ordermill.schema import ORDER_TYPES, VERSION_TYPES
from ordermill.sources.tables import read_or_empty, replace_measured
from ordermill.streaming.base import StreamJob


def append_first_deliveries(
    job: StreamJob, delivered: DataFrame, table: str, batch_id: int
) -> DataFrame:
    """Deduplicate updates within and across batches, append them to a table, and return the written rows.

    Partial aggregation drops duplicates before the shuffle, so a heavily duplicated update costs one row per
    task. Ids increase over time, so Parquet statistics let the scan skip most of the earlier updates.
    """
    new_df = delivered.dropDuplicates(["update_id"])
    if batch_id > 0:
        min_update_id = delivered.agg(F.min("update_id")).first()[0]
        ids_df = read_or_empty(
            delivered.sparkSession,
            job.location(table),
            {"update_id": "bigint", "batch": "bigint"},
        )
        seen_ids_df = ids_df.where(
            (F.col("batch") < batch_id) & (F.col("update_id") >= min_update_id)
        )
        new_df = new_df.join(seen_ids_df, "update_id", "anti")
    return job.append_once(new_df, table, batch_id)


def _deduplicate_updates(updates_df: DataFrame) -> DataFrame:
    """Deduplicate a stream by update id ahead of a streaming aggregation. The state holds only the ids.

    Spark shuffles all duplicates of an update to the same task. To keep a hot key from overloading
    that task, duplicates within each Arrow record batch are dropped before the shuffle.
    """

    def deduplicate_record_batches(record_batches):
        for record_batch in record_batches:
            _, first_indices = np.unique(
                record_batch.column("update_id").to_numpy(), return_index=True
            )
            yield record_batch.take(first_indices)

    return updates_df.mapInArrow(
        deduplicate_record_batches, updates_df.schema
    ).dropDuplicates(["update_id"])


class FeedCleaner(StreamJob):
    """Appends cleaned, valid updates to ``changes`` and rejected updates to ``quarantine``."""

    def __init__(self, spark: SparkSession, root: str, history_df: DataFrame):
        super().__init__(spark, root)
        self._prices: Lookup = cleaning.build_price_lookup(
            updates.compute_mean_prices(history_df)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Duplicates of an update are identical, so they are all routed to the same table.
        outputs = {
            "changes": updates.clean_updates(batch_df, self._prices),
            "quarantine": updates.get_rejected_updates(batch_df),
        }
        write_tasks = [
            partial(append_first_deliveries, self, df, table, batch_id)
            for table, df in outputs.items()
        ]
        side_by_side(self.spark, write_tasks)

    def result(self) -> DataFrame:
        return read_or_empty(
            self.spark, self.location("changes"), {**VERSION_TYPES, **ORDER_TYPES}
        )


class QualityMonitor(StreamJob):
    """Counts quality violations in 24-hour windows sliding every six hours, and warns if a tolerance is exceeded."""

    # There are only four windows per day regardless of update volume, so every batch rewrites them all.
    output_mode = "complete"

    _COUNTS = (
        "updates",
        "null_prices",
        "bad_prices",
        "bad_quantities",
        "shipped",
        "bad_dates",
    )
    _TYPES = {
        "window_start": "timestamp_ntz",
        **dict.fromkeys(_COUNTS, "bigint"),
        "alert": "boolean",
    }

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._warned_of: set[str] = set()

    def transform(self, stream_df: DataFrame) -> DataFrame:
        feed_df = stream_df.select(
            "update_id",
            "changed_at",
            "order_date",
            "shipping_date",
            "quantity",
            "unit_price",
        )
        return (
            _deduplicate_updates(feed_df)
            .groupBy(F.window("changed_at", "24 hours", "6 hours"))
            .agg(
                *tolerance_counts(),
                F.count_if(F.isnull("unit_price")).alias("null_prices"),
                F.count_if(~cleaning.has_valid_quantity()).alias("bad_quantities"),
            )
            .withColumns(
                {"window_start": F.col("window.start"), "alert": ~is_tolerable()}
            )
            .select(*self._TYPES)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        alert_windows = F.collect_list(
            F.when(F.col("alert"), F.col("window_start").cast("string"))
        )
        _, metrics = replace_measured(
            batch_df, self.location("windows"), alerting=alert_windows
        )
        if new_alerts := sorted(set(metrics["alerting"]) - self._warned_of):
            log.warning(
                "the change feed exceeds its tolerances in the windows from %s",
                ", ".join(new_alerts),
            )
        self._warned_of = set(metrics["alerting"])

    def result(self) -> DataFrame:
        return read_or_empty(self.spark, self.location("windows"), self._TYPES)
