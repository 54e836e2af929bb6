"""Streaming ingestion of CSV files into the bronze layer."""

from functools import partial

from pyspark.sql import DataFrame

from ordermill.plans.bronze import ingest
from ordermill.runner import side_by_side
from ordermill.sources.deliveries import number_lines
from ordermill.sources.scratch import materialize
from ordermill.sources.tables import read_or_empty
from ordermill.streaming.base import StreamJob

RECEIPT_TYPES = {
    "file_name": "string",
    "accepted_lines": "bigint",
    "rejected_lines": "bigint",
    "first_order_date": "timestamp_ntz",
    "last_order_date": "timestamp_ntz",
}


class DeliveryLoader(StreamJob):
    """Appends each file's orders to ``bronze``, rejected lines to ``quarantine`` and a summary row to ``receipts``.

    Consumes the stream returned by :func:`ordermill.sources.deliveries.watch_files`.
    """

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = materialize(
            ingest.drop_accepted_text(ingest.parse_lines(number_lines(batch_df))).drop(
                "extras"
            )
        )
        outputs = {
            "bronze": ingest.select_accepted_orders(parsed_df),
            "quarantine": ingest.rejected_lines(parsed_df),
            "receipts": ingest.file_receipts(parsed_df),
        }
        side_by_side(
            self.spark,
            [
                partial(self.append_once, df, table, batch_id)
                for table, df in outputs.items()
            ],
        )

    def result(self) -> DataFrame:
        return read_or_empty(self.spark, self.location("receipts"), RECEIPT_TYPES)
