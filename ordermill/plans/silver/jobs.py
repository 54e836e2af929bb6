"""Jobs that load the silver layer and keep it up to date."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ordermill.operators.frames import empty_text_as_null
from ordermill.operators.lookup import Lookup, estimate_memory_bytes
from ordermill.plans.bronze import ingest
from ordermill.plans.bronze.jobs import get_ingestion_errors
from ordermill.plans.quality.jobs import ValidationResult, report_quality
from ordermill.plans.silver import audit, cleaning, updates
from ordermill.runner import job, log, side_by_side
from ordermill.schema import ORDER_COLUMNS, ORDER_TYPES
from ordermill.sources import files
from ordermill.sources.deliveries import read_lines
from ordermill.sources.order_files import read_orders, write_orders
from ordermill.sources.order_table import OrderTable
from ordermill.sources.scratch import materialize
from ordermill.sources.tables import replace_measured, replace_table


@dataclass(frozen=True)
class CleaningMetrics:
    """Row counts used to monitor a cleaning run."""

    rows_in: int
    rows_dedup: int
    null_prices_left: int
    rows_out: int


def write_cleaned(
    raw: DataFrame,
    output: str,
    output_format: str = "csv",
    is_columnar: bool = True,
    repeated_ids: Lookup | None = None,
) -> CleaningMetrics:
    """Clean raw orders and overwrite the silver table. Metrics are collected without an extra pass."""
    export = cleaning.RawExport(raw, is_columnar, repeated_ids)
    observation = Observation()
    write_orders(
        export.cleaned().observe(observation, F.count("*").alias("rows_out")),
        output,
        output_format,
    )
    metrics = CleaningMetrics(**export.input_counts(), **observation.get)
    log.info("cleaned orders written to %s: %s", output, metrics)
    return metrics


@job
def clean_bronze(
    spark: SparkSession,
    source: str,
    output: str,
    source_format: str = "csv",
    output_format: str = "csv",
) -> CleaningMetrics:
    """Read the bronze orders, clean them and overwrite the silver table."""
    return write_cleaned(
        read_orders(spark, source, source_format),
        output,
        output_format,
        source_format == "parquet",
    )


@job
def clean_delivery(
    spark: SparkSession, folder: str, output: str
) -> list[ValidationResult]:
    """Clean a folder of delivered CSV files and return validation results for the accepted and the cleaned rows.

    Under ``output``, ``orders`` holds the cleaned orders with their source file, line number and extra columns,
    ``quarantine`` the ingestion errors, and ``quality`` both reports. An extra column whose name collides with
    another (case-insensitively) is prefixed with ``extra_``. ``extras`` lists all extra fields as ``name=value``.
    """
    parsed = materialize(
        ingest.drop_accepted_text(ingest.parse_lines(read_lines(spark, folder)))
    )
    accepted = ingest.select_accepted_orders(parsed, "extras")

    def validate(orders: DataFrame, layer: str) -> ValidationResult:
        return report_quality(
            orders.select(*ORDER_COLUMNS), layer, files.join(output, "quality", layer)
        )

    def clean_and_validate() -> ValidationResult:
        cleaned = cleaning.RawExport(accepted).cleaned(
            [*ORDER_COLUMNS, "file_name", "line_no", "extras"]
        )
        with_extras = _with_extra_columns(
            empty_text_as_null(cleaned), ingest.get_extra_columns(parsed)
        )
        return validate(
            replace_table(with_extras, files.join(output, "orders")), "clean"
        )

    write_quarantine = partial(
        replace_table,
        get_ingestion_errors(parsed, folder),
        files.join(output, "quarantine"),
    )
    *results, _ = side_by_side(
        spark,
        [partial(validate, accepted, "raw"), clean_and_validate, write_quarantine],
    )
    return results


def _with_extra_columns(orders: DataFrame, extra_names: Sequence[str]) -> DataFrame:
    used_names = set(orders.columns)
    extra_columns = []
    for name in extra_names:
        output_name = name
        while output_name.lower() in used_names:
            output_name = f"extra_{output_name}"
        used_names.add(output_name.lower())
        extra_columns.append(
            F.try_element_at(F.map_from_entries("extras"), F.lit(name)).alias(
                output_name
            )
        )
    pairs = F.sort_array(
        F.transform(
            "extras", lambda extra: F.concat_ws("=", extra["name"], extra["value"])
        )
    )
    return orders.select(
        *orders.drop("extras").columns, pairs.alias("extras"), *extra_columns
    )


@job
def quarantine_rejected(raw: DataFrame, quarantine: str) -> None:
    """Overwrite the quarantine table with the raw rows that cleaning rejects."""
    replace_table(audit.rejected_orders(raw), quarantine)


class MergedOrders:
    """A silver table maintained by upserts from the change feed.

    Each row stores the version of its source update, so a late-arriving older update never overwrites
    a newer one and merging a batch is idempotent. Prices are always imputed from the table's initial
    orders, so the result does not depend on how the feed is split into batches.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location
        self._orders = OrderTable(spark, location, "orders", ORDER_TYPES)
        self._prices_location = files.join(location, "prices")
        # This marker is written last, so it also signals that initialization completed.
        self._price_bytes_note = files.join(location, "_price_bytes")

    @job
    def start_from(self, stored_orders: DataFrame) -> None:
        """Overwrite the table with an initial snapshot that is treated as older than any update."""
        files.write_marker(self._spark, self._price_bytes_note, "")
        prices = updates.compute_mean_prices(stored_orders)
        write_prices = partial(
            replace_measured,
            prices,
            self._prices_location,
            size=estimate_memory_bytes(prices),
        )
        _, (_, metrics) = side_by_side(
            self._spark, [partial(self._orders.create, stored_orders), write_prices]
        )
        files.write_marker(self._spark, self._price_bytes_note, str(metrics["size"]))

    @job
    def merge_batch(self, batch: DataFrame) -> None:
        """Clean and upsert a batch of updates, rewriting only the affected id ranges."""
        price_bytes = files.read_marker(self._spark, self._price_bytes_note)
        if not price_bytes:
            raise FileNotFoundError(
                f"the table at {self._location} was never completely started"
            )
        prices = self._spark.read.schema(
            "product_id bigint, mean_price double"
        ).parquet(self._prices_location)
        price_lookup = Lookup(
            prices, ["product_id"], int(price_bytes), null_is_a_key=True
        )
        self._orders.upsert(updates.clean_updates(batch, price_lookup))

    def read(self) -> DataFrame:
        return self._orders.read().select(*ORDER_COLUMNS)
