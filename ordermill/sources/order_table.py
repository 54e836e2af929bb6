"""A table that stores the latest version of each order and supports upserts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill import settings
from ordermill.operators.picking import greatest_per_key
from ordermill.schema import UPDATE_VERSION, VERSION_TYPES
from ordermill.sources import files
from ordermill.sources.partitioned import PartitionedTable
from ordermill.sources.scratch import materialize_with_metrics

_BUCKETS = 4096
_MIN_IDS_PER_RANGE = 2**16
# An initially empty table is sized for this many loads as large as its first.
_EXPECTED_LOADS = 256
# Runs of consecutive ids go to the same task, and the number of tasks and files per bucket is capped.
_IDS_PER_RUN, _MOST_FILES_PER_BUCKET = 2**12, 256


class OrderTable:
    """The table at ``<root>/<name>``, partitioned into buckets by order id range.

    Ids increase over time and adjacent ids share a bucket, so loading recent changes affects few buckets.
    Ranges are assigned modulo the bucket count, so the number of partitions is bounded for any set of ids.
    """

    def __init__(
        self, spark: SparkSession, root: str, name: str, types: Mapping[str, str]
    ):
        all_types = {"order_id": "bigint", **types, **VERSION_TYPES, "bucket": "int"}
        self._spark = spark
        self._table = PartitionedTable(
            spark, files.join(root, name), all_types, "bucket"
        )
        self._range_note = files.join(root, f"_{name}_ids_per_range")

    def create(self, orders: DataFrame) -> None:
        """Overwrite the table with unversioned orders, which any update supersedes."""
        null_versions = {
            name: F.lit(None).cast(dtype) for name, dtype in VERSION_TYPES.items()
        }
        self._table.create(
            orders.withColumns(
                {**null_versions, "bucket": _bucket(self._lay_out(orders.count()))}
            )
        )

    def read(self, buckets: Sequence[int] | None = None) -> DataFrame:
        return self._table.read(buckets)

    def upsert(
        self,
        changes: DataFrame,
        *,
        totals: Mapping[str, Column] | None = None,
        load_id: str | None = None,
        **measures: Column,
    ) -> dict:
        """Upsert changed orders, shuffling and writing the rows of each affected bucket once.

        Args:
            changes: Order versions. Rows with a null order id count towards the metrics but are not stored.
            totals: Columns to aggregate across an order's versions instead of taking the latest value.
                Pass a ``load_id`` if replaying a change would double-count it.
            measures: Aggregates over the changes, returned along with the affected buckets (``touched``).
        """
        totals = totals or {}
        ids_per_range = int(files.read_marker(self._spark, self._range_note) or 0)
        bucket = _bucket(
            ids_per_range or self._lay_out(changes.count() * _EXPECTED_LOADS)
        )
        measures |= {"touched": F.collect_set("bucket"), "changes": F.count("*")}
        changes, metrics = materialize_with_metrics(
            changes.withColumn("bucket", bucket), **measures
        )
        changes = changes.where(F.isnotnull("order_id")).select(*self._table.types)
        # The merge shuffle has no map-side aggregation, so pre-aggregate batches large enough to contain a hot key.
        if metrics["changes"] > settings.HOT_KEY_ROWS.of(self._spark):
            changes = greatest_per_key(changes, ["order_id"], UPDATE_VERSION, **totals)

        def merge() -> tuple[Sequence, DataFrame]:
            return metrics["touched"], _get_latest_versions(
                self.read(metrics["touched"]).unionByName(changes), totals
            )

        if metrics["touched"]:
            self._table.revise(merge, load_id, is_clustered=True)
        return metrics

    def _lay_out(self, order_count: int) -> int:
        """Save a range size at which ``order_count`` consecutive ids fill a quarter of the buckets, allowing growth."""
        ids_per_range = max(_MIN_IDS_PER_RANGE, 4 * order_count // _BUCKETS)
        files.write_marker(self._spark, self._range_note, str(ids_per_range))
        return ids_per_range


def _get_latest_versions(
    versions: DataFrame, totals: Mapping[str, Column]
) -> DataFrame:
    """Keep each order's latest version and cluster for writing in one shuffle. Assumes few versions per order."""
    shard = F.expr(f"pmod(order_id div {_IDS_PER_RUN}, {_MOST_FILES_PER_BUCKET})")
    latest_first = Window.partitionBy("bucket", "_share", "order_id").orderBy(
        *map(F.desc, UPDATE_VERSION)
    )
    all_versions = latest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    columns = {"_age": F.row_number().over(latest_first)} | {
        name: totals[name].over(all_versions) for name in totals
    }
    return (
        versions.withColumn("_share", shard)
        .repartition("bucket", "_share")
        .withColumns(columns)
        .where("_age = 1")
    )


def _bucket(ids_per_range: int) -> Column:
    return F.expr(f"CAST(pmod(order_id div {ids_per_range}, {_BUCKETS}) AS int)")
