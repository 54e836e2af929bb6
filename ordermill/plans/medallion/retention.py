"""Data retention: erase the PII (names, email addresses and reviews) of long-inactive customers from all layers."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.columns import all_of
from ordermill.functions.times import day_of
from ordermill.operators.frames import union_all
from ordermill.operators.id_set import IdSet
from ordermill.plans.gold import star
from ordermill.plans.gold.jobs import HISTORY_DIMENSIONS, MEMBER_REGISTRY_PATH
from ordermill.plans.medallion.jobs import Layout
from ordermill.runner import job, log, side_by_side
from ordermill.sources import files
from ordermill.sources.order_files import read_orders, write_orders
from ordermill.sources.scratch import materialize_with_metrics
from ordermill.sources.tables import replace_dense

RETENTION_DAYS = 180
ERASED_VALUES = {
    "customer_name": None,
    "customer_email": "erased@erased.invalid",
    "review": None,
}


def find_expired_customers(orders: DataFrame, days: int = RETENTION_DAYS) -> IdSet:
    """Return the ids of customers with no orders in the last ``days`` calendar days of the table."""
    last_orders = orders.groupBy("customer_id").agg(
        F.max(day_of("order_date")).alias("day")
    )
    last_orders, metrics = materialize_with_metrics(last_orders, last_day=F.max("day"))
    is_active = (F.datediff(F.lit(metrics["last_day"]), "day") < days).eqNullSafe(True)
    return IdSet.of(last_orders.where(~is_active), "customer_id")


@dataclass(frozen=True)
class _StagedTable:
    """A table rewritten in a staging directory and then moved into place, so that a failure causes no data loss."""

    spark: SparkSession
    location: str
    read: Callable[[str], DataFrame]
    write: Callable[[DataFrame, str], object]

    def rows(self) -> DataFrame:
        return self.read(self.location)

    def rewrite(self, rows: DataFrame) -> None:
        self.write(rows, self._beside("rows"))
        files.write_marker(self.spark, self._beside("complete"), self._new_files()[0])
        self.finish()

    def finish(self) -> None:
        """Commit a complete staged copy and truncate any leftover one, since its customers will eventually expire too.

        The marker names the first file to move, whose location shows how far a previous attempt got. If it is in
        neither staging nor the table, another job has since overwritten the table and the staged files are stale.
        """
        staging_path = self._beside("rows")
        if first_file := files.read_marker(self.spark, self._beside("complete")):
            if files.exists(self.spark, files.join(staging_path, first_file)):
                self.write(self.read(staging_path).limit(0), self.location)
                self._move_in()
            elif files.exists(self.spark, files.join(self.location, first_file)):
                self._move_in()
            files.write_marker(self.spark, self._beside("complete"), "")
        if files.exists(self.spark, staging_path):
            self.write(self.rows().limit(0), staging_path)

    def _move_in(self) -> None:
        for name in self._new_files():
            files.move(
                self.spark,
                files.join(self._beside("rows"), name),
                files.join(self.location, name),
            )

    def _new_files(self) -> list[str]:
        return sorted(
            path.rpartition("/")[2]
            for path in files.list_part_files(self.spark, self._beside("rows"))
        )

    def _beside(self, name: str) -> str:
        parent, _, table_name = self.location.rpartition("/")
        return files.join(parent, "_erasure", table_name, name)


@job
def erase_expired(
    spark: SparkSession,
    root: str,
    days: int = RETENTION_DAYS,
    silver_format: str = "parquet",
    ids_output: str | None = None,
) -> None:
    """Erase expired customers' PII from the bronze, silver and gold tables under ``root``. No orders are deleted.

    Fact tables and tables with nothing to erase are not rewritten. If gold has a customer history dimension, its PII
    is erased too, but all versions are retained because facts reference them. Rerun the job to recover from a failure.
    If ``ids_output`` names a new folder, the ids of all expired customers are written there for :meth:`IdSet.read`.
    """
    layout = Layout(root)
    bronze_format = (
        "csv-gzip" if files.glob_status(spark, layout.bronze, "*.gz") else "csv"
    )
    bronze, silver = (
        _StagedTable(
            spark,
            path,
            partial(read_orders, spark, file_format=read_fmt),
            partial(write_orders, file_format=write_fmt),
        )
        for path, read_fmt, write_fmt in (
            (layout.bronze, "csv", bronze_format),
            (layout.silver, silver_format, silver_format),
        )
    )
    registry, dim_customer, customer_history = (
        _StagedTable(
            spark,
            files.join(layout.gold, name),
            lambda location: spark.read.parquet(location),
            replace_dense,
        )
        for name in (
            MEMBER_REGISTRY_PATH,
            star.DIM_CUSTOMER.name,
            HISTORY_DIMENSIONS["customer"],
        )
    )
    side_by_side(
        spark,
        [
            table.finish
            for table in (bronze, silver, registry, dim_customer, customer_history)
        ],
    )
    expired = find_expired_customers(union_all([bronze.rows(), silver.rows()]), days)

    def erase_from_table(
        table: _StagedTable, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        rows = table.rows()
        is_erased = all_of(
            F.col(name).eqNullSafe(value)
            for name, value in _erased_values(rows).items()
        )
        if (
            not expired.mark(rows.where(~is_erased).select("customer_id"), "expired")
            .where("expired")
            .isEmpty()
        ):
            table.rewrite(transform(rows))
            log.info("expired customers erased from %s", table.location)

    def erase_from_gold() -> None:
        erase_from_table(
            registry, lambda members: _erase_personal_data(members, expired).distinct()
        )
        erase_from_table(
            dim_customer, lambda _: star.DIM_CUSTOMER.rows(registry.rows())
        )
        if files.exists(spark, customer_history.location):
            erase_from_table(
                customer_history, partial(_erase_personal_data, expired=expired)
            )

    erase_pii = partial(_erase_personal_data, expired=expired)
    side_by_side(
        spark,
        [
            partial(erase_from_table, bronze, erase_pii),
            partial(erase_from_table, silver, erase_pii),
            erase_from_gold,
        ],
    )
    if ids_output is not None:
        expired.write(ids_output)


def _erased_values(rows: DataFrame) -> dict[str, Column]:
    return {
        name: F.lit(value)
        for name, value in ERASED_VALUES.items()
        if name in rows.columns
    }


def _erase_personal_data(rows: DataFrame, expired: IdSet) -> DataFrame:
    masked = {
        name: F.when(F.col("erased"), value).otherwise(F.col(name))
        for name, value in _erased_values(rows).items()
    }
    return expired.mark(rows, "erased").withColumns(masked).select(*rows.columns)
