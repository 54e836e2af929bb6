"""Parquet tables that are updated incrementally by rewriting only the changed partitions."""

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.sql import literal, quoted
from ordermill.runner import side_by_side
from ordermill.schema import ORDER_TYPES, ddl
from ordermill.sources import files
from ordermill.sources.tables import empty_table, read_or_empty

_STAGED_ROWS = "_loads/staged_rows"
_STAGED_MANIFEST = "_loads/staged.json"
_FINISHED_MANIFEST = "_loads/finished.json"
# Spark's folder name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class PartitionedTable:
    """A plain Parquet table partitioned by a nullable date or integer column.

    Partition overwrites are not atomic, so new files are staged in ``_loads`` and recorded in a manifest
    before being moved into place. An interrupted commit is completed from staging before the next load
    starts, and a load retried with the same id is skipped. Concurrent writers are not supported.
    """

    spark: SparkSession
    location: str
    types: dict[str, str]
    partition_column: str

    @property
    def partition_name(self) -> Column:
        """The row's partition value as it appears in the folder name. Never null."""
        return F.coalesce(
            F.col(self.partition_column).cast("string"), F.lit(_NULL_PARTITION)
        )

    def create(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._overwrite(self._clustered(df), self.location, "static")

    def read(self, partitions: Sequence | None = None) -> DataFrame:
        """Read all rows or only the given partitions. Return an empty DataFrame if the table does not exist."""
        if partitions is None:
            return read_or_empty(self.spark, self.location, self.types)
        folders = [self._folder(value) for value in self._stored(partitions)]
        if not folders:
            return empty_table(self.spark, self.types)
        reader = self.spark.read.schema(ddl(self.types)).option(
            "basePath", self.location
        )
        return reader.parquet(*folders).select(*self.types)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``. Use only for tables that can be rebuilt after a failure."""
        self._overwrite(self._clustered(df), self.location, "dynamic")

    def drop(self, partitions: Sequence) -> None:
        """Drop partitions by overwriting them with no rows, which makes Spark remove their folders."""
        if existing := self._stored(partitions):
            table = self.spark.read.schema(ddl(self.types)).parquet(self.location)
            empty_df = empty_table(self.spark, self.types).drop(self.partition_column)
            for name in map(_format_partition_value, existing):
                value = "NULL" if name == _NULL_PARTITION else literal(name)
                partition_spec = (
                    f"PARTITION ({quoted(self.partition_column)} = {value})"
                )
                self.spark.sql(
                    f"INSERT OVERWRITE {{table}} {partition_spec} TABLE {{rows}}",
                    table=table,
                    rows=empty_df,
                )

    def revise(
        self,
        build_update: Callable[[], tuple[Sequence, DataFrame]],
        load_id: str | None = None,
        is_clustered: bool = False,
        verify: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Apply a load exactly once.

        ``build_update`` may read the table. It returns the partitions to replace and their complete new
        contents; a listed partition with no rows is dropped. Set ``is_clustered`` to skip the shuffle for
        pre-clustered rows. ``verify`` receives the staged rows and can abort the load by raising an exception.
        """
        load_id = load_id or uuid.uuid4().hex
        if self.finish_load() == load_id:
            return
        partitions, df = build_update()
        staged = self._stage(
            df.select(*self.types) if is_clustered else self._clustered(df)
        )
        if verify:
            verify(read_or_empty(self.spark, self._own(_STAGED_ROWS), self.types))
        to_drop = sorted(set(map(_format_partition_value, partitions)) - set(staged))
        manifest = {
            "load_id": load_id,
            "mark": uuid.uuid4().hex[:12],
            "filled": staged,
            "emptied": to_drop,
        }
        files.write_marker(
            self.spark, self._own(_STAGED_MANIFEST), json.dumps(manifest)
        )
        self.finish_load()

    def finish_load(self) -> str | None:
        """Commit the staged load if it is still pending. Return its id, or None if no load has been staged."""
        manifest_json = files.read_marker(self.spark, self._own(_STAGED_MANIFEST))
        if not manifest_json:
            return None
        manifest = json.loads(manifest_json)
        if (
            files.read_marker(self.spark, self._own(_FINISHED_MANIFEST))
            != manifest_json
        ):
            side_by_side(
                self.spark,
                [
                    partial(self._install, value, manifest["mark"])
                    for value in manifest["filled"]
                ],
            )
            self.drop(manifest["emptied"])
            files.write_marker(self.spark, self._own(_FINISHED_MANIFEST), manifest_json)
        return manifest["load_id"]

    def _stage(self, df: DataFrame) -> list[str]:
        """Write ``df`` to the staging folder and return the partition values written."""
        observation = Observation()
        observed = df.observe(
            observation, F.collect_set(self.partition_name).alias("filled")
        )
        self._overwrite(observed, self._own(_STAGED_ROWS), "static")
        return sorted(observation.get["filled"])

    def _install(self, value: str, commit_id: str) -> None:
        """Replace a partition with its staged files, prefixing them with ``commit_id`` to make retries idempotent."""
        staging_folder = self._own(_STAGED_ROWS, f"{self.partition_column}={value}")
        folder = self._folder(value)
        if not files.list_names(self.spark, folder, f"{commit_id}-*"):
            self._overwrite(empty_table(self.spark, self.types), folder, "static")
        for name in files.list_names(self.spark, staging_folder, "part-*"):
            files.move(
                self.spark,
                files.join(staging_folder, name),
                files.join(folder, f"{commit_id}-{name}"),
            )

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance to write few files per partition while still splitting skewed partitions across tasks."""
        return df.select(*self.types).hint("rebalance", self.partition_column)

    def _overwrite(self, df: DataFrame, location: str, mode: str) -> None:
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", mode)
        writer.partitionBy(self.partition_column).parquet(location)

    def _stored(self, partitions: Sequence) -> list:
        return [
            value
            for value in partitions
            if files.exists(self.spark, self._folder(value))
        ]

    def _folder(self, value: object) -> str:
        return self._own(f"{self.partition_column}={_format_partition_value(value)}")

    def _own(self, *names: str) -> str:
        return files.join(self.location, *names)


def _format_partition_value(value: object) -> str:
    return _NULL_PARTITION if value is None else str(value)


def monthly_orders(spark: SparkSession, location: str) -> PartitionedTable:
    """Return the flat order table partitioned by ``order_month``."""
    return PartitionedTable(
        spark, location, {**ORDER_TYPES, "order_month": "date"}, "order_month"
    )
