"""Jobs that publish and incrementally update the star schema.

The gold root contains one Parquet directory per table, a ``_members`` registry with the natural
columns of every dimension member, and a ``_state`` marker recording whether the last publish completed.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill import settings
from ordermill.functions.times import month_of
from ordermill.operators.frames import join_null_safe, union_all
from ordermill.operators.lookup import Lookup, estimate_memory_bytes
from ordermill.plans.gold import history, star
from ordermill.plans.gold.restatements import build_restatement_journal
from ordermill.runner import job, log, side_by_side
from ordermill.schema import CUSTOMER_ATTRIBUTES, ORDER_TYPES, PRODUCT_ATTRIBUTES
from ordermill.sources import files
from ordermill.sources.order_files import read_orders_columnar
from ordermill.sources.partitioned import PartitionedTable
from ordermill.sources.scratch import materialize_with_metrics
from ordermill.sources.tables import (
    empty_table,
    read_or_empty,
    replace_dense,
    replace_table,
)

MEMBER_REGISTRY_PATH = "_members/register"
HISTORY_FACTS = "fact_order_history"
HISTORY_DIMENSIONS = {
    "customer": "dim_customer_history",
    "product": "dim_product_history",
}

_SCD2_ATTRIBUTES = {"customer": CUSTOMER_ATTRIBUTES, "product": PRODUCT_ATTRIBUTES}
_STATE = "_state"
_HISTORY_STATE = "_history_state"
_PUBLISHING = "publishing"
_EXTENDING = "extending"
_COMPLETE = "complete"
_MEMBER_BYTES = 200

TableWriter = Callable[[DataFrame, str], object]


class IncompleteStarError(RuntimeError):
    """Raised when the star schema mixes old and new tables because a publish is in progress or has failed."""


def write_star(
    orders: DataFrame, root: str, write_table: TableWriter = replace_dense
) -> None:
    """Overwrite all seven tables, scanning the orders once for the facts and once for all dimensions."""
    spark = orders.sparkSession

    def write_facts() -> None:
        write_table(star.build_facts(orders), files.join(root, star.FACT_TABLE))

    def write_dimensions() -> None:
        sorted_members = star.find_members(orders).sortWithinPartitions("table_name")
        members = replace_dense(sorted_members, files.join(root, MEMBER_REGISTRY_PATH))
        tables = [
            (dim.rows(members), files.join(root, dim.name)) for dim in star.DIMENSIONS
        ]
        side_by_side(
            spark,
            [partial(write_table, df.hint("rebalance"), path) for df, path in tables],
        )

    files.write_marker(spark, files.join(root, _STATE), _PUBLISHING)
    side_by_side(spark, [write_facts, write_dimensions])
    files.write_marker(spark, files.join(root, _STATE), _COMPLETE)


@job
def publish_star(
    spark: SparkSession, source: str, root: str, source_format: str = "csv"
) -> None:
    """Publish the star schema from the silver orders. Safe to rerun after a failure."""
    write_star(
        read_orders_columnar(spark, source, source_format, star.SOURCE_COLUMNS), root
    )


@job
def publish_history_star(orders: DataFrame, root: str) -> None:
    """Overwrite ``dim_customer_history``, ``dim_product_history`` and the facts that reference their versions."""
    spark = orders.sparkSession

    def write_scd2_dimension(entity: str) -> None:
        versions = history.build_scd2_dimension(
            orders, f"{entity}_id", _SCD2_ATTRIBUTES[entity]
        )
        keyed_versions = versions.withColumn(
            f"{entity}_version_sk", history.version_key(f"{entity}_id")
        )
        replace_table(keyed_versions, files.join(root, HISTORY_DIMENSIONS[entity]))

    def write_facts() -> None:
        # Join version numbers first and hash the surrogate keys afterwards to keep shuffled rows narrow.
        versioned, surrogate_keys = orders, []
        for entity, attributes in _SCD2_ATTRIBUTES.items():
            versions = history.assign_order_versions(orders, f"{entity}_id", attributes)
            versioned = versioned.join(
                versions.selectExpr("order_id", f"version AS {entity}"),
                "order_id",
                "left",
            )
            surrogate_keys.append(
                history.version_key(f"{entity}_id", entity).alias(
                    f"{entity}_version_sk"
                )
            )
        replace_table(
            star.build_facts(versioned, *surrogate_keys),
            files.join(root, HISTORY_FACTS),
        )

    files.write_marker(spark, files.join(root, _HISTORY_STATE), _PUBLISHING)
    side_by_side(
        spark,
        [
            write_facts,
            *[partial(write_scd2_dimension, entity) for entity in _SCD2_ATTRIBUTES],
        ],
    )
    files.write_marker(spark, files.join(root, _HISTORY_STATE), _COMPLETE)


def read_history_star(spark: SparkSession, root: str) -> list[DataFrame]:
    """Read the facts, customer versions and product versions. Raise if they are only partially published."""
    _check_publish_complete(spark, root, _HISTORY_STATE)
    table_names = [HISTORY_FACTS, *HISTORY_DIMENSIONS.values()]
    return [spark.read.parquet(files.join(root, name)) for name in table_names]


@job
def publish_restatements(
    stored_orders: DataFrame, updates: DataFrame, location: str
) -> None:
    """Rebuild the journal of restated months from the full update feed, so reruns are idempotent."""
    replace_table(build_restatement_journal(stored_orders, updates), location)


def read_star(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Return the star schema tables by name; missing tables are empty. Raise if only partially published."""
    if not files.exists(spark, root):
        raise FileNotFoundError(f"there is no star at {root}")
    _check_publish_complete(spark, root)
    return {name: _read_table(spark, root, name) for name in star.TABLE_KEYS}


def _read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_or_empty(spark, files.join(root, name), _table_types(spark)[name])


def _check_publish_complete(
    spark: SparkSession, root: str, state: str = _STATE
) -> None:
    if files.read_marker(spark, files.join(root, state)) == _PUBLISHING:
        raise IncompleteStarError(f"the star at {root} is not completely published")


@cache
def _table_types(spark: SparkSession) -> dict[str, dict[str, str]]:
    empty_members = empty_table(spark, star.member_types())
    tables = {star.FACT_TABLE: star.build_facts(empty_table(spark, ORDER_TYPES))}
    tables |= {dim.name: dim.rows(empty_members) for dim in star.DIMENSIONS}
    return {name: dict(df.dtypes) for name, df in tables.items()}


@job
def extend_dimensions(
    spark: SparkSession, orders: DataFrame, root: str
) -> dict[str, int]:
    """Append new dimension members from ``orders`` and return the number added per dimension.

    The job is idempotent and leaves existing rows unchanged. The registry is written first; if a run
    fails after that, the next run detects the incomplete dimensions and backfills their missing rows.
    """
    _check_publish_complete(spark, root)
    registry_path = files.join(root, MEMBER_REGISTRY_PATH)
    registry = read_or_empty(spark, registry_path, star.member_types())
    is_complete = files.read_marker(spark, files.join(root, _STATE)) == _COMPLETE
    incomplete_dims = (
        set()
        if is_complete or not files.exists(spark, registry_path)
        else _find_incomplete_dimensions(registry, root)
    )
    files.write_marker(spark, files.join(root, _STATE), _EXTENDING)

    unregistered = _find_unregistered_members(star.find_members(orders), registry)
    count_exprs = {
        dim.name: F.count_if(F.col("table_name") == dim.name) for dim in star.DIMENSIONS
    }
    new_members, added_counts = materialize_with_metrics(unregistered, **count_exprs)
    if any(added_counts.values()):
        new_members.write.mode("append").parquet(registry_path)

    def append_members(dimension: star.Dimension) -> None:
        df = dimension.rows(new_members)
        if dimension.name in incomplete_dims:
            df = df.unionByName(
                dimension.rows(registry).exceptAll(
                    _read_table(spark, root, dimension.name)
                )
            )
        df.hint("rebalance").write.mode("append").parquet(
            files.join(root, dimension.name)
        )

    side_by_side(
        spark,
        [
            partial(append_members, dim)
            for dim in star.DIMENSIONS
            if added_counts[dim.name] or dim.name in incomplete_dims
        ],
    )
    files.write_marker(spark, files.join(root, _STATE), _COMPLETE)
    log.info("members added to %s: %s", root, added_counts)
    return added_counts


def _find_incomplete_dimensions(registry: DataFrame, root: str) -> set[str]:
    """Return the names of dimensions with fewer rows than registered members."""
    tables = {
        dim.name: _read_table(registry.sparkSession, root, dim.name)
        for dim in star.DIMENSIONS
    }
    stored_rows = [
        df.selectExpr(f"'{name}' AS table_name", "1 AS row")
        for name, df in tables.items()
    ]
    combined = union_all(
        [registry.selectExpr("table_name", "1 AS member"), *stored_rows]
    )
    counts = (
        combined.groupBy("table_name").agg(F.count("member"), F.count("row")).collect()
    )
    return {
        name for name, member_count, row_count in counts if row_count < member_count
    }


def _find_unregistered_members(members: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the members that are not in the registry.

    For a small batch, a large registry is prefiltered with a semi-join so it is scanned but not shuffled.
    """
    if registry.count() * _MEMBER_BYTES > settings.BROADCAST_BYTES.of(
        registry.sparkSession
    ):
        candidates = Lookup.computed(members, registry.columns, null_is_a_key=True)
        members = candidates.table
        registry = (
            candidates.join(registry, "semi") if candidates.is_small else registry
        )
    return join_null_safe(members, registry, registry.columns, "anti")


class MonthlyFacts:
    """A fact table partitioned by order month, refreshed by overwriting only the affected partitions."""

    def __init__(self, spark: SparkSession, location: str):
        column_types = {**_table_types(spark)[star.FACT_TABLE], "order_month": "date"}
        self._table = PartitionedTable(spark, location, column_types, "order_month")

    @job
    def rebuild(self, orders: DataFrame) -> None:
        self._table.create(self._facts(orders))

    @job
    def refresh(self, changed_orders: DataFrame) -> list[date]:
        """Upsert ``changed_orders`` (one row per order) and return the months that were rewritten.

        Both the previous and the current month partition of each order are rewritten.
        """
        changed_facts, metrics = materialize_with_metrics(
            self._facts(changed_orders),
            id_bytes=estimate_memory_bytes(changed_orders.select("order_id")),
            least_id=F.min("order_id"),
        )
        changed_ids = Lookup(
            changed_facts.select("order_id"), ["order_id"], metrics["id_bytes"]
        )
        months: list[date] = []

        def merge_changes() -> tuple[Sequence, DataFrame]:
            # IDs increase over time, so Parquet min/max statistics let the scan skip most historical data.
            recent_facts = self._table.read().where(
                F.col("order_id") >= metrics["least_id"]
            )
            affected_facts = changed_ids.join(recent_facts, "semi").unionByName(
                changed_facts
            )
            months.extend(
                month
                for (month,) in affected_facts.select("order_month")
                .distinct()
                .collect()
            )
            return months, changed_ids.join(
                self._table.read(months), "anti"
            ).unionByName(changed_facts)

        self._table.revise(merge_changes)
        return sorted(months)

    def read(self) -> DataFrame:
        return self._table.read()

    @staticmethod
    def _facts(orders: DataFrame) -> DataFrame:
        return star.build_facts(orders, month_of("order_date").alias("order_month"))
