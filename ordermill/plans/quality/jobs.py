"""Data quality jobs for stored orders."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.times import day_of
from ordermill.operators.expectations import Tally, summarize
from ordermill.operators.frames import union_all
from ordermill.plans.quality import gate
from ordermill.plans.quality.suite import normalize_layer_name, order_report
from ordermill.runner import job, log, side_by_side
from ordermill.sources.partitioned import PartitionedTable
from ordermill.sources.scratch import materialize, materialize_with_metrics
from ordermill.sources.tables import read_or_empty, replace_table


@dataclass(frozen=True)
class ValidationResult:
    """Result of running the validation suite on one layer."""

    layer: str
    success: bool
    total: int
    failed: int
    failures: list[str]


@job
def report_quality(
    orders: DataFrame, layer: str, output: str | None = None, tally: Tally | None = None
) -> ValidationResult:
    """Validate the orders in the ``raw`` or ``clean`` layer, then log and return the result.

    The full report is written to ``output`` if provided. Failed checks do not fail the job.
    Pass a precomputed ``tally`` to avoid rescanning the orders.
    """
    layer = normalize_layer_name(layer)
    report = order_report(orders, tally=tally)
    if output is not None:
        report = replace_table(report, output)
    result = ValidationResult(layer, **summarize(report).first().asDict())
    log.info(
        "%s layer: success=%s, %d checks, %d failed",
        layer,
        result.success,
        result.total,
        result.failed,
    )
    for label in result.failures:
        log.info("%s layer failed the check %s", layer, label)
    return result


@job
def gate_deliveries(
    updates: DataFrame, accepted: str, held: str, verdicts: str
) -> None:
    """Route daily batches to the ``accepted`` or quarantine (``held``) table and write gate results to ``verdicts``.

    Both tables are partitioned by day. Each day is validated on all its updates, including those from earlier
    runs, and its whole partition moves if the result changes. Reruns are therefore idempotent, and late-arriving
    updates cause no data loss. Days absent from ``updates`` keep their rows and results.
    """
    spark = updates.sparkSession
    incoming = updates.withColumn("received_day", day_of("received_at"))
    tables = [
        PartitionedTable(spark, path, dict(incoming.dtypes), "received_day")
        for path in (accepted, held)
    ]
    days = [day for (day,) in incoming.select("received_day").distinct().collect()]
    for table in tables:
        table.finish_load()
    deliveries = materialize(
        gate.daily_deliveries(
            union_all([incoming, *[table.read(days) for table in tables]])
        )
    )
    results = gate.daily_verdicts(deliveries)
    unchanged_results = read_or_empty(spark, verdicts, dict(results.dtypes)).where(
        ~F.col("received_day").isin(days)
    )
    passing_days = F.collect_set(F.when(F.col("released"), F.col("received_day")))
    results, metrics = materialize_with_metrics(
        results.unionByName(unchanged_results), passing=passing_days
    )
    released_days = sorted(set(days) & set(metrics["passing"]))
    quarantined_days = sorted(set(days) - set(metrics["passing"]))

    def overwrite_partitions(table: PartitionedTable, target_days: list) -> None:
        table.revise(
            lambda: (
                target_days,
                deliveries.where(F.col("received_day").isin(target_days)),
            )
        )

    # To avoid data loss, drop a partition from one table only after it has been written to the other.
    side_by_side(
        spark,
        [
            partial(overwrite_partitions, *args)
            for args in zip(tables, (released_days, quarantined_days))
        ],
    )
    for table, days_to_drop in zip(tables, (quarantined_days, released_days)):
        table.drop(days_to_drop)
    replace_table(results, verdicts)
    log.info(
        "%d days released; held back: %s",
        len(released_days),
        list(map(str, quarantined_days)),
    )
