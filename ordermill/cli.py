"""Command-line interface with one subcommand per job. Locations can be paths or any URI that Spark can access."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ordermill.functions.draws import DEFAULT_SEED
from ordermill.plans.bronze import queries as bronze
from ordermill.plans.bronze.assembly import assemble_orders
from ordermill.plans.bronze.jobs import (
    compute_control_totals,
    deliver_bronze,
    ingest_delivery,
    load_export,
)
from ordermill.plans.bronze.trials import inject_defects
from ordermill.plans.gold import queries as gold
from ordermill.plans.gold.jobs import (
    extend_dimensions,
    publish_history_star,
    publish_star,
)
from ordermill.plans.marts import queries as marts
from ordermill.plans.medallion import queries as medallion
from ordermill.plans.medallion.jobs import run_all_layers
from ordermill.plans.medallion.retention import RETENTION_DAYS, erase_expired
from ordermill.plans.models import queries as models
from ordermill.plans.quality import queries as quality
from ordermill.plans.quality.jobs import report_quality
from ordermill.plans.quality.suite import LAYERS
from ordermill.plans.silver import queries as silver
from ordermill.plans.silver.jobs import (
    MergedOrders,
    clean_bronze,
    clean_delivery,
    quarantine_rejected,
)
from ordermill.runner import job, spark_session
from ordermill.sources.compaction import TARGET_BYTES, compact
from ordermill.sources.order_files import (
    FORMATS,
    SOURCE_FORMATS,
    read_orders,
    read_orders_columnar,
)
from ordermill.sources.partitioned import monthly_orders
from ordermill.sources.tables import load_table, replace_table
from ordermill.streaming import queries as streaming
from ordermill.streaming.jobs import STREAM_JOBS, follow

Query = Callable[[SparkSession, str], DataFrame]

_MAX_DISPLAY_ROWS = 40
_FORMAT_HELP = "csv-split shares even small files among tasks; csv-lines does so faster if no value spans lines"


def discover_queries() -> dict[str, Query]:
    """Return the public ``(spark, data_dir)`` functions in the ``queries`` modules, keyed by name."""
    return {
        name: function
        for module in (
            bronze,
            silver,
            quality,
            gold,
            medallion,
            marts,
            models,
            streaming,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def _assemble(spark: SparkSession, args: argparse.Namespace) -> None:
    """Join source orders, accounts and catalogue into bronze CSV files."""
    tables = [load_table(spark, args.source, name) for name in bronze.ASSEMBLY_TABLES]
    orders = assemble_orders(*tables)
    deliver_bronze(
        inject_defects(orders, seed=args.seed) if args.with_defects else orders,
        args.output,
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest a directory of delivered CSV files and quarantine malformed records."""
    ingest_delivery(spark, args.source, args.output, args.quarantine)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a large CSV export into a bronze table partitioned by month, and show its control totals."""
    load_export(spark, args.source, args.output)
    compute_control_totals(spark, args.output).orderBy("order_month").show(
        _MAX_DISPLAY_ROWS
    )


def _clean_delivery(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate and clean a directory of delivered CSV files, preserving extra columns."""
    print(*clean_delivery(spark, args.source, args.output), sep="\n")


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the small files of an order table partitioned by month."""
    compact(monthly_orders(spark, args.table), "order_id", args.target_bytes)


def _erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Erase the names, addresses and reviews of customers past the retention period from all layers under a root."""
    erase_expired(spark, args.root, args.days)


def _publish_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish facts that reference point-in-time customer and product versions."""
    publish_history_star(
        read_orders_columnar(spark, args.source, args.source_format), args.output
    )


def _clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean bronze orders into the silver table."""
    print(
        clean_bronze(
            spark, args.source, args.output, args.source_format, args.output_format
        )
    )
    if args.quarantine:
        quarantine_rejected(
            read_orders(spark, args.source, args.source_format), args.quarantine
        )


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert a Parquet batch of the change feed into a silver table."""
    table = MergedOrders(spark, args.output)
    if args.start_from:
        table.start_from(read_orders(spark, args.start_from, "parquet"))
    table.merge_batch(spark.read.parquet(args.source))


def _check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the data quality suite on the files of one layer."""
    orders = read_orders(spark, args.source, args.source_format)
    result = report_quality(orders, args.layer, args.output)
    print(result)
    if args.strict and not result.success:
        raise SystemExit(1)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the star schema from silver orders, overwriting all seven tables."""
    publish_star(spark, args.source, args.output, args.source_format)


def _extend_dimensions(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append new members from cleaned orders to the published dimension tables."""
    print(
        extend_dimensions(
            spark, read_orders(spark, args.source, args.source_format), args.output
        )
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the full pipeline on raw orders: bronze, silver, both quality reports and gold."""
    print(
        run_all_layers(
            read_orders(spark, args.source, args.source_format),
            args.output,
            run_id=args.run_id,
        )
    )


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on a landing directory, resuming from its checkpoint."""
    history = read_orders(spark, args.history, "parquet") if args.history else None
    follow(spark, args.name, args.source, args.output, args.interval, history)


@job
def run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a query on a directory of input tables, and write its result or show the first rows."""
    result = discover_queries()[args.name](spark, args.source)
    if args.output:
        replace_table(result, args.output)
    else:
        result.show(_MAX_DISPLAY_ROWS)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ordermill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Callable, *path_args: str, reads_orders: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        if reads_orders:
            subparser.add_argument(
                "--source-format",
                choices=SOURCE_FORMATS,
                default="csv",
                help=_FORMAT_HELP,
            )
        return subparser

    assemble = add_command(
        "assemble", _assemble, "source", "output", reads_orders=False
    )
    assemble.add_argument(
        "--with-defects", action="store_true", help="plant faults at known rates"
    )
    assemble.add_argument("--seed", type=int, default=DEFAULT_SEED)

    add_command("ingest", _ingest, "source", "output", "quarantine", reads_orders=False)
    add_command("load", _load, "source", "output", reads_orders=False)
    add_command(
        "clean-delivery", _clean_delivery, "source", "output", reads_orders=False
    )

    clean = add_command("clean", _clean, "source", "output")
    clean.add_argument("--output-format", choices=FORMATS, default="csv")
    clean.add_argument("--quarantine", help="where to store the removed rows")

    merge = add_command("merge", _merge, "source", "output", reads_orders=False)
    merge.add_argument(
        "--start-from", help="first replace the table with these Parquet orders"
    )

    check = add_command("check", _check, "source")
    check.add_argument("--layer", type=str.lower, choices=LAYERS, default="raw")
    check.add_argument("--output", help="where to store the full report")
    check.add_argument(
        "--strict", action="store_true", help="exit with status 1 if a check fails"
    )

    add_command("publish", _publish, "source", "output")
    add_command("publish-history", _publish_history, "source", "output")
    add_command("extend", _extend_dimensions, "source", "output")

    run = add_command("run", _run, "source", "output")
    run.add_argument(
        "--run-id",
        help="give it again after a failure while publishing, to redo only the star",
    )

    compaction = add_command("compact", _compact, "table", reads_orders=False)
    compaction.add_argument("--target-bytes", type=int, default=TARGET_BYTES)

    erase = add_command("erase", _erase, "root", reads_orders=False)
    erase.add_argument(
        "--days",
        type=int,
        default=RETENTION_DAYS,
        help="how long after an order a customer is kept",
    )

    stream = add_command("follow", _run_stream, reads_orders=False)
    stream.add_argument("name", choices=STREAM_JOBS)
    stream.add_argument("source")
    stream.add_argument("output")
    stream.add_argument(
        "--interval", help="such as '1 minute'; without it the job stops once caught up"
    )
    stream.add_argument(
        "--history",
        help="for clean-feed: the Parquet orders that prices are filled from",
    )

    query = add_command("query", run_query, reads_orders=False)
    query.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query.add_argument("source")
    query.add_argument("--output", help="where to store the result as Parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ordermill").setLevel(logging.INFO)
    with spark_session(f"ordermill {args.command}") as spark:
        args.action(spark, args)
