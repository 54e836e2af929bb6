"""Single entry point for building the bronze, silver and gold layers and both data quality reports."""

import json
import threading
from dataclasses import asdict, dataclass
from hashlib import sha256

from pyspark.sql import DataFrame

from ordermill.plans.bronze.jobs import deliver_bronze
from ordermill.plans.gold.jobs import TableWriter, write_star
from ordermill.plans.quality.jobs import ValidationResult, report_quality
from ordermill.plans.quality.suite import ID_CHECK, materialize_and_check_orders
from ordermill.plans.silver.jobs import CleaningMetrics, write_cleaned
from ordermill.runner import job, log, side_by_side
from ordermill.sources import files
from ordermill.sources.order_files import read_orders, read_orders_columnar
from ordermill.sources.tables import replace_dense


class Layout:
    """Storage paths of the layers under a root directory."""

    def __init__(self, root: str):
        self.bronze = files.join(root, "bronze", "orders")
        self.silver = files.join(root, "silver", "clean_orders")
        self.gold = files.join(root, "gold")
        self.raw_report = files.join(root, "quality", "raw")
        self.clean_report = files.join(root, "quality", "clean")
        self.restart_point = files.join(root, "_restart_point")


@dataclass(frozen=True)
class RunSummary:
    cleaning: CleaningMetrics
    raw_quality: ValidationResult
    clean_quality: ValidationResult


class _RestartMarker:
    """Marker file recording that a run has written all outputs except gold. Not written for runs without an id.

    It is valid only for the same run, and only while the source and layer files are unchanged.
    """

    def __init__(
        self, source: DataFrame, layout: Layout, silver_format: str, run_id: str | None
    ):
        self._spark = source.sparkSession
        self._layout = layout
        self._run = (
            [
                run_id,
                silver_format,
                files.get_file_stats(self._spark, source.inputFiles()),
            ]
            if run_id
            else None
        )

    def load(self) -> RunSummary | None:
        if not self._run:
            return None
        summary_json, _, fingerprint = files.read_marker(
            self._spark, self._layout.restart_point
        ).partition("\n")
        if fingerprint != self._fingerprint():
            return None
        summary = json.loads(summary_json)
        quality_results = ValidationResult(**summary["raw_quality"]), ValidationResult(
            **summary["clean_quality"]
        )
        return RunSummary(CleaningMetrics(**summary["cleaning"]), *quality_results)

    def save(self, summary: RunSummary) -> None:
        """Write the marker with the fingerprint last, so that a truncated marker is never valid."""
        if self._run:
            content = f"{json.dumps(asdict(summary))}\n{self._fingerprint()}"
            files.write_marker(self._spark, self._layout.restart_point, content)

    def clear(self) -> None:
        if self._run:
            files.write_marker(self._spark, self._layout.restart_point, "")

    def _fingerprint(self) -> str:
        """Hash the run metadata and output file names. Every write creates new names, so this detects changes."""
        folders = (
            self._layout.bronze,
            self._layout.silver,
            self._layout.raw_report,
            self._layout.clean_report,
        )
        file_names = [
            sorted(files.list_names(self._spark, folder, "*")) for folder in folders
        ]
        return sha256(json.dumps([self._run, file_names]).encode()).hexdigest()


@job
def run_all_layers(
    source: DataFrame,
    root: str,
    silver_format: str = "parquet",
    write_gold_table: TableWriter = replace_dense,
    run_id: str | None = None,
) -> RunSummary:
    """Process raw orders through all layers. Each stage reads the output of the previous stage.

    Every stage overwrites its own output, so a failed run can be recovered by rerunning it. Use the same ``run_id``
    for all attempts on the same input so that a failure while publishing only requires rebuilding the gold layer.
    Failed checks in the quality reports never abort the run. The bronze CSV is compressed because
    it would otherwise be larger than all other layers combined.
    """
    spark, layout = source.sparkSession, Layout(root)
    restart_marker = _RestartMarker(source, layout, silver_format, run_id)
    if summary := restart_marker.load():
        log.info("run %s resumes at the gold layer", run_id)
        write_star(
            read_orders_columnar(spark, layout.silver, silver_format),
            layout.gold,
            write_gold_table,
        )
    else:
        cleaning_metrics, raw_quality = _load_bronze_and_silver(
            source, layout, silver_format
        )
        silver = read_orders_columnar(spark, layout.silver, silver_format)

        def write_report_and_marker() -> RunSummary:
            run_summary = RunSummary(
                cleaning_metrics,
                raw_quality,
                report_quality(silver, "clean", layout.clean_report),
            )
            restart_marker.save(run_summary)
            return run_summary

        _, summary = side_by_side(
            spark,
            [
                lambda: write_star(silver, layout.gold, write_gold_table),
                write_report_and_marker,
            ],
        )
    restart_marker.clear()
    return summary


def _load_bronze_and_silver(
    source: DataFrame, layout: Layout, silver_format: str
) -> tuple[CleaningMetrics, ValidationResult]:
    """Write bronze, then silver and the raw quality report, which share one CSV parse and one count of order ids."""
    spark = source.sparkSession
    deliver_bronze(source, layout.bronze, is_compressed=True)
    checked = materialize_and_check_orders(read_orders(spark, layout.bronze))
    cleaning_metrics, raw_quality = side_by_side(
        spark,
        [
            lambda: write_cleaned(
                checked.rows,
                layout.silver,
                silver_format,
                repeated_ids=checked.repeated[ID_CHECK],
            ),
            lambda: report_quality(checked.rows, "raw", layout.raw_report, checked),
        ],
    )
    return cleaning_metrics, raw_quality


class SimulatedOutageError(RuntimeError):
    """Failure injected to test recovery."""


def make_failing_writer(max_tables: int) -> TableWriter:
    """Create a writer for recovery tests that writes ``max_tables`` tables and fails on all further calls."""
    permits = threading.Semaphore(max_tables)

    def write(df: DataFrame, location: str) -> None:
        if not permits.acquire(blocking=False):
            raise SimulatedOutageError(
                f"recovery drill: stopped after {max_tables} gold tables"
            )
        replace_dense(df, location)

    return write
