"""Scratch tables in the cluster's shared checkpoint folder.

Results that are reused, or that must be stable across task retries, are materialized there as
Parquet. Unlike cached data, they survive executor loss. Each application creates its own uniquely
named folder, and cleanup never deletes anything outside it.
"""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession

from ordermill import settings
from ordermill.sources import files
from ordermill.sources.tables import replace_measured, replace_table

CHECKPOINT_DIR = "spark.checkpoint.dir"

_to_release: ContextVar[list[tuple[SparkSession, str]] | None] = ContextVar(
    "to_release", default=None
)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint folder, falling back to a temporary folder in local mode only."""
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not settings.is_local_mode(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="ordermill-")
    spark.sparkContext.setCheckpointDir(temp_dir)
    file_system, path = files.resolve(spark, temp_dir)
    file_system.deleteOnExit(path)
    return spark.sparkContext.getCheckpointDir()


@functools.cache
def _app_folder_name(application_id: str) -> str:
    return f"ordermill-{application_id}-{uuid.uuid4().hex[:12]}"


def _get_app_folder(spark: SparkSession) -> str:
    folder = files.join(
        get_checkpoint_root(spark), _app_folder_name(spark.sparkContext.applicationId)
    )
    file_system, path = files.resolve(spark, folder)
    if not file_system.exists(path):
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
    return folder


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path, cleaned up when the enclosing job ends or otherwise on application exit."""
    folder = files.join(_get_app_folder(spark), f"{prefix}-{uuid.uuid4().hex}")
    tracked_folders = _to_release.get()
    if tracked_folders is not None:
        tracked_folders.append((spark, folder))
    return folder


@contextmanager
def released_afterwards() -> Iterator[None]:
    """Delete the scratch folders created inside the block on exit, even if it raises."""
    tracked_folders: list[tuple[SparkSession, str]] = []
    token = _to_release.set(tracked_folders)
    try:
        yield
    finally:
        _to_release.reset(token)
        for spark, folder in tracked_folders:
            file_system, path = files.resolve(spark, folder)
            file_system.delete(path, True)


def materialize(rows: DataFrame, codec: str | None = None) -> DataFrame:
    """Eagerly write ``rows`` to a scratch table and read it back, truncating the lineage."""
    return replace_table(rows, new_folder(rows.sparkSession, "pinned"), codec)


def materialize_result(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete its intermediate scratch tables."""
    folder = new_folder(spark, "pinned")
    with released_afterwards():
        return replace_table(build_df(), folder)


def materialize_with_metrics(
    rows: DataFrame, **measures: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also compute the named aggregates in the same pass."""
    return replace_measured(rows, new_folder(rows.sparkSession, "pinned"), **measures)
