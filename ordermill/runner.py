"""What every job needs around its work: a session, logging and the release of scratch space."""

import contextvars
import functools
import logging
import time
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from ordermill.sources import scratch

log = logging.getLogger("ordermill")

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@contextmanager
def spark_session(app_name: str) -> Iterator[SparkSession]:
    """Yield the active session, or a new one that is stopped again after success and failure alike."""
    active = SparkSession.getActiveSession()
    if active is not None:
        yield active
        return
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_DEFAULTS)
        .getOrCreate()
    )
    try:
        yield spark
    finally:
        spark.stop()


def job(work: Callable) -> Callable:
    """Make a function a job: it is logged, its errors are logged and raised, its scratch is released.

    Because scratch tables are gone afterwards, a job leaves its results in storage or returns
    plain values; it never returns a DataFrame.
    """

    @functools.wraps(work)
    def run(*args, **kwargs):
        log.info("%s started", work.__name__)
        started = time.monotonic()
        try:
            with scratch.released_afterwards():
                result = work(*args, **kwargs)
        except Exception:
            log.exception("%s failed", work.__name__)
            raise
        log.info("%s finished in %.1f s", work.__name__, time.monotonic() - started)
        return result

    return run


def side_by_side(spark: SparkSession, actions: Iterable[Callable]) -> list:
    """Run independent Spark actions at the same time, so that small ones fill the gaps of large ones.

    All actions have ended when this returns their results or raises the first of their errors.
    """
    inherit = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        pending = [
            pool.submit(contextvars.copy_context().run, inherit(action))
            for action in actions
        ]
    return [outcome.result() for outcome in pending]
