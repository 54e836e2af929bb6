"""Every query on three sets of tables: the sample, odd rows treated as if they were huge, and no rows.

Each must have its documented columns, types and key, and one with a SQL statement must return exactly
its rows. The values of the others are judged by their own tests.
"""

import re
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from pathlib import Path

import pytest
from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from ordermill.cli import discover_queries
from ordermill.schema import ORDER_TYPES
from ordermill.statements import load_statement
from tests.catalog import ALL_QUERIES, STATEMENTS
from tests.helpers import (
    LARGE_SCALE_CONFIG,
    FEW_PARTITIONS_CONFIG,
    assert_same_rows,
    configured,
    connect_duckdb,
    write_tables,
)
from tests.odd_tables import generate_edge_case_tables

_MAX_CONCURRENT_QUERIES = 8
_RESULTS_DOC_PATH = Path(__file__).parents[1] / "docs" / "results.md"


@dataclass(frozen=True)
class Trial:
    data_dir: str
    results: dict[Callable, Future]


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def trial(request, spark: SparkSession, data_root, tmp_path_factory) -> Iterator[Trial]:
    """Start all selected queries on one set of tables. They mostly wait for Spark, so several run at once."""
    kind = request.param
    if kind == "sample":
        data_dir = str(data_root / "sf0.001")
    else:
        data_dir = write_tables(
            tmp_path_factory.mktemp(kind),
            **(generate_edge_case_tables() if kind == "odd" else {}),
        )
    cases = [
        item.callspec.params
        for item in request.session.items
        if "trial" in item.fixturenames
    ]

    @inheritable_thread_target(spark)
    def run(query: Callable) -> tuple[dict[str, str], list]:
        result = query(spark, data_dir)
        return dict(result.dtypes), result.collect()

    options = {**FEW_PARTITIONS_CONFIG, **(LARGE_SCALE_CONFIG if kind == "odd" else {})}
    with configured(spark, options), ThreadPoolExecutor(
        _MAX_CONCURRENT_QUERIES
    ) as pool:
        selected = [case["query"] for case in cases if case["trial"] == kind]
        yield Trial(data_dir, {query: pool.submit(run, query) for query in selected})
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", ALL_QUERIES, ids=lambda query: query.__name__)
def test_query_returns_what_is_stated(trial: Trial, query: Callable):
    def listed(types: dict[str, str]) -> str:
        return ", ".join(map(" ".join, types.items()))

    types, rows = trial.results[query].result()
    key, columns = re.search(
        rf"`{query.__name__}` \| (.*) \| (.*) \|", _RESULTS_DOC_PATH.read_text()
    ).groups()
    assert listed(types) == columns.replace("ORDER", listed(ORDER_TYPES))
    assert key == "none" or len(
        {repr([row[name] for name in key.split(", ")]) for row in rows}
    ) == len(rows)
    if query in STATEMENTS:
        with connect_duckdb(trial.data_dir) as connection:
            expected = connection.sql(load_statement(STATEMENTS[query]))
            assert list(types) == expected.columns
            assert_same_rows(rows, expected.fetchall())


def test_no_query_goes_untried():
    assert set(discover_queries().values()) == set(ALL_QUERIES)
