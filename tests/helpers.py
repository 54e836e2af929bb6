"""Helpers for building small test tables and comparing results."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ordermill import settings
from ordermill.schema import ORDER_TYPES, TABLE_TYPES, ddl

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

# These thresholds force tiny tables through the large-scale code paths: no broadcast, hot keys, many files.
LARGE_SCALE_CONFIG = {
    settings.BROADCAST_BYTES.key: "0",
    settings.HOT_KEY_ROWS.key: "1",
    settings.ROWS_PER_TEXT_FILE.key: "50",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
# Enough partitions to split a hot key, but few enough to keep end-to-end query tests fast.
FEW_PARTITIONS_CONFIG = {"spark.sql.shuffle.partitions": "3"}

# A synthetic order that passes every check.
_VALID_ORDER = {
    "order_date": datetime(2025, 3, 1, 10),
    "shipping_date": datetime(2025, 3, 3, 10),
    "status": "Entregue",
    "quantity": 1,
    "unit_price": 10.0,
    "payment_method": "Pix",
    "customer_id": 7,
    "customer_name": "Ana Lima",
    "customer_email": "ana@shop.example",
    "customer_city": "Santos",
    "customer_state": "SP",
    "product_id": 3,
    "product_name": "Vaso",
    "category": "Casa",
    "supplier": "Oleiro",
    "review": "Bom",
}


def order(order_id: int | None, **changes) -> dict:
    return {"order_id": order_id, **_VALID_ORDER, **changes}


def update(
    update_id: int, order_id: int | None, changed_at: datetime, **changes
) -> dict:
    return {
        "update_id": update_id,
        "changed_at": changed_at,
        "received_at": changed_at,
        **order(order_id, **changes),
    }


def make_arrow_table(rows: Iterable[dict | tuple], schema: dict[str, str]) -> pa.Table:
    records = [row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}),
    )


def make_df(
    spark: SparkSession,
    rows: Iterable[dict | tuple],
    schema: dict[str, str] = ORDER_TYPES,
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), ddl(schema))


def write_tables(data_dir: Path, **tables: list) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in TABLE_TYPES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLE_TYPES:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


@contextmanager
def configured(spark: SparkSession, options: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in options}
    for key, value in options.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def collect_sorted_rows(result: DataFrame | Iterable) -> list[tuple]:
    """Collect rows as tuples, sorted in an order that is insensitive to floating-point rounding errors."""
    rows = [
        tuple(row)
        for row in (result.collect() if isinstance(result, DataFrame) else result)
    ]

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(None if isinstance(value, float) else value) for value in row
        ]
        return exact_values, [
            (i, float(f"{value:.9g}"))
            for i, value in enumerate(row)
            if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def _same_value(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_same_value, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def list_parquet_files(directory: Path) -> set[Path]:
    """List the Parquet files under a directory recursively. Every write produces new file names."""
    return set(directory.rglob("*.parquet"))
