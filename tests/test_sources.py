"""Tests for file I/O: CSV round trips, deliveries, partitioned tables and scratch space."""

import csv
import gzip
from datetime import datetime
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from ordermill import settings
from ordermill.plans.bronze.jobs import ingest_delivery
from ordermill.schema import ORDER_COLUMNS
from ordermill.sources import files, scratch
from ordermill.sources.deliveries import read_lines
from ordermill.sources.order_files import read_orders, write_orders
from ordermill.sources.partitioned import PartitionedTable
from ordermill.streaming.jobs import follow
from tests.helpers import (
    assert_same_rows,
    configured,
    list_parquet_files,
    make_df,
    order,
)

# Synthetic reviews that exercise CSV writer edge cases.
EDGE_CASE_STRINGS = [
    " pad ",
    "\t",
    'a "b", c',
    '"',
    "end\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "a\rb",
]
EDGE_CASE_STRINGS += ["#1", "null", "😀", "x" * 70_000]


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_orders_round_trip_and_overwrite_existing_files(spark, tmp_path, file_format):
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 1)
    orders = [
        order(2**63 - 1, review=text, order_date=timestamp, unit_price=1 / 3e9)
        for text in EDGE_CASE_STRINGS
    ] * 2
    write_orders(make_df(spark, [order(1)]), tmp_path.as_uri(), file_format)
    with configured(spark, {settings.ROWS_PER_TEXT_FILE.key: "2"}):
        write_orders(make_df(spark, orders), tmp_path.as_uri(), file_format)
    assert_same_rows(
        read_orders(spark, tmp_path.as_uri(), file_format), make_df(spark, orders)
    )


@pytest.mark.parametrize("file_format", ["csv", "csv-lines"])
def test_each_file_is_parsed_with_its_own_header(spark, tmp_path, caplog, file_format):
    (tmp_path / "a [1] 5%.csv").write_text(
        "order_id,order_date,status\n1.0,2025-03-01T10:00:00.000Z,Entregue\n"
    )
    (tmp_path / "b.csv").write_bytes(
        b"\xef\xbb\xbfstatus,note,order_id\r\nCancelado,x,2\r\n"
    )
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(b"status,order_id\n,3\n"))
    (tmp_path / "empty.csv").touch()
    (tmp_path / "notes.txt").write_text("not an order file")
    orders = read_orders(spark, f"{tmp_path}/*.csv*", file_format).select(
        "order_id", "order_date", "status"
    )
    assert_same_rows(
        orders,
        [
            (1, datetime(2025, 3, 1, 10), "Entregue"),
            (2, None, "Cancelado"),
            (3, None, None),
        ],
    )
    assert "leaving out the columns ['note']" in caplog.text


def test_file_of_single_line_records_is_read_in_multiple_partitions(spark, tmp_path):
    single_line_reviews = [
        text for text in EDGE_CASE_STRINGS if len(text.splitlines()) == 1
    ]
    orders = make_df(
        spark, [order(i, review=text) for i, text in enumerate(single_line_reviews * 5)]
    )
    write_orders(orders.coalesce(1), str(tmp_path))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        actual = read_orders(spark, str(tmp_path), "csv-lines")
        assert len(actual.inputFiles()) == 1 and actual.rdd.getNumPartitions() > 10
        assert_same_rows(actual, orders)


@pytest.mark.parametrize("file_format", ["csv", "csv-split", "csv-lines"])
def test_quote_in_unquoted_field_is_read_literally(spark, tmp_path, file_format):
    rows = [
        (1, '27" screen'),
        (2, "mouse"),
        (3, '32" screen'),
        (4, "pad"),
        (5, 'disk 3.5"'),
    ]
    (tmp_path / "a.csv").write_text(
        "order_id,product_name\n" + "".join(f"{key},{name}\n" for key, name in rows)
    )
    assert_same_rows(
        read_orders(spark, str(tmp_path), file_format).select(
            "order_id", "product_name"
        ),
        rows,
    )


@pytest.mark.parametrize("split_bytes", [61, 900])
def test_parses_unescaped_quotes_and_multiline_fields_across_split_boundaries(
    spark, tmp_path, split_bytes
):
    # Synthetic CSV fields with inconsistent quoting, mapped to their expected parsed values.
    fields = {
        '27"': '27"',
        'a""b"': 'a""b"',
        ' "x': ' "x',
        "plain": "plain",
        '"a,""b"",c"': 'a,"b",c',
    }
    fields |= {
        '"\n"': "\n",
        '"a\n\n,""b\n"""': 'a\n\n,"b\n"',
        '",\n1,"': ",\n1,",
        '"""\n""\n"': '"\n"\n',
    }
    rng = Random(split_bytes)
    rows = [(i, *rng.choices(list(fields), k=2)) for i in range(150)]
    (tmp_path / "a.csv").write_text(
        "review,order_id,status\n" + "".join(f"{a},{key},{b}\n" for key, a, b in rows)
    )
    split_config = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    }
    with configured(spark, {name: str(value) for name, value in split_config.items()}):
        actual = read_orders(spark, str(tmp_path), "csv-split").select(
            "order_id", "review", "status"
        )
        assert_same_rows(actual, [(key, fields[a], fields[b]) for key, a, b in rows])


def test_csv_lines_reader_rejects_multiline_fields(spark, tmp_path):
    write_orders(make_df(spark, [order(1, review="two\nlines")]), str(tmp_path))
    with pytest.raises(Exception, match="a quote is left open"):
        read_orders(spark, str(tmp_path), "csv-lines").select("status").collect()


def test_invalid_cast_raises_instead_of_returning_null(spark, tmp_path):
    (tmp_path / "a.csv").write_text("order_id,quantity\n1,many\n")
    with pytest.raises(Exception, match="quantity is not a valid int: many"):
        read_orders(spark, str(tmp_path)).collect()


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    contents = {
        "big 100%+.csv": [f"line {i}" * (i % 4) for i in range(200)],
        "small.csv": ["only"],
    }
    for (name, lines), line_end in zip(contents.items(), ("\r\n", "\n")):
        (tmp_path / name).write_bytes(
            "".join(line + line_end for line in lines).encode()
        )
    expected = [
        (name, line_no, line)
        for name, lines in contents.items()
        for line_no, line in enumerate(lines, 1)
    ]
    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "400",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        assert_same_rows(read_lines(spark, str(tmp_path)), expected)


def test_same_named_files_use_own_headers_and_hidden_files_are_reported(
    spark, tmp_path, caplog
):
    delivery = tmp_path / "the delivery"
    contents = {
        "a/orders.csv": "order_id,customer_id\n1,100\n",
        "b/orders.csv": "customer_id,order_id\n200,2\n",
    }
    for name, text in (
        contents | {"_late.csv": "order_id\n3\n", "b/.more.csv": "", "a/_SUCCESS": ""}
    ).items():
        (delivery / name).parent.mkdir(parents=True, exist_ok=True)
        (delivery / name).write_text(text)
    ingest_delivery(
        spark, str(delivery), f"{tmp_path}/bronze", f"{tmp_path}/quarantine"
    )
    follow(spark, "deliveries", delivery.as_posix(), f"{tmp_path}/followed")

    for bronze in ("bronze", "followed/bronze"):
        loaded = spark.read.parquet(f"{tmp_path}/{bronze}").select(
            "file_name", "line_no", "order_id", "customer_id"
        )
        assert_same_rows(
            loaded, [("a/orders.csv", 2, 1, 100), ("b/orders.csv", 2, 2, 200)]
        )
    quarantined = spark.read.parquet(f"{tmp_path}/quarantine").select(
        "file_name", "reason"
    )
    assert_same_rows(quarantined, [("_late.csv", "hidden"), ("b/.more.csv", "hidden")])
    assert caplog.text.count("not loading ['_late.csv', 'b/.more.csv']") == 2


@pytest.mark.parametrize("moves_before_the_outage", [0, 1, 2])
def test_retry_after_interrupted_commit_applies_load_exactly_once(
    spark, tmp_path, monkeypatch, moves_before_the_outage
):
    types = {"count": "bigint", "part": "int"}
    table = PartitionedTable(spark, str(tmp_path), types, "part")
    table.create(make_df(spark, [(10, 1), (15, 1), (20, 2), (30, 3)], types))

    def increment_first_partition_and_clear_second():
        return [1, 2], table.read([1]).selectExpr("count + 1 AS count", "part")

    def simulate_outage(*_) -> None:
        raise ConnectionError("made-up outage")

    moves = iter([files.move] * moves_before_the_outage)
    with monkeypatch.context() as patch, configured(
        spark, {"spark.sql.files.maxRecordsPerFile": "1"}
    ):
        patch.setattr(files, "move", lambda *args: next(moves, simulate_outage)(*args))
        patch.setattr(PartitionedTable, "drop", simulate_outage)
        with pytest.raises(ConnectionError):
            table.revise(increment_first_partition_and_clear_second, "load-1")
    table.revise(increment_first_partition_and_clear_second, "load-1")
    assert_same_rows(table.read(), [(11, 1), (16, 1), (30, 3)])
    assert not list_parquet_files(tmp_path / "_loads")


def test_scratch_dir_is_under_checkpoint_root_and_cleaned_up_on_failure(spark):
    with pytest.raises(ZeroDivisionError), scratch.released_afterwards():
        scratch_dir = scratch.new_folder(spark, "trial")
        files.write_marker(spark, files.join(scratch_dir, "note"), "é")
        assert files.read_marker(spark, files.join(scratch_dir, "note")) == "é"
        raise ZeroDivisionError
    assert Path(scratch_dir).is_relative_to(scratch.get_checkpoint_root(spark))
    assert not files.exists(spark, scratch_dir) and files.exists(
        spark, scratch.get_checkpoint_root(spark)
    )


def test_materialized_result_is_readable_after_intermediates_are_deleted(spark):
    intermediate_dfs = []

    def build_doubled_ids():
        intermediate_dfs.append(scratch.materialize(spark.range(3)))
        return intermediate_dfs[0].selectExpr("2 * id AS id")

    assert_same_rows(
        scratch.materialize_result(spark, build_doubled_ids), [(0,), (2,), (4,)]
    )
    assert not any(
        files.exists(spark, path) for path in intermediate_dfs[0].inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    cluster = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_root(cluster)


@pytest.mark.parametrize("count", [0, 120])
def test_single_file_export_is_formatted_in_parallel_with_one_header(
    spark, tmp_path, count
):
    review = 'two\n"lines", é😀'
    columns = {name: F.lit(None) for name in ORDER_COLUMNS}
    columns |= {"order_id": F.col("id"), "review": F.lit(review)}
    orders = spark.range(count, numPartitions=12).withColumns(columns)
    output_dir = tmp_path / "export [1]"
    write_orders(make_df(spark, [order(-1)]), str(output_dir), as_one_file=True)

    partition_id_udf = F.udf(lambda _: TaskContext.get().partitionId(), "int")
    write_orders(
        orders.withColumn("product_id", partition_id_udf("id")),
        str(output_dir),
        as_one_file=True,
    )
    (output_path,) = output_dir.glob("*.csv")
    with output_path.open(encoding="utf-8", newline="") as csv_file:
        reader = csv.DictReader(csv_file)
        assert reader.fieldnames == list(ORDER_COLUMNS)
        rows = [
            (int(row["order_id"]), int(row["product_id"]), row["review"])
            for row in reader
        ]
    assert rows == [(i, i // 10, review) for i in range(count)]


def test_line_order_is_preserved_when_splits_exceed_broadcast_limit(
    spark, tmp_path, either_strategy
):
    orders = make_df(
        spark,
        [order(i, review="\n".join(map(str, range(i % 40 + 1)))) for i in range(200)],
    )
    write_orders(orders, str(tmp_path), as_one_file=True)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "6000"}):
        assert_same_rows(read_orders(spark, str(tmp_path), "csv-split"), orders)
