"""End-to-end tests that run the jobs in sequence through the CLI."""

import logging
from datetime import datetime
from unittest import mock

import pytest

from ordermill import runner
from ordermill.cli import main
from tests.helpers import assert_same_rows, order, update, write_tables


def test_each_command_reads_previous_command_output(spark, data_root, tmp_path, capsys):
    bronze, silver, rejected, gold = (
        str(tmp_path / name) for name in ("bronze", "silver", "rejected", "gold")
    )
    main(["assemble", str(data_root / "sf0.001"), bronze, "--with-defects"])
    with pytest.raises(SystemExit):
        main(["check", bronze, "--layer", "RAW", "--strict"])
    assert "at_least:quantity" in capsys.readouterr().out

    main(["clean", bronze, silver, "--quarantine", rejected])
    main(["check", f"{silver}/*.csv", "--layer", "clean"])
    main(["publish", silver, gold])
    fact_count, rejected_count = (
        spark.read.parquet(path).count() for path in (f"{gold}/fact_order", rejected)
    )
    stdout = capsys.readouterr().out
    assert (
        f"rows_in={fact_count + rejected_count}," in stdout
        and f"rows_out={fact_count})" in stdout
    )
    assert "at_least:quantity" not in stdout


def test_commands_accept_single_line_csv_with_reordered_headers(
    spark, tmp_path, capsys
):
    source = tmp_path / "source"
    source.mkdir()
    (source / "a.csv").write_text(
        "order_id,quantity,order_date,customer_email\n1,2,2025-03-01,ana@shop.example\n"
    )
    (source / "b.csv").write_text(
        "quantity,customer_email,order_date,order_id\n4,rui@shop.example,2025-03-02,3\n"
    )
    for command in ("clean", "publish", "run"):
        main(
            [
                command,
                str(source),
                str(tmp_path / command),
                "--source-format",
                "csv-lines",
            ]
        )
    main(["check", str(source), "--source-format", "csv-lines"])
    assert capsys.readouterr().out.count("rows_out=2") == 2
    for fact_dir in ("publish/fact_order", "run/gold/fact_order"):
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/{fact_dir}").select("order_id", "quantity"),
            [(1, 2), (3, 4)],
        )


def test_ingest_quarantines_bad_lines_and_extend_updates_dimensions(spark, tmp_path):
    landing, bronze, bad_lines, gold = (
        tmp_path / name for name in ("delivery", "bronze", "bad_lines", "gold")
    )
    landing.mkdir()
    (landing / "day.csv").write_text("status,order_id\nDevolvido,1\nEntregue,two\n")
    main(["ingest", str(landing), str(bronze), str(bad_lines)])
    main(["extend", str(bronze), str(gold), "--source-format", "parquet"])
    assert_same_rows(
        spark.read.parquet(str(bad_lines)),
        [("day.csv", 3, "Entregue,two", "value", "order_id")],
    )
    assert_same_rows(
        spark.read.parquet(f"{gold}/dim_order_status").select("status"),
        [("Devolvido",)],
    )


def test_feed_prices_are_imputed_from_history_in_batch_and_streaming(spark, tmp_path):
    unpriced = update(1, 2, datetime(2025, 3, 3), unit_price=None)
    data_dir = write_tables(
        tmp_path / "tables",
        silver_orders=[order(1, unit_price=12.5)],
        order_updates=[unpriced],
    )
    history_path = f"{data_dir}/silver_orders.parquet"
    feed_path = f"{data_dir}/order_updates*"
    main(["merge", feed_path, f"{tmp_path}/merged", "--start-from", history_path])
    main(
        [
            "follow",
            "clean-feed",
            feed_path,
            f"{tmp_path}/followed",
            "--history",
            history_path,
        ]
    )
    for table, expected in (
        ("merged/orders", [(1, 12.5), (2, 12.5)]),
        ("followed/changes", [(2, 12.5)]),
    ):
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/{table}").select("order_id", "unit_price"),
            expected,
        )


def test_query_runs_by_name(spark, data_root, capsys):
    main(["query", "gold_dim_order_status", str(data_root / "sf0.001")])
    assert "Entregue" in capsys.readouterr().out


def test_job_error_is_logged_and_propagated(spark, tmp_path, caplog):
    with caplog.at_level(logging.ERROR), pytest.raises(
        Exception, match="PATH_NOT_FOUND"
    ):
        main(["publish", str(tmp_path / "missing"), str(tmp_path / "gold")])
    assert "publish_star failed" in caplog.text
    assert spark.range(1).count() == 1


def test_session_created_for_job_is_stopped_on_failure():
    with mock.patch.object(runner, "SparkSession") as mock_session_cls, pytest.raises(
        ZeroDivisionError
    ):
        mock_session_cls.getActiveSession.return_value = None
        with runner.spark_session("trial") as session:
            raise ZeroDivisionError
    session.stop.assert_called_once()
