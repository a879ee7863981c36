"""End-to-end tests for the command-line interface."""

from pathlib import Path

import pytest

from tests.helpers import parse_ts, read_lines, collect_rows, list_visible_files
from tests.schemes import BANK_FILE, parameters, small_scheme
from tillsweep.cli import EXIT_FAILED, EXIT_REJECTED, main
from tillsweep.plans.settlement.books import CARRIED_FORWARD
from tillsweep.sources.store import Store, Table


def test_daily_workflow_end_to_end(spark, scheme, store_dir, tmp_path, capsys):
    common_args = ["--input", scheme(), "--store", store_dir]
    run_args = ["--tag", "TST", "--as-of", "2024-01-30T18:00"]
    snapshot_dir = str(tmp_path / "next")
    result_dir = str(tmp_path / "result")
    output_dir = f"{store_dir}/out"

    assert main(["daily", *common_args, *run_args], spark) == 0
    assert main(["daily", *common_args, *run_args], spark) == EXIT_REJECTED
    for command in (
        ["fraud-report", *common_args, *run_args],
        ["summary", *common_args, "--tag", "TST", "--first", "2024-01-29"],
        ["reissue", *common_args, "--tag", "TST"],
        ["snapshot", *common_args, "--to", snapshot_dir],
        [
            "query",
            "daily_control_totals",
            "--input",
            snapshot_dir,
            "--output",
            result_dir,
        ],
        ["show", "runs", *common_args],
    ):
        assert main(command, spark) == 0

    assert "Run has already been run today" in capsys.readouterr().out
    assert collect_rows(spark.read.parquet(result_dir), "credit_cents", "balanced") == [
        (5600, True)
    ]
    assert read_lines(Path(output_dir) / "DS_30012024_TST.dat") == BANK_FILE
    assert list_visible_files(output_dir) == [
        "DS_30012024_TST.dat",
        "DailyBankingSummary_29012024_TST.dat",
        "DailyBankingSummary_30012024_TST.dat",
        "FR_30012024_TST.dat",
    ]


def test_missing_setting_returns_failure_exit_code(spark, scheme, caplog):
    command = ["query", "merchant_totals", "--input", scheme(reference_values=[])]
    assert main(command, spark) == EXIT_FAILED
    assert "DMIN" in caplog.text


@pytest.mark.parametrize(
    ("command", "stored"),
    [
        (["load"], "added"),
        (["repair"], "released_stamps"),
        (["takings"], "daily_takings"),
        (["watchlist"], "watchlist"),
        (["train", "--held-from", "2024-02-20"], "fraud_model_quality"),
        (["catch-up", "--tag", "TST", "--first", "2024-01-30", "--split"], "ledger"),
        (["follow", "matching"], "open_payments"),
    ],
)
def test_command_commits_output_table(spark, scheme, store_dir, command, stored):
    assert main([*command, "--input", scheme(), "--store", store_dir], spark) == 0
    assert Store(spark, store_dir).has(Table(stored, {}))


def test_sweep_and_export_after_streaming_settlement(
    spark, scheme, store_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillsweep.cli._now", lambda: parse_ts("2024-01-30 18:00"))
    common_args = [
        "--input",
        scheme(card_txns=small_scheme()["txn_feed"]),
        "--store",
        store_dir,
    ]
    assert main(["follow", "settlement", *common_args, "--tag", "TST"], spark) == 0
    assert (
        main(
            ["sweep", *common_args, "--tag", "TST", "--as-of", "2024-01-31T18:00"],
            spark,
        )
        == 0
    )
    assert main(["export", *common_args, "--to", str(tmp_path)], spark) == 0
    assert collect_rows(Store(spark, store_dir).read(CARRIED_FORWARD), "txn_id") == [
        (8,),
        (9,),
    ]
    assert spark.read.parquet(str(tmp_path / "transactions.parquet")).count() == 9
    assert list_visible_files(f"{store_dir}/out") == [
        "DS_30012024_TST.dat",
        "DS_31012024_TST.dat",
    ]


def test_queries_reflect_settlement_immediately(spark, scheme, store_dir, tmp_path):
    common_args = [
        "--input",
        scheme(app_parameters=parameters()[1:]),
        "--store",
        store_dir,
    ]
    settle_args = [
        "settle",
        *common_args,
        "--tag",
        "TST",
        "--as-of",
        "2024-01-30T18:00",
    ]

    def query_unpaid_merchants(output_name: str) -> list[tuple]:
        main(
            [
                "query",
                "merchant_totals",
                *common_args,
                "--output",
                str(tmp_path / output_name),
            ],
            spark,
        )
        return collect_rows(
            spark.read.parquet(str(tmp_path / output_name)), "merchant_id"
        )

    assert main(["load", *common_args], spark) == 0
    assert main(settle_args, spark) == EXIT_FAILED
    assert query_unpaid_merchants("before") == [
        (1001,),
        (1002,),
        (1003,),
        (1004,),
        (1005,),
    ]
    assert main([*settle_args, "--documents", str(tmp_path)], spark) == 0
    assert read_lines(tmp_path / "DS_30012024_TST.dat") == BANK_FILE

    paths_before = sorted(Path(store_dir).rglob("*"))
    assert query_unpaid_merchants("after") == [(1003,), (1004,), (1005,)]
    assert main(["query", "month_end_settlement", *common_args], spark) == 0
    assert main(["query", "stream_ingest", *common_args], spark) == EXIT_FAILED
    assert (
        main(
            ["recover", *common_args, "--tag", "TST", "--documents", str(tmp_path)],
            spark,
        )
        == 0
    )
    assert sorted(Path(store_dir).rglob("*")) == paths_before
