"""Tests for the command-line interface."""

import pytest

from strikeline.catalog import get_all_queries
from strikeline.cli import main
from strikeline.definitions import expand_references
from strikeline.jobs.refresh import change_log_path
from tests.comparison import assert_same_rows, run_sql


def test_list_describes_every_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_all_queries())
    assert all(line.endswith(".") for line in lines)


def test_query_writes_full_result(spark, sample_dir, tmp_path):
    main(
        [
            "query",
            "vega_ladder",
            "--data",
            sample_dir,
            "--report",
            str(tmp_path / "ladder"),
        ]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "ladder")),
        get_all_queries()["vega_ladder"](spark, sample_dir),
    )


@pytest.mark.parametrize(
    ("commands", "table", "expected"),
    [
        (
            ["backfill --first 2022-01-04"],
            "analytics",
            "($option_analytics) WHERE trade_dt >= '2022-01-04'",
        ),
        (
            [
                "validate --quarantine {scratch}/bad",
                "validate --quarantine {scratch}/bad --append",
            ],
            "",
            "option_quotes, range(2) WHERE quote_id NOT IN (SELECT quote_id FROM ($quarantine_quotes))",
        ),
        (
            ["merge-corrections --create --quarantine {scratch}/bad"],
            "",
            "(SELECT DISTINCT quote_id FROM ($quote_version_history))",
        ),
        (["refresh-late --create", "refresh-late"], "", "($prepare_quotes)"),
        (["load-contracts --load-no 1"], "prices", "($closing_quotes)"),
        (["stream latest_quotes"], "latest", "($stream_latest_quotes)"),
    ],
    ids=lambda value: value[0].split()[0] if isinstance(value, list) else "",
)
def test_job_commands_write_expected_quotes(
    spark, sample_dir, tmp_path, commands, table, expected
):
    for command in commands:
        main(
            [
                *command.format(scratch=tmp_path).split(),
                "--data",
                sample_dir,
                "--output",
                str(tmp_path / "output"),
            ]
        )
    output_df = spark.read.parquet(str(tmp_path / "output" / table))
    assert_same_rows(
        output_df.select("quote_id"),
        run_sql(expand_references(f"SELECT quote_id FROM {expected}"), sample_dir),
    )


def test_restate_logs_all_changed_rows_without_report_option(
    spark, sample_dir, tmp_path
):
    main(["restate", "--create", "--data", sample_dir, "--output", f"{tmp_path}/vols"])
    change_log_df = spark.read.parquet(change_log_path(f"{tmp_path}/vols")).select(
        "change", "quote_id", "iv"
    )
    assert_same_rows(
        change_log_df,
        run_sql(
            expand_references(
                "SELECT change, quote_id, iv FROM ($restate_corrected_chains)"
            ),
            sample_dir,
        ),
    )


def test_latest_versions_match_corrected_quotes(spark, sample_dir, tmp_path):
    main(["load-versions", "--data", sample_dir, "--history", f"{tmp_path}/history"])
    main(
        [
            "quotes-at",
            "--history",
            f"{tmp_path}/history",
            "--instant",
            "2100-01-01",
            "--report",
            f"{tmp_path}/last",
        ]
    )
    expected = run_sql(
        expand_references("SELECT quote_id, mid FROM ($merge_quote_corrections)"),
        sample_dir,
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/last").select("quote_id", "mid"), expected
    )


def test_missing_column_exits_with_error_message(spark, tmp_path, capsys):
    (tmp_path / "quotes.csv").write_text("SYMBOL,MID\n")
    with pytest.raises(SystemExit, match="1"):
        main(
            [
                "load-quotes",
                "--quotes",
                str(tmp_path / "quotes.csv"),
                "--output",
                str(tmp_path / "table"),
            ]
        )
    assert "'TRADE_DT'" in capsys.readouterr().err
