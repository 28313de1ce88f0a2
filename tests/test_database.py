"""Tests for the database jobs, using an embedded database in the Spark driver process."""

from datetime import timedelta

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException

from strikeline.cli import main
from strikeline.sources.database import Database, get_session_database
from tests.made_up import TRADE_DATE, make_chain

DAYS = [TRADE_DATE + timedelta(offset) for offset in range(3)]


@pytest.fixture(scope="module")
def database(spark):
    return get_session_database(spark)


def read_stored_ids(spark, database, table):
    return sorted(
        row.id for row in database.read(spark, table, split_by="id").collect()
    )


def test_loading_single_underlying_files_is_idempotent(spark, database, tmp_path):
    lines = [
        f"20200102,20200315,C,100,{row['strike']},{row['mid']},X"
        for row in make_chain(40)
    ]
    lines += ["20200102,20200315,C,oops,95,7,", "20200230,20200315,C,100,95,7,X"]
    files = {
        "quotes": "\n".join(
            ["TRADE_DT,EXP_DT,TYPE,UNDLY_PRICE,STRIKE,MID,VENUE", *lines]
        ),
        "rates": "Date,Day,ON,1W,1M,2M,3M,6M,12M\n02.01.2020,Th,,,2,,,,2\n",
        "dividends": "Date;Value \r\nDec 31, 2020;0.01\r\n",
    }
    command = [
        "to-database",
        "--url",
        database.url,
        "--table",
        "analytics",
        "--symbol",
        "AAA",
    ]
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
        command += [f"--{name}", str(tmp_path / name)]
    main(command)
    main(command)
    rows = (
        database.read(spark, "analytics", split_by="trade_dt").orderBy("iv").collect()
    )
    assert [(row.venue, row.iv_status) for row in rows] == [(None, "invalid_input")] + [
        ("X", "ok")
    ] * 40
    assert [row.iv for row in rows[1:]] == pytest.approx([0.25] * 40)


def test_write_modes(spark, database):
    database.write(spark.range(2), "modes", "errorifexists")
    database.write(spark.range(9), "modes", "ignore")
    database.write(spark.range(1, 3), "modes", "append")
    with pytest.raises(AnalysisException, match="already exists"):
        database.write(spark.range(9), "modes", "errorifexists")
    with pytest.raises(ValueError, match="Unknown write mode"):
        database.write(spark.range(9), "modes", "upsert")
    assert read_stored_ids(spark, database, "modes") == [0, 1, 1, 2]


@pytest.mark.parametrize("mode", ["overwrite", "append"])
def test_task_retry_after_commit_does_not_duplicate_rows(
    spark, database, monkeypatch, mode
):
    original_save = Database._save
    pending_retries = [spark.range(2)]

    def save_with_task_retry(self, df, table, save_mode):
        original_save(self, df, table, save_mode)
        if save_mode == "overwrite" and pending_retries:
            original_save(self, pending_retries.pop(), table, "append")

    monkeypatch.setattr(Database, "_save", save_with_task_retry)
    database.write(spark.range(5), f"retried_{mode}", mode)
    assert not pending_retries and read_stored_ids(
        spark, database, f"retried_{mode}"
    ) == [0, 1, 2, 3, 4]


def test_failed_overwrite_preserves_existing_rows_and_drops_staging_table(
    spark, database, monkeypatch
):
    database.write(spark.range(2), "kept")
    original_save = Database._save

    def fail_after_partial_write(self, df, table, mode):
        original_save(self, df.filter("id < 6"), table, mode)
        if mode == "overwrite":
            raise OSError("made-up failure")

    monkeypatch.setattr(Database, "_save", fail_after_partial_write)
    with pytest.raises(OSError):
        database.write(spark.range(5, 9), "kept")
    assert read_stored_ids(spark, database, "kept") == [0, 1]
    assert (
        spark.read.jdbc(database.url, "sys.systables")
        .filter("tablename LIKE 'KEPT%'")
        .count()
        == 1
    )


def test_non_finite_values_are_stored_as_null(spark, database):
    database.write(
        spark.range(3).selectExpr(
            "id", "double(array('-inf', 'nan', '1.5')[id]) AS speed"
        ),
        "extremes",
    )
    assert dict(database.read(spark, "extremes", split_by="id").collect()) == {
        0: None,
        1: None,
        2: 1.5,
    }


def test_failed_replace_day_preserves_existing_rows(spark, database):
    day_expr = f"DATE '{TRADE_DATE}' AS day"
    database.write(spark.range(2).selectExpr("int(id)", day_expr), "guarded")
    with pytest.raises(Py4JJavaError, match="outside the range"):
        database.replace_day(
            spark.range(2**40, 2**40 + 1).selectExpr("id", day_expr),
            "guarded",
            "day",
            TRADE_DATE,
        )
    assert read_stored_ids(spark, database, "guarded") == [0, 1]


def test_reads_credentials_from_environment(spark, database, monkeypatch):
    # Dummy credentials for this test.
    monkeypatch.setenv("STRIKELINE_DB_USER", "desk")
    monkeypatch.setenv("STRIKELINE_DB_PASSWORD", "not-a-password")
    database.write(spark.range(1), "owned")
    assert read_stored_ids(spark, database, "desk.owned") == [0]
    assert "not-a-password" not in repr(database)
