"""Tests for loading CSV files into typed tables. All file contents, including malformed ones, are synthetic."""

import csv
from datetime import date

import pytest

from strikeline.jobs import loading
from strikeline.quality.validation import quarantine_quotes
from strikeline.sources.supplier_files import read_supplier_folder
from tests.comparison import assert_same_rows
from tests.made_up import TRADE_DATE, EXPIRY

HEADER = "SYMBOL,TRADE_DT,EXP_DT,TYPE,UNDLY_PRICE,STRIKE,MID"
LINE = "AAA,20200102,20200315,C,100,95,7.64"


def write_file(path, text):
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


@pytest.mark.parametrize("multiline", [False, True])
def test_load_quotes_preserves_free_text(spark, tmp_path, multiline):
    remarks = [
        None,
        " padded ",
        'a "b", c',
        '"',
        "back\\",
        '\\"',
        "проверка 保留",
        "#x",
        "long," * 3000,
    ]
    remarks += ["two\nlines"] * multiline
    with open(tmp_path / "quotes.csv", "w", newline="", encoding="utf-8") as file:
        rows = (
            [remark, quote_id, *LINE.split(",")]
            for quote_id, remark in enumerate(remarks)
        )
        csv.writer(file).writerows([["REMARK", "QUOTE_ID", *HEADER.split(",")], *rows])
    loaded_df = loading.load_quotes(
        spark, str(tmp_path / "quotes.csv"), str(tmp_path / "table")
    )
    assert {row.quote_id: row.remark for row in loaded_df.collect()} == dict(
        enumerate(remarks)
    )


def test_quoted_newlines_do_not_split_rate_or_dividend_records(spark, tmp_path):
    rates_path = write_file(
        tmp_path / "rates.csv",
        '\ufeffDate,Day,ON,1W,1M,2M,12M\n2.1.2020,"Th\nursday",1,2,3,4,5\n',
    )
    assert loading.load_rates(spark, rates_path).collect() == [
        (TRADE_DATE, "Th", 1, 2, 3, 4, 5)
    ]
    dividends_path = write_file(
        tmp_path / "dividends.csv",
        'Symbol;Date;Value \r\n"A\nB";Jan 2, 2020;1\r\nC;Jan 2, 2020;2\r\n',
    )
    assert loading.load_dividends(spark, dividends_path).collect() == [
        ("A\nB", TRADE_DATE, 2020, 1),
        ("C", TRADE_DATE, 2020, 2),
    ]


def test_load_quotes_partitions_by_trade_date_and_drops_empty_markets(spark, tmp_path):
    lines = [
        LINE,
        LINE.replace("7.64", "0"),
        LINE.replace("7.64", "N/A"),
        "AAA,20200230,20200315,,x,95,-1",
    ]
    path = write_file(
        tmp_path / "quotes.csv", "\n".join(["\ufeff" + HEADER.lower(), *lines])
    )
    loaded_df = loading.load_quotes(spark, path, str(tmp_path / "table"))
    assert set(map(tuple, loaded_df.collect())) == {
        ("AAA", TRADE_DATE, EXPIRY, "C", 100, 95, 7.64, 73, 1, 100, 2020),
        ("AAA", None, EXPIRY, None, None, 95, -1, None, 1, 100, None),
    }
    assert (tmp_path / "table" / "trade_dt=2020-01-02").is_dir()


def test_load_rates_maps_columns_by_name_and_forward_fills(spark, tmp_path):
    lines = [
        "12M,Date,Day,ON,1W,1M,2M",
        "3.02,6.1.2020,We,,,,2.12",
        "3,02.01.2020,Th,1.5,,2,",
    ]
    path = write_file(tmp_path / "rates.csv", "\n".join(lines))
    assert sorted(map(tuple, loading.load_rates(spark, path).collect())) == [
        (TRADE_DATE, "Th", 1.5, None, 2, None, 3),
        (date(2020, 1, 6), "Mo", 1.5, None, None, 2.12, 3.02),
    ]


@pytest.mark.parametrize(
    "text",
    [
        "Symbol;Date;Value \r\nAAA;Dec 31, 2020;0.02\r\n",
        "Value;Date\n 0.02;dec 31, 2020\n",
    ],
    ids=["crlf", "lf"],
)
def test_load_dividends_handles_different_layouts(spark, tmp_path, text):
    rows = loading.load_dividends(
        spark, write_file(tmp_path / "dividends.csv", text), symbol="AAA"
    ).collect()
    assert rows == [("AAA", date(2020, 12, 31), 2020, 0.02)]


def test_ingest_loads_valid_quotes_and_quarantines_bad_records(spark, tmp_path):
    unclosed_quote_line = LINE.replace("C", '"C')
    bad_header_csv = f"{HEADER[:-4]}\n{LINE}\n"
    write_file(
        tmp_path / "in" / "plain.csv",
        f"{HEADER}\n{LINE}\n{LINE},1\n{unclosed_quote_line}\n",
    )
    write_file(
        tmp_path / "in" / "turned.csv",
        f'note, mid ,{HEADER[:-4]}\r\n"{"x,"" " * 5000}",7.64,{LINE[:-5]}\r\n',
    )
    write_file(tmp_path / "in" / "short.csv", bad_header_csv)
    table_path = str(tmp_path / "table")
    quarantine_path = str(tmp_path / "quarantine")
    loading.ingest_quote_files(
        read_supplier_folder(spark, str(tmp_path / "in")), table_path, quarantine_path
    )
    valid_df = spark.read.parquet(table_path).select(
        "file_name", "trade_dt", "strike", "mid"
    )
    assert sorted(valid_df.collect()) == [
        ("plain.csv", TRADE_DATE, 95, 7.64),
        ("turned.csv", TRADE_DATE, 95, 7.64),
    ]
    quarantine_statuses = {
        row.raw_text: row.status
        for row in spark.read.parquet(quarantine_path).collect()
    }
    assert quarantine_statuses == {
        f"{LINE},1": "malformed",
        unclosed_quote_line: "malformed",
        bad_header_csv: "bad_header",
    }


def test_reads_duplicate_file_names_in_subfolders_and_uppercase_extensions(
    spark, tmp_path
):
    file_names = ["AAA/quotes.csv", "B B/quotes.csv", "CCC.CSV"]
    for file_name in file_names:
        write_file(tmp_path / file_name, f"{HEADER}\n{LINE}\n")
    assert (
        sorted(
            row.file_name
            for row in read_supplier_folder(spark, f"{tmp_path}/").collect()
        )
        == file_names
    )


def test_overwrite_preserves_quarantined_records_from_other_dates(spark, tmp_path):
    for day in ("20200106", "20200107"):
        write_file(
            tmp_path / day / "quotes.csv",
            f"{HEADER}\n{LINE.replace('20200102', day)}\nbroken on {day}\n",
        )
    for day in ("20200106", "20200107", "20200107"):
        files_df = read_supplier_folder(spark, str(tmp_path / day))
        ingested_df = loading.ingest_quote_files(
            files_df, f"{tmp_path}/table", f"{tmp_path}/quarantine", "overwrite"
        )
    assert sorted(row.raw_text or "" for row in ingested_df.collect()) == [
        "",
        "",
        "broken on 20200106",
        "broken on 20200107",
    ]


def test_union_of_accepted_and_quarantined_quotes_equals_input(spark, sample, tmp_path):
    raw_df = sample.raw("option_quotes")
    accepted_path = str(tmp_path / "accepted")
    quarantined_df = quarantine_quotes(
        raw_df, accepted_path, str(tmp_path / "quarantine")
    )
    assert_same_rows(
        spark.read.parquet(accepted_path).unionByName(quarantined_df.drop("reasons")),
        raw_df,
    )
