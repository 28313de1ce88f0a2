"""Synthetic market data for tests. All symbols, dealers, prices and malformed values are fictitious."""

import math
import random
from datetime import UTC, date, datetime, time, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from strikeline.operators.market_data import TENOR_DAYS, parse_dividends, parse_rates
from strikeline.operators.quotes import QUOTE_FIELDS

TRADE_DATE = date(2020, 1, 2)
EXPIRY = date(2020, 3, 15)

_STRING_FIELDS = [(name, pa.string()) for name in QUOTE_FIELDS]
_SENT_AT_FIELD = ("sent_at", pa.timestamp("us", "UTC"))
QUOTE_ARROW_SCHEMA = pa.schema(
    [
        ("quote_id", pa.int64()),
        *_STRING_FIELDS,
        ("bid", pa.string()),
        ("ask", pa.string()),
        ("volume", pa.int32()),
    ]
    + [
        ("open_int", pa.int32()),
        ("dealer", pa.string()),
        _SENT_AT_FIELD,
        ("remark", pa.string()),
    ]
)
CORRECTION_ARROW_SCHEMA = pa.schema(
    [
        ("correction_id", pa.int64()),
        ("quote_id", pa.int64()),
        ("change_kind", pa.string()),
        *_STRING_FIELDS,
        _SENT_AT_FIELD,
    ]
)

EDGE_CASE_NUMBERS = (
    None,
    "",
    " ",
    "N/A",
    "NaN",
    "inf",
    "-Infinity",
    "1e999",
    "1,25",
    "1.9%",
    "5d",
    "5f",
    "0x1p3",
    "\t5",
)
EDGE_CASE_NUMBERS += (
    "5\n",
    "1 0",
    ".",
    "+",
    "1e",
    "٥",
    "0",
    "-0.00",
    "-3",
    " 7.5 ",
    "+.5",
    "8.",
    "1.2E+01",
    "1e-9",
    "1e9",
)
EDGE_CASE_DATES = (None, "", "2020-01-02", "20200230", "20201301", "00000101")
EDGE_CASE_DATES += (" 2020012", "2020012 ", "2020012T", "202001021")

_ids = count(1)


def price(opt_type, spot, strike, days, vol, rate=0.02, dividend_yield=0.01):
    """Return the Black-Scholes-Merton option price, using ``math.erfc`` for the normal CDF."""
    sign = 1 if opt_type == "C" else -1
    years = days / 365
    total_vol = vol * math.sqrt(years)
    d1 = (
        math.log(spot / strike) + (rate - dividend_yield) * years
    ) / total_vol + total_vol / 2
    n1, n2 = (math.erfc(-sign * d / math.sqrt(2)) / 2 for d in (d1, d1 - total_vol))
    return sign * (
        spot * math.exp(-dividend_yield * years) * n1
        - strike * math.exp(-rate * years) * n2
    )


def make_evening_timestamp(day, **offset):
    return datetime.combine(day, time(21), UTC) + timedelta(**offset)


def quote(day=TRADE_DATE, expiry=EXPIRY, **overrides):
    """Build a raw quote with a new ID. Any column can be overridden; numbers in string columns are cast to strings."""
    row = {
        "quote_id": next(_ids),
        "symbol": "AAA",
        "trade_dt": f"{day:%Y%m%d}",
        "exp_dt": f"{expiry:%Y%m%d}",
    }
    row |= {
        "opt_type": "C",
        "undly_price": 100,
        "strike": 95,
        "mid": 7.64,
        "dealer": "D1",
        "sent_at": make_evening_timestamp(day),
    }
    row |= overrides
    string_cols = [
        name
        for name, value in row.items()
        if value is not None and QUOTE_ARROW_SCHEMA.field(name).type == pa.string()
    ]
    return row | {name: str(row[name]) for name in string_cols}


def make_chain(size, **overrides):
    """Build ``size`` call quotes at consecutive strikes, priced at 25% volatility."""
    strikes = range(80, 80 + size)
    return [
        quote(
            **{"strike": strike, "mid": price("C", 100, strike, 73, 0.25), **overrides}
        )
        for strike in strikes
    ]


def make_correction(original, change_kind="U", hours=1, **overrides):
    """Build a correction for a raw quote, timestamped ``hours`` after the original."""
    row = {
        name: original[name] if change_kind == "U" else None for name in QUOTE_FIELDS
    }
    sent_at = original["sent_at"] + timedelta(hours=hours)
    row |= {
        "correction_id": next(_ids),
        "quote_id": original["quote_id"],
        "change_kind": change_kind,
        "sent_at": sent_at,
    }
    return row | overrides


def make_df(spark: SparkSession, rows, schema=None) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), schema))


def make_flat_market(spark: SparkSession, days=(TRADE_DATE,), symbols=("AAA",)):
    """Return parsed DataFrames of 2% rates for ``days`` and 1% dividend yields for ``symbols``."""
    rates = [
        {"rate_date": f"{day:%d.%m.%Y}", "r_1m": "2", "r_12m": "2"} for day in days
    ]
    years = {day.year for day in days}
    yields = [
        {"symbol": s, "div_date": f"Dec 31, {year}", "div_value": "0.01"}
        for s in symbols
        for year in years
    ]
    return parse_rates(make_df(spark, rates)), parse_dividends(make_df(spark, yields))


def write_history(sample_dir: str, output_dir: Path) -> str:
    """Copy the sample tables to ``output_dir``, appending a long quote history and edge-case rows."""
    rng = random.Random(7)
    offsets = (
        0,
        1,
        4,
        7,
        14,
        21,
        30,
        31,
        45,
        60,
        75,
        90,
        120,
        150,
        180,
        210,
        240,
        270,
        300,
        330,
        350,
        360,
        364,
    )
    days = [
        TRADE_DATE + timedelta(offset)
        for offset in (*offsets, 365, 366, 369, 380, 395, 410)
    ]
    symbols = ("AAA", "BBB", "ccc", "Ünï")
    history = [
        row for symbol in symbols for row in _make_quote_history(rng, symbol, days)
    ]
    extra_rows_by_table = {
        "option_quotes": history + _make_edge_case_quotes(history),
        "rate_curve": _make_edge_case_rates(rng, days),
        "dividend_yields": _make_edge_case_dividends(symbols),
        "option_positions": _make_positions(rng, history),
        "quote_corrections": _make_edge_case_corrections(history),
        "quote_files": _make_edge_case_files(),
    }
    for name, rows in extra_rows_by_table.items():
        table = pq.read_table(f"{sample_dir}/{name}.parquet")
        combined = pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])
        pq.write_table(combined, output_dir / f"{name}.parquet", row_group_size=8000)
    return str(output_dir)


def _make_quote_history(rng, symbol, days):
    """Yield quotes from two dealers for 21 strikes and up to three expiries per day, giving 42 quotes per chain."""
    spot, base_vol = 100.0, rng.uniform(0.2, 0.5)
    expiries = [
        TRADE_DATE + timedelta(offset)
        for offset in (30, 60, 120, 210, 300, 365, 410, 800)
    ]
    for day in days:
        if symbol == "BBB" and day.month == 6:
            continue
        for expiry in [exp_dt for exp_dt in expiries if exp_dt >= day][
            : rng.choice((1, 2, 2, 3))
        ]:
            dte = max((expiry - day).days, 1)
            skew = rng.uniform(-0.3, -0.1)
            atm_vol = base_vol * rng.uniform(0.85, 1.15)
            for strike in range(70, 131, 3):
                log_moneyness = math.log(strike / spot)
                vol = (
                    atm_vol + skew * log_moneyness + 0.5 * log_moneyness * log_moneyness
                ) * (1.6 if rng.random() < 0.01 else 1)
                for opt_type, dealer in (
                    ("C", "D1"),
                    ("C", "D2"),
                    ("P", "D1"),
                    ("P", "D2"),
                ):
                    mid = max(round(price(opt_type, spot, strike, dte, vol), 3), 0.005)
                    half_spread = 0.01 + 0.02 * math.sqrt(mid) * rng.uniform(0.8, 1.2)
                    fields = {
                        "bid": round(max(mid - half_spread, 0), 2),
                        "ask": round(mid + half_spread, 2),
                        "mid": mid,
                    }
                    fields |= {
                        "volume": rng.choice((None, -1, 0, 5, 80)),
                        "open_int": rng.randrange(-20, 500),
                    }
                    fields |= {
                        "undly_price": round(
                            spot + rng.choice((0, 0, 0, 0.05, -0.05)), 2
                        ),
                        "dealer": dealer,
                    }
                    sent_at = make_evening_timestamp(
                        day, hours=rng.choice((0, 0, 0, 0, 1, 1, 2, 2, 2, 3))
                    )
                    yield quote(
                        day,
                        expiry,
                        symbol=symbol,
                        opt_type=opt_type,
                        strike=strike,
                        sent_at=sent_at,
                        **fields,
                    )
        spot = round(100 * math.exp(rng.gauss(0, 0.06)), 2)
        base_vol = base_vol * math.exp(rng.gauss(0, 0.1))


def _make_edge_case_quotes(history):
    rows = [
        quote(**{name: text})
        for name in ("undly_price", "strike", "mid", "bid", "ask")
        for text in EDGE_CASE_NUMBERS
    ]
    rows += [
        quote(**{name: text})
        for name in ("trade_dt", "exp_dt")
        for text in EDGE_CASE_DATES
    ]
    rows += [quote(symbol=symbol) for symbol in (None, "", "aaa", "AAA ")]
    rows += (
        make_chain(39, expiry=date(2020, 4, 1))
        + make_chain(40, expiry=date(2020, 4, 2))
        + make_chain(45)
    )
    rows += (
        make_chain(40, opt_type=None)
        + make_chain(40, opt_type="c")
        + make_chain(40, expiry=TRADE_DATE - timedelta(1))
    )
    rows += [
        quote(date(1999, 1, 4)),
        quote(date(2031, 1, 6), date(9999, 12, 31), dealer=None),
    ]
    rows += [
        quote(
            strike=131,
            volume=2**31 - 1,
            open_int=2**31 - 1,
            opt_type=opt_type,
            symbol="BIG",
        )
        for opt_type in "CP"
    ]
    rows += [quote(quote_id=-(2**63), remark='a,"b"\\'), quote(quote_id=2**63 - 1)]
    return rows + history[::50] + [history[3]] * 200


def _make_edge_case_rates(rng, days):
    def make_curve(rate_date, **tenors):
        return {
            "rate_date": rate_date,
            **{name: f"{rng.uniform(1.5, 2.5):.4f}" for name in TENOR_DAYS},
            **tenors,
        }

    rows = [
        make_curve(f"{day.day}.{day.month}.{day.year}")
        for day in days[:-1]
        if day.weekday() > 4
    ]
    rows += [
        make_curve(f"{days[1]:%d.%m.%Y}"),
        make_curve(f"{days[2]:%d.%m.%Y}", r_1m="N/A", r_on=None),
    ]
    rows += [
        make_curve(f"{days[3]:%d.%m.%Y}", r_1m="60", r_12m="60"),
        make_curve("1.1.2001", r_1w=None, r_12m=None),
    ]
    return rows + [
        make_curve(text)
        for text in (None, "30.02.2020", "2.1.20", "02.01.2020 ", "2020-01-02")
    ]


def _make_edge_case_dividends(symbols):
    rows = [
        (symbol, f"Dec 31, {year}", "0.01")
        for symbol in symbols
        for year in (2020, 2021)
    ][:-1]
    rows += [
        ("AAA", "jan 2, 2019", "0.03"),
        ("AAA", "JAN 02, 2019", "0.04"),
        ("BBB", "Feb 1, 2021", "0.2"),
    ]
    rows += [
        ("ccc", "Jan 1, 2021", "1.9%"),
        ("AAA", "Feb 30, 2020", "1"),
        ("AAA", "June 3, 2020", "1"),
    ]
    return [
        dict(zip(("symbol", "div_date", "div_value"), row))
        for row in [*rows, (None, "Dec 31, 2020", "0")]
    ]


def _make_positions(rng, history):
    def make_position(quote_row, **overrides):
        as_of, expiry = (
            datetime.strptime(quote_row[name], "%Y%m%d").date()
            for name in ("trade_dt", "exp_dt")
        )
        row = {
            "position_id": next(_ids),
            "book_id": rng.choice((1, 2)),
            "symbol": quote_row["symbol"],
            "exp_dt": expiry,
        }
        row |= {
            "as_of": as_of + timedelta(rng.choice((0, 0, 0, 2))),
            "opt_type": quote_row["opt_type"],
            "multiplier": 100,
        }
        row |= {
            "strike": float(quote_row["strike"]),
            "pos_size": rng.randrange(-9, 10),
            "mark_vol": rng.uniform(0.02, 0.6),
        }
        return (
            row
            | {
                "mark_spot": float(quote_row["undly_price"]),
                "mark_rate": 0.02,
                "mark_yield": 0.01,
            }
            | overrides
        )

    float_cols = ("strike", "mark_spot", "mark_rate", "mark_yield", "mark_vol")
    edge_cases = [
        {name: value}
        for name in float_cols
        for value in (None, math.nan, math.inf, -math.inf, 0.0, -0.5)
    ]
    edge_cases += [
        {name: None}
        for name in ("symbol", "exp_dt", "opt_type", "pos_size", "multiplier")
    ]
    edge_cases += [
        {"pos_size": 2**31 - 1, "book_id": 9},
        {"symbol": "UNQUOTED", "book_id": 8},
        {"opt_type": "c"},
    ]
    expiring_quote = next(row for row in history if row["trade_dt"] == row["exp_dt"])
    regular_positions = [make_position(quote_row) for quote_row in history[::25]]
    return regular_positions + [
        make_position(quote_row, **overrides)
        for quote_row in (history[900], expiring_quote)
        for overrides in edge_cases
    ]


def _make_edge_case_corrections(history):
    rows = [
        make_correction(history[0], mid="3"),
        make_correction(history[0], mid="4"),
        make_correction(history[0], "D", hours=-1),
    ]
    rows += [
        make_correction(history[1], hours=48),
        make_correction(history[2], hours=48.001),
        make_correction(history[4], hours=0),
    ]
    rows += [
        make_correction(history[5], change_kind) for change_kind in ("u", None, "HOLD")
    ]
    rows += [
        make_correction(history[6], symbol=None),
        make_correction(history[7], trade_dt=history[-1]["trade_dt"]),
    ]
    rows += [
        make_correction(quote()),
        make_correction(quote(), "D"),
        make_correction(history[8], "D", mid="9"),
    ]
    return rows + rows[:2] + [make_correction(row, "D") for row in history[1000:1012]]


def _make_edge_case_files():
    header = "SYMBOL,TRADE_DT,EXP_DT,TYPE,UNDLY_PRICE,STRIKE,MID"
    line = "AAA,20200102,20200315,C,100,95,7.64"
    csv_texts = [
        None,
        "",
        "\n\n",
        header,
        f"{header},mid\n{line},1",
        f"\r\n{header}\r\n\r\n{line}\r\n{line}",
    ]
    csv_texts += [
        f'\ufeff" symbol ",{header[7:]},X,X\n"A,""B""",,"",P,"1,5", 9 ,0,,\n \n{line}\n{line},1,2,3\n'
    ]
    file_names = [f"odd_{index}.csv" for index in range(len(csv_texts))] + ["odd_5.csv"]
    timestamps = [make_evening_timestamp(TRADE_DATE)] * len(csv_texts) + [
        make_evening_timestamp(TRADE_DATE, hours=-1)
    ]
    file_rows = zip(file_names, timestamps, [*csv_texts, "superseded"])
    return [
        dict(zip(("file_id", "file_name", "sent_at", "csv_text"), (next(_ids), *row)))
        for row in file_rows
    ]
