"""Tests for parsing, forward fill, joins and the chain depth filter, on small synthetic inputs with known results."""

import random
import re
from collections import Counter
from datetime import date, timedelta

import pytest

from strikeline.functions import parsing
from strikeline.operators.chains import prepare_quotes
from strikeline.operators.closing import (
    closing_analytics,
    closing_quotes,
    solve_closing_quotes,
    with_spot,
)
from strikeline.operators.frames import MissingColumnsError
from strikeline.operators.market_data import forward_fill_rates, parse_rates
from strikeline.operators.quotes import parse_quotes
from tests.comparison import assert_same_rows
from tests.made_up import (
    TRADE_DATE,
    EDGE_CASE_DATES,
    EDGE_CASE_NUMBERS,
    QUOTE_ARROW_SCHEMA,
    make_chain,
    make_evening_timestamp,
    make_flat_market,
    make_df,
    quote,
)


def parse_texts(spark, parser, texts):
    return [
        row[0]
        for row in make_df(spark, [{"text": text} for text in texts])
        .select(parser("text"))
        .collect()
    ]


def make_prepared_quotes(spark, rows, market=None):
    return prepare_quotes(
        parse_quotes(make_df(spark, rows, QUOTE_ARROW_SCHEMA)),
        *(market or make_flat_market(spark)),
    )


def test_number_parser_accepts_only_finite_decimals(spark):
    # Fuzz the parser with randomly generated strings.
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_NUMBERS,
        *(
            "".join(rng.choices("0019.+-eE dfxXp\t", k=rng.randint(1, 6)))
            for _ in range(20_000)
        ),
    ]
    decimal_pattern = re.compile(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    )
    values = [
        float(text) if text and decimal_pattern.fullmatch(text) else float("inf")
        for text in texts
    ]
    assert parse_texts(spark, parsing.number, texts) == [
        None if abs(value) == float("inf") else value for value in values
    ]


@pytest.mark.parametrize(
    ("reader", "readable", "unreadable"),
    [
        (
            parsing.compact_date,
            ["20200102"],
            [*EDGE_CASE_DATES, "+2020102", "2020-1-2", "2020 102", "２０２００１０２"],
        ),
        (
            parsing.dotted_date,
            ["02.01.2020", "2.1.2020"],
            [None, "2.1.20", "31.04.2020", " 2.1.2020", "2.1.2020\n"],
        ),
        (
            parsing.month_name_date,
            ["Jan 2, 2020", "JAN 02, 2020"],
            ["January 2, 2020", "Jan 32, 2020", "Foo 2, 2020"],
        ),
    ],
)
def test_date_parsers_accept_only_valid_dates_in_exact_format(
    spark, reader, readable, unreadable
):
    assert parse_texts(spark, reader, readable + unreadable) == [TRADE_DATE] * len(
        readable
    ) + [None] * len(unreadable)


def test_missing_rates_are_forward_filled_across_years(spark):
    rate_rows = [
        ("5.1.2025", None, None, None),
        ("2.1.2020", "1.2", None, None),
        ("2.1.2020", "1.5", "1.6", "2"),
        ("2.1.2020", None, None, None),
        ("never", "9", None, "9"),
        ("31.12.2018", None, None, None),
        ("3.6.2016", "-0.4", None, "1"),
    ]
    columns = ("rate_date", "r_on", "r_1w", "r_1m")
    raw_df = make_df(
        spark, [dict(zip(columns, row), r_2m="1", r_12m="1") for row in rate_rows]
    )
    filled_df = forward_fill_rates(parse_rates(raw_df)).select(
        "rate_dt", "week_day", "r_on", "r_1w", "r_1m"
    )
    assert Counter(map(tuple, filled_df.collect())) == Counter(
        [
            (date(2016, 6, 3), "Fr", -0.4, None, 1),
            (date(2018, 12, 31), "Mo", -0.4, None, None),
            (TRADE_DATE, "Th", 1.2, 1.6, None),
            (TRADE_DATE, "Th", 1.5, 1.6, 2),
            (TRADE_DATE, "Th", 1.5, 1.6, None),
            (date(2025, 1, 5), "Su", 1.5, 1.6, None),
            (None, None, 9, None, 9),
        ]
    )


def test_depth_filter_counts_nonzero_mid_quotes_per_option_type(spark):
    cases = {
        "thin": make_chain(39),
        "just_deep": make_chain(40),
        "one_empty": make_chain(39) + [quote(mid="0.00")],
        "one_negative": make_chain(39) + [quote(mid="-1")],
        "two_types": make_chain(20) + make_chain(20, opt_type="P"),
        "no_type": make_chain(41, opt_type=None),
        "copies": [quote()] * 42,
    }
    rows = [row | {"symbol": case} for case, quotes in cases.items() for row in quotes]
    counts_df = (
        make_prepared_quotes(spark, rows, make_flat_market(spark, symbols=list(cases)))
        .groupBy("symbol")
        .count()
    )
    assert dict(counts_df.collect()) == {
        "just_deep": 40,
        "one_negative": 40,
        "no_type": 41,
        "copies": 42,
    }


def test_market_data_join_drops_unmatched_quotes_and_fans_out_on_duplicates(spark):
    rates_df, dividends_df = make_flat_market(spark)
    rows = (
        make_chain(10)
        + make_chain(40, symbol="OTHER")
        + make_chain(40, day=TRADE_DATE + timedelta(1))
    )
    prepared_df = make_prepared_quotes(
        spark, rows, (rates_df.union(rates_df), dividends_df.union(dividends_df))
    )
    assert Counter(row.quote_id for row in prepared_df.collect()) == {
        row["quote_id"]: 4 for row in rows[:10]
    }


def test_extra_columns_pass_through_and_quote_id_is_optional(spark):
    raw_df = (
        make_df(spark, make_chain(40), QUOTE_ARROW_SCHEMA)
        .drop("quote_id")
        .selectExpr("*", "'x' AS `venue.code`")
    )
    rows = prepare_quotes(parse_quotes(raw_df), *make_flat_market(spark)).collect()
    assert [
        (row["venue.code"], row.pos_size, row.multiplier, row.dte) for row in rows
    ] == [("x", 1, 100, 73)] * 40


def test_error_message_lists_missing_columns(spark):
    with pytest.raises(
        MissingColumnsError, match=r"\['strike', 'mid'\] are missing from the quotes"
    ):
        parse_quotes(
            make_df(spark, [quote()], QUOTE_ARROW_SCHEMA).drop("strike", "mid")
        )


def test_prepare_quotes_is_independent_of_input_order(sample):
    quotes_df, rates_df, dividends_df = sample.market()
    shuffled_df = prepare_quotes(
        quotes_df.repartition(5), rates_df.repartition(3), dividends_df.repartition(2)
    )
    assert_same_rows(shuffled_df, prepare_quotes(quotes_df, rates_df, dividends_df))


def test_close_is_latest_valid_quote_and_spot_is_lower_median(spark):
    rows = [
        quote(sent_at=make_evening_timestamp(TRADE_DATE, hours=1)),
        quote(sent_at=make_evening_timestamp(TRADE_DATE, hours=1), strike="95.00"),
        quote(),
    ]
    rows += [
        quote(sent_at=make_evening_timestamp(TRADE_DATE, hours=2), mid=0),
        quote(strike=96, undly_price=101),
    ]
    closing_df = with_spot(
        closing_quotes(parse_quotes(make_df(spark, rows * 2, QUOTE_ARROW_SCHEMA)))
    )
    actual = {(row.quote_id, row.quote_count, row.spot) for row in closing_df.collect()}
    assert actual == {(rows[1]["quote_id"], 3, 100), (rows[4]["quote_id"], 1, 100)}


def test_closing_analytics_drops_unsolved_closes_and_uses_highest_solved_rate(spark):
    rates_df, dividends_df = make_flat_market(spark)
    two_curves_df = rates_df.union(
        rates_df.selectExpr("rate_dt", "week_day", "40D", "40D")
    )
    rows = make_chain(40) + [
        quote(strike=90, mid=1, sent_at=make_evening_timestamp(TRADE_DATE, hours=1))
    ]
    solved_df = solve_closing_quotes(
        parse_quotes(make_df(spark, rows, QUOTE_ARROW_SCHEMA)),
        two_curves_df,
        dividends_df,
    )
    rate_by_strike = {
        row.strike: row.rf_rate for row in closing_analytics(solved_df).collect()
    }
    assert (
        len(rate_by_strike),
        rate_by_strike.get(90),
        rate_by_strike[80],
        rate_by_strike[119],
    ) == (39, None, 0.02, 0.4)
