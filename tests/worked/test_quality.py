from tests.made_up import TRADE_DATE, make_evening_timestamp, price
from tests.worked.market import close, curve, day, dividend, smile, make_solvable_quotes


def test_chain_depth_counts_join_fanout_and_duplicates(check):
    quotes = (
        [close(strike="95"), close(strike="95.00")] * 10
        + [close(mid=0)]
        + [close(None)] * 19
    )
    rates = [curve(TRADE_DATE, r_1m=2, r_12m=2)] * 2
    expected = [("C", 40, 2, 1, True), (None, 38, 1, 1, False)]
    check(
        "chain_depth",
        "opt_type chain_size quote_count strike_count kept",
        expected,
        quotes,
        rate_curve=rates,
    )


def test_point_in_time_rates_have_no_lookahead(check):
    rates = [
        curve(day(1), r_1m=1, r_12m=9),
        curve(day(1), r_1m=2, r_12m=5.3),
        curve(day(2), r_1m=7),
        curve(day(9), r_1m=8, r_12m=8),
    ]
    yields = [
        dividend("AAA", "Jan 5, 2020", 0.03),
        dividend("AAA", "Jan 6, 2020", 0.09),
    ]
    expected = [(None, None, None), (day(1), 0.024, 0.03)]
    quotes = [close(), close(on=3)] * 2
    market = {"rate_curve": rates, "dividend_yields": yields}
    check(
        "prepare_quotes_point_in_time",
        "rate_dt rf_rate div_rate",
        expected,
        quotes,
        **market,
    )


def test_full_curve_forward_fills_tenors_and_extrapolates_flat(check):
    rates = [
        curve(day(-400), r_1w=-1, r_3m=9),
        curve(TRADE_DATE, r_1m=2, r_3m=4),
        curve(day(1), r_12m=50),
    ]
    quotes = [close(expiry=expiry) for expiry in (0, 1, 45, 45, 500)]
    expected = [(1, 1, -0.01), (45, 2, 0.025), (500, 1, 0.04)]
    check(
        "full_curve_rates",
        "dte quote_rows curve_rate",
        expected,
        quotes,
        rate_curve=rates,
    )


def test_drop_funnel_row_count_increases_with_duplicate_rates(check):
    quotes = (
        [close()] * 20
        + [close("P")] * 3
        + [close(mid=0), close(symbol=None), close(on=1)]
    )
    expected = [
        ("AAA", TRADE_DATE, 24, 23, 46, 46, 40),
        (None, TRADE_DATE, 1, 1, 2, 0, 0),
        ("AAA", day(1), 1, 1, 0, 0, 0),
    ]
    check(
        "quote_drop_funnel",
        "*",
        expected,
        quotes,
        rate_curve=[curve(TRADE_DATE, r_1m=2, r_12m=2)] * 2,
    )


def test_market_data_gaps_are_reported_by_problem_type(check):
    quotes = [
        close(),
        close(),
        close(on=1),
        close(on=2, symbol="CCC"),
        close(on=3, mid=0),
    ]
    rates = [
        curve(TRADE_DATE, r_1m=2, r_12m=2),
        curve(TRADE_DATE, r_1m=2),
        curve(day(1), r_1m=2, r_12m=2),
    ]
    expected = [
        ("AAA", "repeated_rate", 2, 2),
        ("AAA", "empty_rate", 2, 2),
        ("CCC", "no_rate", 0, 1),
        ("CCC", "no_dividend", 0, 1),
    ]
    check(
        "market_data_gaps",
        "symbol problem source_rows quote_rows",
        expected,
        quotes,
        rate_curve=rates,
    )


def test_solver_status_summary_at_bucket_boundaries(check):
    quotes = (
        make_solvable_quotes("C", 105, 0.2, expiry=30)
        + make_solvable_quotes("C", 95, 0.4, expiry=360)
        + [close(strike=95, expiry=30)]
    )
    quotes += [close("X", 106, 500, expiry=29)] * 40 + [
        close(spot=None, expiry=361)
    ] * 40
    expected = [
        ("call", "middle", "near", 80, 0, 1, 0, 0.3),
        ("put", "short", "high", 0, 0, 0, 40, None),
    ]
    expected += [("call", "long", "unknown", 0, 40, 0, 0, None)]
    columns = "side term moneyness ok_rows invalid_input_rows below_bound_rows above_bound_rows mean_iv"
    check("solver_status_summary", columns, expected, quotes)


def test_legacy_rates_differ_due_to_swapped_arguments(check):
    rate_gap = 0.02 - (2 + (2 - 30) * (73 - 2) / 330) / 100
    yield_gap = 0.01 - (1.0001**0.2 - 1)
    expected = [
        (40, 0, rate_gap, 0.02),
        (40, 0, yield_gap, 0.01),
        *[(0, 0, None, None)] * 14,
    ]
    check(
        "convention_gap_report",
        "both_rows one_side_rows max_abs_gap mean_abs_textbook",
        expected,
        [close(mid=500)] * 40,
    )


def test_stale_run_requires_three_unchanged_closes_while_spot_moves(check):
    daily_prices = [
        (0, 1, 100),
        (1, 1, 101),
        (9, 1, 99),
        (10, 2, 100),
        (11, 2, 105),
        (12, 1, 90),
        (13, 1, 90),
        (14, 1, 90),
    ]
    quotes = [
        close(mid=mid, on=offset, spot=spot) for offset, mid, spot in daily_prices
    ]
    check(
        "stale_quote_runs",
        "first_dt last_dt quoted_days spot_low spot_high",
        [(TRADE_DATE, day(9), 3, 99, 101)],
        quotes,
    )


def test_iv_outlier_requires_two_neighbours_on_each_side(check):
    quotes = smile(
        {85: 0.2, 90: 0.9, 95: 0.21, 100: 0.3, 105: 0.22, 110: 0.2, 115: 0.2}
    )
    check(
        "iv_outliers",
        "strike neighbour_iv iv_ratio",
        [(100, 0.205, 0.3 / 0.205)],
        quotes,
    )


def test_strike_arbitrage_detects_net_credit_verticals_and_asymmetric_butterflies(
    check,
):
    bid_ask_by_strike = {90: (9, 10), 100: (8.5, 9), 110: (9, 1), 130: (0.5, 1)}
    quotes = [
        close("C", strike, bid=bid, ask=ask)
        for strike, (bid, ask) in bid_ask_by_strike.items()
    ]
    quotes += [close("P", 90, bid=3, ask=4), close("P", 100, bid=2, ask=2.5)]
    expected = [
        ("C", "butterfly", 90, 100, 130, 8.5 - 7.5 - 0.25),
        ("P", "vertical", 90, None, 100, 0.5),
    ]
    check(
        "strike_arbitrage",
        "opt_type kind low_strike middle_strike high_strike credit",
        expected,
        quotes,
    )


def test_calendar_arbitrage_is_checked_only_within_next_expiry_strike_range(check):
    quotes = (
        smile({100: 0.5, 130: 0.5})
        + smile({90: 0.2, 110: 0.2}, expiry=146)
        + smile({50: 0.3, 150: 0.3}, expiry=365)
    )
    check(
        "calendar_arbitrage",
        "strike next_exp_dt total_var next_total_var",
        [(100, day(146), 0.05, 0.016)],
        quotes,
    )


def test_parity_holds_at_equal_volatilities(check):
    quotes = (
        make_solvable_quotes("C", 95, 0.2)
        + make_solvable_quotes("P", 95, 0.2)
        + make_solvable_quotes("C", 100, 0.25)
        + make_solvable_quotes("P", 100, 0.2)
        + make_solvable_quotes("C", 105, 0.2)
    )
    parity_gap = price("C", 100, 100, 73, 0.25) - price("C", 100, 100, 73, 0.2)
    check(
        "put_call_parity",
        "strike parity_gap iv_gap",
        [(95, 0, 0), (100, parity_gap, 0.05)],
        quotes,
    )


def test_supplier_reconciliation_uses_larger_of_absolute_and_relative_tolerance(check):
    def make_quote_file(file_id, hours, *prices):
        lines = [
            f"AAA,20200102,20200315,C,100,{strike},{mid}" for strike, mid in prices
        ]
        csv_text = "\n".join(
            ["SYMBOL,TRADE_DT,EXP_DT,TYPE,UNDLY_PRICE,STRIKE,MID", *lines]
        )
        return {
            "file_id": file_id,
            "file_name": str(file_id),
            "sent_at": make_evening_timestamp(TRADE_DATE, hours=hours),
            "csv_text": csv_text,
        }

    files = [
        make_quote_file(1, 2, (90, 10.2), (90, 7), ("95.0", 1.06), (105, 3), (100, 0)),
        make_quote_file(2, 1, (90, 50), (96, 1.05)),
    ]
    quotes = [
        close(strike=90, mid=10),
        close(strike=95),
        close(strike=96),
        close(strike=100),
    ]
    expected = [
        (90, "agreed", 1, 0.2),
        (95, "price_break", 1, 0.06),
        (96, "agreed", 2, 0.05),
    ]
    expected += [(100, "feed_only", None, None), (105, "file_only", 1, None)]
    check(
        "reconcile_suppliers",
        "strike status file_id mid_gap",
        expected,
        quotes,
        quote_files=files,
    )
