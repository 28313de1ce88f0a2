from math import log, sqrt

from tests.worked.market import (
    close,
    compute_contract_measures,
    day,
    make_flat_smile,
    make_solvable_quotes,
    spots,
)


def make_straddle(mid, strike=100, **fields):
    return [close(opt_type, strike, mid, **fields) for opt_type in "CP"]


def test_realized_vol_annualizes_latest_22_returns_by_calendar_days(check):
    expected = [(day(0), 0, None), (day(25), 22, 0)]
    expected += [
        (day(offset), offset - 2, log(1.1) * sqrt(365 / offset))
        for offset in range(3, 25)
    ]
    check(
        "realized_vol",
        "trade_dt return_count realized_vol",
        expected,
        spots({0: 100} | dict.fromkeys(range(3, 26), 110)),
    )


def test_vol_risk_premium_lookahead_is_30_days(check):
    realized_vol = sqrt(365 * (log(1.1) ** 2 + log(0.9) ** 2) / 30)
    quotes = (
        make_flat_smile(0.3)
        + spots({10: 110, 30: 99})
        + make_flat_smile(0.4, spot=50, on=31)
    )
    check(
        "vol_risk_premium",
        "return_count days_covered vol_premium",
        [(2, 30, 0.3 - realized_vol), (0, 0, None)],
        quotes,
    )


def test_iv_rank_lookback_is_364_days(check):
    quotes = [
        row
        for offset, vol in {0: 0.6, 1: 0.2, 364: 0.3, 365: 0.25}.items()
        for row in make_flat_smile(vol, on=offset, expiry=400)
    ]
    expected = [
        (day(0), 1, None, None),
        (day(1), 2, 0, 0),
        (day(364), 3, 0.25, 0.5),
        (day(365), 3, 0.5, 0.5),
    ]
    check("iv_rank", "trade_dt day_count iv_rank iv_percentile", expected, quotes)


def test_pnl_explain_uses_greeks_from_previous_close(check):
    before = compute_contract_measures()
    after = compute_contract_measures(vol=0.23, days=70, spot=102)
    pnl_components = (
        2 * before.delta,
        2 * before.gamma,
        3 * before.vega,
        3 * before.theta,
    )
    quotes = make_solvable_quotes("C", 100, 0.2) + make_solvable_quotes(
        "C", 100, 0.23, on=3, spot=102
    )
    expected = [(after.value - before.value, *pnl_components)]
    check(
        "pnl_explain",
        "actual_pnl delta_pnl gamma_pnl vega_pnl theta_pnl",
        expected,
        quotes,
    )


def test_delta_hedged_option_loses_on_flat_spot_and_gains_on_jump(check):
    initial = compute_contract_measures()
    before_jump = compute_contract_measures(days=68)
    after_jump = compute_contract_measures(days=67, spot=110)
    quotes = (
        make_solvable_quotes("C", 100, 0.2)
        + make_solvable_quotes("C", 100, 0.2, on=5)
        + make_solvable_quotes("C", 100, 0.2, on=6, spot=110)
    )
    expected = [
        (
            2,
            after_jump.value - initial.value,
            -10 * before_jump.delta,
            initial.value - before_jump.value,
        )
    ]
    check(
        "delta_hedged_pnl",
        "period_count option_pnl hedge_pnl max_drawdown",
        expected,
        quotes,
    )


def test_straddles_roll_on_expiry_and_break_ties_by_lower_strike(check):
    quotes = (
        make_straddle(3, 95, expiry=10)
        + make_straddle(4, 105, expiry=10)
        + make_straddle(9, expiry=20)
    )
    quotes += make_straddle(1, on=5, expiry=10) + make_straddle(
        2, on=10, expiry=20, spot=97
    )
    expected = [(1, day(0), 95, 6, 400, 400), (2, day(10), 100, 4, None, 400)]
    check(
        "straddle_roll_history",
        "trade_no open_dt strike premium pnl running_pnl",
        expected,
        quotes,
    )


def test_exit_rule_backtest_reports_target_stop_expired_and_open_outcomes(check):
    entry_quotes = {
        expiry: make_solvable_quotes("C", 105, 0.2, expiry=expiry)
        for expiry in (40, 41, 42, 43)
    }
    entry_mids = {
        expiry: float(rows[0]["mid"]) for expiry, rows in entry_quotes.items()
    }
    price_moves = [
        (40, 1, 0.51),
        (40, 9, 0.5),
        (40, 10, 3),
        (41, 2, 2),
        (41, 3, 0.1),
        (42, 4, 1.9),
        (43, 5, 0.9),
    ]
    quotes = (
        [row for rows in entry_quotes.values() for row in rows]
        + make_solvable_quotes("C", 100, 0.2, expiry=40)
        + spots({42: 108})
    )
    quotes += [
        close("C", 105, entry_mids[expiry] * factor, offset, expiry)
        for expiry, offset, factor in price_moves
    ]
    expected = [
        (105, "target", 9, 50 * entry_mids[40]),
        (105, "stop", 2, -100 * entry_mids[41]),
    ]
    expected += [
        (105, "expired", 42, 100 * (entry_mids[42] - 3)),
        (105, "open", 5, 10 * entry_mids[43]),
    ]
    check("exit_rule_backtest", "strike outcome days_held pnl", expected, quotes)


def test_two_symbols_are_assigned_to_first_and_third_quintiles(check):
    quotes = make_straddle(3, on=20, expiry=31) + [close(mid=50, on=2, expiry=31)]
    for symbol, vol in (("AAA", 0.4), ("BBB", 0.2)):
        quotes += spots({0: 100}, symbol) + make_flat_smile(vol, on=1, symbol=symbol)
        quotes += make_straddle(2, on=1, expiry=31, symbol=symbol) + make_straddle(
            1, on=1, expiry=20, symbol=symbol
        )
    expected = [(1, 1, 0.2, 0, None), (3, 1, 0.4, 1, 0.5)]
    check(
        "vol_signal_portfolios",
        "quintile symbol_count mean_signal return_count mean_return",
        expected,
        quotes,
    )
