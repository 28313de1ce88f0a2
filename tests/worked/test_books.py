import math

import numpy as np

from tests.worked.market import (
    close,
    compute_contract_measures,
    day,
    lot,
    smile,
    make_solvable_quotes,
    spots,
)

CALL_MEASURES = compute_contract_measures()


def test_risk_rolls_up_by_symbol_book_and_firm(check):
    lots = [lot(3), lot(-1), lot(5, symbol=None), lot(7, vol=-1), lot(4, book_id=2)]
    groups = [
        ("symbol", 1, "AAA", 3, 1, 2),
        ("symbol", 1, None, 1, 0, 5),
        ("symbol", 2, "AAA", 1, 0, 4),
    ]
    groups += [
        ("book", 1, None, 4, 1, 7),
        ("book", 2, None, 1, 0, 4),
        ("firm", None, None, 5, 1, 11),
    ]
    expected = [
        (
            *group,
            net_size * CALL_MEASURES.value,
            net_size * CALL_MEASURES.delta * 100,
            net_size * CALL_MEASURES.gamma * 100,
        )
        for *group, net_size in groups
    ]
    columns = "grain book_id symbol position_count invalid_count market_value cash_delta cash_gamma"
    check("book_risk_rollup", columns, expected, option_positions=lots)


def test_vega_ladder_splits_vega_between_adjacent_tenors(check):
    short_term_vega, mid_term_vega, long_term_vega = (
        compute_contract_measures(days=days).vega for days in (3, 45, 500)
    )
    expected = [
        (
            short_term_vega,
            -0.75 * mid_term_vega,
            -0.25 * mid_term_vega,
            0,
            long_term_vega,
            short_term_vega - mid_term_vega + long_term_vega,
        )
    ]
    lots = [lot(expiry=3), lot(-1, expiry=45), lot(expiry=500)]
    check(
        "vega_ladder",
        "vega_7 vega_30 vega_90 vega_180 vega_360 total_vega",
        expected,
        option_positions=lots,
    )


def test_stress_grid_uses_full_revaluation_and_floors_volatility(check):
    expected = [
        (
            spot_shock,
            vol_shock,
            2
            * (
                compute_contract_measures(
                    spot=100 + spot_shock, vol=max(0.04 + vol_shock / 100, 1e-4)
                ).value
                - compute_contract_measures(vol=0.04).value
            ),
        )
        for spot_shock in (-20, -10, -5, 0, 5, 10, 20)
        for vol_shock in (-5, 0, 5, 10)
    ]
    check(
        "stress_grid",
        "spot_shock_pct vol_shock_pts full_pnl",
        expected,
        option_positions=[lot(2, vol=0.04)],
    )


def test_historical_var_lookback_is_364_days(check):
    quotes = spots({0: 100, 1: 80, 2: 72}) + spots({0: 10, 3: 5}, "BBB")
    lots = [lot(on=365, expiry=438), lot(on=366, expiry=439), lot(on=367, expiry=440)]
    expected = [
        (day(365), 3, CALL_MEASURES.value - compute_contract_measures(spot=80).value),
        (day(366), 2, CALL_MEASURES.value - compute_contract_measures(spot=90).value),
    ]
    check(
        "historical_var",
        "as_of scenario_count var95",
        [*expected, (day(367), 1, 0)],
        quotes,
        option_positions=lots,
    )


def test_var_backtest_uses_next_available_price_per_symbol(check):
    """Day 1 is a Friday. Only BBB is quoted on Saturday, and AAA has a ten-day gap after Monday."""
    quotes = spots({0: 100, 1: 95, 4: 76, 14: 83.6}) + spots({1: 10, 2: 11}, "BBB")
    lots = [lot(on=offset, expiry=offset + 73) for offset in (1, 4, 14)] + [
        lot(on=1, symbol="UNQUOTED")
    ]
    loss_by_spot = {
        spot: CALL_MEASURES.value - compute_contract_measures(spot=spot).value
        for spot in (80, 95, 110)
    }
    expected = [
        (day(1), day(4), 1, 1, loss_by_spot[95], loss_by_spot[80], True, 1.0),
        (day(4), day(14), 1, 0, loss_by_spot[80], loss_by_spot[110], False, 0.5),
        (day(14), None, 0, 1, loss_by_spot[80], None, None, 0.5),
    ]
    columns = (
        "as_of next_dt priced_count unpriced_count var95 next_loss breach breach_rate"
    )
    check("var_backtest", columns, expected, quotes, option_positions=lots)


def test_mark_to_market_uses_latest_close_as_of_position_date(check):
    quotes = [close(mid=3), close(mid=4, on=2), close(mid=9, on=31)]
    lots = [lot(-2, on=30), lot(on=2, vol=None), lot(strike=101, vol=None)]
    expected = [
        (28, -800, 800 - 2 * compute_contract_measures(days=43).value),
        (0, 400, None),
        (None, None, None),
    ]
    check(
        "mark_to_market",
        "quote_age market_value valuation_gap",
        expected,
        quotes,
        option_positions=lots,
    )


def test_mark_vol_check_interpolates_only_within_quoted_strikes(check):
    expected = [
        (0.25, -0.05, CALL_MEASURES.value - compute_contract_measures(vol=0.25).value),
        (None, None, None),
    ]
    quotes = smile({90: 0.3, 110: 0.2})
    lots = [lot(), lot(strike=111)]
    check(
        "mark_vol_check",
        "market_vol vol_gap overstatement",
        expected,
        quotes,
        option_positions=lots,
    )


def test_expiring_lots_settle_at_expiry_date_spot(check):
    lots = [
        lot(2, strike=90, expiry=0),
        lot(-3, "P", 105, expiry=0),
        lot(expiry=0),
        lot(expiry=0, symbol="BBB"),
        lot(),
    ]
    columns = "expiring_count unsettled_count exercised_count cash_amount"
    check(
        "expiry_settlement",
        columns,
        [(4, 1, 2, 2000 - 1500)],
        spots({0: 100}),
        option_positions=lots,
    )


def test_rollforward_handles_date_gaps_and_days_without_valid_lots(check):
    day_0_lots = [lot(2), lot(strike=90), lot(expiry=5)]
    day_5_lots = [
        lot(1, on=5, spot=104),
        lot(2, on=5, spot=104),
        lot(-1, "P", on=5, symbol=None),
    ]
    lots = [*day_0_lots, *day_5_lots, lot(on=6, vol=None), lot(strike=90, on=7)]
    resized_call = compute_contract_measures(days=68, spot=104)
    new_put = compute_contract_measures("P", days=68)
    closed_call = compute_contract_measures(strike=90)
    expired_call = compute_contract_measures(days=5)
    day_0_value = 2 * CALL_MEASURES.value + closed_call.value + expired_call.value
    day_5_value = 3 * resized_call.value - new_put.value
    day_7_value = compute_contract_measures(strike=90, days=66).value
    expected = [
        (
            day(5),
            day_0_value,
            -new_put.value,
            resized_call.value,
            -closed_call.value,
            -expired_call.value,
            2 * (resized_call.value - CALL_MEASURES.value),
            day_5_value,
        ),
        (day(6), day_5_value, 0, 0, -day_5_value, 0, 0, 0),
        (day(7), 0, day_7_value, 0, 0, 0, 0, day_7_value),
    ]
    columns = "as_of start_value new_value resized_value closed_value expired_value market_pnl end_value"
    check("book_value_rollforward", columns, expected, option_positions=lots)


def test_hedges_use_two_calls_one_call_or_only_shares(check):
    quotes = smile({100: 0.2, 110: 0.2}, expiry=30) + make_solvable_quotes(
        "C", 105, 0.2, expiry=200
    )
    quotes += make_solvable_quotes("C", 100, 0.2, symbol="BBB") + make_solvable_quotes(
        "C", 100, 0.2, expiry=80, symbol="BBB"
    )
    near_call = compute_contract_measures(days=30)
    far_call = compute_contract_measures(strike=105, days=200)
    hedge_sizes = np.linalg.solve(
        [[near_call.gamma, far_call.gamma], [near_call.vega, far_call.vega]],
        [-CALL_MEASURES.gamma, -CALL_MEASURES.vega],
    )
    expected = [
        (
            "AAA",
            *hedge_sizes,
            -CALL_MEASURES.delta - hedge_sizes @ [near_call.delta, far_call.delta],
            0,
        ),
        ("BBB", -3, 0, 300 * math.exp(-0.01 * 0.2), 0),
        ("CCC", 0, 0, -CALL_MEASURES.delta, CALL_MEASURES.vega),
    ]
    lots = [lot(), lot(3, "P", symbol="BBB"), lot(symbol="CCC"), lot(symbol=None)]
    columns = "symbol near_contracts far_contracts hedge_shares residual_vega"
    check("book_hedge_orders", columns, expected, quotes, option_positions=lots)
