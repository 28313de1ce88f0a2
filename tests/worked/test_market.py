from tests.made_up import TRADE_DATE, make_evening_timestamp
from tests.worked.market import (
    close,
    compute_contract_measures,
    day,
    smile,
    make_solvable_quotes,
)


def test_decay_screen_returns_20_fastest_decaying_traded_options(check):
    quotes = smile(
        dict.fromkeys(range(100, 122), 0.2), volume=1, bid=0.01
    ) + make_solvable_quotes("C", 125, 0.2, volume=0, bid=0.01)
    calls = {
        strike: compute_contract_measures(strike=strike) for strike in range(102, 122)
    }
    expected = [
        (122 - strike, strike, call.theta / call.value)
        for strike, call in calls.items()
    ]
    check("decay_screen", "decay_rank strike decay_rate", expected, quotes)


def test_exposure_treats_puts_as_short_except_for_delta(check):
    quotes = (
        make_solvable_quotes("P", 90, 0.2, open_int=4)
        + make_solvable_quotes("C", 100, 0.2, open_int=5)
        + make_solvable_quotes("P", 100, 0.2, open_int=2)
    )
    otm_put = compute_contract_measures("P", 90)
    atm_call = compute_contract_measures()
    atm_put = compute_contract_measures("P")
    expected = [(90, 0, 4, 4 * otm_put.delta, -400 * otm_put.gamma)]
    expected += [
        (
            100,
            5,
            2,
            5 * atm_call.delta + 2 * atm_put.delta,
            300 * atm_call.gamma - 400 * otm_put.gamma,
        )
    ]
    columns = "strike call_open_int put_open_int delta_exposure running_gamma"
    check(
        "exposure_by_strike",
        columns,
        expected,
        quotes + make_solvable_quotes("C", 110, 0.2, open_int=0),
    )


def test_max_pain_breaks_payout_ties_by_lowest_strike(check):
    contracts = [
        ("C", 90, 1),
        ("P", 100, 2),
        ("P", 110, 1),
        ("C", 120, 9),
        ("P", 200, 0),
    ]
    quotes = [
        close(opt_type, strike, open_int=open_int)
        for opt_type, strike, open_int in contracts
    ]
    quotes += [close(strike=strike, expiry=80, open_int=1) for strike in (70, 80)]
    check(
        "max_pain",
        "total_open_int max_pain_strike payout",
        [(13, 100, 2000), (2, 70, 0)],
        quotes,
    )


def test_activity_rollup_aggregates_deduplicated_contracts(check):
    quotes = [
        close(volume=99),
        close(mid=2, volume=4, open_int=7),
        close("P", volume=2, open_int=-1),
    ]
    quotes += [
        close("P", expiry=80, volume=6),
        close(symbol="BBB", volume=None, open_int=3),
    ]
    expected = [
        ("expiry", "AAA", day(73), 2, 7, 1000, 0.5),
        ("expiry", "AAA", day(80), 1, 0, 600, None),
    ]
    expected += [
        ("expiry", "BBB", day(73), 1, 3, 0, None),
        ("symbol", "BBB", None, 1, 3, 0, None),
    ]
    expected += [
        ("symbol", "AAA", None, 3, 7, 1600, 2),
        ("market", None, None, 4, 10, 1600, 2),
    ]
    check(
        "activity_rollup",
        "grain symbol exp_dt contract_count total_open_int premium put_call_ratio",
        expected,
        quotes,
    )


def test_best_bid_offer_uses_latest_quote_per_dealer_with_time_priority(check):
    dealer_quotes = [
        (90, "A", 9, 9.1),
        (90, "B", 5, 6),
        (90, "A", 5, 5.5),
        (95, "A", 3, 4),
        (95, "B", 4, 5),
    ]
    dealer_quotes += [(100, "A", 1, 2), (100, "B", 3, 4), (100, "B", 9, 1)]
    quotes = [
        close(
            strike=strike,
            dealer=dealer,
            bid=bid,
            ask=ask,
            sent_at=make_evening_timestamp(TRADE_DATE, minutes=minute),
        )
        for minute, (strike, dealer, bid, ask) in enumerate(dealer_quotes)
    ]
    expected = [
        (90, 5, "B", 5.5, "A", "normal"),
        (95, 4, "B", 4, "A", "locked"),
        (100, 3, "B", 2, "A", "crossed"),
    ]
    check(
        "best_bid_offer",
        "strike best_bid bid_dealer best_ask ask_dealer market_state",
        expected,
        quotes,
    )
