from datetime import UTC, datetime

from tests.made_up import TRADE_DATE, make_correction, make_evening_timestamp
from tests.worked.market import (
    close,
    compute_contract_measures,
    day,
    make_solvable_quotes,
)

EVENING_EPOCH_SECONDS = int(make_evening_timestamp(TRADE_DATE).timestamp())


def test_streamed_quote_is_priced_once_regardless_of_chain_depth(check):
    quotes = make_solvable_quotes("C", 100, 0.2)[:3] + [
        close(strike=50),
        close(mid=0),
        close(symbol="CCC"),
    ]
    expected = [
        ("ok", 0.2, compute_contract_measures().delta),
        ("below_bound", None, None),
    ]
    check("stream_quote_analytics", "iv_status iv delta", expected, quotes)


def test_deep_chains_require_at_least_40_rows(check):
    check(
        "stream_deep_chains",
        "opt_type rf_rate",
        [(None, 0.02)] * 40,
        [close(None)] * 40 + [close()] * 39,
    )


def test_late_arriving_quote_does_not_overwrite_newer_price(check):
    quotes = [
        close(mid=2, on=1),
        close(mid=3, on=1),
        close(mid=4, sent_at=make_evening_timestamp(day(5))),
        close(mid=0, on=2),
    ]
    check(
        "stream_latest_quotes",
        "trade_dt mid first_trade_dt",
        [(day(1), 3, TRADE_DATE)],
        quotes,
    )


def test_health_windows_are_start_inclusive_and_end_exclusive(check):
    quotes = [close()] * 2 + [
        close(mid=0, sent_at=make_evening_timestamp(TRADE_DATE, seconds=899)),
        close(sent_at=make_evening_timestamp(TRADE_DATE, seconds=900)),
    ]
    quotes += [close(dealer=None, sent_at=make_evening_timestamp(TRADE_DATE, hours=3))]
    expected = [
        ("D1", 0, 2, 1, 1, 0),
        ("D1", 900, 1, 0, 0, 0),
        (None, 10_800, 1, 0, 0, 1),
    ]
    columns = f"dealer unix_seconds(window_start)-{EVENING_EPOCH_SECONDS} quote_count unusable_count zero_mid_count late_count"
    check("stream_feed_health", columns, expected, quotes)


def test_corrections_match_at_48_hour_window_bounds_and_extreme_dates(check):
    min_date_quote, max_date_quote = (
        close(sent_at=datetime(*date, 12, tzinfo=UTC))
        for date in ((1, 1, 1), (9999, 12, 31))
    )
    regular_quote = close(mid=7)
    corrections = [
        make_correction(regular_quote, hours=hours, mid="8")
        for hours in (-0.001, 0, 48, 48.001)
    ]
    corrections += [
        make_correction(regular_quote, "X"),
        make_correction(min_date_quote, "D", hours=2),
        make_correction(max_date_quote, "D"),
    ]
    expected = [
        ("U", 7, 8, 0),
        ("U", 7, 8, 48 * 3600),
        ("D", 1, None, 7200),
        ("D", 1, None, 3600),
    ]
    columns = "change_kind old_mid new_mid delay_seconds"
    check(
        "stream_correction_match",
        columns,
        expected,
        [regular_quote, min_date_quote, max_date_quote],
        quote_corrections=corrections * 2,
    )


def test_correction_predating_quote_takes_effect_at_quote_timestamp(check):
    original = close()
    corrections = [
        make_correction(original, hours=-1, mid="2"),
        make_correction(original, "D", mid="9"),
        make_correction(original, "X"),
    ]
    expected = [
        (1, "original", "1", 0, 0),
        (2, "corrected", "2", 0, 3600),
        (3, "withdrawn", None, 3600, None),
    ]
    columns = f"version_no version_kind mid unix_seconds(valid_from)-{EVENING_EPOCH_SECONDS} unix_seconds(valid_to)-{EVENING_EPOCH_SECONDS}"
    check(
        "quote_version_history",
        columns,
        expected,
        [original] * 2,
        quote_corrections=corrections * 2,
    )
