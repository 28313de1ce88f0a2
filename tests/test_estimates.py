"""Check approximate aggregations against exact results, and root finding against a brute-force scan."""

import math
from datetime import timedelta

import numpy as np
import pytest

from strikeline.definitions import load_definition
from strikeline.market import queries
from tests.comparison import run_sql


def test_iv_quantile_rank_error_is_within_one_percent(spark, history_dir):
    iv_pdf = (
        run_sql(load_definition("implied_vol"), history_dir)
        .to_pandas()
        .dropna(subset="iv")
    )
    iv_pdf["term"] = np.select(
        [iv_pdf.dte < 30, iv_pdf.dte <= 360], ["short", "middle"], "long"
    )
    groups = dict(list(iv_pdf.groupby(["symbol", "term"])))
    groups |= {(None, term): group for term, group in iv_pdf.groupby("term")}
    estimates = queries.approx_iv_quantiles(spark, history_dir).collect()
    assert sorted(map(str, (row[:2] for row in estimates))) == sorted(map(str, groups))
    for symbol, term, count, *quantiles in estimates:
        values = np.sort(groups[symbol, term].iv)
        assert count == len(values) and quantiles == sorted(quantiles)
        for p, estimate in zip((0.05, 0.25, 0.5, 0.75, 0.95), quantiles):
            min_rank, max_rank = np.clip(
                [math.floor((p - 0.01) * count), math.ceil((p + 0.01) * count) + 1],
                1,
                count,
            )
            assert (
                values[min_rank - 1] - 1e-8 <= estimate <= values[max_rank - 1] + 1e-8
            )


def test_approx_contract_counts_are_within_five_percent(spark, history_dir):
    quotes_pdf = run_sql(load_definition("usable_quotes"), history_dir).to_pandas()
    estimates = queries.approx_listed_contracts(spark, history_dir).collect()
    assert {row.trade_dt: row.quote_rows for row in estimates} == quotes_pdf.groupby(
        "trade_dt"
    ).size().to_dict()
    for day, _, *counts in estimates:
        for lookback_days, estimate in zip((0, 29, 100_000), counts):
            window_pdf = quotes_pdf[
                quotes_pdf.trade_dt.between(day - timedelta(lookback_days), day)
            ]
            exact_count = len(
                window_pdf.drop_duplicates(["symbol", "exp_dt", "opt_type", "strike"])
            )
            assert estimate == pytest.approx(exact_count, rel=0.05, abs=2)


def net_gamma(contracts, spot):
    years = contracts.dte / 365
    total_vol = contracts.iv * np.sqrt(years)
    d1 = (
        np.log(spot / contracts.strike)
        + (contracts.rf_rate - contracts.div_rate) * years
    ) / total_vol + total_vol / 2
    gamma = (
        np.exp(-contracts.div_rate * years - d1**2 / 2)
        / math.sqrt(2 * math.pi)
        * 100
        / spot
        / total_vol
    )
    return (
        np.where(contracts.opt_type == "C", 1, -1) * contracts.open_int * gamma
    ).sum()


def test_gamma_flip_is_in_nearest_sign_change_bracket(spark, history_dir):
    closes_pdf = run_sql(
        load_definition("solved_closing_rows"), history_dir
    ).to_pandas()
    contracts_by_symbol_date = {
        key: group.to_records()
        for key, group in closes_pdf[closes_pdf.open_int > 0].groupby(
            ["symbol", "trade_dt"]
        )
    }
    flip_levels = queries.gamma_flip_level(spark, history_dir).collect()
    assert (
        len(flip_levels) == len(contracts_by_symbol_date)
        and len({row.bracket_pct is None for row in flip_levels}) == 2
    )
    for row in flip_levels:
        contracts = contracts_by_symbol_date[row.symbol, row.trade_dt]
        gamma_by_pct = {
            percent: net_gamma(contracts, row.spot * percent / 100)
            for percent in range(80, 121)
        }
        brackets = [
            p
            for p in range(80, 120)
            if min(gamma_by_pct[p], gamma_by_pct[p + 1]) < -1e-6
            and max(gamma_by_pct[p], gamma_by_pct[p + 1]) > 1e-6
        ]
        assert row.net_gamma == pytest.approx(gamma_by_pct[100])
        assert row.bracket_pct == min(
            brackets, key=lambda p: abs(p + 0.5 - 100), default=None
        )
        if brackets:
            assert (
                row.bracket_pct
                <= 100 * row.flip_price / row.spot
                <= row.bracket_pct + 1
            )
            gamma_below, gamma_above = (
                net_gamma(contracts, row.flip_price + sign * 1e-6 * row.spot)
                for sign in (-1, 1)
            )
            assert gamma_below * gamma_above <= 0
        else:
            assert row.flip_price is None
