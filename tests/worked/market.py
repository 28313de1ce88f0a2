"""Builders for synthetic quotes and lots with known volatilities, and their finite-difference Greeks."""

from datetime import timedelta
from itertools import count
from types import SimpleNamespace

import pyarrow as pa

from tests.made_up import TRADE_DATE, price, quote

POSITION_ARROW_SCHEMA = pa.schema(
    {
        "position_id": pa.int64(),
        "book_id": pa.int64(),
        "as_of": pa.date32(),
        "symbol": pa.string(),
    }
    | {
        "exp_dt": pa.date32(),
        "opt_type": pa.string(),
        "pos_size": pa.int32(),
        "multiplier": pa.int32(),
    }
    | dict.fromkeys(
        ("strike", "mark_spot", "mark_rate", "mark_yield", "mark_vol"), pa.float64()
    )
)

_ids = count(1)


def day(offset):
    return TRADE_DATE + timedelta(offset)


def close(kind="C", strike=100, mid=1, on=0, expiry=73, spot=100, **fields):
    """Build a closing quote. ``on`` and ``expiry`` are day offsets from ``TRADE_DATE``."""
    return quote(
        day(on),
        day(expiry),
        opt_type=kind,
        strike=strike,
        mid=mid,
        undly_price=spot,
        **fields,
    )


def make_solvable_quotes(kind, strike, vol, on=0, expiry=73, spot=100, **fields):
    """Return 40 duplicates of a quote priced at ``vol``, so its chain meets the minimum depth for solving."""
    return [
        close(
            kind,
            strike,
            price(kind, spot, strike, expiry - on, vol),
            on,
            expiry,
            spot,
            **fields,
        )
    ] * 40


def smile(vols, spot=100, **fields):
    """Build out-of-the-money quotes from a mapping of strike to volatility."""
    quote_groups = (
        make_solvable_quotes(
            "P" if strike < spot else "C", strike, vol, spot=spot, **fields
        )
        for strike, vol in vols.items()
    )
    return [row for group in quote_groups for row in group]


def make_flat_smile(vol, spot=100, **fields):
    return smile({spot - 5: vol, spot + 5: vol}, spot, **fields)


def spots(spot_by_day, symbol="AAA"):
    """Build one quote per day offset to set that day's spot price."""
    return [
        close(on=on, expiry=900, spot=spot, symbol=symbol)
        for on, spot in spot_by_day.items()
    ]


def lot(size=1, kind="C", strike=100, on=0, expiry=73, spot=100, vol=0.2, **fields):
    contract = {
        "symbol": "AAA",
        "exp_dt": day(expiry),
        "opt_type": kind,
        "strike": strike,
    }
    marks = {"mark_spot": spot, "mark_rate": 0.02, "mark_yield": 0.01, "mark_vol": vol}
    position = {
        "position_id": next(_ids),
        "book_id": 1,
        "as_of": day(on),
        "pos_size": size,
        "multiplier": 100,
    }
    return position | contract | marks | fields


def curve(date, **tenor_rates):
    return {"rate_date": f"{date:%d.%m.%Y}"} | {
        tenor: str(rate) for tenor, rate in tenor_rates.items()
    }


def dividend(symbol, date, value):
    return {"symbol": symbol, "div_date": date, "div_value": str(value)}


def compute_contract_measures(kind="C", strike=100, vol=0.2, days=73, spot=100):
    """Compute the value and finite-difference Greeks of one contract on 100 shares."""

    def price_contract(spot=spot, days=days, vol=vol):
        return 100 * price(kind, spot, strike, days, vol)

    value_up = price_contract(spot + 0.01)
    value_down = price_contract(spot - 0.01)
    return SimpleNamespace(
        value=price_contract(),
        delta=(value_up - value_down) / 0.02,
        gamma=(value_up - 2 * price_contract() + value_down) / 0.01**2,
        vega=(price_contract(vol=vol + 1e-5) - price_contract(vol=vol - 1e-5)) / 2e-3,
        theta=(price_contract(days=days - 0.01) - price_contract(days=days + 0.01))
        / 0.02,
    )
