"""Tests for the pricing formulas and implied volatility solver against reference values and independent calculations."""

import itertools
import math

import pytest
from pyspark.sql.functions import col

from strikeline.functions.conventions import AS_WRITTEN, MEASURES, TEXTBOOK
from strikeline.functions.normal import normal_cdf
from strikeline.operators.market_data import with_annualized_rates
from strikeline.operators.valuation import (
    floor_zero_vol,
    with_analytics,
    with_implied_vol,
    with_measures,
)
from tests.made_up import make_df, price

BASE_OPTION = {
    "opt_type": "C",
    "undly_price": 100.0,
    "strike": 95.0,
    "dte": 73,
    "rf_rate": 0.05,
    "div_rate": 0.02,
}
BASE_OPTION |= {"pos_size": 1, "multiplier": 100}

# Values for BASE_OPTION at a volatility of 0.25: (textbook call, textbook put, legacy call, legacy put).
EXPECTED_VALUES = {
    "fairvalue": (7.64352117, 2.09745644, 7.64352117, 2.09745644),
    "delta": (71.2246135, -28.3761855, 71.5100825, -28.4899175),
    "vega": (15.1197628, 15.1197628, 15.180363, 15.180363),
    "theta": (-3.0697025, -2.32703929, -3.12405607, -2.34790506),
    "gamma": (3.02395257, 3.02395257, 3.0360726, 3.0360726),
    "dual_delta": (-66.9274656, 32.0775178, -66.9274656, 32.0775178),
    "charm": (30.9407599, 28.9487439, 30.9407599, 30.9407599),
    "color": (-6.11991177, -6.11991177, -0.0244796471, -0.0244796471),
    "vomma": (15.6929063, 15.6929063, 29.3532877, 29.3532877),
    "vanna": (-0.617410005, -0.617410005, -0.619884591, -0.619884591),
    "decay_rate": (-0.00401608425, -0.0110945774, -0.0040871949, -0.0111940587),
    "zomma": (-8.95722902, -8.95722902, -8.99312969, -8.99312969),
    "wtvega": (8.30032103, 8.30032103, 8.3335888, 8.3335888),
    "speed": (-0.183961052, -0.183961052, -0.18469837, -0.18469837),
}

# Greek -> (measure to differentiate, input to differentiate with respect to, scale factor).
DERIVATIVES = {
    "delta": ("fairvalue", "undly_price", 100),
    "vega": ("fairvalue", "iv", 1),
    "theta": ("fairvalue", "dte", -100),
    "gamma": ("delta", "undly_price", 1),
    "dual_delta": ("fairvalue", "strike", 100),
    "charm": ("delta", "dte", -365),
    "color": ("gamma", "dte", 365),
    "vomma": ("vega", "iv", 1),
    "vanna": ("vega", "undly_price", 1),
    "zomma": ("gamma", "iv", 1),
    "speed": ("gamma", "undly_price", 1),
}


def make_option_grid(
    strikes=(70.0, 95.0, 100.0, 140.0), terms=(20, 73, 900), vols=(0.15, 0.6)
):
    combinations = itertools.product("CP", strikes, terms, vols)
    return [
        BASE_OPTION | dict(zip(("opt_type", "strike", "dte", "iv"), values))
        for values in combinations
    ]


@pytest.mark.parametrize(
    ("convention", "columns"), [(TEXTBOOK, slice(0, 2)), (AS_WRITTEN, slice(2, 4))]
)
def test_analytics_match_reference_values(spark, convention, columns):
    quotes = [
        BASE_OPTION | {"opt_type": opt_type, "mid": mid}
        for opt_type, mid in zip("CP", EXPECTED_VALUES["fairvalue"])
    ]
    rows = with_analytics(make_df(spark, quotes), convention).collect()
    assert [row.iv for row in rows] == pytest.approx([0.25, 0.25], rel=1e-7)
    for name in MEASURES:
        assert [row[name] for row in rows] == pytest.approx(
            EXPECTED_VALUES[name][columns], rel=1e-7
        ), name


def test_greeks_match_finite_differences(spark):
    options_df = make_df(spark, make_option_grid())
    step = 1e-5
    analytic = with_measures(options_df).toPandas()
    bumped = {
        (name, sign): with_measures(
            options_df.withColumn(name, col(name) * (1 + sign * step))
        ).toPandas()
        for name in ("undly_price", "strike", "iv", "dte")
        for sign in (1, -1)
    }
    for measure, (output_col, input_col, scale) in DERIVATIVES.items():
        slope = (
            bumped[input_col, 1][output_col] - bumped[input_col, -1][output_col]
        ) / (2 * step * analytic[input_col])
        assert list(analytic[measure]) == pytest.approx(
            list(scale * slope), rel=1e-5, abs=1e-6
        ), measure


def test_calls_and_puts_satisfy_parity(spark):
    rows = with_measures(make_df(spark, make_option_grid()), ["fairvalue"]).collect()
    for call, put in zip(rows, rows[len(rows) // 2 :]):
        forward = 100 * math.exp(-0.02 * call.dte / 365) - call.strike * math.exp(
            -0.05 * call.dte / 365
        )
        assert call.fairvalue - put.fairvalue == pytest.approx(forward, abs=1e-12)


def test_measures_scale_with_position_except_fair_value_and_decay_rate(spark):
    lots = [
        BASE_OPTION | {"iv": 0.25},
        BASE_OPTION | {"iv": 0.25, "pos_size": -3, "multiplier": 10},
    ]
    long_lot, short_lot = with_measures(make_df(spark, lots)).collect()
    for name in MEASURES:
        assert short_lot[name] == pytest.approx(
            long_lot[name] * (1 if name in ("fairvalue", "decay_rate") else -0.3)
        )


def test_implied_vol_reproduces_price(spark):
    options = make_option_grid(
        strikes=(20.0, 90.0, 100.0, 101.0, 400.0),
        terms=(1, 30, 3650),
        vols=(0.002, 0.2, 1.0, 4.9),
    )
    for option in options:
        option["mid"] = price(
            option["opt_type"],
            100,
            option["strike"],
            option["dte"],
            option.pop("iv"),
            0.05,
            0.02,
        )
    solved_rows = (
        with_implied_vol(make_df(spark, options)).where("iv_status = 'ok'").collect()
    )
    assert len(solved_rows) > len(options) / 2
    for row in solved_rows:
        assert price(
            row.opt_type, 100, row.strike, row.dte, row.iv, 0.05, 0.02
        ) == pytest.approx(row.mid, rel=1e-9)


def test_unsolvable_rows_have_failure_status_and_null_measures(spark):
    cases = {
        "invalid_input": [
            {"dte": 0},
            {"dte": -5},
            {"rf_rate": None},
            {"div_rate": None},
            {"rf_rate": -1e9},
        ]
        + [
            {name: value}
            for name in ("undly_price", "strike")
            for value in (None, 0.0, -1.0, math.nan)
        ],
        "below_bound": [
            {"mid": -1.0},
            {"mid": 5.0},
            {"mid": 5.0, "rf_rate": 0.0, "div_rate": 0.0},
        ],
        "above_bound": [
            {"mid": 100.0},
            {"mid": 95.0, "opt_type": "P"},
            {"mid": 95.0, "opt_type": None},
        ],
        "out_of_bracket": [
            {"mid": price("C", 100, 95, 73, 6, 0.05, 0.02)},
            {"mid": 1e-4, "strike": 100.0, "div_rate": 0.05},
        ],
    }
    quotes = [
        BASE_OPTION | {"mid": 7.64, "expected": status} | case
        for status in cases
        for case in cases[status]
    ]
    for convention in (TEXTBOOK, AS_WRITTEN):
        for row in with_analytics(make_df(spark, quotes), convention).collect():
            assert row.iv_status == row.expected
            assert all(row[name] is None for name in ("iv", *MEASURES))


def test_decay_rate_is_null_when_fair_value_is_zero(spark):
    row = with_measures(
        make_df(spark, [BASE_OPTION | {"strike": 1e6, "iv": 0.0001}])
    ).first()
    assert (row.fairvalue, row.decay_rate) == (0, None)


def test_only_exact_zero_volatility_is_floored(spark):
    vols_df = make_df(spark, [{"vol": value} for value in (0.0, -0.1, 1e-9, None)])
    assert [row[0] for row in vols_df.select(floor_zero_vol(col("vol"))).collect()] == [
        0.0001,
        -0.1,
        1e-9,
        None,
    ]


@pytest.mark.parametrize(
    ("convention", "rf_rates", "div_rate"),
    [
        (TEXTBOOK, (0.0193939394, 0.02, 0.025, 0.03, 0.04), 0.02),
        (
            AS_WRITTEN,
            (0.0134545455, -0.00290909091, -0.137909091, -0.272909091, -0.542909091),
            3.99968004e-05,
        ),
    ],
)
def test_annualized_rates_match_reference_values(spark, convention, rf_rates, div_rate):
    market = {"r_1m": 2.0, "r_12m": 3.0, "div_value": 0.02, "undly_price": 100.0}
    terms_df = make_df(
        spark, [market | {"dte": dte} for dte in (10, 30, 195, 360, 690, 73)]
    )
    *rate_rows, dividend_row = with_annualized_rates(terms_df, convention).collect()
    assert [row.rf_rate for row in rate_rows] == pytest.approx(rf_rates, rel=1e-7)
    assert dividend_row.div_rate == pytest.approx(div_rate, rel=1e-7)


def test_normal_cdf_is_accurate_in_tails(spark):
    cdf_df = (
        spark.range(-370, 451)
        .selectExpr("id / 10 AS z")
        .selectExpr("z", normal_cdf("z"))
    )
    for z, probability in cdf_df.collect():
        assert probability == pytest.approx(
            math.erfc(-z / math.sqrt(2)) / 2, rel=1e-12, abs=0
        )
