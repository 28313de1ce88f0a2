"""Check that every query expressible in SQL matches its SQL definition, including on edge-case rows."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import strikeline
from strikeline.catalog import get_all_queries
from strikeline.definitions import load_definition
from tests.comparison import assert_same_rows, run_sql

QUERIES_WITH_SQL = {
    path.stem for path in Path(strikeline.__file__).parent.glob("*/sql/*.sql")
}
# Approximations, model fits and numerical searches. Other test modules check these by brute force or on held-out rows.
QUERIES_WITHOUT_SQL = {
    "approx_iv_quantiles",
    "approx_listed_contracts",
    "arbitrage_free_surface",
    "expiry_itm_model",
    "gamma_flip_level",
    "monotone_price_repair",
    "smile_factors",
    "spread_cost_model",
    "svi_calibration",
    "vol_forecast",
    "vol_regimes",
}
# Subtracting large cash amounts loses precision, so these queries cannot meet the default 1e-9 tolerance.
CASH_TOLERANCE = dict.fromkeys(
    ("stress_grid", "historical_var", "book_risk_rollup", "exposure_by_strike"), 1e-6
)
CASH_TOLERANCE |= dict.fromkeys(("book_value_rollforward", "book_hedge_orders"), 1e-6)


def test_only_estimates_and_fits_lack_sql_definitions():
    assert set(get_all_queries()) - QUERIES_WITH_SQL == QUERIES_WITHOUT_SQL


@pytest.mark.parametrize(
    "name", [name for name in get_all_queries() if name in QUERIES_WITH_SQL]
)
def test_query_matches_sql_definition(spark, history_dir, capsys, name):
    with ThreadPoolExecutor() as pool:
        expected_future = pool.submit(run_sql, load_definition(name), history_dir)
        result_df = get_all_queries()[name](spark, history_dir)
    assert expected_future.result().num_rows > 0
    assert_same_rows(
        result_df, expected_future.result(), CASH_TOLERANCE.get(name, 1e-9)
    )

    result_df.explain()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", capsys.readouterr().out
    )
