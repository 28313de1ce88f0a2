"""Tests for calibration and ML models, using NumPy reference implementations and held-out data."""

import math
from datetime import timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, median

from strikeline.definitions import load_definition
from strikeline.keys import CHAIN_KEY, EXPIRY_KEY, SYMBOL_DAY_KEY
from strikeline.models import forecasts, patterns, queries
from strikeline.models.calibration import arbitrage_free_surface, surface_variance
from tests.comparison import assert_same_rows, run_sql
from tests.made_up import TRADE_DATE, make_df, price


@pytest.fixture(scope="module")
def closes(history_dir):
    return run_sql(load_definition("closing_rows"), history_dir).to_pandas()


@pytest.fixture(scope="module")
def smiles(history_dir):
    return (
        run_sql(load_definition("smile_points"), history_dir)
        .to_pandas()
        .sort_values("strike")
    )


@pytest.fixture(scope="module")
def vols(history_dir):
    return (
        run_sql(load_definition("constant_maturity_vol"), history_dir)
        .to_pandas()
        .sort_values(list(SYMBOL_DAY_KEY))
    )


def get_cutoff_date(pdf):
    trade_dates = sorted(set(pdf.trade_dt))
    return trade_dates[math.ceil(3 * len(trade_dates) / 4) - 1]


def test_svi_fit_outperforms_quadratic_baseline(spark, history_dir, smiles):
    points_by_expiry = {
        key: group
        for key, group in smiles.groupby(list(EXPIRY_KEY))
        if len(group) >= 10
    }
    fits = queries.svi_calibration(spark, history_dir).collect()
    assert {fit[:3]: fit.point_count for fit in fits} == {
        key: len(group) for key, group in points_by_expiry.items()
    }
    win_count = 0
    for fit in fits:
        k = points_by_expiry[fit[:3]].k
        variance = points_by_expiry[fit[:3]].total_var
        curve = fit.svi_a + fit.svi_b * (
            fit.svi_rho * (k - fit.svi_m) + np.hypot(k - fit.svi_m, fit.svi_sigma)
        )
        assert fit.svi_b >= 0 and abs(fit.svi_rho) <= 1 and fit.svi_sigma > 0
        assert fit.rmse == pytest.approx(
            np.sqrt(np.mean((curve - variance) ** 2))
        ) and fit.rmse <= np.std(variance)
        win_count += fit.rmse <= np.std(
            np.polyval(np.polyfit(k, variance, 2), k) - variance
        )
    assert win_count >= 0.8 * len(fits)


def test_surfaces_fit_quotes_and_are_arbitrage_free(spark, history_dir, smiles):
    surface_df = queries.arbitrage_free_surface(spark, history_dir).cache()
    assert surface_df.count() == surface_df.where("converged").count() == len(smiles)
    assert surface_df.agg(median(F.abs(col("fitted_iv") - col("iv")))).first()[0] < 0.01

    grid_df = surface_df.dropDuplicates(EXPIRY_KEY).withColumn(
        "step", expr("explode(sequence(-100, 100))")
    )
    grid_pdf = grid_df.withColumn("variance", surface_variance("step / 50")).toPandas()
    surface_df.unpersist()
    for _, group in grid_pdf.groupby(list(SYMBOL_DAY_KEY)):
        variances = group.pivot(index="dte", columns="step", values="variance")
        strikes = np.exp(variances.columns.to_numpy() / 50)
        assert (np.diff(variances, axis=0) >= 0).all()
        for smile in variances.to_numpy():
            call_prices = [
                price("C", 1, strike, 365, math.sqrt(variance), 0, 0)
                for strike, variance in zip(strikes, smile)
            ]
            assert (np.diff(np.diff(call_prices) / np.diff(strikes)) > -1e-11).all()


def test_surface_rmse_includes_every_quote_in_dense_smile(spark):
    # Synthetic flat smiles. Every fifth quote is an outlier, which a median over five adjacent quotes would mask.
    outlier_iv = {
        ("AAA", TRADE_DATE): 0.5,
        ("AAA", TRADE_DATE + timedelta(1)): 0.3,
        ("BBB", TRADE_DATE): 0.4,
    }
    common_fields = {"opt_type": "C", "spot": 100.0, "rf_rate": 0.0, "div_rate": 0.0}
    points = [
        {
            "quote_id": quote_id,
            "symbol": symbol,
            "trade_dt": day,
            "exp_dt": day + timedelta(dte),
            "dte": dte,
        }
        | {
            "strike": 84 + step / 10,
            "iv": 0.2 if step % 5 else outlier_iv[symbol, day],
            **common_fields,
        }
        for quote_id, ((symbol, day), dte, step) in enumerate(
            product(outlier_iv, (30, 90), range(320))
        )
    ]
    surfaces_pdf = arbitrage_free_surface(make_df(spark, points)).toPandas()
    assert sorted(surfaces_pdf.quote_id) == list(range(len(points)))
    for key, group in surfaces_pdf.groupby(list(SYMBOL_DAY_KEY)):
        assert group.fit_rmse.to_numpy() == pytest.approx(
            np.sqrt(np.mean((group.fitted_iv - group.iv) ** 2))
        )
        assert group.fit_rmse.to_numpy() == pytest.approx(
            (outlier_iv[key] - 0.2) / math.sqrt(5), abs=1e-3
        )


def test_repaired_prices_are_optimal_isotonic_fit(spark, history_dir, closes):
    repaired_pdf = queries.monotone_price_repair(spark, history_dir).toPandas()
    assert dict(zip(repaired_pdf.quote_id, repaired_pdf.mid)) == dict(
        zip(closes.quote_id, closes.mid)
    )
    assert (
        repaired_pdf.adjusted.any()
        and (
            repaired_pdf.adjusted
            == (abs(repaired_pdf.repaired_mid - repaired_pdf.mid) > 1e-6)
        ).all()
    )
    for (*_, opt_type), chain in repaired_pdf.groupby(list(CHAIN_KEY)):
        chain = chain.sort_values("strike", ascending=opt_type == "P")
        increments = np.diff(chain.repaired_mid, append=np.inf)
        cumulative_residuals = np.cumsum(chain.mid - chain.repaired_mid).to_numpy()
        tolerance = 1e-12 * chain.mid.sum()
        # Check the KKT optimality conditions of the least-squares problem, which has a unique solution.
        assert (
            (increments >= 0).all()
            and (cumulative_residuals > -tolerance).all()
            and (cumulative_residuals[increments > 0] < tolerance).all()
        )


def test_smile_factors_match_reference_pca(spark, history_dir, smiles):
    outlier_ids = run_sql(load_definition("iv_outliers"), history_dir)[
        "quote_id"
    ].to_pylist()
    iv_vectors = {
        key: np.interp(
            group.spot.iloc[0] * np.arange(90, 111, 5) / 100,
            group.strike,
            group.iv,
            np.nan,
            np.nan,
        )
        for key, group in smiles[~smiles.quote_id.isin(outlier_ids)].groupby(
            list(EXPIRY_KEY)
        )
    }
    samples = pd.DataFrame(iv_vectors).T.dropna().groupby(level=[0, 2]).diff().dropna()
    _, singular_values, components = np.linalg.svd(
        samples - samples.mean(), full_matrices=False
    )
    factors_pdf = (
        queries.smile_factors(spark, history_dir)
        .toPandas()
        .sort_values(["component", "moneyness_pct"])
    )
    expected_loadings = [
        component * np.sign(max(component, key=abs)) for component in components[:3]
    ]
    assert list(factors_pdf.loading) == pytest.approx(
        np.concatenate(expected_loadings), abs=1e-6
    )
    assert list(factors_pdf.variance_share[::5]) == pytest.approx(
        (singular_values**2 / sum(singular_values**2))[:3]
    )
    assert set(factors_pdf.sample_count) == {len(samples)}


def test_regime_clusters_are_compact_and_ordered_by_level(spark, history_dir, vols):
    regimes_pdf = (
        queries.vol_regimes(spark, history_dir)
        .toPandas()
        .sort_values(list(SYMBOL_DAY_KEY))
    )
    features = np.log([vols.iv30, vols.iv90 / vols.iv30]).T
    points = regimes_pdf[["level_z", "slope_z"]].to_numpy()
    assert points == pytest.approx(
        (features - features.mean(axis=0)) / features.std(axis=0), abs=1e-7
    )
    centroids = regimes_pdf.groupby("regime")[["level_z", "slope_z"]].mean()
    assert (
        list(centroids.index) == [1, 2, 3, 4]
        and centroids.level_z.is_monotonic_increasing
    )
    assert regimes_pdf[["centre_level", "centre_slope"]].to_numpy() == pytest.approx(
        centroids.loc[regimes_pdf.regime].to_numpy()
    )
    squared_distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) + 1 == regimes_pdf.regime) >= 0.98
    assert squared_distances.min(axis=1).sum() <= 0.6 * (points**2).sum()


@pytest.mark.parametrize(
    "levels", [(0.3,), (0.2, 0.4), (0.2, 0.2000001, 0.2000002, 3.0)]
)
def test_regime_count_equals_distinct_point_count_up_to_four(spark, levels):
    vols_df = make_df(
        spark,
        [
            {"symbol": "AAA", "trade_dt": TRADE_DATE, "iv30": level, "iv90": level}
            for level in levels * 7
        ],
    )
    assert {row.regime for row in patterns.vol_regimes(vols_df).collect()} == set(
        range(1, len(levels) + 1)
    )


def test_warns_on_poor_regime_clustering(spark):
    vols_df = make_df(
        spark,
        [
            {"symbol": "AAA", "trade_dt": TRADE_DATE, "iv30": level, "iv90": 0.3}
            for level in (0.1, 0.2, 0.3)
        ],
    )
    with pytest.MonkeyPatch.context() as patch, pytest.warns(
        patterns.PoorRegimesWarning, match="fills 2 regimes"
    ):
        patch.setattr(patterns, "WORST_SPLIT", 0.01)
        patterns.vol_regimes(vols_df, regimes=2)


def test_forecast_matches_ridge_regression_fit_on_training_dates(
    spark, history_dir, vols
):
    prev_vols = vols.groupby("symbol").shift(1)
    next_vols = vols.groupby("symbol").shift(-1)
    cutoff_date = get_cutoff_date(vols)
    features = np.log(
        [vols.iv30, vols.iv90, prev_vols.iv30, vols.spot / prev_vols.spot]
    )
    design_matrix = np.column_stack([np.ones(len(vols)), *features])
    train_mask = prev_vols.iv30.notna() & (next_vols.trade_dt <= cutoff_date)
    test_mask = prev_vols.iv30.notna() & (vols.trade_dt >= cutoff_date)
    augmented_matrix = np.vstack(
        [design_matrix[train_mask], math.sqrt(0.001) * np.eye(5)[1:]]
    )
    weights = np.linalg.lstsq(
        augmented_matrix, [*np.log(next_vols.iv30[train_mask]), 0, 0, 0, 0]
    )[0]
    forecast_pdf = (
        queries.vol_forecast(spark, history_dir)
        .toPandas()
        .sort_values(list(SYMBOL_DAY_KEY))
    )
    assert list(forecast_pdf.forecast_iv30) == pytest.approx(
        np.exp(design_matrix[test_mask] @ weights)
    )
    assert list(forecast_pdf.next_iv30) == pytest.approx(
        list(next_vols.iv30[test_mask]), nan_ok=True
    )


def test_forecast_is_null_without_training_rows(spark):
    common_fields = {"symbol": "AAA", "spot": 1.0, "iv30": 0.2, "iv90": 0.2}
    rows = [common_fields | {"trade_dt": TRADE_DATE.replace(day=day)} for day in (2, 3)]
    assert [
        row.forecast_iv30
        for row in forecasts.vol_forecast(make_df(spark, rows)).collect()
    ] == [None]


def test_itm_probabilities_match_reference_logistic_regression(
    spark, history_dir, closes
):
    solved_pdf = (
        run_sql(load_definition("solved_closing_rows"), history_dir)
        .to_pandas()
        .sort_values("quote_id")
    )
    spots = closes.groupby(list(SYMBOL_DAY_KEY)).spot.first()
    expiry_spot = spots.reindex(zip(solved_pdf.symbol, solved_pdf.exp_dt)).to_numpy()
    itm_amount = (expiry_spot - solved_pdf.strike) * np.where(
        solved_pdf.opt_type == "C", 1, -1
    )
    model_prob = (
        abs(solved_pdf.dual_delta)
        * np.exp(solved_pdf.rf_rate * solved_pdf.dte / 365)
        / 100
    )
    design_matrix = np.column_stack(
        [
            np.ones(len(solved_pdf)),
            model_prob,
            solved_pdf.iv,
            solved_pdf.opt_type == "C",
        ]
    )
    x = design_matrix[itm_amount.notna()]
    y = itm_amount.dropna() > 0
    weights = np.zeros(4)
    l2_penalty = np.diag([0, 0.001, 0.001, 0.001])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.solve(
            x.T * (p * (1 - p)) @ x / len(x) + l2_penalty,
            x.T @ (p - y) / len(x) + l2_penalty @ weights,
        )

    predictions_pdf = (
        queries.expiry_itm_model(spark, history_dir).toPandas().sort_values("quote_id")
    )
    assert list(predictions_pdf.expired_itm) == [
        None if math.isnan(amount) else amount > 0 for amount in itm_amount
    ]
    np.testing.assert_allclose(predictions_pdf.model_prob, model_prob, atol=1e-8)
    np.testing.assert_allclose(
        predictions_pdf.itm_prob, 1 / (1 + np.exp(-design_matrix @ weights)), atol=0.001
    )


def test_spread_model_outperforms_mean_baseline_on_holdout(spark, history_dir, closes):
    train_pdf = closes[
        (closes.trade_dt <= get_cutoff_date(closes))
        & (closes.bid >= 0)
        & (closes.bid < closes.ask)
    ]
    predictions_pdf = queries.spread_cost_model(spark, history_dir).toPandas()
    assert sorted(predictions_pdf.quote_id) == sorted(
        closes.quote_id[closes.trade_dt > get_cutoff_date(closes)]
    )
    assert np.isfinite(np.log(predictions_pdf.predicted_spread)).all()
    baseline_mae = abs(
        np.log(predictions_pdf.actual_spread)
        - np.log(train_pdf.ask - train_pdf.bid).mean()
    ).mean()
    assert (
        abs(
            np.log(predictions_pdf.actual_spread / predictions_pdf.predicted_spread)
        ).mean()
        <= 0.7 * baseline_mae
    )


def test_holdout_spreads_do_not_leak_into_spread_model(sample):
    closing_df = sample.closing(carry=("dealer", "bid", "ask", "volume", "open_int"))
    is_holdout = col("trade_dt") > get_cutoff_date(
        closing_df.select("trade_dt").toPandas()
    )
    widened_df = closing_df.withColumn("ask", col("ask") + is_holdout.cast("int"))
    assert_same_rows(
        *(
            forecasts.spread_cost_model(df).drop("actual_spread")
            for df in (widened_df, closing_df)
        )
    )
