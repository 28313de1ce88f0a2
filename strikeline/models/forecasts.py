"""Supervised models for next-day volatility, the probability of expiring in the money, and bid-ask spreads."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, exp, lag, lead, lit, log

from strikeline.keys import SYMBOL_DAY_KEY
from strikeline.models.training import fit_ridge, linear_score, compute_training_cutoff
from strikeline.operators.frames import with_formulas
from strikeline.operators.skew import salted_join
from strikeline.operators.valuation import with_measures
from strikeline.workspace import materialize

# Spreads widen faster at higher prices, so the model is piecewise linear in log price.
SPREAD_FEATURES = {
    "log_mid": "ln(mid)",
    "above_5_cents": "greatest(log_mid - ln(0.05D), 0)",
    "above_1": "greatest(log_mid, 0)",
    "above_20": "greatest(log_mid - ln(20), 0)",
    "log_underlying": "ln(undly_price)",
    "distance": "abs(ln(strike) - log_underlying)",
    "log_term": "log1p(dte)",
    "log_volume": "log1p(greatest(volume, 0))",
    "log_open_int": "log1p(greatest(open_int, 0))",
    "is_call": "double(opt_type = 'C')",
}
# A per-symbol dealer effect estimated from this many quotes is shrunk by half.
SHRINKAGE_PRIOR_QUOTES = 50
# Clipping bound that keeps the prediction positive and finite for extreme prices.
MAX_LOG_SPREAD = 50.0


def vol_forecast(vols: DataFrame, penalty: float = 0.001) -> DataFrame:
    """Forecast each symbol's next ``iv30`` with a ridge regression pooled across all symbols.

    The model is trained only on labels known by the cutoff date and scores rows on or after that date.
    """
    symbol_window = Window.partitionBy("symbol").orderBy("trade_dt")
    features = {
        "level": log("iv30"),
        "longer_level": log("iv90"),
        "previous_level": log(lag("iv30").over(symbol_window)),
        "spot_return": log(col("spot") / lag("spot").over(symbol_window)),
    }
    label_cols = {
        "next_dt": lead("trade_dt").over(symbol_window),
        "next_iv30": lead("iv30").over(symbol_window),
    }
    samples = materialize(
        vols.withColumns(features | label_cols).select(
            *SYMBOL_DAY_KEY, "iv30", *features, *label_cols
        )
    )
    cutoff = compute_training_cutoff(samples)
    valid_samples = samples.dropna(subset=list(features))
    prediction = fit_ridge(
        valid_samples.filter(col("next_dt") <= cutoff),
        list(features),
        "ln(next_iv30)",
        penalty,
    )
    holdout = valid_samples.filter(col("trade_dt") >= cutoff)
    return holdout.select(
        *SYMBOL_DAY_KEY, "iv30", exp(prediction).alias("forecast_iv30"), "next_iv30"
    )


def expiry_itm_model(solved_closing: DataFrame, penalty: float = 0.0005) -> DataFrame:
    """Calibrate the model-implied probability of expiring in the money against observed outcomes.

    The ``expired_itm`` label is available where the symbol has a spot on the expiry date. A logistic regression
    trained on those rows predicts ``itm_prob`` for every solved quote; it is null unless both classes are present.
    """
    quote_features = materialize(
        with_measures(solved_closing, ["dual_delta"]).selectExpr(
            "quote_id",
            *SYMBOL_DAY_KEY,
            "exp_dt",
            "strike",
            "spot",
            "iv",
            "double(opt_type = 'C') AS is_call",
            "abs(dual_delta) * exp(rf_rate * dte / 365) / (pos_size * multiplier) AS model_prob",
        )
    )
    expiry_spots = quote_features.selectExpr(
        "symbol", "trade_dt AS exp_dt", "spot AS final_spot"
    ).distinct()
    joined = salted_join(
        quote_features.dropna(subset="iv"),
        expiry_spots,
        ["symbol", "exp_dt"],
        "quote_id",
        "left",
    )
    features = ["model_prob", "iv", "is_call"]
    label_expr = (
        "IF(is_call = 1, final_spot > strike, final_spot < strike) AS expired_itm"
    )
    labelled = materialize(joined.selectExpr("quote_id", *features, label_expr))
    probability = _fit_logistic(labelled, features, "expired_itm", penalty)
    return labelled.select(
        "quote_id", "model_prob", "expired_itm", probability.alias("itm_prob")
    )


def _fit_logistic(
    df: DataFrame, features: list[str], label_col: str, penalty: float
) -> Column:
    training = df.dropna(subset=[label_col, *features]).select(
        col(label_col).cast("double").alias("label"),
        array_to_vector(array(*features)).alias("features"),
    )
    if not training.selectExpr("min(label) < max(label)").first()[0]:
        return lit(None).cast("double")
    # Spark's L2 penalty is regParam / 2 times the sum of squared weights.
    model = LogisticRegression(
        regParam=2 * penalty, standardization=False, tol=1e-8
    ).fit(training)
    return 1 / (1 + exp(-linear_score(model.intercept, model.coefficients, features)))


def spread_cost_model(closing: DataFrame) -> DataFrame:
    """Train on closing quotes up to the cutoff date and predict the bid-ask spreads of those after it.

    The log spread is linear in ``SPREAD_FEATURES``, plus a per-symbol dealer effect: the pair's mean training
    residual shrunk towards zero, or zero for an unseen pair. Bid and ask are never used as features.
    """
    input_cols = (
        "dealer",
        "opt_type",
        "dte",
        "strike",
        "undly_price",
        "mid",
        "volume",
        "open_int",
    )
    label_expr = "IF(bid >= 0 AND bid < ask, ask - bid, NULL) AS actual_spread"
    quotes = with_formulas(
        materialize(
            closing.selectExpr("quote_id", *SYMBOL_DAY_KEY, *input_cols, label_expr)
        ),
        SPREAD_FEATURES,
    )
    is_training = col("trade_dt") <= compute_training_cutoff(quotes)
    training = quotes.filter(is_training).dropna(subset="actual_spread")

    base_prediction = fit_ridge(
        training, list(SPREAD_FEATURES), "ln(actual_spread)", penalty=1.0
    )
    dealer_effects = training.groupBy("symbol", "dealer").agg(
        (
            F.sum(log("actual_spread") - base_prediction)
            / (count("*") + SHRINKAGE_PRIOR_QUOTES)
        ).alias("habit")
    )
    holdout = salted_join(
        quotes.filter(~is_training),
        dealer_effects,
        ["symbol", "dealer"],
        "quote_id",
        "left",
    )
    scored = holdout.withColumn("score", base_prediction + coalesce("habit", lit(0.0)))
    prediction_expr = (
        f"exp(signum(score) * least(abs(score), {MAX_LOG_SPREAD}D)) AS predicted_spread"
    )
    return scored.selectExpr(
        "quote_id", *SYMBOL_DAY_KEY, "mid", "actual_spread", prediction_expr
    )
