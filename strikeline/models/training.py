"""Shared training utilities: a date-based train/test split and ridge regression."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import date_from_unix_date, expr, lit, unix_date

TRAINING_SHARE = 0.75


def compute_training_cutoff(
    df: DataFrame, train_fraction: float = TRAINING_SHARE
) -> Column:
    """Return the last training date as a literal: the discrete ``train_fraction`` quantile of distinct trade dates."""
    trade_days = df.select(unix_date("trade_dt").alias("day")).distinct()
    (cutoff,) = trade_days.selectExpr(
        f"int(percentile_disc({train_fraction}) WITHIN GROUP (ORDER BY day))"
    ).first()
    return date_from_unix_date(lit(cutoff))


def fit_ridge(
    training: DataFrame, features: Sequence[str], label_expr: str, penalty: float
) -> Column:
    """Fit a ridge regression and return its prediction expression, which is null if there are no training rows.

    Minimises the sum of squared errors plus ``penalty`` times the sum of squared weights, excluding the intercept.
    A single aggregation builds the normal equations, whose size depends only on the number of features.
    """
    terms = ("1D", *features, label_expr)
    upper_indices = np.triu_indices(len(terms))
    sums = training.selectExpr(
        *(f"sum({terms[i]} * {terms[j]})" for i, j in zip(*upper_indices))
    ).first()
    if sums[0] is None:
        return lit(None).cast("double")
    moments = np.zeros((len(terms), len(terms)))
    moments[upper_indices] = moments.T[upper_indices] = sums
    penalty_matrix = np.diag([0, *[penalty] * len(features)])
    intercept, *weights = np.linalg.solve(
        moments[:-1, :-1] + penalty_matrix, moments[:-1, -1]
    )
    return linear_score(intercept, weights, features)


def linear_score(
    intercept: float, weights: Sequence[float], features: Sequence[str]
) -> Column:
    """Build a column expression for a fitted linear model, so scoring needs no model object on the executors."""
    products = (
        f"{float(weight)!r}D * {name}" for weight, name in zip(weights, features)
    )
    return expr(" + ".join([f"{float(intercept)!r}D", *products]))
