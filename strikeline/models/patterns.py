"""Unsupervised models: PCA of smile changes and clustering of volatility regimes."""

import warnings
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    create_map,
    explode,
    lag,
    lit,
    map_from_arrays,
    stddev_pop,
    struct,
)

from strikeline.kernels.arrow import apply_array_kernel
from strikeline.kernels.components import principal_components
from strikeline.keys import EXPIRY_KEY, SYMBOL_DAY_KEY
from strikeline.quality.anomalies import drop_outliers
from strikeline.surface.term_structure import iv_at_moneyness
from strikeline.workspace import materialize

FACTOR_MONEYNESS = (90, 95, 100, 105, 110)
# Accept a clustering when its within-cluster sum of squares is at most this fraction of the total.
CLUSTER_QUALITY_THRESHOLD = 0.5
WORST_SPLIT = 0.6
MAX_CLUSTERING_ATTEMPTS = 5

_FACTORS_SCHEMA = "array<struct<share double, loadings array<double>>>"
_Z_SCORE_COLUMNS = ("level_z", "slope_z")


class PoorRegimesWarning(UserWarning):
    """No k-means run achieved low within-cluster variance without empty clusters."""


def smile_factors(
    smiles: DataFrame,
    num_components: int = 3,
    moneyness: Sequence[int] = FACTOR_MONEYNESS,
) -> DataFrame:
    """Compute the principal components of daily changes across all smiles, sampled at fixed moneyness.

    Outliers and smiles that do not span the full moneyness range are excluded. Spark aggregates the changes
    into a covariance matrix, and only that matrix is decomposed.
    """
    iv_cols = [f"iv_{percent}" for percent in moneyness]
    vectors = (
        drop_outliers(smiles)
        .groupBy(*EXPIRY_KEY)
        .agg(
            *(
                iv_at_moneyness(percent).alias(name)
                for percent, name in zip(moneyness, iv_cols)
            )
        )
    )
    expiry_window = Window.partitionBy("symbol", "exp_dt").orderBy("trade_dt")
    changes = (
        vectors.dropna()
        .withColumns(
            {name: col(name) - lag(name).over(expiry_window) for name in iv_cols}
        )
        .dropna()
    )
    covariance_exprs = ", ".join(
        f"struct(covar_pop({row}, {column}) AS cell)"
        for row in iv_cols
        for column in iv_cols
    )
    summary = changes.selectExpr(
        "count(*) AS sample_count", f"array({covariance_exprs}) AS covariance"
    )
    factors = apply_array_kernel(
        principal_components, col("covariance"), _FACTORS_SCHEMA
    )
    return (
        summary.withColumn("factors", factors)
        .selectExpr(
            "sample_count",
            f"posexplode(slice(factors, 1, {num_components})) AS (position, factor)",
        )
        .filter("factor.share > 0.000001D")
        .select(
            (col("position") + 1).alias("component"),
            explode(map_from_arrays(lit(list(moneyness)), "factor.loadings")).alias(
                "moneyness_pct", "loading"
            ),
            col("factor.share").alias("variance_share"),
            "sample_count",
        )
    )


def vol_regimes(vols: DataFrame, regimes: int = 4) -> DataFrame:
    """Cluster symbol-days with k-means on the standardised level and term slope of implied volatility.

    Regimes are numbered by ascending level, and each row includes its regime's centroid. Emits ``PoorRegimesWarning``
    if the unexplained variance ratio exceeds ``WORST_SPLIT``, or a regime is empty despite enough distinct points.
    """
    points = materialize(
        vols.selectExpr(
            *SYMBOL_DAY_KEY, "ln(iv30) AS level_z", "ln(iv90 / iv30) AS slope_z"
        )
    )
    z_scores, total_sum_squares = _standardize(points, _Z_SCORE_COLUMNS)
    clustered = _with_cluster(z_scores, regimes, total_sum_squares)
    centroids = clustered.groupBy("cluster").agg(*map(avg, _Z_SCORE_COLUMNS)).collect()
    map_entries = (
        entry
        for regime, (cluster, level, slope) in enumerate(
            sorted(centroids, key=lambda centroid: centroid[1:]), start=1
        )
        for entry in (lit(cluster), struct(lit(regime), lit(level), lit(slope)))
    )
    regime_by_cluster = create_map(*map_entries).cast(
        "map<int, struct<regime int, centre_level double, centre_slope double>>"
    )
    return clustered.withColumn("own", regime_by_cluster[col("cluster")]).select(
        *SYMBOL_DAY_KEY, *_Z_SCORE_COLUMNS, "own.*"
    )


def _standardize(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, int]:
    """Convert ``columns`` to z-scores (0 if constant) and return the result with its total sum of squares."""
    count, *stats = df.agg(
        F.count("*"), *(struct(avg(name), stddev_pop(name)) for name in columns)
    ).first()
    z_score_exprs = {
        name: (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(columns, stats)
        if stddev
    }
    return df.withColumns(
        dict.fromkeys(columns, lit(0.0)) | z_score_exprs
    ), count * len(z_score_exprs)


def _with_cluster(
    z_scores: DataFrame, num_clusters: int, total_sum_squares: int
) -> DataFrame:
    """Add ``cluster`` using k-means. Initial centroids can land on outliers, so retry poor fits with a new seed."""
    if not total_sum_squares:
        return z_scores.withColumn("cluster", lit(0))
    vectors = z_scores.withColumn("features", array_to_vector(array(*_Z_SCORE_COLUMNS)))
    models = []
    for seed in range(1, MAX_CLUSTERING_ATTEMPTS + 1):
        models.append(
            KMeans(
                k=num_clusters,
                seed=seed,
                initSteps=5,
                maxIter=100,
                predictionCol="cluster",
            ).fit(vectors)
        )
        summary = models[-1].summary
        if (
            summary.trainingCost <= CLUSTER_QUALITY_THRESHOLD * total_sum_squares
            and all(summary.clusterSizes)
        ):
            break
    best_model = min(
        models,
        key=lambda model: (
            model.summary.clusterSizes.count(0),
            model.summary.trainingCost,
        ),
    )
    unexplained_ratio = best_model.summary.trainingCost / total_sum_squares
    num_nonempty = sum(map(bool, best_model.summary.clusterSizes))
    if unexplained_ratio > WORST_SPLIT or (
        num_nonempty < num_clusters
        and num_nonempty < z_scores.select(*_Z_SCORE_COLUMNS).distinct().count()
    ):
        message = f"The best of {len(models)} starts fills {num_nonempty} regimes and leaves {unexplained_ratio:.0%} of the variance."
        warnings.warn(message, PoorRegimesWarning, stacklevel=3)
    return best_model.transform(vectors)
