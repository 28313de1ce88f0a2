-- Gram-Schmidt: x less its projection on 1 is f, and f squared less its projections on 1 and f is g.
WITH points AS (
    SELECT symbol, trade_dt, exp_dt, iv, ln(strike / spot) AS x, vega / sum(vega) OVER smile AS weight
    FROM ($smile_points) WINDOW smile AS (PARTITION BY symbol, trade_dt, exp_dt)
    QUALIFY count(*) OVER smile >= 5
), linear AS (
    SELECT *, sum(weight * x) OVER (PARTITION BY symbol, trade_dt, exp_dt) AS x0, x - x0 AS f FROM points
), quadratic AS (
    SELECT *, sum(weight * f * f) OVER smile AS g0, sum(weight * f * f * f) OVER smile / g0 AS g1,
           f * f - g1 * f - g0 AS g
    FROM linear WINDOW smile AS (PARTITION BY symbol, trade_dt, exp_dt)
), fitted AS (
    SELECT *, sum(weight * iv) OVER smile AS a, sum(weight * iv * f) OVER smile / g0 AS b,
           sum(weight * iv * g) OVER smile / sum(weight * g * g) OVER smile AS c
    FROM quadratic WINDOW smile AS (PARTITION BY symbol, trade_dt, exp_dt)
)
SELECT symbol, trade_dt, exp_dt, count(*) AS point_count,
       max(a - b * x0 + c * (x0 * x0 + g1 * x0 - g0)) AS iv_level, max(b - c * (2 * x0 + g1)) AS iv_slope,
       max(c) AS iv_curvature, sqrt(sum(weight * pow(iv - a - b * f - c * g, 2))) AS rmse
FROM fitted GROUP BY ALL
