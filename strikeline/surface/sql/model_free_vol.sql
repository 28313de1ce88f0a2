WITH points AS (
    SELECT *, (max(strike) OVER nearby - min(strike) OVER nearby) / (count(*) OVER nearby - 1) AS width
    FROM ($smile_points)
    WINDOW nearby AS (PARTITION BY symbol, trade_dt, exp_dt ORDER BY strike ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING)
), strips AS (
    SELECT symbol, trade_dt, exp_dt, dte, count(*) AS point_count, sum(width * mid / (strike * strike)) AS total,
           max(rf_rate) AS r, exp((r - max(div_rate)) * dte / 365) AS g
    FROM points GROUP BY symbol, trade_dt, exp_dt, dte HAVING count(DISTINCT opt_type) = 2
)
SELECT * EXCLUDE (total, r, g), 2 * 365 / dte * (exp(r * dte / 365) * total + ln(g) + 1 - g) AS fair_variance,
       CASE WHEN fair_variance >= 0 THEN sqrt(fair_variance) END AS model_free_vol
FROM strips
