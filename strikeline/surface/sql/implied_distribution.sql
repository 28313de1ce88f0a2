WITH puts AS (
    SELECT *, exp(rf_rate * dte / 365) AS g, list(strike) OVER nearby AS k, list(mid) OVER nearby AS p
    FROM ($solved_closing_rows) WHERE opt_type = 'P'
    WINDOW nearby AS (PARTITION BY symbol, trade_dt, exp_dt ORDER BY strike ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING)
)
SELECT symbol, trade_dt, exp_dt, strike, g * (p[3] - p[1]) / (k[3] - k[1]) AS prob_below,
       2 * g * ((p[3] - p[2]) / (k[3] - k[2]) - (p[2] - p[1]) / (k[2] - k[1])) / (k[3] - k[1]) AS density,
       g * dual_delta / 100 AS model_prob_below
FROM puts WHERE len(k) = 3
