WITH around AS (
    SELECT symbol, trade_dt, exp_dt, dte, spot,
           max([strike, iv]) FILTER (strike < spot) AS a, min([strike, iv]) FILTER (strike >= spot) AS b
    FROM ($smile_points) GROUP BY ALL
), expiries AS (
    SELECT * EXCLUDE (a, b), a[2] + (b[2] - a[2]) * (spot - a[1]) / (b[1] - a[1]) AS atm_iv, atm_iv * atm_iv * dte AS w
    FROM around WHERE a IS NOT NULL AND b IS NOT NULL
)
SELECT * EXCLUDE (w), lag(exp_dt) OVER curve AS prev_exp_dt,
       CASE WHEN w >= lag(w) OVER curve THEN sqrt((w - lag(w) OVER curve) / (dte - lag(dte) OVER curve)) END
           AS forward_vol
FROM expiries WINDOW curve AS (PARTITION BY symbol, trade_dt ORDER BY exp_dt)
